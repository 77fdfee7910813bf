"""Exact top-k inner-product search over an impact-ordered index.

Vectors are packed into blocks. A block's index holds, for every dimension,
its vectors in segments of about equal value. For a query the segments of all
dimensions are processed by falling contribution, and each adds its value to
the running scores of its vectors. Whatever is unprocessed can add no more
than the next segment's contribution per dimension, which bounds every score
from above. Once few vectors can still reach the k-th best exact score found,
processing stops and just those are scored exactly, so no result depends on
where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import cut_lineage

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
SEGMENT_WIDTH = 8
BATCHES = 8
_PACKED = "block long, dims int, ids binary, vectors binary"


class ImpactIndex:
    """Posting segments of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        count, dims = vectors.shape
        self.postings, lows, highs, starts, owners = [], [], [], [], []
        for dim in range(dims):
            order = np.argsort(vectors[:, dim], kind="stable")
            values = vectors[order, dim]
            cuts = np.flatnonzero(np.diff(values // SEGMENT_WIDTH)) + 1
            first, last = np.append(0, cuts), np.append(cuts, count)
            self.postings.append(order)
            lows.append(values[first])
            highs.append(values[last - 1])
            starts.append(np.stack([first, last], axis=1) + dim * count)
            owners.append(np.full(len(first), dim))
        self.postings = np.concatenate(self.postings)
        self.lows, self.highs, self.owners = map(np.concatenate, (lows, highs, owners))
        self.starts = np.concatenate(starts)

    def possible(self, query: np.ndarray, k: int, own: int) -> np.ndarray:
        """Rows that may be among the ``k`` best for ``query``; always holds all that are."""
        count, dims = self.vectors.shape
        weights = query[self.owners]
        gains = np.maximum(weights * self.lows, weights * self.highs)
        order = np.argsort(-gains, kind="stable")
        spans, gains = self.starts[order], gains[order]
        lengths = spans[:, 1] - spans[:, 0]
        ends = np.searchsorted(np.cumsum(lengths), np.arange(1, BATCHES + 1) * count * dims // BATCHES, side="left") + 1
        sums, seen, start = np.zeros(count), np.zeros(count, dtype=np.int64), 0
        for end in ends.tolist():
            rows = np.concatenate([self.postings[a:b] for a, b in spans[start:end].tolist()] or [np.empty(0, np.int64)])
            sums += np.bincount(rows, np.repeat(gains[start:end], lengths[start:end]), minlength=count)
            seen += np.bincount(rows, minlength=count)
            if end >= len(gains):
                break
            start = end
            bounds = sums + (dims - seen) * float(gains[end])
            leaders = np.argpartition(-bounds, min(4 * k, count - 1))[: 4 * k + 1]
            exact = np.sort((self.vectors[leaders] @ query)[self.ids[leaders] != own])[::-1]
            if len(exact) >= k:
                open_rows = np.flatnonzero(bounds >= exact[k - 1])
                if len(open_rows) <= max(8 * k, count // 8):
                    return open_rows
        return np.arange(count)

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best vectors other than ``own``; ties go to the smaller id."""
        rows = self.possible(query, k, own)
        rows = rows[self.ids[rows] != own]
        scores = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]


def _pack(vectors: DataFrame, blocks: int) -> DataFrame:
    """Blocks of vectors (``id``, ``v``) as one row each, short vectors filled up with zeros."""

    def pack(table: pa.Table) -> pa.Table:
        lists = table["v"].combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        matrix = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()], pa.int64()),
                "dims": pa.array([matrix.shape[1]], pa.int32()),
                "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                "vectors": pa.array([matrix.tobytes()], pa.binary()),
            }
        )

    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    return vectors.select("id", "v", block.alias("block")).groupBy("block").applyInArrow(pack, _PACKED)


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    return ids, np.frombuffer(row[f"{prefix}vectors"], np.int64).reshape(len(ids), row[f"{prefix}dims"])


def search(
    vectors: DataFrame, is_query: Column, k: int, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for every query vector.

    Components become floor(scale * x). Queries are the rows where ``is_query``
    holds; candidates are all rows but the query's own. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer candidates has fewer rows. Rows without an id, and vectors
    that are NULL or hold NULL or a non-finite number, take no part. Rows that
    share an id count as one, with their smallest vector. Missing components
    of shorter vectors count as zero. An empty table gives an empty result.
    """
    parts = F.col(f"`{vector}`")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(
        vectors.where(F.col(f"`{key}`").isNotNull() & parts.isNotNull() & usable)
        .select(
            F.col(f"`{key}`").cast("long").alias("id"),
            F.transform(parts, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
            is_query.alias("asks"),
        )
        .groupBy("id")
        .agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    )
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = 1 + count // BLOCK_VECTORS
    index = _pack(rows, blocks)
    queries = _pack(rows.where("asks"), 1 + asking // BLOCK_QUERIES).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
        *[F.col(name).alias(f"q_{name}") for name in ("dims", "ids", "vectors")],
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, built = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if held != row["block"]:
                    held, built = row["block"], ImpactIndex(*_unpack(row))
                asked, wanted = _unpack(row, "q_")
                dims = max(wanted.shape[1], built.vectors.shape[1])
                if wanted.shape[1] != built.vectors.shape[1]:
                    wanted = np.pad(wanted, ((0, 0), (0, dims - wanted.shape[1])))[:, : built.vectors.shape[1]]
                found = [built.best(query, k, own) for own, query in zip(asked.tolist(), wanted, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked, [len(ids) for ids, _ in found])),
                        pa.array(np.concatenate([ids for ids, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    # Packed rows are far larger than Spark expects of them, so neither side may be broadcast.
    found = index.hint("merge").join(queries, "block").mapInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
