"""Packing of token sequences into as few training sequences of one length as possible.

The plan needs only the histogram of lengths. Best-fit decreasing is run over
its counts: pieces of one length fill the fullest sequences that still have
room for them, many sequences at a time. This gives a list of slots per length,
whose size depends on the sequence length alone. Then every piece takes the
slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.bpe_codec import fragment_encoder, read_definition, text_slices
from gridlens.llm.ranks import rank_within
from gridlens.sources.sinks import cut_lineage

SLOTS = "length long, first long, pieces long, each long, sequence long, used long"


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    A slot row (``length``, ``first``, ``pieces``, ``each``, ``sequence``,
    ``used``) takes the pieces of one length from rank ``first`` on, ``each``
    of them per sequence, from number ``sequence`` on and behind ``used``
    tokens. The sequences of a row look alike, so the number of rows is bounded
    by the capacity and not by the data.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    #: Runs of sequences with the same room: (room, first sequence, sequences).
    runs: list[tuple[int, int, int]] = []
    opened = 0
    for length in sorted(histogram, reverse=True):
        first, rest = 0, histogram[length]
        while rest:
            place = bisect_left(runs, (length, 0, 0))
            if place < len(runs):
                room, sequence, held = runs.pop(place)
            else:
                room, sequence, held = capacity, opened, -(-rest // (capacity // length))
                opened += held
            each = min(room // length, rest)
            full = min(held, rest // each)
            slots.append((length, first, full * each, each, sequence, capacity - room))
            if room - each * length:
                insort(runs, (room - each * length, sequence, full))
            if full < held:
                insort(runs, (room, sequence + full, held - full))
            first, rest = first + full * each, rest - full * each
    return slots


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, text: str, key: str) -> DataFrame:
    """Encode every whole text, append ``end_id``, and cut what is longer than ``capacity`` into pieces."""
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(definition)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                rows = [
                    (row, piece, start // 4, min(4 * capacity, len(ids) - start) // 4, zlib.crc32(ids[start : start + 4 * capacity]))
                    for row, ids in enumerate((one + end for one in encoder.encode(texts)), first)
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity))
                ]
                row, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    names=[key, "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place of every piece of every text: its ``sequence_id`` and its ``offset`` there.

    Also returns the key, ``piece``, ``start`` (tokens of its text before it),
    ``length`` and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit integers. Every text ends with ``end_id``; NULL and empty
    texts consist of it. Only texts longer than ``capacity`` are cut. Repeated
    rows and NULL keys are packed like others. An empty table gives no rows.
    Only the two named columns are read.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, end_id, capacity, text, key))
    # One row per length, so at most as many as a sequence has tokens.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(plan_slots(histogram, capacity), SLOTS).withColumnRenamed("length", "slot_length")
    ranked = rank_within(pieces, "length", [key, "piece", "ids_crc32"])
    after = F.col("rank") - F.col("first")
    taken = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & after.between(0, F.col("pieces") - 1))
    return taken.select(
        key,
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.floor(after / F.col("each"))).alias("sequence_id"),
        (F.col("used") + after % F.col("each") * F.col("length")).alias("offset"),
    )
