"""Phrases whose words keep together, mined from truncated suffix trees built group by group.

A phrase of up to three words starts a suffix of its piece of text, so counts
of phrases are totals over the leaves of a suffix tree that ends at depth
three. The tree of a whole corpus fits no machine. It is therefore parted
vertically: suffixes with the same first words go to the same group, and how
many words that takes follows from a budget of suffixes per group. A first word
within the budget is enough; a more frequent one is extended by the second
word, and if that is as frequent, by the third. Groups are built independently
of each other, and only nodes that reach the least count leave them.

Words travel as 64-bit hashes; their texts and counts are kept beside them in a
table of frequent words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.textblocks import LOWER, TextBlock, mix, span_hashes, text_blocks, text_of, word_bounds
from gridlens.sources.sinks import cut_lineage

UNKNOWN = "und"
DEPTH = 3
#: Suffixes that a group should hold at most, and those that a task gathers before it sends them on.
GROUP_SUFFIXES, GATHERED = 1 << 21, 1 << 19
#: A phrase goes if a longer one holds it and is at least this share as frequent.
COVERED_PERCENT = 50

#: Phrases of a language are ranked in so many parts first.
PARTS = 64

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[ord(char) for char in ".,;:!?\n\v\f\r"]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True
_BLOCK = 1 << 20
_NODE = "lang string, h1 long, h2 long, h3 long, n long"


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, and per word: start, end, text and piece of text."""
    data = LOWER[block.data]
    starts, ends = word_bounds(data, block.offsets, _GAPS)
    owners = text_of(block.offsets, starts)
    # Both only grow, so their sum differs wherever one of them does.
    pieces = np.cumsum(_BREAKS[data], dtype=np.int64)[starts] + owners if len(starts) else owners
    return data, starts, ends, owners, pieces


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word hashes; 0 is left for the end of a piece."""
    return np.maximum(span_hashes(data, starts, ends), np.uint64(1))


def _languages(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Distinct languages of a column and the place of each row's among them."""
    coded = column.fill_null(UNKNOWN).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def count_words(docs: DataFrame, min_count: int) -> DataFrame:
    """Words that occur ``min_count`` times or more in a language: ``lang``, ``h``, ``word``, ``n``.

    The empty word stands for all words of the language.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, langs = _languages(batch.column(0))
            for block in text_blocks(batch.column(1), _BLOCK):
                data, starts, ends, owners, _ = _words(block)
                hashes, spoken = _hashes(data, starts, ends), langs[owners + block.first_row]
                for lang, name in enumerate(names):
                    mine = np.flatnonzero(spoken == lang)
                    found, first, n = np.unique(hashes[mine], return_index=True, return_counts=True)
                    words = [data[a:b].tobytes() for a, b in zip(starts[mine[first]].tolist(), ends[mine[first]].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name] * (len(words) + 1)),
                            pa.array(np.append(found, np.uint64(0)).view(np.int64)),
                            pa.array([*words, b""], pa.binary()).cast(pa.string()),
                            pa.array(np.append(n, len(mine))),
                        ],
                        names=["lang", "h", "word", "n"],
                    )

    counted = docs.mapInArrow(read, "lang string, h long, word string, n long")
    return counted.groupBy("lang", "h", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _group_of(suffixes: np.ndarray, hot: np.ndarray, groups: int) -> np.ndarray:
    """Group of each suffix (columns: its words), by as many first words as keep the group within its budget."""
    first, second, third = suffixes
    hot_first = np.isin(first, hot)
    hot_both = hot_first & np.isin(second, hot)
    prefix = mix(first) + np.where(hot_first, mix(second + np.uint64(1)), 0) + np.where(hot_both, mix(third + np.uint64(2)), 0)
    return (mix(prefix) % np.uint64(groups)).astype(np.int64)


def _leaves(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes and add up equal ones."""
    order = np.lexsort(suffixes[::-1])
    suffixes, counts = suffixes[:, order], counts[order]
    new = np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0))[: len(order)]
    return suffixes[:, new], np.add.reduceat(counts, np.flatnonzero(new)) if len(order) else counts


def spread_suffixes(docs: DataFrame, hot: np.ndarray, groups: int) -> DataFrame:
    """Suffixes of all pieces, cut to three words and counted per task, in rows per language and group."""

    def pack(name: str, suffixes: np.ndarray) -> Iterator[pa.RecordBatch]:
        leaves, counts = _leaves(suffixes, np.ones(suffixes.shape[1], np.int64))
        group = _group_of(leaves, hot, groups)
        order = np.argsort(group, kind="stable")
        leaves, counts, group = leaves[:, order], counts[order].astype(np.uint32), group[order]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        bounds = zip(first.tolist(), [*first[1:].tolist(), len(group)], strict=True)
        rows = [(leaves[:, a:b].tobytes(), counts[a:b].tobytes()) for a, b in bounds]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([name] * len(rows)),
                pa.array(group[first]),
                pa.array([row[0] for row in rows], pa.binary()),
                pa.array([row[1] for row in rows], pa.binary()),
            ],
            names=["lang", "group", "suffixes", "counts"],
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[np.ndarray]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            while gathered:
                name, parts = gathered.popitem()
                yield from pack(name, np.concatenate(parts, axis=1))

        for batch in batches:
            names, langs = _languages(batch.column(0))
            for block in text_blocks(batch.column(1), _BLOCK):
                data, starts, ends, owners, pieces = _words(block)
                after = np.zeros((DEPTH, len(starts)), np.uint64)
                after[0] = _hashes(data, starts, ends)
                for step in range(1, DEPTH):
                    same = pieces[step:] == pieces[:-step]
                    after[step, :-step] = np.where(same, after[0, step:], 0)
                spoken = langs[owners + block.first_row]
                for lang in np.unique(spoken).tolist():
                    gathered.setdefault(names[lang], []).append(after[:, spoken == lang])
                held += len(starts)
                if held >= GATHERED:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.mapInArrow(read, "lang string, group long, suffixes binary, counts binary")


def count_phrases(suffixes: DataFrame, hot: np.ndarray, min_count: int) -> DataFrame:
    """Build each group's tree and read the phrases of two and three words that occur ``min_count`` times or more."""

    def build(group: pa.Table) -> pa.Table:
        parts = zip(group["suffixes"], group["counts"], strict=True)
        arrays = [
            (np.frombuffer(a.as_buffer(), np.uint64).reshape(DEPTH, -1), np.frombuffer(b.as_buffer(), np.uint32)) for a, b in parts
        ]
        leaves, counts = _leaves(np.concatenate([a for a, _ in arrays], axis=1), np.concatenate([b for _, b in arrays]).astype(np.int64))
        inner = np.flatnonzero(np.append(True, (leaves[:2, 1:] != leaves[:2, :-1]).any(axis=0)))
        nodes, totals = leaves[:, inner].copy(), np.add.reduceat(counts, inner)
        nodes[2] = 0
        # The leaves below two very frequent words lie in several groups, which add their totals up later.
        parted = np.isin(nodes[0], hot) & np.isin(nodes[1], hot)
        keep = (nodes[1] != 0) & ((totals >= min_count) | parted)
        whole = (leaves[2] != 0) & (counts >= min_count)
        found = np.concatenate([nodes[:, keep], leaves[:, whole]], axis=1).view(np.int64)
        n = np.concatenate([totals[keep], counts[whole]])
        lang = pa.array([group["lang"][0].as_py()] * len(n), pa.string())
        return pa.Table.from_arrays([lang, *map(pa.array, found), pa.array(n)], names=["lang", "h1", "h2", "h3", "n"])

    nodes = suffixes.groupBy("lang", "group").applyInArrow(build, _NODE)
    return nodes.groupBy("lang", "h1", "h2", "h3").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _score(a: Column, left: Column, right: Column) -> Column:
    """How far two parts keep together, in millionths, in exact decimals."""
    a, left, right = (part.cast("decimal(15,0)") for part in (a, left, right))
    return F.floor(F.try_divide(a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)).cast("long")


def mine_phrases(
    docs: DataFrame, min_count: int = 10, report: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``report`` strongest phrases of two and three words of each language.

    Words are in lower case (A to Z) and end at blanks and tabs; phrases don't
    reach over punctuation ``.,;:!?`` and line breaks. A phrase found ``a``
    times is cut where its parts, found ``l`` and ``r`` times, keep together
    least; its score is a * a / (l * r) in millionths. Phrases that are mostly
    part of one longer phrase are left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``; equal scores rank by count, then by text.

    NULL languages count as ``und``, NULL and empty texts have no words, and
    repeated rows count each time. An empty table gives no rows. Only the two
    named columns are read.
    """
    texts = docs.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text"))
    words = cut_lineage(count_words(texts, min_count))
    total = words.where("word = ''").agg(F.sum("n")).first()[0] or 0
    # At most total / GROUP_SUFFIXES words are so frequent, as many as there are groups.
    hot = words.where((F.col("word") != "") & (F.col("n") > GROUP_SUFFIXES)).select("h").distinct()
    frequent = np.array([row["h"] for row in hot.collect()], np.int64).view(np.uint64)
    suffixes = spread_suffixes(texts, frequent, 1 + 4 * total // GROUP_SUFFIXES)
    found = cut_lineage(count_phrases(suffixes, frequent, min_count))

    one = lambda i: words.where("word != ''").select("lang", F.col("h").alias(f"h{i}"), F.col("word").alias(f"w{i}"), F.col("n").alias(f"n{i}"))
    two = lambda i, j: found.where("h3 = 0").select("lang", F.col("h1").alias(f"h{i}"), F.col("h2").alias(f"h{j}"), F.col("n").alias(f"n{i}{j}"))
    longer = found.where("h3 != 0")
    held = longer.select("lang", F.explode(F.array(F.struct("h1", "h2"), F.struct(F.col("h2").alias("h1"), F.col("h3").alias("h2")))).alias("h"), "n")
    cover = held.groupBy("lang", "h.h1", "h.h2").agg(F.max("n").alias("cover"))
    pairs = (
        found.where("h3 = 0")
        .join(cover, ["lang", "h1", "h2"], "left")
        .where(F.coalesce(100 * F.col("cover") < COVERED_PERCENT * F.col("n"), F.lit(True)))
        .join(one(1), ["lang", "h1"])
        .join(one(2), ["lang", "h2"])
        .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"))
    )
    parted = longer.join(two(1, 2), ["lang", "h1", "h2"]).join(two(2, 3), ["lang", "h2", "h3"])
    for i in (1, 2, 3):
        parted = parted.join(one(i), ["lang", f"h{i}"])
    early, late = _score(F.col("n"), F.col("n1"), F.col("n23")), _score(F.col("n"), F.col("n12"), F.col("n3"))
    triples = parted.select(
        "lang",
        F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
        F.col("n").alias("a"),
        F.when(early <= late, F.col("n1")).otherwise(F.col("n12")).alias("l"),
        F.when(early <= late, F.col("n23")).otherwise(F.col("n3")).alias("r"),
    )
    scored = pairs.union(triples).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, which leaves a bounded number of rows to rank at once.
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= report)
    best = parts.drop("part")
    sizes = words.where("word = ''").select("lang", F.col("n"))
    return best.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
