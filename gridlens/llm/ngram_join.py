"""Near copies by Jaccard similarity of word n-grams, found with token-combination prefixes.

A text is the set of its distinct shingles of some words, as 64-bit hashes. Texts
with equal sets form a class and are compared once. If two sets are alike, they
share almost all of any fixed selection of their shingles, which gives tests
that lose no link:

1. Each class shows the shingles of lowest hash. Classes that share too few of
   these with others can't be linked and are done, which is most of a corpus.
   The same is asked of a fixed part of all shingles of the others, which
   leaves hardly more than the classes that have near copies.
2. Every other class is compared with the most central class among those that
   it shares shingles with, the one whose own shingles are the most widespread.
   Large groups of near copies collapse here at a cost in proportion to their
   size, for hardly any copy is nearer to another one than to the text they
   all come from.
3. What may still link two groups shares nearly all of its shingles with other
   groups. Of these, ordered by rising frequency, a prefix is indexed that must
   hold two common shingles: rare shingles one by one, frequent ones only in
   pairs. The classes under an entry are compared with its most central one,
   and then with all others of it that are still in another group.

Only classes from different groups meet in step 3, so no group is expanded into
all its pairs. Before any comparison a bitmap tells most unlike sets apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.components import component_roots
from gridlens.llm.sqltools import bind
from gridlens.llm.textblocks import LOWER, mix, span_hashes, text_blocks, text_of, window_hashes, word_bounds
from gridlens.sources.sinks import cut_lineage

#: One shingle is shown beyond those that may differ for so many of them; more tell unlike sets apart sooner, but take room.
SPARE = 4
#: Shingles in up to so many classes are indexed alone, others in pairs.
RARE = 8
#: Frequent shingles are indexed in pairs within so many classes.
TOKEN_CLASSES = 16
#: 64-bit words of the bitmap that tells unlike sets apart before they are compared, and of the short one for index entries.
WORDS, SHORT = 32, 8
#: A class that many others are compared with is copied once per so many comparisons.
COMPARISONS_PER_COPY = 500


@dataclass(frozen=True)
class Likeness:
    """When two texts are near copies: shingles of ``width`` words, and 100 * common >= ``percent`` * united shingles."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 70 <= self.percent <= 100:
            raise ValueError("near copies need shingles of one word or more and a similarity of 70 to 100 percent")

    def least_common(self, n: Column) -> Column:
        """Shingles that a set of ``n`` has in common with any set linked to it, at least."""
        return F.ceil(n * self.percent / 100).cast("int")

    def shown(self, n: int) -> int:
        """Shingles that a set of ``n`` shows in step 1.

        At most d of its shingles are missing from a linked set. So the d + k of
        lowest hash hold the k lowest common ones, and so do those of the other set.
        """
        may_differ = n * (100 - self.percent) // 100
        return may_differ + may_differ // SPARE + 3

    def least_shared(self, n: Column) -> Column:
        """Shown shingles that a set of ``n`` has in common with those of any linked set, also the smallest one, at least."""
        smallest = self.least_common(n)
        return F.floor((smallest - self.least_common(smallest)) / SPARE).cast("int") + 3

    @property
    def part(self) -> int:
        """Percent of all shingles that are looked up before the whole sets: more than may differ, so that unlike sets stand out."""
        return min(100, 10 + 2 * (100 - self.percent))

    @property
    def small(self) -> int:
        """Largest set that can be linked with too few common shingles for the index of pairs."""
        return 100 * TOKEN_CLASSES // self.percent


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block; a shorter text is one shingle."""
    lowered = LOWER[data]
    starts, ends = word_bounds(lowered, offsets)
    owners = text_of(offsets, starts)
    words = span_hashes(lowered, starts, ends)
    hashes, first = window_hashes(words, owners, width)
    bounds = np.searchsorted(owners[first], np.arange(len(offsets)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    held = np.searchsorted(owners, np.arange(len(offsets)))
    for i in np.flatnonzero((np.diff(held) > 0) & (np.diff(held) < width)).tolist():
        few = words[held[i] : held[i + 1]]
        sets[i] = np.sum(mix(few + np.arange(1, len(few) + 1, dtype=np.uint64)), keepdims=True)
    return sets


def set_digest(shingles: np.ndarray) -> int:
    """One number per set, the same for equal sets."""
    total = np.sum(mix(shingles), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.array([len(shingles)], dtype=np.uint64)).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bitmap in which every shingle flips one bit."""
    flips = np.bincount((shingles % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS)
    return np.packbits(flips & 1).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(arrays).view(np.int64)))


def _describe(docs: DataFrame, text: str, key: str, like: Likeness) -> DataFrame:
    """Per row: ``key``, set size ``n``, class ``c`` and the shingles shown in step 1."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block.data, block.offsets, like.width)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, block.size),
                        pa.array([len(one) for one in sets], pa.int32()),
                        pa.array([set_digest(one) for one in sets], pa.int64()),
                        _lists([one[: like.shown(len(one))] for one in sets]),
                    ],
                    names=["key", "n", "c", "shown"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(describe, f"key {kind}, n int, c long, shown array<long>")


def _full_sets(docs: DataFrame, classes: DataFrame, text: str, key: str, like: Likeness) -> DataFrame:
    """``c``, ``n`` and all shingles of the given classes (``c``, ``key``), from one text each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block.data, block.offsets, like.width)
                named = wanted[block.first_row : block.first_row + block.size].tolist()
                # Rows that share a key can hold other texts than the one that was chosen.
                right = [(c, one) for c, one in zip(named, sets, strict=True) if set_digest(one) == c]
                if right:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([c for c, _ in right], pa.int64()),
                            pa.array([len(one) for _, one in right], pa.int32()),
                            _lists([one for _, one in right]),
                            _lists([parity_bits(one) for _, one in right]),
                        ],
                        names=["c", "n", "shingles", "bits"],
                    )

    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    chosen = texts.join(classes.select("c", F.col("key").alias("chosen")), F.col("key").eqNullSafe(F.col("chosen")))
    return chosen.select("c", "text").mapInArrow(build, "c long, n int, shingles array<long>, bits array<long>")


def _with_company(sets: DataFrame, like: Likeness) -> DataFrame:
    """The sets that hold no more shingles of their own than may be missing from a linked one, going by a part of all hashes."""
    part = F.filter("shingles", lambda s: F.pmod(s, F.lit(100)) < like.part)
    held = sets.select(F.struct("c", "n").alias("only"), F.explode(part).alias("shingle"))
    own = held.groupBy("shingle").agg(F.count("*").alias("df"), F.min("only").alias("only")).where("df = 1")
    n = F.col("only.n")
    lonely = own.groupBy("only").count().where(F.col("count") > n - like.least_common(n)).select("only.c")
    return sets.join(cut_lineage(lonely), "c", "left_anti")


def _linked(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, other = left.values.to_numpy(), right.values.to_numpy()
                both = len(one) + len(other) - len(np.unique(np.concatenate([one, other])))
                keep.append(100 * both >= like.percent * (len(one) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    copies = pairs.groupBy("b").agg((1 + F.floor(F.count("*") / COMPARISONS_PER_COPY)).alias("copies"))
    place = F.pmod(F.xxhash64("a"), F.col("copies")).alias("copy")
    dealt = pairs.join(copies, "b").select("a", "b", place)
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    second = sets.join(copies, F.col("c") == F.col("b")).select("b", F.col("shingles").alias("right"), spread)
    first = sets.select(F.col("c").alias("a"), F.col("shingles").alias("left"))
    compared = dealt.join(second, ["b", "copy"]).join(first, "a").select("a", "b", "left", "right")
    return compared.mapInArrow(compare, "a long, b long")


def _entries(shared: Column, n: Column, like: Likeness) -> Column:
    """Index entries of a class from its shared shingles (``df``, ``shingle``) in rising order of frequency.

    The prefix of two linked classes has more common shingles than there are
    frequent classes. So they have a rare one in common, or two frequent ones
    that fall into the same class. Small sets that can be linked to a larger one
    index their frequent shingles both ways.
    """
    prefix = F.slice(shared, F.lit(1), F.size(shared) - like.least_common(n) + TOKEN_CLASSES + 1)
    single = lambda s: (s["df"] <= RARE) | (n <= like.small)
    paired = lambda s: (s["df"] > RARE) & (n >= like.least_common(F.lit(like.small + 1)))
    name = lambda s: s["shingle"]

    def pairs(shingles: Column) -> Column:
        later = lambda one, i: F.filter(
            F.slice(shingles, i + 2, F.size(shingles)), lambda other: F.pmod(one, F.lit(TOKEN_CLASSES)) == F.pmod(other, F.lit(TOKEN_CLASSES))
        )
        return F.flatten(
            F.transform(shingles, lambda one, i: F.transform(later(one, i), lambda other: F.xxhash64(one, other)))
        )

    return bind(
        prefix,
        lambda shown: F.concat(
            F.transform(F.filter(shown, single), name),
            bind(F.transform(F.filter(shown, paired), name), pairs),
        ),
    )


def _grouped(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group ``g`` of each class; one without a row in ``groups`` is its own."""
    joined = classes.join(groups, F.col("c") == F.col("node"), "left")
    return joined.withColumn("g", F.coalesce("root", "c")).drop("node", "root")


def _centres(rows: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """The most central class ``b`` under the same ``by``, for each row (``c``, ``weight``, ``by``) of another group."""
    same = Window.partitionBy(by)
    member = F.struct("weight", F.xxhash64("c").alias("tie"), "c", "g")
    led = _grouped(rows, groups).select("c", "g", by, F.count("*").over(same).alias("df"), F.max(member).over(same).alias("centre"))
    return led.where("centre.g != g").select("c", F.col("centre.c").alias("b"), "df")


def _nearest(shown: DataFrame, groups: DataFrame) -> DataFrame:
    """Central classes of other groups that share the most shingles with each class, and the rarest ones."""
    met = _centres(shown.select("c", "weight", F.explode("shown").alias("shingle")), groups, "shingle")
    votes = met.groupBy(F.col("c").alias("a"), "b").agg(F.count("*").alias("common"), F.sum(1 / F.col("df")).alias("rare"))
    best = votes.groupBy("a").agg(F.array_distinct(F.array(F.max_by("b", "common"), F.max_by("b", "rare"))).alias("b"))
    return best.select("a", F.explode("b").alias("b"))


def _near(one: str, other: str, words: int, like: Likeness) -> Column:
    """Whether two sets (``n``, ``bits``) may be similar enough.

    Shingles in one set alone flip a bit each, so at least as many differ as bits do.
    """
    differ = sum((F.bit_count(F.col(f"{one}.bits")[i].bitwiseXOR(F.col(f"{other}.bits")[i])) for i in range(words)), F.lit(0))
    return differ * (100 + like.percent) <= (F.col(f"{one}.n") + F.col(f"{other}.n")) * (100 - like.percent)


def _candidates(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The distinct pairs (``a``, ``b``) whose bitmaps don't rule out a link."""
    marks = sets.select("c", F.struct("n", "bits").alias("mark"))
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first, second = marks.toDF("a", "x"), marks.toDF("b", "y")
    return ordered.join(first, "a").join(second, "b").where(_near("x", "y", WORDS, like)).select("a", "b")


def _index(sets: DataFrame, groups: DataFrame, like: Likeness) -> DataFrame:
    """Index entries of the classes that can still be linked to one of another group."""
    same = Window.partitionBy("shingle")
    shared = (
        _grouped(sets, groups)
        .select("c", "n", "g", F.explode("shingles").alias("shingle"))
        .select("*", F.min("g").over(same).alias("low"), F.max("g").over(same).alias("high"), F.count("*").over(same).alias("df"))
        .where("low < high")
    )
    return (
        shared.groupBy("c", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared"), F.sum(F.ln("df")).alias("spread"))
        .where(F.size("shared") >= like.least_common(F.col("n")))
        .select("c", F.round(F.col("spread") / F.col("n"), 3).alias("weight"), F.explode(_entries(F.col("shared"), F.col("n"), like)).alias("entry"))
    )


def _meeting(entries: DataFrame, sets: DataFrame, groups: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of classes of different groups that share an entry and may be similar enough."""
    folded = [reduce(Column.bitwiseXOR, [F.col("bits")[i] for i in range(first, WORDS, SHORT)]) for first in range(SHORT)]
    rows = entries.select("c", "entry").join(_grouped(sets.select("c", "n", F.array(*folded).alias("bits")), groups), "c")
    pairs = rows.alias("x").join(
        rows.alias("y"),
        (F.col("x.entry") == F.col("y.entry")) & (F.col("x.c") < F.col("y.c")) & (F.col("x.g") != F.col("y.g")) & _near("x", "y", SHORT, like),
    )
    return pairs.select(F.col("x.c").alias("a"), F.col("y.c").alias("b"))


def _joined_groups(groups: DataFrame, pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The groups after the classes of ``pairs`` (``a``, ``b``) were compared."""
    found = _linked(cut_lineage(_candidates(pairs, sets, like)), sets, like)
    return component_roots(groups.union(found))


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3, percent: int = 90) -> DataFrame:
    """Groups of near copies: the key, ``n_shingles``, and ``component_id``, the smallest key reachable by links.

    Two rows are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more. Letters A to Z count in lower case. Texts
    of fewer words are one shingle; NULL, empty and blank texts have none and stay alone. Each row
    gives one result row; repeated rows share a component, and rows without a
    key take that of their group, NULL if it has none.
    """
    like = Likeness(width, percent)
    rows = cut_lineage(_describe(docs, text, key, like))
    classes = rows.where("n > 0").groupBy("c").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("shown").alias("shown")
    )
    same = Window.partitionBy("shingle")
    # A smaller set has no linked set but its equals, which share its class.
    shared = (
        classes.where(F.col("n") >= like.least_common(F.col("n") + 1))
        .select("c", "n", F.explode("shown").alias("shingle"))
        .withColumn("df", F.count("*").over(same))
        .where("df > 1")
    )
    shown = cut_lineage(
        shared.groupBy("c", "n")
        .agg(F.collect_list("shingle").alias("shown"), F.sum(F.ln("df")).alias("spread"))
        .where(F.size("shown") >= like.least_shared(F.col("n")))
        .select("c", "shown", F.round(F.col("spread") / F.col("n"), 3).alias("weight"))
    )
    sets = cut_lineage(_full_sets(docs, shown.join(classes.select("c", "key"), "c"), text, key, like))
    sets = cut_lineage(_with_company(sets, like))
    shown = shown.join(sets.select("c"), "c", "left_semi")
    alone = docs.sparkSession.createDataFrame(pa.table({"node": pa.array([], pa.int64()), "root": pa.array([], pa.int64())}))
    groups = _joined_groups(alone, _nearest(shown, alone), sets, like)
    entries = cut_lineage(_index(sets, groups, like))
    sets = cut_lineage(sets.join(entries.select("c").distinct(), "c", "left_semi"))
    central = _centres(entries, groups, "entry").select(F.col("c").alias("a"), "b")
    groups = _joined_groups(groups, central, sets, like)
    roots = _joined_groups(groups, _meeting(entries, sets, groups, like), sets, like)

    keys = classes.select("c", "key")
    members = roots.select(F.col("node").alias("c"), "root").union(roots.select("root", "root").distinct())
    smallest = members.join(keys, "c").groupBy("root").agg(F.min("key").alias("least"))
    grouped = members.join(smallest, "root").select("c", "least")
    return (
        rows.select("key", "n", "c")
        .join(keys.withColumnRenamed("key", "first"), "c", "left")
        .join(grouped, "c", "left")
        .select(
            F.col("key").alias(key),
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("n") == 0, F.col("key")).otherwise(F.coalesce("least", "first")).alias("component_id"),
        )
    )


def keep_first_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3, percent: int = 90) -> DataFrame:
    """One document of each group of near copies, the one of smallest key, with its columns unchanged.

    Rows are told apart by key and text together, so different texts under one
    key are judged on their own. Rows equal in both count once. Rows without a
    key give way to those with one. NULL, empty and blank texts have no copies
    and stay. Other columns may carry any name.
    """
    row = "row"
    while row in {name.lower() for name in docs.columns}:
        row += "_"
    name = F.col(f"`{key}`")
    # Cast to the type that comes back from the groups, so that both sides of the join are dealt by the column itself.
    kind = f"struct<late:boolean,key:{docs.schema[key].dataType.simpleString()},text:bigint>"
    marked = docs.withColumn(row, F.struct(name.isNull().alias("late"), name.alias("key"), F.xxhash64(f"`{text}`").alias("text")).cast(kind))
    groups = near_copies(marked, text, row, width, percent)
    first = groups.where(F.col(row) == F.col("component_id")).select(F.col(row).alias("first")).distinct()
    # Rows are dealt by the column that repeats are dropped by, so texts move once.
    return marked.join(first, F.col(row) == F.col("first"), "left_semi").dropDuplicates([row]).drop(row)
