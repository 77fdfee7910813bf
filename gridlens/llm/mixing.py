"""Mix documents of overlapping sources to target amounts, repeating as little as possible.

Documents are summed by membership pattern, the set of sources they belong to.
A minimum-cost flow routes the words of each pattern to the quotas of its
sources; a first pass over a document is free and each repetition costs more,
so words are repeated only where a quota can't be met without. The flow says
how often each pattern is taken whole and how much of it once more; that part
is chosen by seeded hash. Only sums per pattern and source reach the driver.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import cut_lineage

MAX_PASSES = 2
#: About so many documents are compared one by one to end a part exactly at its amount.
DOCS_PER_BUCKET = 1000

Pattern = tuple[str | None, ...]


def word_count(text: str) -> Column:
    """Words of a text column, parted by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: Mapping[str | None, int], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> dict:
    """Share out ``share`` of all words over the sources by repeating weights, in code point order, NULL last.

    No source gets more than ``MAX_PASSES`` times its words; what exceeds that
    is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, open_names, targets = share * sum(sizes.values()), list(order), {}
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if weight[name] * unit > MAX_PASSES * sizes[name]]
        for name in full or open_names:
            targets[name] = float(MAX_PASSES * sizes[name]) if full else weight[name] * unit
            left -= targets[name]
        open_names = [name for name in open_names if name not in targets]
    return targets


def route(supply: Mapping[Pattern, int], quotas: Mapping[str | None, int], passes: int = MAX_PASSES) -> dict[Pattern, int]:
    """Words to take of each pattern: a flow that fills the quotas at the least repetition cost.

    Costs depend only on the pass, so the flow of least cost comes from filling
    the quotas as far as one pass allows, then two, each by shortest augmenting
    paths between patterns and sources.
    """
    used = dict.fromkeys(supply, 0)
    filled = dict.fromkeys(quotas, 0)
    flow: dict[str | None, dict[Pattern, int]] = {source: defaultdict(int) for source in quotas}

    def augment(first: Pattern, room: int) -> int:
        """Send up to ``room`` more words from ``first`` to a source with room, moving other patterns if need be."""
        sent_by: dict[str | None, Pattern] = {}
        moved_from: dict[Pattern, str | None] = {}
        queue = deque([first])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if source in sent_by:
                    continue
                sent_by[source] = pattern
                if filled[source] < quotas[source]:
                    steps = [(source, pattern)]
                    while steps[-1][1] != first:
                        back = moved_from[steps[-1][1]]
                        steps.append((back, sent_by[back]))
                    amount = min(room, quotas[source] - filled[source])
                    for (_, mover), (back, _) in zip(steps, steps[1:], strict=False):
                        amount = min(amount, flow[back][mover])
                    for to, sender in steps:
                        flow[to][sender] += amount
                    for (_, mover), (back, _) in zip(steps, steps[1:], strict=False):
                        flow[back][mover] -= amount
                    filled[source] += amount
                    return amount
                for other, amount in flow[source].items():
                    if amount > 0 and other != first and other not in moved_from:
                        moved_from[other] = source
                        queue.append(other)
        return 0

    for turn in range(1, passes + 1):
        for pattern, size in supply.items():
            while (room := turn * size - used[pattern]) > 0 and (amount := augment(pattern, room)):
                used[pattern] += amount
    return used


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Choose documents in seeded order that fit into the gap, then one more if that comes nearer."""
    rows = rows.sort_values("place", kind="stable")
    gap, chosen = int(rows["gap"].iloc[0]), []
    for fits in rows["size"]:
        chosen.append(fits <= gap)
        gap -= fits if fits <= gap else 0
    rest = rows["size"][[not x for x in chosen]]
    picked = rows[chosen]
    if len(rest) and rest.min() < 2 * gap:
        picked = pd.concat([picked, rows.loc[[rest.idxmin()]]])
    return picked[["pattern", "key"]]


def pattern_text(pattern: Pattern) -> str:
    """Membership pattern as one string, which joins can compare although it holds NULL."""
    return "\x1f".join("null" if name is None else f"={name}" for name in pattern)


def pattern_column(members: Column) -> Column:
    """``pattern_text`` of an array column."""
    named = F.transform(members, lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit("null")))
    return F.array_join(named, "\x1f")


@dataclass
class Mix:
    """A finished mix: words and target per source, and how often each document is taken."""

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    plan: DataFrame
    ends: DataFrame
    seed: int

    def add_copies(self, docs: DataFrame, members: Column, key: str = "doc_id", out: str = "copies") -> DataFrame:
        """Add column ``out``: how often the mix takes the row, 0 to ``MAX_PASSES``.

        The joined tables hold a row per pattern and about ``DOCS_PER_BUCKET``
        rows per pattern, so they are sent to all tasks and no text is shuffled.
        """
        name = F.col(f"`{key}`")
        plan = self.plan.select(F.struct("*").alias("_plan"))
        ends = self.ends.select(F.struct("*").alias("_end"))
        with_plan = docs.join(F.broadcast(plan), pattern_column(members) == F.col("_plan.pattern"), "left")
        joined = with_plan.join(
            F.broadcast(ends),
            (F.col("_plan.pattern") == F.col("_end.pattern")) & name.eqNullSafe(F.col("_end.key")),
            "left",
        )
        bucket = F.pmod(F.xxhash64(name, F.lit(self.seed)), F.col("_plan.buckets"))
        more = F.coalesce(bucket < F.col("_plan.edge"), F.lit(False)) | F.col("_end").isNotNull()
        return joined.withColumn(out, (F.col("_plan.whole") + more.cast("int")).cast("int")).drop("_plan", "_end")


def plan_mix(slim: DataFrame, quotas: Mapping[str | None, float] | None = None, seed: int = 7) -> Mix:
    """Plan a mix of the documents in ``slim``: ``members`` (array of sources), ``key`` and ``size`` in words.

    Without ``quotas``, sources get ``weighted_targets``. Each source ends
    within about half a small document of its quota where its documents allow
    it. NULL is a source like any other. Rows that share a key and a pattern
    are taken together. An empty table gives a mix of nothing. The same rows
    and seed give the same mix.
    """
    slim = cut_lineage(slim)
    sums = {
        tuple(row["members"]): (row["size"], row["rows"])
        for row in slim.groupBy("members").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    }
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, (total, _) in sums.items():
        for name in pattern:
            sizes[name] += total
    targets = dict(weighted_targets(sizes) if quotas is None else quotas)
    taken = route({p: total for p, (total, _) in sums.items()}, {name: round(targets.get(name, 0)) for name in sizes})
    plan = slim.sparkSession.createDataFrame(
        [
            (pattern_text(p), *divmod(taken[p], max(total, 1)), 1 + rows // DOCS_PER_BUCKET)
            for p, (total, rows) in sums.items()
        ],
        "pattern string, whole long, part long, buckets long",
    )
    place = F.xxhash64("key", F.lit(seed))
    units = (
        slim.withColumn("pattern", pattern_column(F.col("members")))
        .join(F.broadcast(plan), "pattern")
        .where("part > 0 and size > 0")
        .groupBy("pattern", "part", "key", F.pmod(place, F.col("buckets")).alias("bucket"))
        .agg(F.sum("size").alias("size"))
    )
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("bucket"))
    edges = (
        units.groupBy("pattern", "part", "bucket")
        .agg(F.sum("size").alias("size"))
        .select("pattern", "bucket", "size", (F.col("part") - so_far + F.col("size")).alias("gap"))
        .where("gap > 0 and gap <= size")
        .select("pattern", "bucket", "gap")
    )
    ends = (
        units.join(edges, ["pattern", "bucket"])
        .select("pattern", "key", "size", "gap", place.alias("place"))
        .groupBy("pattern")
        .applyInPandas(_fill, f"pattern string, key {slim.schema['key'].dataType.simpleString()}")
    )
    plan = plan.join(edges.select("pattern", F.col("bucket").alias("edge")), "pattern", "left")
    return Mix(dict(sizes), targets, cut_lineage(plan), cut_lineage(ends), seed)


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """The mixed documents, each as often as the mix takes it, with their columns unchanged.

    A document belongs to its one source. NULL and empty texts have no words
    and are left out.
    """
    members = F.array(F.col(f"`{source}`").cast("string"))
    mix = plan_mix(docs.select(members.alias("members"), F.col(f"`{key}`").alias("key"), word_count(text).alias("size")), seed=seed)
    copies = mix.add_copies(docs.where(F.length(F.col(f"`{text}`")) > 0), members, key, out="_copies")
    turns = F.explode(F.expr("if(_copies > 0, sequence(1, _copies), array())"))
    return copies.withColumn("_turn", turns).drop("_copies", "_turn")
