"""Joins, mixes and searches against brute force on small invented rows."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import mixing, ngram_join, topk_index
from gridlens.llm.components import component_roots
from gridlens.sources.sinks import cut_lineage


def shingles(text, width=3):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_brute_force(rows, width=3, percent=90):
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((key, len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == g)) for (key, _), s, g in zip(rows, sets, group, strict=True))


def test_near_copies_equal_all_pairs(spark):
    chance = random.Random(5)
    rows = [(0, None), (1, ""), (2, " "), (3, "one"), (4, "ONE"), (5, "two words"), (6, "a b c"), (7, "A b  c")]
    shared = [f"common{i}" for i in range(60)]
    for group in range(12):
        words = [f"w{chance.randrange(10**6)}" for _ in range(chance.choice([9, 11, 12, 25, 60, 300]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(chance.randrange(1 + len(words) // 30)):
                copy[chance.randrange(len(copy))] = f"x{chance.randrange(10**6)}"
            copy = copy[: len(copy) - chance.randrange(2)] + (shared if group % 3 == 0 else [])
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.near_copies(docs).collect()))
    assert got == groups_by_brute_force(rows)
    kept = {row["doc_id"] for row in ngram_join.keep_first_copies(docs).collect()}
    assert kept == {key for key, _, first in got if key == first}


def test_near_copies_of_short_texts_from_one_template(spark):
    # 26 and 27 words: texts with different first words are linked only through those without a last word.
    core = " ".join(f"notice{i}" for i in range(25))
    texts = [f"first{i} {core}{last}" for i in range(13) for last in ["", *(f" last{i}x{j}" for j in range(11))]]
    rows = list(enumerate(texts))
    got = sorted(map(tuple, ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == groups_by_brute_force(rows)
    assert {first for _, _, first in got} == {0}


def test_near_copies_by_other_width_and_threshold(spark):
    chance = random.Random(8)
    words = [f"word{i}" for i in range(200)]
    scattered = [f"new{i}" if i in (30, 70, 110, 150) else word for i, word in enumerate(words)]
    rows = [(0, " ".join(words)), (1, " ".join(scattered)), (2, "a b c d"), (3, "A b c  d"), (4, "a b c")]
    for size in [9, 14, 20, 21, 22, 23, 24, 25, 26, 27, 60, 150]:
        base = [f"w{chance.randrange(10**6)}" for _ in range(size)]
        for _ in range(14):
            copy = list(base)
            for _ in range(chance.randrange(2 + size // 50)):
                copy[chance.choice([0, 1, -1, -2, chance.randrange(size)])] = f"x{chance.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy[chance.randrange(3) : size - chance.randrange(3)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.near_copies(docs, width=5, percent=80).collect()))
    assert got == groups_by_brute_force(rows, width=5, percent=80)
    assert got[1] == (1, 196, 0)


def test_first_copies_are_chosen_by_row(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(3, text, "a", 1), (5, f"{text} end", "b", 2), (5, other, "c", 3), (5, other, "d", 4), (None, text, "e", 5), (7, None, "f", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, row int")
    out = ngram_join.keep_first_copies(docs)
    assert out.schema == docs.schema
    assert sorted(row["text"] or "" for row in out.collect()) == ["", other, text]
    assert ngram_join.keep_first_copies(docs.limit(0)).collect() == []


def test_large_family_is_compared_in_proportion_to_its_size(spark, monkeypatch):
    chance = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for key in range(5000):
        copy = list(base)
        for _ in range(chance.randrange(5)):
            copy[chance.randrange(150)] = f"x{chance.randrange(10**9)}"
        rows.append((key, " ".join(copy)))
    compared = []
    linked = ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    got = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert sum(compared) < 4 * len(rows)
    grouped = Counter(row["component_id"] for row in got).most_common(1)[0][1]
    sets = [shingles(text) for _, text in rows]
    hub = min(range(len(rows)), key=lambda i: len(sets[i] - shingles(" ".join(base))))
    assert grouped >= sum(100 * len(sets[hub] & one) >= 90 * len(sets[hub] | one) for one in sets)


def test_texts_with_shingles_of_their_own_are_done_before_they_are_indexed(spark, monkeypatch):
    # Two in five shingles are common to all texts, so many that most texts share some of the first ones they show.
    common = " ".join(f"common{i}" for i in range(202))
    texts = [f"{common} " + " ".join(f"own{i}x{j}" for j in range(300)) for i in range(40)]
    rows = list(enumerate([*texts, f"{texts[0]} end", f"{texts[7]} end"]))
    indexed = []
    index = ngram_join._index
    monkeypatch.setattr(ngram_join, "_index", lambda sets, *rest: indexed.append(sets.count()) or index(sets, *rest))
    got = sorted(map(tuple, ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == groups_by_brute_force(rows)
    assert indexed == [4]


def test_near_copies_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, c string")
    assert ngram_join.near_copies(docs).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (95, 95)], "a long, b long")
    roots = {row["node"]: row["root"] for row in component_roots(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {91: 90}


def test_flow_repeats_only_where_it_must():
    # "b" can be filled from its own and the shared documents in one pass if "a" uses its own.
    supply = {("a",): 100, ("a", "b"): 50, ("b",): 20}
    assert mixing.route(supply, {"a": 100, "b": 70}) == {("a",): 100, ("a", "b"): 50, ("b",): 20}
    assert sum(mixing.route(supply, {"a": 100, "b": 110}).values()) == 210
    assert mixing.route({("a",): 10}, {"a": 90}) == {("a",): 20}


def test_targets_share_out_the_excess():
    targets = mixing.weighted_targets({"a": 10, "b": 100, None: 100})
    assert targets == {"a": 20.0, "b": 295 / 3, None: 590 / 3}
    assert mixing.weighted_targets({}) == {}


def test_mix_meets_targets(spark):
    chance = random.Random(3)
    rows = [(i, "w " * chance.randrange(1, 60), chance.choice(["a", "a", "a", "b", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (-1, None, "a", "x"), (-2, "", "b", "x")], "doc_id long, text string, source string, copies string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = {row["source"]: row["n"] for row in mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    for source, target in mixing.weighted_targets(sizes).items():
        assert abs(taken[source] - target) <= 30
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    again = mixing.mix_documents(docs.repartition(3))
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    assert mixing.mix_documents(docs.limit(0)).collect() == []


def test_search_equals_all_products(spark):
    chance = np.random.default_rng(2)
    vectors = [(i, (chance.normal(size=12) / 3).tolist(), "x") for i in range(700)]
    vectors += [(700 + i, vectors[i][1], "x") for i in range(30)]
    odd = [(1000, None, "x"), (1050, [1.0, None], "x"), (1100, [float("nan")] * 12, "x"), (1150, [0.5, 0.5], "x"), (None, [1.0], "x")]
    table = spark.createDataFrame([*vectors, vectors[5], *odd], "vec_id long, embedding array<double>, score string")
    found = topk_index.search(table, F.col("vec_id") % 50 == 0, k=5).collect()
    whole = {key: np.floor(256 * np.array(v + [0.0] * (12 - len(v)))).astype(int) for key, v, _ in [*vectors, odd[3]]}
    want = []
    for key in [key for key in whole if key % 50 == 0]:
        scores = sorted((-int(v @ whole[key]), other) for other, v in whole.items() if other != key)[:5]
        want += [(key, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert topk_index.search(table.limit(0), F.lit(True), k=5).collect() == []


def test_search_broadcasts_no_packed_vectors(spark):
    vectors = spark.createDataFrame([(i, [0.5, i / 40]) for i in range(40)], "vec_id long, embedding array<float>")
    found = topk_index.search(vectors, F.col("vec_id") % 20 == 0, k=2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 4


def test_cut_lineage_leaves_no_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    rows = cut_lineage(spark.range(1000).groupBy(F.col("id") % 100).count())
    end = time.time() + 20
    while files() > before and time.time() < end:
        time.sleep(0.2)
    assert files() <= before
    assert rows.count() == 100


def test_texts_are_dealt_once_to_drop_near_copies(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    kept = ngram_join.keep_first_copies(docs)
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1]
    top = kept._jdf.queryExecution().sparkPlan().toString()
    assert "cast(row" not in top.split("LeftSemi")[0]
