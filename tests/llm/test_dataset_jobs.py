"""Packing, Merkle manifests and phrases against brute force on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import collocations, merkle, packing
from gridlens.llm.bpe_codec import FragmentEncoder, read_definition
from gridlens.llm.ranks import rank_within

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_root(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, f"Text é {i}" if i % 7 else None, None if i % 50 == 0 else "big" if i % 3 else "small") for i in range(900)]
    rows += [(5000, "alone", "single"), (None, "no key", "big"), (1, "Text é 1", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("digest", F.lit("clash"))
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = defaultdict(list)
    for key, text, source in rows:
        trees[source].append((key is not None, key or 0, sha(field(key) + field(text))))
    names = sorted(trees, key=lambda name: (name is not None, name or ""))
    subroots = {name: merkle_root([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root = merkle_root([subroots[name] for name in names])

    proofs = merkle.manifest(docs.repartition(5), ("doc_id", "text"), carry={"name": F.col("source")})
    wrong = merkle.fold(F.sha2("leaf", 256), F.col("path"))
    out = proofs.select("*", merkle.fold(F.col("leaf"), F.col("path")).alias("folded"), wrong.alias("wrong")).collect()
    assert Counter(row["leaf"] for row in out) == Counter(leaf for tree in trees.values() for *_, leaf in tree)
    assert {row["root"] for row in out} == {row["folded"] for row in out} == {root}
    assert root not in {row["wrong"] for row in out}
    assert {row["name"]: row["subroot"] for row in out} == subroots
    assert merkle.manifest(docs.limit(0), ("doc_id", "text")).collect() == []


def test_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    row = merkle.manifest(docs, ("text",)).first()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:a") and row["path"] == []


def test_ranks_are_complete_within_groups(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 700, 0).otherwise(F.col("id") % 3).alias("g"), (-F.col("id")).alias("v"))
    places = defaultdict(list)
    for row in rank_within(rows.repartition(7), "g", ["v"]).orderBy("v").collect():
        places[row["g"]].append((row["rank"], row["size"]))
    assert all(found == [(i, len(found)) for i in range(len(found))] for found in places.values())


@pytest.mark.parametrize("seed", range(5))
def test_slots_hold_every_piece_once(seed):
    chance = random.Random(seed)
    histogram = {length: chance.randrange(1, 2000) for length in chance.sample(range(1, 101), 40)} | {100: 7}
    room, taken = Counter(), Counter()
    for length, first, pieces, each, sequence, used in packing.plan_slots(histogram, 100):
        assert first == taken[length] and pieces % each == 0
        taken[length] += pieces
        for number in range(sequence, sequence + pieces // each):
            assert room[number] == used
            room[number] += each * length
    assert taken == Counter(histogram) and max(room.values()) <= 100 and set(room) == set(range(len(room)))
    rooms, opened = [], 0
    for length in sorted(Counter(histogram).elements(), reverse=True):
        place = bisect_left(rooms, length)
        left = rooms.pop(place) if place < len(rooms) else 100
        opened += left == 100
        insort(rooms, left - length)
    assert len(room) == opened
    assert packing.plan_slots({}, 100) == []


def test_packed_pieces_equal_the_library(spark):
    texts = {1: None, 2: "", 3: "one", 4: "word " * 50, 5: "a b c " * 5, 6: "one", None: "no key"}
    docs = spark.createDataFrame([*texts.items(), (3, "one")], "doc_id long, text string").withColumn("length", F.lit("clash"))
    library = FragmentEncoder(read_definition(TOKENIZER)).tokenizer
    rows = packing.pack(docs, TOKENIZER, end_id=1, capacity=16).collect()
    want = Counter()
    for key, text in [*texts.items(), (3, "one")]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 16)):
            part = ids[start : start + 16]
            want[key, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter(tuple(row)[:5] for row in rows) == want
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in map(sorted, sequences.values()):
        ends = [offset + length for offset, length in parts]
        assert [0, *ends[:-1]] == [offset for offset, _ in parts] and ends[-1] <= 16
    assert packing.pack(docs.limit(0), TOKENIZER, end_id=1, capacity=16).collect() == []


def plain_phrases(rows, least, report):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for width in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    for lang, found in counts.items():
        longer = Counter()
        for phrase, a in found.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        ranked = []
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and longer[phrase] and 2 * longer[phrase] >= a):
                score, cut = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:report], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("budget", [collocations.GROUP_SUFFIXES, 200])
def test_phrases_equal_a_plain_count(spark, monkeypatch, budget):
    # With the small budget most words are too frequent for one group, and their suffixes are dealt by more words.
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", budget)
    monkeypatch.setattr(collocations, "GATHERED", 500)
    chance = random.Random(3)
    vocabulary = ["The", "the", "of", "é", "x", "New", "York", "city", "a.b", "end\n", "stop,", "\ttab"]
    weights = [30, 30, 20, 5, 5, 9, 9, 4, 2, 2, 2, 2]
    texts = [" ".join(chance.choices(vocabulary, weights, k=chance.randrange(60))) for _ in range(150)]
    rows = [(text, chance.choice(["en", "de", None])) for text in texts] + [(None, "en"), ("", None), ("the of " * 3000, "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("clash"))
    got = sorted(map(tuple, collocations.mine_phrases(docs, min_count=3, report=40).collect()))
    assert got == plain_phrases(rows, 3, 40)
    assert collocations.mine_phrases(docs.limit(0)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 3_000_000_037
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10**6 * a * a // (left * right)
