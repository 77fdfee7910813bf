"""Language of whole texts: known words first, shorter and shorter letter groups for the rest.

Per language the model holds log frequencies of its commonest words, and of the
letter groups of up to four characters in its distinct words. A word that the model
knows is scored by its frequencies; an unknown one by its groups of four
letters, else of three, and so on. The language with the highest sum wins.

The model is counted by Spark from a bounded sample of labelled texts and is
itself bounded, so it travels with the tasks.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GROUP_LENGTHS = (4, 3, 2, 1)
#: Bounds of the model: labelled texts per language, and words and letter groups kept per language and length.
TEXTS_PER_LANGUAGE = 4000
ENTRIES_PER_LENGTH = 20_000

_WORDS = re.compile(r"[^\W\d_]+")
_ROWS = 256


def letter_groups(word: str, length: int) -> list[str]:
    """Letter groups of one length in a word marked at both ends."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return _WORDS.findall(text.lower())


def _counts(counters: dict[tuple[str, int], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, length), found in counters.items():
        n = len(found)
        columns = [pa.array([lang] * n), pa.array([length] * n, pa.int32()), pa.array(list(found)), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "length", "entry", "n"])


def count_entries(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Model entries per language: ``lang``, ``length``, ``entry``, ``n``.

    Words have length 0 and count as often as they occur. Letter groups count
    once for each place in a distinct word, as they stand for words not seen.
    """
    schema = "lang string, length int, entry string, n long"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: defaultdict = defaultdict(Counter)
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counters[name, 0].update(words_of(value))
        yield from _counts(counters)

    def add_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: defaultdict = defaultdict(Counter)
        for batch in batches:
            yield batch
            words = defaultdict(list)
            for name, word in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words[name].append(word)
            for name, length in product(words, GROUP_LENGTHS):
                counters[name, length].update(chain.from_iterable(map(letter_groups, words[name], repeat(length))))
        yield from _counts(counters)

    total = F.sum("n").alias("n")
    words = docs.select(lang, text).mapInArrow(count_words, schema).groupBy("lang", "length", "entry").agg(total)
    return words.mapInArrow(add_groups, schema).groupBy("lang", "length", "entry").agg(total)


class LanguageModel:
    """Log frequencies per entry: a row of ``scores`` with one column per language in alphabetical order."""

    def __init__(self, rows: list[tuple[str, int, str, int]]) -> None:
        self.languages = sorted({row[0] for row in rows})
        place = {name: i for i, name in enumerate(self.languages)}
        self.rows: dict[int, dict[str, int]] = {length: {} for length in (0, *GROUP_LENGTHS)}
        totals = {length: np.zeros(len(place)) for length in self.rows}
        kinds = []
        for name, length, entry, n in rows:
            totals[length][place[name]] += n
            if entry not in self.rows[length]:
                self.rows[length][entry] = len(kinds)
                kinds.append(length)
        unseen = {length: np.log(0.5 / (total + 1)) for length, total in totals.items()}
        self.scores = np.array([unseen[length] for length in kinds]).reshape(len(kinds), len(place))
        for name, length, entry, n in rows:
            column = place[name]
            self.scores[self.rows[length][entry], column] = math.log(n / (totals[length][column] + 1))

    def known_groups(self, word: str) -> list[int]:
        """Rows of the longest letter groups of a word that the model knows any of."""
        for length in GROUP_LENGTHS:
            if found := [row for row in map(self.rows[length].get, letter_groups(word, length)) if row is not None]:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a text and its share of the likelihood."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = words_of(text)
        rows = np.fromiter(map(self.rows[0].get, words, repeat(-1)), np.int64, len(words))
        groups = [self.known_groups(words[place]) for place in np.flatnonzero(rows < 0).tolist()]
        sizes = np.array([len(found) for found in groups if found], np.int64)
        weights = np.repeat(1 / sizes, sizes)
        scores = self.scores[rows[rows >= 0]].sum(axis=0) + weights @ self.scores[np.fromiter(chain.from_iterable(groups), np.int64)]
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


@lru_cache(maxsize=1)
def unpacked(model: bytes) -> LanguageModel:
    """The worker's copy of a pickled model, kept between tasks."""
    return pickle.loads(model)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Count a model from about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by the hash of their key.

    Rows without text or language are left out. Every row is counted when a
    language has no more texts than the bound.
    """
    rows = labelled.select(key, text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {row[lang]: row["count"] for row in rows.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([])
    share = F.element_at(
        F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, TEXTS_PER_LANGUAGE / n))]),
        F.col(lang),
    )
    chosen = rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("languages")), F.lit(1 << 20)) < share * (1 << 20))
    commonest = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "entry")
    kept = (
        count_entries(chosen, text, lang)
        .withColumn("place", F.row_number().over(commonest))
        .where(F.col("place") <= ENTRIES_PER_LENGTH)
    )
    return LanguageModel([tuple(row) for row in kept.select("lang", "length", "entry", "n").collect()])


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Language of every whole text: the key, ``lang_pred`` and ``score`` between 0 and 1.

    Only the text decides. NULL and empty texts, those without a letter, and
    every text under a model without languages give ``und`` and 0. Equal scores
    go to the first language in alphabetical order. Each row gives one result
    row, repeated rows and NULL keys too.
    """
    kind = docs.schema[key].dataType.simpleString()
    packed = pickle.dumps(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked(packed)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                found = [known.predict(value) for value in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x[0] for x in found]), pa.array([x[1] for x in found])],
                    names=[key, "lang_pred", "score"],
                )

    return docs.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")
