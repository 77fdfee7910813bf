"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

Texts that repeat themselves (menus, keyword lists, generated filler) teach a
model to loop. For several phrase lengths, the words of every text are hashed
with a rolling hash, phrases found twice or more in the same text are marked,
and the share of the text's characters inside marked phrases is compared with
a limit per length. Repeated lines are measured the same way. A text is judged
from itself alone, so the work is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.llm.textblocks import TextBlock, span_hashes, text_blocks, text_of, window_hashes, word_bounds

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest share of a text's word characters inside repeated phrases, by phrase length in words.
PHRASE_LIMITS = {5: 0.40, 7: 0.36, 10: 0.32}
#: Largest share of a text's word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
WINDOWS_AT_ONCE = 1 << 20

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, phrase_share double, base_failed boolean, kept boolean"
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    place = np.searchsorted(twice, keys)
    place[place == len(twice)] = 0
    return twice[place] == keys


def _own(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Make keys of different texts differ."""
    return keys ^ (owners.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _covered(hashes: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """Mask of the words inside windows of ``width`` words that their text holds twice or more.

    The windows of a very long text are compared in several turns, each with
    the keys of one residue.
    """
    marks = np.zeros(len(hashes), dtype=bool)
    turns = 1 + len(hashes) // WINDOWS_AT_ONCE
    for turn in range(turns):
        keys, first = [], []
        for begin in range(0, len(hashes), WINDOWS_AT_ONCE):
            reach = slice(begin, begin + WINDOWS_AT_ONCE + width - 1)
            found, place = window_hashes(hashes[reach], owners[reach], width)
            found = _own(found, owners[place + begin])
            mine = found % np.uint64(turns) == turn if turns > 1 else slice(None)
            keys.append(found[mine])
            first.append(place[mine] + begin)
        starts = np.concatenate(first)[_repeated(np.concatenate(keys))] if keys else np.empty(0, np.int64)
        for step in range(width if len(starts) else 0):
            marks[starts + step] = True
    return marks


def _per_text(values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(owners, weights=values, minlength=size).astype(np.int64)


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points in each span: its bytes that don't continue a character."""
    if not len(starts):
        return np.empty(0, dtype=np.int32)
    leads = np.append((data & 0xC0) != 0x80, False)
    bounds = np.column_stack([starts, ends]).ravel()
    return np.add.reduceat(leads, bounds, dtype=np.int32)[::2]


def measure_block(block: TextBlock) -> dict[str, np.ndarray]:
    """Measures of every text of a block."""
    data, offsets, size = block.data, block.offsets, block.size
    starts, ends = word_bounds(data, offsets)
    owners = text_of(offsets, starts)
    chars = _characters(data, starts, ends)
    hashes = span_hashes(data, starts, ends)

    symbol = np.zeros(256, dtype=bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    symbols = np.bincount(text_of(offsets, np.flatnonzero(symbol[data])), minlength=size)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts, len(data))[1:]
    broken = data[line_ends - 1] == 0x0A
    word_chars = np.concatenate([[0], np.cumsum(chars)])
    line_chars = word_chars[np.searchsorted(starts, line_ends)] - word_chars[np.searchsorted(starts, line_starts)]
    filled = line_chars > 0
    line_owners = text_of(offsets, line_starts[filled])
    keys = _own(span_hashes(data, line_starts[filled], (line_ends - broken)[filled]), line_owners)
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False

    n_words = np.bincount(owners, minlength=size)
    total = _per_text(chars, owners, size)
    repeat_words = _per_text(_covered(hashes, owners, 3), owners, size)
    line_share = _per_text(line_chars[filled] * again, line_owners, size) / np.maximum(total, 1)
    excess = np.zeros(size)
    for width, limit in PHRASE_LIMITS.items():
        share = _per_text(chars * _covered(hashes, owners, width), owners, size) / np.maximum(total, 1)
        excess = np.maximum(excess, share / limit)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": total,
        "n_symbols": symbols,
        "n_dup_lines": _per_text(again, line_owners, size),
        "n_repeat_words": repeat_words,
        "line_share": line_share,
        "phrase_share": excess,
        "base_failed": failed,
        "kept": ~failed & (excess <= 1) & (line_share <= LINE_LIMIT),
    }


def score_repetition(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measure repetition in every text and decide whether it stays.

    Returns the ``keep`` columns and, per row: words, their code points, symbol
    characters, repeated lines, words in repeated 3-word windows, the share of
    characters in repeated lines, the largest share in repeated phrases as a
    multiple of its limit, the base verdict and the final one. ``kept`` is
    false for texts under 50 words and for those over a limit.

    NULL and empty texts have no words and are not kept. Repeated rows are
    judged alike, one result each. Only the named columns are read, so others
    may carry any name.
    """
    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(len(keep))):
                measures = measure_block(block)
                kept = [batch.column(i).slice(block.first_row, block.size) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(values) for values in measures.values())], names=[*keep, *measures]
                )

    return docs.select(*keep, text).mapInArrow(measure, f"{schema}, {MEASURES}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged.

    Rows are judged by ``text``; NULL, empty and short texts go. Repeated rows
    stay or go together.
    """
    place = docs.columns.index("text")

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                yield batch.slice(block.first_row, block.size).filter(pa.array(measure_block(block)["kept"]))

    return docs.mapInArrow(passing, docs.schema)
