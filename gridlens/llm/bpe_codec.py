"""Byte-pair encoding and decoding of whole texts, cut at certain boundaries first.

A pair of adjacent characters that occurs inside no vocabulary entry can never
be merged. Where the tokenizer's word pattern parts such a pair too, the text
can be cut there: the fragments are encoded on their own and their ids put
together again, with the same result as for the whole text. Fragments repeat
far more often than texts do, so each distinct one is encoded once per worker,
and a very long text needs no more memory than its fragments.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridlens.llm.textblocks import IS_SPACE

#: White space beyond ASCII: UTF-8 codes of two bytes and of three, and the first bytes of all.
_WIDE_WHITE = {
    2: [0xC285, 0xC2A0],
    3: [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080],
}
_WIDE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: White space as byte-level vocabularies write it: no-break space, then blank, line feed, tab and carriage return.
_MARKED_GAPS = re.compile("(?:\u00c2\u0142|[\u0120\u010a\u0109\u010d ])")
_REMEMBERED = 1_500_000
_REMEMBERED_CHARS = 40
#: New fragments that the library encodes at a time.
_AT_ONCE = 4096
_SLICE_CHARS = 1 << 20


def _kind(char: str) -> int:
    """Class by which word patterns part ASCII characters; 0 where that depends on more than two characters."""
    if char.isalpha():
        return 1
    if char.isdigit():
        return 2
    return 3 if "!" <= char <= "~" and char != "'" else 0


def certain_cuts(entries: list[str]) -> set[str]:
    """Pairs of ASCII characters that are inside no vocabulary entry and of different word classes.

    A pair counts as inside an entry in either case, so tokenizers that lower
    the case of texts are covered.
    """
    inside = {entry[i : i + 2].lower() for entry in entries for i in range(len(entry) - 1)}
    ascii_chars = [chr(code) for code in range(0x21, 0x7F)]
    return {
        a + b
        for a in ascii_chars
        for b in ascii_chars
        if _kind(a) and _kind(b) and _kind(a) != _kind(b) and (a + b).lower() not in inside
    }


def white_bytes(data: np.ndarray) -> np.ndarray:
    """Mask of the bytes of UTF-8 text that belong to white space by Unicode's definition."""
    white = IS_SPACE[data]
    leads = np.flatnonzero(_WIDE_LEADS[data])
    if len(leads):
        first, second, third = (np.take(data, leads + step, mode="clip").astype(np.int32) for step in range(3))
        pairs = first << 8 | second
        for size, codes in ((2, pairs), (3, pairs << 8 | third)):
            found = leads[np.isin(codes, _WIDE_WHITE[size])]
            for step in range(size):
                white[found + step] = True
    return white


class FragmentEncoder:
    """Encodes texts fragment by fragment; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        entries = list(self.tokenizer.get_vocab(with_added_tokens=True))
        if any(re.search("[^ ] ", _MARKED_GAPS.sub(" ", entry)) for entry in entries):
            raise ValueError("this vocabulary merges words with the white space after them, so texts can't be cut there")
        #: Whether there is a certain cut between two bytes, by 256 times the first plus the second.
        self.cuts = np.zeros(1 << 16, dtype=bool)
        self.cuts[[ord(a) << 8 | ord(b) for a, b in certain_cuts(entries)]] = True
        self.forget()

    def forget(self) -> None:
        """Give up the fragments met so far, and the memory that Arrow keeps for reuse."""
        # Arrow arrays take a fraction of the memory of a dict with as many entries.
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        pa.default_memory_pool().release_unused()

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every fragment of some texts that lie back to back.

        White space starts a fragment; what precedes it never merges with it.
        """
        white = white_bytes(data)
        first = white.copy()
        first[1:] &= ~white[:-1]
        first[1:] |= self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(first)

    def encode_new(self, fragments: pa.Array) -> pa.Array:
        """Ids of each fragment by the library, a few at a time, for its results take far more memory than the ids."""
        ids = [pa.array([], pa.large_binary())]
        for first in range(0, len(fragments), _AT_ONCE):
            found = self.tokenizer.encode_batch_fast(fragments.slice(first, _AT_ONCE).to_pylist(), add_special_tokens=False)
            ids.append(pa.array([array("I", one.ids).tobytes() for one in found], pa.large_binary()))
        return pa.concat_arrays(ids)

    def fragment_ids(self, distinct: pa.Array) -> pa.Array:
        """Ids of distinct fragments; those met before are looked up."""
        places = pc.index_in(distinct, value_set=self.known)
        missing = places.is_null()
        new = distinct.filter(missing)
        new_ids = self.encode_new(new)
        added = pa.array(np.arange(len(self.known), len(self.known) + len(new), dtype=np.int32))
        ids = pa.concat_arrays([self.known_ids, new_ids]).take(pc.replace_with_mask(places, missing, added))
        short = pc.less_equal(pc.utf8_length(new), _REMEMBERED_CHARS)
        self.known = pa.concat_arrays([self.known, new.filter(short)])
        self.known_ids = pa.concat_arrays([self.known_ids, new_ids.filter(short)])
        if len(self.known) > _REMEMBERED:
            self.forget()
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Only new fragments become Python objects; the many repeated ones stay in arrays."""
        _, bounds, values = pa.array(texts, pa.large_string()).buffers()
        offsets = np.frombuffer(bounds, np.int64)[: len(texts) + 1]
        if not offsets[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(values, np.uint8)[: offsets[-1]]
        # Arrow keeps what earlier texts took; given back, it doesn't add to what these need.
        pa.default_memory_pool().release_unused()
        starts = self.fragments(data, offsets)
        edges = pa.py_buffer(np.append(starts, len(data)))
        fragments = pa.Array.from_buffers(pa.large_string(), len(starts), [None, edges, values]).dictionary_encode()
        _, bounds, joined = self.fragment_ids(fragments.dictionary).take(fragments.indices).buffers()
        ends = np.frombuffer(bounds, np.int64)[np.searchsorted(starts, offsets)].tolist()
        return [joined[start:end].to_pybytes() if end > start else b"" for start, end in pairwise(ends)]


@lru_cache(maxsize=1)
def fragment_encoder(definition: str) -> FragmentEncoder:
    """The worker's encoder for a tokenizer definition; it keeps its fragments between tasks."""
    return FragmentEncoder(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer definition file, read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def text_slices(column: pa.Array, limit: int = _SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in lists of about ``limit`` characters, each with the row of its first; NULL reads as empty."""
    first, texts, held = 0, [], 0
    for row, value in enumerate(column):
        texts.append(value.as_py() or "")
        held += len(texts[-1])
        if held >= limit:
            yield first, texts
            first, texts, held = row + 1, [], 0
    if texts:
        yield first, texts


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    Ids equal those of the tokenizers library over the whole text, without
    added special tokens, truncation or padding; special strings in a text
    give their own ids. ``tokenizer_path`` is a tokenizers JSON file that the
    driver can read. NULL and empty texts give no ids and an empty text. Each
    row gives one result row, repeated rows and NULL keys too. Only the two
    named columns are read.
    """
    definition = read_definition(tokenizer_path)
    kind = docs.schema[key].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(definition)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids = [np.frombuffer(one, dtype="<u4").astype(np.int32) for one in encoder.encode(texts)]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                decoded = [encoder.tokenizer.decode(one.tolist(), skip_special_tokens=False) for one in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                        pa.array(decoded, pa.string()),
                    ],
                    names=[key, "ids", "decoded"],
                )
        # Workers stay for later jobs, which need the memory.
        encoder.forget()

    return docs.select(key, text).mapInArrow(code, f"`{key}` {kind}, ids array<int>, decoded string")
