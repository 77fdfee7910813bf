"""Token counts per text by byte-pair merging, without producing token ids.

Sequence limits, budgets and prices need how many tokens a text has, not which.
The symbols of a fragment form a linked list and its adjacent pairs a heap by
rank; the lowest-ranked pair merges until none is left, and the count is the
number of initial symbols minus the merges. No vocabulary entry crosses the
start of a run of spaces, so texts are cut there and each distinct fragment is
merged once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
_CUT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_REMEMBERED = 1_500_000
_REMEMBERED_CHARS = 40
_ROWS = 256


class MergeCounter(dict):
    """Token count per fragment; a fragment met for the first time is merged, and short ones are remembered."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        library = SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        ]
        self.ranks = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        if "".join(library.encode(" a  b ", out_type=str)) != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model changes white space; only models that keep texts as they are can be counted")
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in self.ranks):
            raise ValueError("the vocabulary has entries that cross word starts or line ends")

    def merged(self, fragment: str) -> int:
        """Tokens of one fragment."""
        ranks = self.ranks
        pieces: list[str | None] = list(fragment)
        end = len(pieces)
        tokens = sum(1 if piece in ranks else len(piece.encode()) for piece in pieces)
        after = list(range(1, end + 1))
        before = list(range(-1, end))
        pairs = [
            (ranks[pair], i) for i, pair in enumerate(map(str.__add__, fragment, fragment[1:])) if pair in ranks
        ]
        heapify(pairs)
        while pairs:
            rank, left = heappop(pairs)
            right = after[left]
            if pieces[left] is None or right == end or ranks.get(pieces[left] + pieces[right]) != rank:
                continue
            pieces[left] += pieces[right]
            pieces[right] = None
            tokens -= 1
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (rank := ranks.get(pieces[left] + pieces[following])) is not None:
                    heappush(pairs, (rank, left))
            previous = before[left]
            if previous >= 0 and (rank := ranks.get(pieces[previous] + pieces[left])) is not None:
                heappush(pairs, (rank, previous))
        return tokens

    def __missing__(self, fragment: str) -> int:
        tokens = self.merged(fragment)
        if len(fragment) <= _REMEMBERED_CHARS:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[fragment] = tokens
        return tokens

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin and end marks."""
        return sum(map(self.__getitem__, _CUT.findall((" " + text).replace(" ", SPACE)))) if text else 0


@lru_cache(maxsize=1)
def _counter(model: bytes) -> MergeCounter:
    return MergeCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Size of every whole text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``model_path`` is a sentencepiece BPE model file that the driver can read;
    its bytes travel with the tasks. NULL and empty texts have 0 bytes and 0
    tokens. Each row gives one result row, repeated rows and NULL keys too.
    Only the two named columns are read.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                texts = [value or "" for value in part.column(1).to_pylist()]
                tokens = list(map(counter.count, texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(value.encode()) for value in texts], pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array([n > limit for n in tokens], pa.bool_()),
                    ],
                    names=[key, "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select(key, text).mapInArrow(
        count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
