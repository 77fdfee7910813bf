"""Token ids of documents in binary shards with constant-time access by document key.

A shard is two files. ``<name>.ids`` holds the raw ids of its documents in
ascending key order, back to back, as little-endian unsigned integers of 16 or
32 bits. ``<name>.npz`` holds the index: document bounds and keys, and a
minimal perfect hash that gives every key its own slot, where the document's
place and a fingerprint of the key are stored. A lookup reads one slot and
compares the fingerprint, so foreign keys are told apart without storing keys
in the hash.

The hash is built in levels: keys that are alone in their cell of a bit array
are placed, the others go on to the next level. A key's slot is the number of
set bits before its own.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.bpe_codec import fragment_encoder, read_definition, text_slices
from gridlens.llm.textblocks import mix

_CELLS_PER_KEY = 2
MANIFEST = "part int, shard string, n_docs long, n_ids long"


def arrow_uri(path: str) -> str:
    """A path as Spark names it, in the form that pyarrow knows: S3 has the scheme ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", path)


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + salt) % np.uint64(size)).astype(np.int64)


def _run_starts(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Mask of the documents that are the first of their key."""
    changes = (keys[1:] != keys[:-1]) | (known[1:] != known[:-1])
    return np.append(True, changes)[: len(keys)]


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Minimal perfect hash over distinct 64-bit keys, with each key's place and fingerprint in its slot."""
    sizes, levels, rest = [], [], keys
    while len(rest):
        size = max(64, _CELLS_PER_KEY * len(rest))
        cells = _cells(rest, len(levels), size)
        alone = np.bincount(cells, minlength=size) == 1
        sizes.append(size)
        levels.append(np.packbits(alone))
        rest = rest[~alone[cells]]
    index = {"sizes": np.array(sizes, np.int64), "bits": np.concatenate(levels) if levels else np.empty(0, np.uint8)}
    slots = KeyIndex(index | {"places": places, "marks": np.empty(0, np.uint32)}).slots(keys)
    stored, marks = np.empty(len(keys), np.int64), np.empty(len(keys), np.uint32)
    stored[slots], marks[slots] = places, _fingerprints(keys)
    return index | {"places": stored, "marks": marks}


class KeyIndex:
    """Reads the arrays of ``build_index``."""

    def __init__(self, index: dict[str, np.ndarray]) -> None:
        self.places, self.marks = index["places"], index["marks"]
        self.levels, byte, placed = [], 0, 0
        for size in index["sizes"].tolist():
            width = (size + 7) // 8
            bits = np.unpackbits(index["bits"][byte : byte + width], count=size)
            ranks = np.cumsum(bits, dtype=np.int64) - 1 + placed
            self.levels.append((size, bits.astype(bool), ranks))
            byte, placed = byte + width, placed + int(bits.sum())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some foreign keys."""
        slots, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, ranks) in enumerate(self.levels):
            cells = _cells(keys[open_keys], level, size)
            here = bits[cells]
            slots[open_keys[here]] = ranks[cells[here]]
            open_keys = open_keys[~here]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 where the shard does not hold it."""
        slots = self.slots(keys)
        held = slots >= 0
        held[held] = self.marks[slots[held]] == _fingerprints(keys[held])
        return np.where(held, self.places[np.where(held, slots, 0)] if len(self.places) else -1, -1)


class TokenShard:
    """An open shard; ids are read from the payload document by document."""

    def __init__(self, path: str) -> None:
        store, name = fs.FileSystem.from_uri(arrow_uri(path))
        with store.open_input_file(f"{name}.npz") as file:
            arrays = dict(np.load(io.BytesIO(file.read())))
        self.keys, self.known, self.bounds = arrays["keys"], arrays["known"], arrays["bounds"]
        self.kind = np.dtype(f"<u{int(arrays['width'])}")
        self.index = KeyIndex(arrays)
        self.payload = store.open_input_file(f"{name}.ids")

    def ids_at(self, place: int) -> np.ndarray:
        """Ids of the document at a place in the shard."""
        start, end = self.bounds[place : place + 2].tolist()
        raw = self.payload.read_at((end - start) * self.kind.itemsize, start * self.kind.itemsize)
        return np.frombuffer(raw, self.kind)

    def get(self, key: int) -> np.ndarray | None:
        """Ids of a document by key (the first of several that share it), None if the shard has no such key."""
        place = int(self.index.find(np.array([key], np.int64).view(np.uint64))[0])
        return None if place < 0 else self.ids_at(place)

    def places(self) -> np.ndarray:
        """Place of every document in key order, found through the index; documents without a key come first."""
        first = self.index.find(self.keys.view(np.uint64))
        place = np.arange(len(self.keys))
        run_start = np.maximum.accumulate(np.where(_run_starts(self.keys, self.known), place, 0))
        return np.where(self.known, first + place - run_start, place)


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the ids in ascending key order as shards in ``folder``.

    Returns the manifest, a row per shard in order, also stored in
    ``folder/manifest``. ``folder`` must be shared by all executors, in a store
    that pyarrow can write; ``s3a`` paths are fine, with credentials from the executors' environment. A task that is run again writes new files,
    and only those of finished tasks are in the manifest. Keys are integers;
    NULL keys come first and can't be looked up; equal keys are ordered by
    text. NULL and empty texts consist of the end id. An empty table gives no
    shards.
    """
    definition = read_definition(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(definition)
        width = 2 if max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id) < 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        store, root = fs.FileSystem.from_uri(arrow_uri(folder))
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        keys, lengths, payload = [], [], None
        for batch in batches:
            if payload is None:
                store.create_dir(root, recursive=True)
                payload = store.open_output_stream(f"{root}/{name}.ids")
            keys.append(batch.column(0))
            for _, texts in text_slices(batch.column(1)):
                ids = [one + end for one in encoder.encode(texts)]
                lengths += [len(one) // 4 for one in ids]
                payload.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
        if payload is None:
            return
        payload.close()
        column = pa.chunked_array(keys).combine_chunks()
        known = ~np.asarray(column.is_null())
        values = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        places = np.flatnonzero(known & _run_starts(values, known))
        bounds = np.cumsum([0, *lengths])
        arrays = build_index(values[places].view(np.uint64), places)
        file = io.BytesIO()
        np.savez(file, keys=values, known=known, bounds=bounds, width=width, **arrays)
        with store.open_output_stream(f"{root}/{name}.npz") as index:
            index.write(file.getvalue())
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "shard": name, "n_docs": len(values), "n_ids": int(bounds[-1])}],
            schema=pa.schema([("part", pa.int32()), ("shard", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
        )

    ordered = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_shards(manifest: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Per stored document: its key, the ids of all documents before it, its number of ids and their CRC-32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    Documents are fetched through the shards' key indexes.
    """
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    shards = manifest.select("shard", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(f"{folder}/{row['shard']}")
                places = shard.places()
                sums = [zlib.crc32(shard.ids_at(place).astype("<u4").tobytes()) for place in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.keys, mask=~shard.known),
                        pa.array(shard.bounds[places] + row["before"]),
                        pa.array(np.diff(shard.bounds)[places]),
                        pa.array(sums, pa.int64()),
                    ],
                    names=[key, "start", "n_tokens", "ids_crc32"],
                )

    return shards.repartition(max(1, manifest.count())).mapInArrow(
        read, f"`{key}` long, start long, n_tokens long, ids_crc32 long"
    )
