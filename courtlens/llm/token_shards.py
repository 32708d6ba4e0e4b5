"""Corpora of token ids in searchable files.

Ids are written in document order into shards, each a wavelet matrix: one bit plane per bit of the
ids, from the highest, where every plane lists the ids whose last bit was 0 before those with 1.
With counts of ones kept beside the planes, a shard answers what stands at a place, how often an id
occurs before it, and where, without being unpacked.  A file holds the planes, the counts, and the
keys and lengths of its documents.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtlens.llm.storage import open_shared, partitions, stored
from courtlens.llm.tokens import library_words, worker_words
from courtlens.session import run_dir, ship_package

SHARD_TOKENS = 8_000_000
_BLOCK = 512  # bits between two kept counts
_NONE = -2**63  # stands for a NULL key


class WaveletMatrix:
    """Ids below 2**levels as bit planes with rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes
        self.ones = [np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), _BLOCK // 8), dtype=np.int64))])
                     if len(p) else np.zeros(1, np.int64) for p in planes]
        self.zeros = [length - int(o[-1]) for o in self.ones]

    @classmethod
    def of(cls, ids: np.ndarray, levels: int = 16) -> WaveletMatrix:
        planes = []
        for level in reversed(range(levels)):
            bit = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(bit))
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(len(ids), planes)

    def ones_before(self, level: int, place: int) -> int:
        block, plane = place // _BLOCK, self.planes[level]
        part = plane[block * _BLOCK // 8:(place + 7) // 8]
        count = int(self.ones[level][block]) + int(np.bitwise_count(part).sum())
        return count - (int(part[-1]) & (0xFF >> place % 8)).bit_count() if place % 8 else count

    def _down(self, level: int, place: int, bit: int) -> int:
        ones = self.ones_before(level, place)
        return self.zeros[level] + ones if bit else place - ones

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            place, value = self._down(level, place, bit), value << 1 | bit
        return value

    def _range(self, token: int, place: int) -> tuple[int, int]:
        start, end, top = 0, place, len(self.planes) - 1
        for level in range(len(self.planes)):
            bit = token >> (top - level) & 1
            start, end = self._down(level, start, bit), self._down(level, end, bit)
        return start, end

    def count(self, token: int, before: int | None = None) -> int:
        """How often ``token`` occurs, or occurs before a place."""
        start, end = self._range(token, self.length if before is None else before)
        return end - start

    def places(self, token: int) -> np.ndarray:
        """Where ``token`` stands, in order."""
        at = np.arange(*self._range(token, self.length))
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self.zeros[level] * bit, bit)
        return at

    def _select(self, level: int, ranks: np.ndarray, bit: int) -> np.ndarray:
        """The places of the ones or zeros with these ranks, by way of the kept counts."""
        kept = self.ones[level] if bit else np.arange(len(self.ones[level])) * _BLOCK - self.ones[level]
        block = np.searchsorted(kept, ranks, side="right") - 1
        found = np.empty(len(ranks), np.int64)
        for b in np.unique(block).tolist():
            bits = np.unpackbits(self.planes[level][b * _BLOCK // 8:(b + 1) * _BLOCK // 8])
            here = block == b
            found[here] = b * _BLOCK + np.flatnonzero(bits == bit)[ranks[here] - kept[b]]
        return found

    def all(self) -> np.ndarray:
        """Every id in order: planes are undone from the last to the first."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.length).astype(bool)
            zeros = self.length - int(np.count_nonzero(bit))
            above = np.empty_like(ids)
            above[~bit], above[bit] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << level)
            ids = above
        return ids


def write_shard(path: str, keys: list[int], lengths: list[int], ids: np.ndarray, levels: int = 16) -> None:
    matrix = WaveletMatrix.of(ids, levels)
    with open_shared(path, write=True) as file:
        file.write(json.dumps({"documents": len(keys), "tokens": len(ids), "levels": levels}).encode() + b"\n")
        for part in (np.array(keys, "<i8"), np.array(lengths, "<i8"), *matrix.planes):
            file.write(part.tobytes())


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document keys, their numbers of ids, and the shard's wavelet matrix."""
    with open_shared(path) as file:
        data = file.read()
    start = data.index(b"\n") + 1
    head = json.loads(data[:start])
    keys, lengths = np.frombuffer(data, "<i8", 2 * head["documents"], start).reshape(2, -1)
    start, size = start + 16 * head["documents"], -(-head["tokens"] // 8)
    planes = [np.frombuffer(data, np.uint8, size, start + i * size) for i in range(head["levels"])]
    return keys, lengths, WaveletMatrix(head["tokens"], planes)


def write_token_shards(docs: DataFrame, vocabulary: str, folder: str | None = None, end_id: int = 0,
                       key: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write shards in ascending ``key`` order.

    Returns the stored list of shards: ``path``, ``first_token`` (ids in all shards before it),
    ``documents`` and ``tokens``.  A shard ends with the document that fills it.  NULL texts have only
    the end id; NULL keys come first; rows with equal keys are ordered by text.  A task that runs
    again writes files of other names, and the list names those of the run that counted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or run_dir(spark, "token-shards")
    levels = max(16, end_id.bit_length(), max(Tokenizer.from_file(vocabulary).get_vocab().values()).bit_length())
    kind = "uint16" if levels == 16 else "uint32"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(library_words, vocabulary, True)
        part, number, keys, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def finish() -> pa.RecordBatch:
            nonlocal number, keys, parts, size
            path = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            write_shard(path, keys, [len(p) for p in parts], np.concatenate(parts), levels)
            row = pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path, "documents": len(keys), "tokens": size}])
            number, keys, parts, size = number + 1, [], [], 0
            return row

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(texts)):
                keys.append(_NONE if doc is None else doc)
                parts.append(np.append(ids, end_id).astype(kind))
                size += len(ids) + 1
                if size >= shard_tokens:
                    yield finish()
        if keys:
            yield finish()

    shards = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
              .repartitionByRange(partitions(spark), "key").sortWithinPartitions("key", "text")
              .mapInArrow(write, "part long, number long, path string, documents long, tokens long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return stored(shards, "token-shard-list").select(
        "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"), "documents", "tokens")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Per document of the listed shards: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers."""
    ship_package(shards.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                keys, lengths, matrix = read_shard(path)
                ids, ends = matrix.all(), np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n:e].astype("<u4")) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64(), mask=keys == _NONE), pa.array(first + ends - lengths),
                                                  pa.array(lengths), pa.array(sums, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.select("path", "first_token").repartition(partitions(shards.sparkSession))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
