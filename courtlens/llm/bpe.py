"""Byte-pair encoding and decoding with a published vocabulary.

A word's symbols form a doubly linked list.  Every adjacent pair that the vocabulary can merge waits
in a priority queue by its rank; a merge joins two symbols, queues the pairs it creates, and leaves
the queue's entries for symbols that no longer stand to be skipped.  Decoding joins the vocabulary's
strings.  The splitting rules, added tokens and ranks are those of the ``tokenizers`` JSON file.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from courtlens.llm.tokens import WordIds, byte_letters, in_byte_letters, worker_words
from courtlens.session import ship_package

# What byte-level vocabularies keep apart: contractions, then runs of letters, digits, signs and space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class BytePairs:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.splits = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        self.strings = [b""] * (max([*self.vocabulary.values(), *self.added.values()], default=-1) + 1)
        for token, number in self.vocabulary.items():
            self.strings[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, number in self.added.items():
            self.strings[number] = token.encode()
        self.words = WordIds(self.encode_piece, self.merge)

    def merge(self, word: str) -> list[int]:
        """Ids of one pre-token written in byte letters."""
        if word in self.vocabulary and len(word) == 1:
            return [self.vocabulary[word]]
        ranks, symbols = self.ranks, list(word)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != pair[0] or right >= end or symbols[right] != pair[1]:
                continue  # one of the two was merged meanwhile
            symbols[left], symbols[right] = pair[0] + pair[1], None
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                new = symbols[left], symbols[following]
                if new in ranks:
                    heapq.heappush(queue, (ranks[new], left, new))
            previous = before[left]
            if previous >= 0:
                new = symbols[previous], symbols[left]
                if new in ranks:
                    heapq.heappush(queue, (ranks[new], previous, new))
        return [self.vocabulary[s] for s in symbols if s is not None]

    def encode_piece(self, text: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(self.splits.split(text) if self.splits else [text]):
            if i % 2:
                ids.append(self.added[part])
            else:
                for token in self.pre_tokens.findall(part):
                    ids += self.merge(in_byte_letters(token))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def _worker_pairs(path: str) -> BytePairs:
    return worker_words(BytePairs, path)


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and the text ``decoded`` from them, for every row; NULL texts have no ids."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_pairs(vocabulary)
        for keys, texts in _small(batches):
            ids = [x.tolist() for x in pairs.words.encode(texts)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32())),
                                              pa.array(map(pairs.decode, ids), pa.string())], [key, "ids", "decoded"])

    return docs.select(key, text).mapInArrow(encode, f"{_field(docs, key)}, ids array<int>, decoded string")


def digest_encodings(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of ids, and digests of the ids (decimal, joined by commas) and of the text
    decoded from them, so that two encoders or runs can be compared without moving the ids."""
    ship_package(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_pairs(vocabulary)
        decimal = [str(i) for i in range(len(pairs.strings))]
        for keys, texts in _small(batches):
            rows = []
            for ids in pairs.words.encode(texts):
                ids = ids.tolist()
                rows.append((len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             sha256(pairs.decode(ids).encode()).hexdigest()))
            counts, of_ids, of_text = zip(*rows)
            yield pa.RecordBatch.from_arrays([keys, pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                                             [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, text).mapInArrow(
        digest, f"{_field(docs, key)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _field(docs: DataFrame, key: str) -> str:
    return f"`{key}` {docs.schema[key].dataType.simpleString()}"


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts, some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]
