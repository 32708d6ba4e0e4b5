"""Document quality from learned subword embeddings.

Every word, pair of words and run of four bytes is hashed to a row of an embedding table; a
document is the mean of its rows, and a softmax layer turns that into the chance that it is good.
Table and layer are learned together by stochastic gradient descent on a bounded sample of labelled
documents.  As nothing but the mean stands between rows and softmax, a trained model scores a text
with one number per row, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.llm.shingles import word_hashes
from courtlens.session import ship_package

ROWS, WIDTH = 2**17, 8
RUN = 4  # bytes in a run
SAMPLE = 4000  # labelled documents learned from, at most
PASSES, RATE, BATCH = 6, 0.5, 16
_BLOCK_CHARS = 300_000
_SEED = 11
_SHIFT = np.uint64(47)  # leaves the 17 highest bits, a row number


def _row_numbers(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Embedding rows by kind of feature, with where each text's own rows start and end."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)
    pairs[words[:-1] == words[1:]] = 0  # a word said twice is one feature, whatever the word
    yield (words >> _SHIFT).astype(np.int32), ends - counts, ends
    yield (pairs >> _SHIFT).astype(np.int32), ends - counts, np.maximum(ends - 1, ends - counts)
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data, sizes = np.frombuffer(b"".join(encoded), np.uint8), np.array([len(e) for e in encoded])
    ends = np.cumsum(sizes)
    code = np.zeros(max(0, len(data) - RUN + 1), np.uint32)
    for i in range(RUN):
        code *= np.uint32(0x01000193)
        code ^= data[i:i + len(code)]
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(15)
    yield code.view(np.int32), ends - sizes, np.maximum(ends - RUN + 1, ends - sizes)


def train(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float]:
    """Learn from texts with labels 0 and 1; returns each row's share of the log-odds, and the bias."""
    random = np.random.default_rng(_SEED)
    table, layer, bias = random.uniform(-1 / WIDTH, 1 / WIDTH, (ROWS, WIDTH)).astype(np.float32), np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    if len(set(labels)) < 2:  # nothing to tell apart: the only label's odds, smoothed
        return np.zeros(ROWS, np.float32), float(np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1)))
    documents = []
    for text in texts:
        own, counts = np.unique(np.concatenate([rows for rows, _, _ in _row_numbers([text])]), return_counts=True)
        documents.append((own, (counts / max(1, counts.sum())).astype(np.float32)))
    target = np.eye(2, dtype=np.float32)[labels]
    steps = PASSES * -(-len(texts) // BATCH)
    step = 0
    for _ in range(PASSES):
        order = random.permutation(len(texts))
        for start in range(0, len(texts), BATCH):
            batch, rate = order[start:start + BATCH], RATE * (1 - step / steps)
            means = np.stack([weights @ table[own] for own, weights in (documents[i] for i in batch)])
            odds = means @ layer + bias
            chance = np.exp(odds - odds.max(1, keepdims=True))
            wrong = chance / chance.sum(1, keepdims=True) - target[batch]
            back = wrong @ layer.T
            layer -= rate * means.T @ wrong
            bias -= rate * wrong.mean(0)
            for i, change in zip(batch, back):
                own, weights = documents[i]
                table[own] -= rate * len(own) ** 0.5 * weights[:, None] * change
            step += 1
    return table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def score(texts: list[str], rows: np.ndarray, bias: float) -> np.ndarray:
    """The chance of label 1 for each text; an empty text has the bias alone."""
    scores, start = [], 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= _BLOCK_CHARS):
            size += len(texts[end])
            end += 1
        total, count = np.zeros(end - start), np.zeros(end - start, np.int64)
        for numbers, first, last in _row_numbers(texts[start:end]):
            sums = np.concatenate([[0.0], np.cumsum(rows[numbers], dtype=np.float64)])
            first, last = np.minimum(first, len(numbers)), np.minimum(last, len(numbers))
            total += sums[last] - sums[first]
            count += last - first
        scores.append(total / np.maximum(1, count))
        start = end
    return 1 / (1 + np.exp(-(np.concatenate(scores) + bias))) if scores else np.zeros(0)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``size`` labelled documents, those with the smallest hashed ids, so the
    choice does not depend on partitions.  Labels other than 0 and 1 are left out."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(size))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["quality"]))
    return [r["text"] for r in rows], [r["quality"] for r in rows]


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """A model for ``score_documents``, learned from ``labelled_sample``."""
    return train(*labelled_sample(docs, labels))


def held_out(key: str = "doc_id"):
    """Whether a document belongs to the third that is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def keep_good(docs: DataFrame, model: tuple[np.ndarray, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``least`` or more."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score([t or "" for t in batch.column("text").to_pylist()], *shared.value)
            yield batch.filter(pa.array(scores >= least, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, rows: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score`` of every document; NULL texts count as empty."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast((rows.astype(np.float32), bias))  # half a megabyte

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score([t or "" for t in batch.column(1).to_pylist()], *model.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, "doc_id long, score double")
