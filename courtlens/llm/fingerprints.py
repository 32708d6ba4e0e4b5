"""Document fingerprints by content-defined chunking.

A rolling gear hash over the UTF-8 bytes decides where a text is cut, so an insertion moves only the
cuts near it.  Cuts are normalised: rare before the usual chunk length, frequent after it.  A
fingerprint is the set of chunk digests with their lengths; the share of a text, by length, whose
chunks another text has too measures how far it is contained there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import partitions, range_of, range_starts
from courtlens.session import ship_package

SHORTEST, USUAL, LONGEST = 16, 32, 255  # bytes of a chunk
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)
_RARE, _FREQUENT = 2**16 // 64, 2**16 // 16  # hashes below these cut before and after the usual length
_LOWEST = -2**63


def cuts(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    gear = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):  # sums over the last 16 bytes, doubled step by step
        wider = gear.copy()
        wider[width:] += gear[:-width] << width
        gear = wider
    at = np.flatnonzero(gear < _FREQUENT)
    rare = (gear[at] < _RARE).tolist()
    ends, start = [], 0
    for place, often in zip((at + 1).tolist(), rare):
        while place - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if place - start >= (SHORTEST if often else USUAL):
            start = place
            ends.append(start)
    while len(data) - start > LONGEST:
        start += LONGEST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


def fingerprint(text: str) -> np.ndarray:
    """The distinct chunks of ``text``, sorted: 40 bits of digest, then 8 bits of length."""
    data = text.encode("utf-8", "replace")
    chunks, start = [], 0
    for end in cuts(data):
        chunks.append(xxhash.xxh64_intdigest(data[start:end]) >> 24 << 8 | (end - start))
        start = end
    return np.unique(np.array(chunks, np.uint64))


def as_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def containment(chunks: np.ndarray, others: np.ndarray) -> float:
    """The share of a text whose chunks another one has, by length; two empty texts are alike."""
    if not len(chunks) or not len(others):
        return float(len(chunks) == len(others))
    lengths = (chunks & np.uint64(255)).astype(np.int64)
    found = others[np.minimum(np.searchsorted(others, chunks), len(others) - 1)] == chunks
    return float(lengths[found].sum() / lengths.sum())


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint, compared with the next document's and with an edited copy's.

    Documents follow one another by ascending ``key``, and the first follows the last.  The edited
    copy has the last half of the text (rounded down) replaced by as many characters from the start
    of the next document, or by all of it.  NULL texts count as empty and NULL keys as the smallest;
    rows with equal keys follow one another by text.  Other columns are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST)).alias("place"))
    starts = range_starts(docs, "place", partitions(docs.sparkSession))
    if not starts:
        starts = [_LOWEST]
    parts = len(starts)
    own = docs.withColumn("part", range_of(F.col("place"), starts))
    # Each range also gets the first document of the next one, to end its chain.
    before = F.when(F.col("place").isin(starts), F.array("part", F.pmod(F.col("part") - 1, F.lit(parts))))
    dealt = (own.select("*", F.posexplode(F.coalesce(before, F.array("part"))).alias("ahead", "range"))
             .repartitionById(parts, F.col("range")).sortWithinPartitions("ahead", "place", "text"))
    return dealt.select("doc_id", "text", "ahead").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                  " near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, rows = None, []
    ended = False
    for batch in batches:
        for doc_id, text, ahead in zip(*(column.to_pylist() for column in batch.columns)):
            if ended:
                continue
            chunks = fingerprint(text)
            if last is not None:
                rows.append(_row(*last, text, chunks))
            last, ended = (doc_id, text, chunks), bool(ahead)
            if len(rows) == 1000:
                yield _batch(rows)
                rows = []
    if rows:
        yield _batch(rows)


def _row(doc_id: int | None, text: str, chunks: np.ndarray, following: str, next_chunks: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_chunks = fingerprint(edited)
    return (doc_id, len(text), sha256(edited.encode("utf-8", "replace")).hexdigest(), as_text(chunks), as_text(edited_chunks),
            containment(chunks, edited_chunks), containment(chunks, next_chunks))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
