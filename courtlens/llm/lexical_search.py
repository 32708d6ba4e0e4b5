"""Ranked word search over stored shards of an inverted index.

Every shard indexes some of the documents, so a very common word has one list per shard and no task
holds a whole one.  Lists are cut into blocks, each with the largest word count and the smallest document
in it.  A shard answers an item by MaxScore: lists that can't lift a document into the best ones even
together are not searched for new documents, and a document found in the others is dropped by the bounds
of its blocks in those lists, before they are decoded.  The shards' best documents are merged at the end.

A score is the sum over an item's distinct terms of ``weight * (10**9 * tf // (1000 * tf + 8 * m))``, with
``m`` from 10 to beyond 100 growing with the document's length, all in whole numbers.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens.llm.storage import stored
from courtlens.session import ship_package

SHARD_CHARS = 16_000_000  # bytes of text that one shard indexes, about
BLOCK = 128  # documents of a list that are compressed together
RANGE = 1024  # documents that a shard ranks at once
ITEMS_AT_ONCE = 256  # items that a task answers together
SMALL = 500_000  # terms of all items, at about 50 bytes, up to which the items' own index is broadcast

# Runs of ASCII letters and digits and of everything beyond ASCII.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One row per shard and term; the row without a term describes the shard's documents, in rank order of ids.
INDEX = "shard long, term string, df long, blocks binary, postings binary, ids array<long>, sizes array<int>"
# Of each block: last document, largest count, smallest document, end in the postings, bytes per gap and per count.
_LAST, _MOST, _FEWEST, _END, _GAP, _COUNT = range(6)


def _bytes_needed(values: np.ndarray) -> np.ndarray:
    return 1 + (values >= 1 << 8).astype(np.int32) + 2 * (values >= 1 << 16)


def _shard_rows(number: int, texts: list[bytes], ids: list[int | None]) -> pa.RecordBatch:
    """The index of some texts: their terms' lists, and the row that describes the documents."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    terms_of = [np.fromiter(map(numbers.__getitem__, _TERM.findall(text.lower())), np.int64) for text in texts]
    sizes = np.array([len(t) for t in terms_of], np.int64)
    by_id = sorted(np.flatnonzero(sizes).tolist(), key=lambda i: (ids[i] is None, ids[i] or 0))
    place = np.zeros(len(texts), np.int64)
    place[by_id] = np.arange(len(by_id))
    own = pa.array([ids[i] for i in by_id], pa.int64())
    long = sizes[by_id]
    keys, tf = np.unique(np.concatenate([t << 32 | p for t, p in zip(terms_of, place)]), return_counts=True)
    del terms_of
    term, doc = keys >> 32, keys & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(term, prepend=-1))  # of each term
    df = np.diff(np.append(first, len(term)))
    starts = np.flatnonzero((np.arange(len(term)) - np.repeat(first, df)) % BLOCK == 0)
    held = np.diff(np.append(starts, len(term)))
    gaps = np.diff(doc, prepend=0)
    gaps[first] = doc[first]
    most = np.maximum.reduceat(tf, starts)
    gap_bytes, count_bytes = _bytes_needed(np.maximum.reduceat(gaps, starts)), _bytes_needed(most)
    ends = np.cumsum(held * (gap_bytes + count_bytes))
    # Each block has all its gaps, then all its counts, in little-endian bytes.
    data = np.zeros(int(ends[-1]), np.uint8)
    within, begin = np.arange(len(term)) - np.repeat(starts, held), ends - held * (gap_bytes + count_bytes)
    for values, width, base in ((gaps, gap_bytes, begin), (tf, count_bytes, begin + held * gap_bytes)):
        width_of = np.repeat(width, held)
        at = np.repeat(base, held) + within * width_of
        for byte in range(4):
            wide = width_of > byte
            data[at[wide] + byte] = values[wide] >> 8 * byte & 255
    term_block = np.searchsorted(starts, first)
    offsets = begin[term_block]
    blocks = np.empty((len(starts), 6), np.int32)
    blocks[:, _LAST], blocks[:, _MOST], blocks[:, _FEWEST] = doc[starts + held - 1], most, np.minimum.reduceat(long[doc], starts)
    blocks[:, _END] = ends - np.repeat(offsets, np.diff(np.append(term_block, len(starts))))
    blocks[:, _GAP], blocks[:, _COUNT] = gap_bytes, count_bytes
    nothing = pa.nulls(len(first), pa.list_(pa.int64())), pa.nulls(len(first), pa.list_(pa.int32()))
    columns = [pa.array(np.full(len(first), number)), pa.array(list(numbers), pa.binary()).cast(pa.string()), pa.array(df, pa.int64()),
               _slices(blocks.tobytes(), np.append(term_block, len(starts)) * blocks.itemsize * 6), _slices(data.tobytes(), np.append(offsets, len(data))), *nothing]
    about = [pa.array([number], pa.int64()), pa.array([None], pa.string()), pa.array([len(own)], pa.int64()), pa.array([None], pa.binary()),
             pa.array([None], pa.binary()), pa.ListArray.from_arrays([0, len(own)], own), pa.ListArray.from_arrays([0, len(own)], pa.array(long, pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]) for a, b in zip(about, columns)],
                                      ["shard", "term", "df", "blocks", "postings", "ids", "sizes"])


def _slices(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data)])


def build_index(docs: DataFrame, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """An inverted index of all ``docs`` (``doc_id``, ``text``), written to the shared folder.

    Terms are runs of letters and digits, A-Z lower-cased.  Texts without any, and NULL texts, are not
    indexed.  Repeated ids are documents of their own; those without an id rank after the others.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids, size, number = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if text and _TERM.search(text):
                    texts.append(text)
                    ids.append(doc_id)
                    size += len(text) + 50
                if size >= shard_chars:
                    yield from _in_parts(_shard_rows(number, texts, ids))
                    texts, ids, size, number = [], [], 0, number + 1
        if texts:
            yield from _in_parts(_shard_rows(number, texts, ids))

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, INDEX), "word-index")


def _in_parts(rows: pa.RecordBatch, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    for start in range(0, rows.num_rows, size):
        yield rows.slice(start, size)


class _List:
    """A term's documents in one shard."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, lengths: np.ndarray, scale):
        self.weight, self.postings, self.lengths = weight, postings, lengths
        self.blocks = np.frombuffer(blocks, np.int32).reshape(-1, 6)
        self.last = self.blocks[:, _LAST]
        self.bounds = self._score(self.blocks[:, _MOST].astype(np.int64), scale(self.blocks[:, _FEWEST].astype(np.int64)))
        self.bound = int(self.bounds.max())
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _score(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of block ``i``, and what the term adds to their scores."""
        if i not in self.decoded:
            _, _, _, end, gap, count_ = self.blocks[i].tolist()
            start = int(self.blocks[i - 1, _END]) if i else 0
            held = (end - start) // (gap + count_)
            docs = np.cumsum(_whole(self.postings[start:start + held * gap], gap)) + (int(self.last[i - 1]) if i else 0)
            tf = _whole(self.postings[start + held * gap:end], count_)
            self.decoded[i] = docs, self._score(tf, self.lengths[docs])
        return self.decoded[i]

    def between(self, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(int(np.searchsorted(self.last, start)), min(int(np.searchsorted(self.last, end)) + 1, len(self.last))):
            docs, scores = self.block(i)
            low, high = np.searchsorted(docs, (start, end))
            yield docs[low:high], scores[low:high]


def _whole(data: bytes, width: int) -> np.ndarray:
    """Little-endian whole numbers of ``width`` bytes."""
    parts = np.frombuffer(data, np.uint8).reshape(-1, width).astype(np.int64)
    return parts @ (1 << 8 * np.arange(width))


def _best(lists: list[_List], documents: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` best documents with a score above 0, by score and then by place, and their scores."""
    lists = sorted(lists, key=lambda x: x.bound)
    together = np.cumsum([x.bound for x in lists])
    docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for start in range(0, documents, RANGE):
        # Documents in none but the first lists can't score above the least that counts.
        optional = int(np.searchsorted(together, least, side="right"))
        if optional == len(lists):
            break
        total = np.zeros(RANGE, np.int64)
        for needed in lists[optional:]:
            for found, added in needed.between(start, start + RANGE):
                total[found - start] += added
        new = np.flatnonzero(total)
        own, new = total[new], new + start
        if optional and len(new):
            at = [np.searchsorted(x.last, new) for x in lists[:optional]]
            most = np.cumsum([np.append(x.bounds, 0)[i] for x, i in zip(lists, at)], axis=0)
            for i in range(optional - 1, -1, -1):
                hopeful = own + most[i] > least
                new, own, most = new[hopeful], own[hopeful], most[:, hopeful]
                at = [x[hopeful] for x in at[:i + 1]]
                for block in np.unique(at[i][at[i] < len(lists[i].last)]).tolist():
                    found, added = lists[i].block(block)
                    here = np.flatnonzero(at[i] == block)
                    place = np.minimum(np.searchsorted(found, new[here]), len(found) - 1)
                    own[here] += np.where(found[place] == new[here], added[place], 0)
        docs, scores = np.append(docs, new), np.append(scores, own)
        order = np.lexsort((docs, -scores))[:wanted]
        docs, scores = docs[order], scores[order]
        if len(docs) == wanted:
            least = int(scores[-1])
    above = scores > 0
    return docs[above], scores[above]


def _answer(documents: int, terms: int, wanted: int):
    """Answers a group of items from one shard; ``documents`` and ``terms`` count those of the whole table."""

    def scale(lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * documents // terms

    def answer(rows: pa.Table) -> pa.Table:
        whole = pc.is_null(rows["term"])
        about, lists = rows.filter(whole), defaultdict(list)
        lengths, ids = scale(about["sizes"][0].values.to_numpy().astype(np.int64)), about["ids"][0].values
        asked = rows.filter(pc.invert(whole))
        for weight, blocks, postings, items in zip(*(asked[c].to_pylist() for c in ("weight", "blocks", "postings", "items"))):
            own = _List(weight, blocks, postings, lengths, scale)
            for item in items:
                lists[item].append(own)
        found = [(item, *_best(own, len(lengths), wanted)) for item, own in lists.items()]
        docs = np.concatenate([np.zeros(0, np.int64), *(d for _, d, _ in found)])
        return pa.table([pa.array([item for item, d, _ in found for _ in range(len(d))], pa.int64()), ids.take(pa.array(docs)),
                         pa.array(np.concatenate([np.zeros(0, np.int64), *(s for *_, s in found)]))], ["item_id", "doc_id", "score"])

    return answer


def _asked_terms(items: DataFrame, lots: int) -> DataFrame:
    """The items' own inverted index: per term and lot of items, those that have it."""
    terms = F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(TERM_PATTERN), 0))
    return (items.select(F.col("item_id").cast("long").alias("item_id"), terms.alias("term")).distinct()
            .groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(lots)).alias("lot")).agg(F.collect_list(F.struct("item_id")).alias("items")))


def search(index: DataFrame, items: DataFrame, wanted: int = 10, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``wanted`` best documents of ``index`` for each of ``items`` (``item_id``, ``text``): ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``.

    Documents without any of an item's terms are no answer, so an item may have fewer or none.  Equal scores
    rank by ``doc_id``, NULL last.  Rows with the same item id are one item with the terms of all.
    """
    spark = index.sparkSession
    ship_package(spark)
    about = index.where("term is null")
    documents, terms = about.agg(F.sum("df"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    lots = max(1, math.ceil(items.select("item_id").distinct().count() / items_at_once))
    asked = stored(_asked_terms(items, lots), "asked-terms")
    small = F.broadcast if (asked.agg(F.sum(F.size("items"))).first()[0] or 0) <= SMALL else lambda df: df
    lists = index.where("term is not null").select("shard", "term", "df", "blocks", "postings")
    lists = stored(lists.join(small(asked.select("term").distinct()), "term", "left_semi"), "asked-lists")
    rarity = F.floor(1000 * F.log((2 * F.lit(documents or 0) + 2) / (2 * F.sum("df") + 1)))
    weights = lists.groupBy("term").agg(rarity.cast("long").alias("weight"))
    weighed = asked.join(weights, "term").withColumn("items", F.col("items.item_id"))
    rows = lists.drop("df").join(small(weighed), "term").withColumns({"ids": F.lit(None).cast("array<long>"), "sizes": F.lit(None).cast("array<int>")})
    every_lot = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long")))
    rows = rows.unionByName(about.select("shard", "term", "ids", "sizes", every_lot.alias("lot")), allowMissingColumns=True)
    found = rows.groupBy("shard", "lot").applyInArrow(_answer(documents or 0, terms or 1, wanted), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")
