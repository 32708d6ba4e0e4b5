"""Near-duplicate documents from bottom-k sketches.

One hash function orders all shingles; a document's sketch keeps its smallest ones.  Documents with
equal shingle sets are first folded into one.  Inverted lists of the retained hashes then bring
together documents that share some of them; how much their sketches have in common estimates the
likeness of the sets, and pairs that may be alike are confirmed on the full sets.

A pair at the threshold shares so many retained hashes that it must share one of the rarer ones of
each document (with a five-sigma margin), so only those are listed.  Long lists, from large groups of
copies or passages that many documents quote, never become pairs of rows: their documents are
compared block by block inside tasks, which return only the links that join a group together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.shingles import shingle_sets
from courtlens.llm.storage import stored
from courtlens.session import ship_package

RETAINED = 32
LONG_LIST = 32
BLOCK = 1000  # documents of a long list's group that meet another block at once


def signatures(docs: DataFrame, words: int, retained: int = RETAINED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, a ``digest`` of the set, and its ``retained`` smallest hashes."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets([t or "" for t in batch.column(1).to_pylist()], words)
            sizes, digests, sketches = zip(*((len(s), xxhash.xxh3_128_digest(s.tobytes()), (s[:retained] >> np.uint64(1)).view(np.int64)) for s in sets)) \
                if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _least_shared(size: Column, similarity: float, retained: int) -> Column:
    """The fewest retained hashes that a set of ``size`` shares with any set alike."""
    least = F.least(F.lit(retained), F.ceil(size * similarity))
    spread = F.sqrt(F.greatest(F.lit(0.0), similarity * (1 - similarity) * least * (1 - least * similarity / size)))
    return F.when(size <= retained * similarity, F.ceil(size * similarity)).otherwise(
        F.greatest(F.lit(1), F.floor(similarity * least - 5 * spread)))


def inverted_lists(classes: DataFrame, similarity: float, retained: int = RETAINED) -> DataFrame:
    """``hash``, ``doc_id``, ``n_shingles``, ``sketch`` and the list's ``size``, for lists of two or more."""
    postings = classes.select("doc_id", F.explode("sketch").alias("hash"))
    sizes = postings.groupBy("hash").agg(F.count("*").alias("size")).where("size > 1")
    shared = (postings.join(sizes, "hash").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("size", "hash"))).alias("shared")))  # at most `retained`
    listed = F.size("sketch") - _least_shared(F.col("n_shingles"), similarity, retained) + 1 - (F.size("sketch") - F.size("shared"))
    rows = (classes.join(shared, "doc_id").withColumn("listed", listed.cast("int")).where("listed > 0")
            .select("doc_id", "n_shingles", "sketch", F.explode(F.slice("shared", F.lit(1), F.col("listed"))).alias("entry")))
    return rows.select("entry.hash", "doc_id", "n_shingles", "sketch", "entry.size")


def _alike_in_size(similarity: float) -> Column:
    return (F.col("a.n_shingles") >= similarity * F.col("b.n_shingles")) & (F.col("b.n_shingles") >= similarity * F.col("a.n_shingles"))


def _likeness_may_reach(similarity: float, retained: int) -> Column:
    """Whether the sketches of ``a`` and ``b`` allow this similarity of their sets.

    The smallest hashes of both sketches together are a random sample of the union; the share of them in
    both sets estimates the similarity.  Pairs up to five standard errors below stay.
    """
    sample = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, retained)
    size = F.size(sample)
    common = F.size(F.array_intersect(sample, F.array_intersect("a.sketch", "b.sketch")))
    return common >= similarity * size - 5 * F.sqrt(similarity * (1 - similarity) * size)


def candidate_pairs(lists: DataFrame, similarity: float, retained: int = RETAINED) -> DataFrame:
    """Distinct pairs from the short lists whose sketches may belong to sets alike."""
    short = lists.where(F.col("size") <= LONG_LIST)
    return (short.alias("a").join(short.alias("b"), (F.col("a.hash") == F.col("b.hash")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                                  & _alike_in_size(similarity) & _likeness_may_reach(similarity, retained))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, for every node of ``links`` (``a``, ``b``)."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = stored(lower.join(jump, "label", "left").select("node", "old", F.least("label", "next").alias("label")), "labels")
        if new.where("label < old").isEmpty():
            return new.select("node", F.col("label").alias("component"))
        labels = new.drop("old")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``doc_id`` and all shingles, as bytes, of the ``wanted`` sets, read from the documents that have them first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets([t or "" for t in batch.column(0).to_pylist()], words)]
            yield pa.RecordBatch.from_arrays([pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())],
                                             ["digest", "shingles"])

    own = docs.select(F.col(key).cast("long").alias("first_id"), F.col(text).alias("text")).join(wanted, "first_id", "left_semi")
    # An id may stand for several texts; the digest tells which of them is wanted.
    return (own.select("text").mapInArrow(pack, "digest binary, shingles binary").join(wanted.select("digest", "doc_id"), "digest")
            .select("doc_id", "shingles").dropDuplicates(["doc_id"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(common >= similarity * (len(one) + len(other) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(confirm, "a long, b long"))


def _block_links(similarity: float):
    """Compares the documents of two blocks and returns links that join them as all links would."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id").reset_index(drop=True)
        keys, home, first = rows["doc_id"].to_numpy(), rows["home"].to_numpy(), rows["one"].iat[0]
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        group, links = np.arange(len(sets)), []
        for i in np.flatnonzero(home == first).tolist():
            start, end = np.searchsorted(tokens, sets[i]), np.searchsorted(tokens, sets[i], side="right")
            width = end - start
            at = np.repeat(start - np.cumsum(width) + width, width) + np.arange(width.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            alike = common >= similarity * (sizes + sizes[i] - common) - 1e-9
            for j in np.flatnonzero(alike).tolist():
                if group[i] != group[j]:
                    links.append((keys[i], keys[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _long_list_links(lists: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links among documents that long lists bring together."""
    long = lists.where(F.col("size") > LONG_LIST)
    heads = long.groupBy("hash").agg(F.min("doc_id").alias("b"))
    groups = components(long.join(heads, "hash").select(F.col("doc_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    homes = groups.join(sizes, "component").withColumn("home", F.pmod(F.hash("node"), "blocks"))
    # Every block meets itself and each other block of its group once.
    meets = F.expr("transform(sequence(0, blocks - 1), i -> struct(least(i, home) as one, greatest(i, home) as other))")
    dealt = (homes.join(sets, F.col("node") == F.col("doc_id")).select("component", "home", "doc_id", "shingles", F.explode(meets).alias("meet"))
             .select("component", "home", "doc_id", "shingles", "meet.one", "meet.other"))
    return dealt.groupBy("component", "one", "other").applyInPandas(_block_links(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it is linked to, directly
    or through others) and ``kept`` (it is that document itself).

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``similarity``.  A text with fewer words is one shingle; one without words, or NULL, has none
    and is linked with nothing.  Rows with a NULL id stay alone with a NULL component and are kept.  Rows with
    the same id are documents of their own, each linked by its text.
    """
    signed = stored(signatures(docs, words, key=key, text=text), "signatures")
    some = signed.where("n_shingles > 0 and doc_id is not null")
    # Each distinct set gets a number, so that texts with the same id stay apart.
    classes = stored(some.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                                                F.first("sketch").alias("sketch"))
                     .withColumn("doc_id", F.monotonically_increasing_id()), "classes")
    lists = stored(inverted_lists(classes.drop("digest", "first_id"), similarity), "inverted-lists")
    pairs = stored(candidate_pairs(lists, similarity), "pairs")
    compared = (pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
                .union(lists.where(F.col("size") > LONG_LIST).select("doc_id")).distinct())
    wanted = stored(classes.select("digest", "first_id", "doc_id").join(compared, "doc_id", "left_semi"), "compared")
    sets = stored(_full_sets(docs, wanted, words, key, text), "shingle-sets")
    found = components(_confirmed(pairs, sets, similarity).union(_long_list_links(lists, sets, similarity)))
    linked = classes.join(found, classes.doc_id == found.node).select("digest", "first_id", "component")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.select("digest", "first_id").join(linked.join(smallest, "component").select("digest", "component_id"), "digest", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("component_id"))
    # Texts without shingles have one digest too, which no class has.
    component = F.coalesce("component_id", "doc_id")
    return (signed.drop("sketch").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
