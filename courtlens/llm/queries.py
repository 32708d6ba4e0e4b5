"""The text operators applied to whole tables.  Each query takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import (articles, bpe, fingerprints, lexical_search, near_duplicates, packing, personal_data,
                           quality_model, quality_rules, token_shards, toxicity, warc)
from courtlens.llm.storage import stored, table, vocabulary_path

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document's fingerprint contains it in an edited copy and in the next document."""
    return fingerprints.fingerprint_documents(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four in five of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=4)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extract_articles(table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digest_encodings(table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, by a model that never saw a third of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality_model.learn_quality(docs, labels.where(~quality_model.held_out()))
    return quality_model.score_documents(docs, *model).select(
        "doc_id", F.coalesce(quality_model.held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("strict").cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from normalised web archives."""
    written = warc.write_archives(warc.mark_revisits(table(spark, data_dir, "pages")))
    return warc.read_archives(warc.normalise_archives(written)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY))
    summed = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack_pieces(summed)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, read back from its shard files."""
    return token_shards.read_token_shards(token_shards.write_token_shards(
        table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY)))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    index = lexical_search.build_index(table(spark, data_dir, "documents"))
    return lexical_search.search(index, table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a network that never saw a fifth of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    weights = toxicity.learn_toxicity(docs, labels.where(~toxicity.held_out()))
    return toxicity.score_documents(docs, weights).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
