"""A training corpus from raw documents: rules, classifier, near duplicates, personal data, packing.

Each stage takes what its predecessor kept; all but the last return the columns of ``documents``.
Every stage's result is written and read again, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import near_duplicates, packing, personal_data, quality_model, quality_rules
from courtlens.llm.queries import WORD_VOCABULARY
from courtlens.llm.storage import stored, table, vocabulary_path


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  Rows with a NULL id can't be named, so they stay."""
    rejected = quality_rules.judge_quality(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled raw documents, holds to be good."""
    labels = table(spark, data_dir, "labels").where(~quality_model.held_out())
    return quality_model.keep_good(docs, quality_model.learn_quality(table(spark, data_dir, "documents"), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four in five five-word shingles."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document: its token ids and its place in a training sequence."""
    return packing.pack_pieces(stored(packing.token_pieces(docs, vocabulary_path(WORD_VOCABULARY)), "token-pieces"))


STAGES = [
    ("quality rules", drop_junk),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
