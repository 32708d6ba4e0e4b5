"""The corpus pipeline from end to end."""

import corpus_pipeline
from courtlens.llm.storage import stored, table


def test_each_stage_takes_what_the_last_one_kept(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "test-stage")
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids
        if name in ("personal data", "packing"):
            assert kept == ids
        if name != "packing":
            assert docs.columns == columns
        ids = kept


def test_empty_corpus(spark, small_dir):
    docs = table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "test-stage")
    assert docs.count() == 0
