"""Ranked search against scores of all documents.  All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from courtlens.llm import lexical_search
from courtlens.llm.storage import table

TERM = re.compile(lexical_search.TERM_PATTERN)


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(docs, items, wanted=10):
    """``docs``: (id, text) pairs; ``items``: texts by id."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    documents, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items.items():
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if df[t]}
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * documents // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t]), doc_id is None, doc_id or 0))
        best = sorted(s for s in scores if s[0] < 0)[:wanted]
        rows += [(item, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(best, 1)]
    return sorted(rows)


def ranked(index, spark, items, **options):
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return sorted(tuple(r) for r in lexical_search.search(index, asked, **options).collect())


@pytest.mark.parametrize("shard_chars,items_at_once", [(16_000_000, 256), (30_000, 4)])
def test_ranks_match_all_scores(spark, monkeypatch, shard_chars, items_at_once):
    monkeypatch.setattr(lexical_search, "RANGE", 100)
    rng = random.Random(3)
    words = [f"{'wörd' if i % 3 else 'Word'}{i}" for i in range(400)]
    chance = [1 / (i + 1) for i in range(400)]
    docs = [(i * 3, " ".join(rng.choices(words, chance, k=rng.choice([1, 5, 40, 300])))) for i in range(900)]
    docs += [(5, None), (7, ""), (8, "?! --"), (10, docs[0][1]), (11, docs[0][1]), (10, docs[4][1]), (13, "rare rare rare " + words[0]), (14, "x1 " * 70_000)]
    items = {i: ", ".join(rng.choices(words, chance, k=rng.choice([1, 3, 30]))) for i in range(12)}
    items |= {50: None, 51: "", 52: "unseen", 53: "RARE word0", 54: "x1", 55: docs[0][1]}
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), shard_chars)
    assert ranked(index, spark, items, items_at_once=items_at_once) == brute(docs, items)


def test_ranks_of_real_documents(spark, small_dir):
    docs = [(r["doc_id"], r["text"]) for r in table(spark, small_dir, "documents").collect()]
    items = {r["item_id"]: r["text"] for r in table(spark, small_dir, "benchmark").collect()}
    assert ranked(lexical_search.build_index(table(spark, small_dir, "documents")), spark, items) == brute(docs, items)


def test_odd_tables(spark):
    empty = lexical_search.build_index(spark.createDataFrame([], "doc_id long, text string"))
    assert ranked(empty, spark, {1: "a"}) == []
    one = lexical_search.build_index(spark.createDataFrame([("x", "a b", None, "t"), ("y", "b c", 4, "t")], "shard string, text string, doc_id long, term string"))
    assert [r[:3] for r in ranked(one, spark, {1: "a b", 2: "z"})] == [(1, 1, None), (1, 2, 4)]
    twice = spark.createDataFrame([(1, "a"), (1, "c"), (None, "c")], "item_id long, text string")
    assert {(r["item_id"], r["doc_id"]) for r in lexical_search.search(one, twice).collect()} == {(1, None), (1, 4), (None, 4)}


def test_documents_below_the_bounds_are_not_decoded():
    rng = np.random.default_rng(1)
    texts = [b"common " * int(n) + b"filler " * 60 for n in rng.integers(1, 4, 5000)]
    for i in range(20):
        texts[i] += b"telling telling"
    rows = lexical_search._shard_rows(0, texts, list(range(5000))).to_pylist()
    lengths = np.array(rows[0]["sizes"], np.int64)
    lists = [lexical_search._List({"common": 1, "telling": 6000}[r["term"]], r["blocks"], r["postings"], 10 + lengths, lambda n: 10 + n)
             for r in rows if r["term"] in ("common", "telling")]
    docs, _ = lexical_search._best(lists, 5000, 10)
    assert max(docs) < 20 and sum(len(x.decoded) for x in lists) < 12
