"""Fingerprints, near duplicates, quality and personal data, against plain versions of each rule.
All texts here are made up for the tests."""

import random
import re
import zlib
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from courtlens.llm import fingerprints, near_duplicates, personal_data, quality_model, quality_rules
from courtlens.llm.storage import table

DOCS = "doc_id long, text string, lang string, digest string, label int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "en", "x", 1) for i, t in enumerate(texts)], DOCS)


def prose(seed, words):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(4000)}" for _ in range(words)]


def test_fingerprints_compare_documents_in_id_order(spark):
    long = " ".join(prose(1, 900))
    texts = ["", long, long, "x " + long, None, "é" * 700, "short", long[::-1]]
    rows = sorted(fingerprints.fingerprint_documents(docs_of(spark, texts, 5)).collect(), key=lambda r: r["doc_id"])
    texts = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        following, half = texts[(i + 1) % len(texts)], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] and rows[1]["near_next"] == 1
    assert rows[2]["near_next"] > 0.97  # an insertion moves few cuts
    assert rows[0]["near_next"] == 0 and rows[6]["near_next"] == 0 and 0.4 < rows[7]["near_edited"] < 0.6


def test_fingerprints_of_few_rows_and_repeated_ids(spark):
    assert fingerprints.fingerprint_documents(docs_of(spark, [])).count() == 0
    one = fingerprints.fingerprint_documents(docs_of(spark, ["alone in the table"])).collect()
    assert len(one) == 1 and one[0]["near_next"] == 1
    same = spark.createDataFrame([(3, t, None, None, None) for t in "abcd"] + [(None, "e", None, None, None)], DOCS)
    assert fingerprints.fingerprint_documents(same).count() == 5


def brute_components(texts, words, similarity):
    sets = []
    for text in texts:
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= round(100 * similarity) * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    rng = random.Random(words)
    passage, texts = prose(2, 60), ["", None, " \n ", "One two", "one TWO", "one two three"]
    for seed in range(12):  # small groups of copies, more and less alike
        base = prose(seed + 10, rng.choice([8, 40, 200]))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    for _ in range(70):  # one large group of near copies, and a passage that unlike texts share
        copy = prose(99, 90)
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(90)] = f"edit{rng.randrange(10**6)}"
        texts += [" ".join(copy), " ".join(passage + prose(rng.random(), rng.randrange(3, 90)))]
    rows = near_duplicates.near_duplicates(docs_of(spark, texts), words=words).collect()
    got = [(r["n_shingles"], r["component_id"]) for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert got == brute_components(texts, words, 0.8)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_of_repeated_ids_and_alike_hashes(spark):
    one, two = prose(7, 60), prose(8, 60)
    rows = [(1, " ".join(one)), (1, " ".join(two)), (2, " ".join(one[:-1])), (3, " ".join(two[:-1])), (4, "alone")]
    # The Thue-Morse sequence and its inverse: polynomial hashes can't tell them apart.
    rows += [(5, "".join("ab"[i.bit_count() % 2] for i in range(1024))), (6, "".join("ba"[i.bit_count() % 2] for i in range(1024)))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)]


def test_near_duplicates_of_empty_table(spark):
    assert near_duplicates.near_duplicates(docs_of(spark, [])).count() == 0


def test_quality_counts_match_plain_counting(spark, small_dir):
    odd = ["", None, "a", "x " * 9, "a b c d e f g h " * 3, "one\none\n\n\n two \n two ", "#$ |<>| *%&", "a\tb\x0bc\xa0d"]
    real = [r["text"] for r in table(spark, small_dir, "documents").collect()]
    rows = sorted(quality_rules.judge_quality(docs_of(spark, odd + real)).collect(), key=lambda r: r["doc_id"])
    for row, text in zip(rows, odd + real, strict=True):
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        starts = {}
        for i in range(len(words) - 7):
            starts.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {i + k for at in starts.values() if len(at) > 1 for i in at for k in range(8)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row["base_failed"] and row["kept"])
    assert quality_rules.judge_quality(docs_of(spark, [])).count() == 0


def test_quality_rules_agree_with_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    judged = quality_rules.judge_quality(table(spark, folder, "documents")).join(table(spark, folder, "labels"), "doc_id")
    rows = judged.where("not base_failed").select("kept", "quality").collect()
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.98
    assert np.mean([r["kept"] for r in rows if r["quality"] == 0]) < 0.3


def test_quality_model_on_held_out_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_model.learn_quality(docs, labels.where(~quality_model.held_out()))
    rows = quality_model.score_documents(docs, *model).join(labels, "doc_id").collect()
    rows = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in rows]) > 0.95
    odd = quality_model.score_documents(docs_of(spark, [None, "", "x" * 400_000]), *model).collect()
    assert len(odd) == 3 and all(0 <= r["score"] <= 1 for r in odd)


def test_score_does_not_depend_on_neighbours():
    weights = np.random.default_rng(2).normal(size=quality_model.ROWS).astype(np.float32)
    texts = ["a b b c", "", "xyz", "some more words here", "é"]
    together = quality_model.score(texts, weights, 0.1)
    assert np.allclose(together, [quality_model.score([t], weights, 0.1)[0] for t in texts])


STRICT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 16 <= len(digits) <= 19 and personal_data.luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 8 <= len(digits) <= 15),
}


def test_strict_spans_match_the_patterns(spark, small_dir):
    odd = ["a@b.c%d@e.f x@y @z.q a@b@c.d", "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3 0001.02.3.0255", "+1 (2) 3-4.5 678 9 +12", "4111 1111 1111 1111 5",
           "a.b@c..d @@ x@-.-", "4111-1111-1111-1111", "9" * 5000, "", "é 7.7.7.7 ü a@b.de"]
    for text in odd + [r["text"] or "" for r in table(spark, small_dir, "documents").collect()]:
        for kind, spans in personal_data.strict_spans(text).items():
            pattern, right = STRICT[kind]
            assert spans == [m.span() for m in re.finditer(pattern, text) if right(m[0], re.sub("[^0-9]", "", m[0]))], (kind, text[:80])


def test_trees_add_loosely_written_data_only():
    judge = personal_data.trained_judge()
    rows = personal_data.example_phrases(1500, seed=77)
    scores = judge[0].score(np.array([personal_data.describe(t, k, s) for t, k, s, _ in rows], float)) > [judge[1][k] for _, k, *_ in rows]
    truth = np.array([label for *_, label in rows], bool)
    assert scores[truth].mean() > 0.9 and scores[~truth].mean() < 0.01
    assert personal_data.redacted("call me (961) 555-6946 or ann.b@mail.org", judge) == "call me [phone] or [email]"
    assert personal_data.redacted("from 1939-1945, page 12-15 of 300", judge) == "from 1939-1945, page 12-15 of 300"


def test_loosely_written_addresses_are_told_from_prose():
    judge = personal_data.trained_judge()
    for text, redacted in [("ask ann at example.org for it", "ask [email] for it"), ("ann @ example.org", "[email]"),
                           ("mail ann@ example.org. Thanks a lot", "mail [email]. Thanks a lot"), ("ann (at) example.org", "[email]"),
                           ("Write to ann.b at mail.example.co.uk. It works", "Write to [email]. It works")]:
        assert personal_data.redacted(text, judge) == redacted
    for text in ["look at example.org", "We met at home. It was late", "We met at noon.It rained", "3 kg @ 12.50 each", "look at the dot com bubble"]:
        assert personal_data.redacted(text, judge) == text
    kinds = {(kind, label) for _, kind, _, label in personal_data.example_phrases(400, seed=5)}
    assert kinds == {(kind, label) for kind in personal_data.KINDS for label in (0, 1)}


def test_sentences_written_by_hand():
    # Made-up people, numbers and addresses; no generator of examples had a part in these sentences.
    judge = personal_data.trained_judge()
    for text, redacted in [
            ("The server 192[.]168[.]7[.]20 was down again.", "The server [ip] was down again."), ("ping 10 dot 0 dot 12 dot 7 please", "ping [ip] please"),
            ("He logged in from 2001:db8:85a3:1234::8a2e yesterday.", "He logged in from [ip] yesterday."), ("Our IP is 81(.)22(.)130(.)4, she wrote.", "Our IP is [ip], she wrote."),
            ("Write to ann at example dot org for details.", "Write to [email] for details."), ("bob.smith (at) mail (dot) example (dot) com", "[email]"),
            ("Call (212) 555-0188 after six.", "Call [phone] after six."), ("Telefon 030/555 1234 ab neun", "Telefon [phone] ab neun"),
            ("Visa 4111.1111.1111.1111 was charged", "Visa [card] was charged"), ("credit card 5500_0000_0000_0004", "credit card [card]")]:
        assert personal_data.redacted(text, judge) == redacted
    for text in ["The race began at 12:30:45 sharp.", "Use std::vector and a::b in C++.", "MAC 0a:1b:2c:3d:4e:5f is not an address.", "abc::def is a name",
                 "See section 1. 2. 3. 4 of the manual.", "on 12.10.2020 the pages 12-15 were lost", "order 1234-5678-1234-5678", "Ratio 3:2:1 of flour",
                 "Version 4 dot 2 is out, isbn 978-12-3456", "He won 6:4 3:6 7:5", "The end ::", "John 3:16:18 said"]:
        assert personal_data.redacted(text, judge) == text


def test_redaction_keeps_rows_and_columns(spark):
    docs = docs_of(spark, ["mail a@b.org", None, ""])
    rows = personal_data.redact(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["mail [email]", None, ""] and rows[0]["label"] == 1
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
