"""Spelling variants against a comparison of all pairs.  All words here are made up for the tests."""

import random
from collections import Counter

import pytest

from courtlens.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(words, shortest, least, ratio):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= shortest).items() if c >= least}
    rows = {}
    for word in n:
        near = [other for other in n if one_edit(word, other)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form = best if best and n[best] >= ratio * n[word] else None
        rows[word] = [form, None, n[word], len(near), n[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in rows.items()}


def found(spark, words, **options):
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return {r["word"]: tuple(r)[1:] for r in spelling.group_variants(df, **options).collect()}


def edited(rng, word, letters):
    i, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:i] + (rng.choice(letters) if kind else "") + word[i + (kind < 2):]


@pytest.mark.parametrize("shortest,letters", [(7, "abé"), (7, "abcdefghijÿ"), (1, "abc")])
def test_variants_match_all_pairs(spark, shortest, letters):
    rng = random.Random(shortest)
    base = ["".join(rng.choice(letters) for _ in range(rng.randrange(shortest, 14))) for _ in range(60)]
    words = [None, "", "short"]
    for word in base:
        words += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(6):
            one = edited(rng, word, letters)
            words += [one] * rng.choice([1, 2, 3, 25]) + [edited(rng, one or "a", letters)] * 2
    expected = brute(words, shortest, 2, 10)
    assert len(expected) > 100 or shortest == 1
    assert found(spark, words, shortest=shortest) == expected


def test_crowded_parts_are_searched_in_lots(spark):
    rng = random.Random(5)
    words = [f"commonbeginning{''.join(rng.choice('abc') for _ in range(6))}" for _ in range(300)] * 2
    known = spelling.vocabulary(spark.createDataFrame([(w,) for w in words], "word string"))
    rows = {r["word"]: (r["near"], r["form"]) for r in spelling.near_words(known, task_words=20).collect()}
    assert rows == {w: (r[3], min((o for o in set(words) if one_edit(w, o)), key=lambda o: (-words.count(o), o)))
                    for w, r in brute(words, 7, 2, 10).items() if r[3]}


def test_chains_lead_to_their_last_form(spark):
    words = ["aaaaaaaa"] * 2000 + ["aaaaaaab"] * 200 + ["aaaaaabb"] * 20 + ["aaaaabbb"] * 2
    rows = found(spark, words)
    assert {w: r[1] for w, r in rows.items()} == dict.fromkeys(set(words), "aaaaaaaa")
    assert rows["aaaaabbb"][0] == "aaaaaabb"


def test_odd_tables(spark):
    assert found(spark, []) == {} and found(spark, [None, "", "seldom used"]) == {}
    long = "x" * 50_000
    assert found(spark, [long, long, long + "y", long + "y"]) == {long: (None, long, 2, 1, None), long + "y": (None, long + "y", 2, 1, None)}
