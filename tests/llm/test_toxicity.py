"""The recurrent network: gradients, windows and accuracy on labels it never saw."""

import zlib

import numpy as np

from courtlens.llm import toxicity
from courtlens.llm.queries import toxicity_scores
from courtlens.llm.storage import table


def test_gradients_match_small_steps():
    words, number, per_text = toxicity.read_words(["one two three four", "x y z", "a"])
    words = words._replace(word=np.arange(len(words.word)), runs=np.arange(len(words.runs)))
    weights = {name: w.astype(float) for name, w in toxicity.new_weights(len(words.word), len(words.runs)).items()}
    windows, labels = toxicity._windows(number, np.array([0, 4, 7]), np.cumsum(per_text))[:5], np.array([1.0, 0.0, 1.0])

    def loss():
        odds = toxicity._judge(toxicity._gates(weights, words)[windows], (windows >= 0).astype(float), weights)
        return np.mean(np.logaddexp(0, odds) - labels * odds)

    rng = np.random.default_rng(0)
    for name, slopes in toxicity.gradients(weights, words, windows, labels).items():
        for at in map(tuple, rng.permutation(np.argwhere(slopes))[:4]):
            before = weights[name][at]
            weights[name][at] = before + 1e-2
            above = loss()
            weights[name][at] = before - 1e-2
            below = loss()
            weights[name][at] = before
            assert abs((above - below) / 2e-2 - slopes[at]) < 1e-4, (name, at)


def test_windows_cover_every_word():
    for words in [0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 1000]:
        starts = toxicity.window_starts(words)
        assert {i for s in starts for i in range(s, min(words, s + toxicity.WINDOW))} == set(range(words))


# Made up for the test: harmless stand-ins for toxic words, one of them at a text's end.
def made_up(rng, toxic):
    words = [f"word{rng.integers(300)}" for _ in range(rng.integers(30, 400))]
    return " ".join(words + [["grumblefuss", "snarkwhistle"][rng.integers(2)] + "!"] * toxic)


def test_one_word_in_a_long_text_is_found():
    rng = np.random.default_rng(1)
    labels = (np.arange(240) % 3 == 0).astype(int).tolist()
    weights = toxicity.train([made_up(rng, label) for label in labels], labels)
    texts = [made_up(rng, label) for label in labels] + [" ".join(made_up(rng, 0) for _ in range(300)) + " Snarkwhistle"]
    scores = toxicity.score(texts, weights)
    assert np.mean((scores >= 0.5) == np.array(labels + [1])) > 0.97 and scores[-1] > 0.5
    alone = [toxicity.score([t], weights)[0] for t in texts[:9]]
    assert np.allclose(alone, scores[:9], atol=1e-4)
    assert toxicity.score(["", " ...", "x" * 300_000], weights).max() < 0.5 and len(toxicity.score([], weights)) == 0


def test_labels_of_one_kind_or_none():
    for texts, labels in [([], []), (["a b", ""], [0, 0])]:
        assert np.ptp(toxicity.score(["a", ""], toxicity.train(texts, labels))) < 1e-6


def test_accuracy_on_held_out_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    rows = toxicity_scores(spark, folder).join(table(spark, folder, "labels"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    rows = [r for r in rows if r["held_out"]]
    assert np.mean([r["predicted"] for r in rows if r["toxic"] == 1]) > 0.8
    assert np.mean([r["predicted"] for r in rows if r["toxic"] == 0]) < 0.02


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "a", 2), (1, "", 3)], "doc_id long, text string, score int")
    weights = toxicity.learn_toxicity(docs, spark.createDataFrame([(1, 0), (None, 1), (1, None), (1, 7)], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, weights).count() == 3
    assert toxicity.score_documents(docs.limit(0), weights).count() == 0
