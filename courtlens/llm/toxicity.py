"""Toxic passages found by a small recurrent network.

A text is read in overlapping windows of words.  Each word enters as a vector of its own and one of its
characters, summed over its short runs of letters, so that unknown words resemble known ones.  Both start
from how much likelier toxic texts have the word or run.  A gated recurrent layer reads the window forwards,
another one backwards; attention weighs their states, and a logistic output judges the weighted mean.  A text
is as toxic as its worst window.

Labels are known for whole texts only.  So training first takes random windows, then the ones that the
network itself holds to be worst: in a toxic text they hold the cause, in a clean one a false alarm.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.shingles import place_weights
from courtlens.session import ship_package

WINDOW, STEP = 32, 16  # words
SAMPLE, LONGEST = 4000, 200_000  # labelled texts learned from, at most, and their code points
PASSES, RANDOM_PASSES, LOOKED_AT, BATCH, RATE = 6, 1, 24, 64, 0.01
FAMILIAR = 5  # texts that a word or run must occur in to have a vector
FAINT, SLOW = 0.1, 0.1  # the vectors' random start, and their learning rate against the network's
RUN, INPUT, STATES = 6, 8, 16  # bytes in a run of letters
_BLOCK_BYTES, _WINDOWS_AT_ONCE, _SEED = 1_000_000, 512, 3

# Letters of all scripts, A-Z lower-cased; everything else in ASCII stands between words.
_LETTERS = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)
_MIX = np.random.Generator(np.random.PCG64(4)).integers(1, 2**63, 257, dtype=np.uint64) * 2 + 1


class Words(NamedTuple):
    """Distinct words: a hash of each ``word``, and ``count`` of the ``runs`` of letters from ``first`` on.  When
    looked up, both are rows of the embedding tables."""

    word: np.ndarray
    runs: np.ndarray
    first: np.ndarray
    count: np.ndarray


def read_words(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the number of each word in order, and how many each text has."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = _LETTERS[np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)]
    inside = data > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    length = ends - starts
    at = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())  # of every letter
    mixed = _MIX[data[at]] * place_weights(int(length.max(initial=1)))[at - np.repeat(starts, length)]
    hashes = np.add.reduceat(mixed, np.cumsum(length) - length) * _MIX[256] if len(starts) else np.zeros(0, np.uint64)
    hashes, one, number = np.unique(hashes, return_index=True, return_inverse=True)
    count = length[one]
    at = np.repeat(starts[one] - np.cumsum(count) + count, count) + np.arange(count.sum())
    runs, going = data[at - 1].astype(np.uint64), np.ones(len(at), bool)
    for i in range(RUN - 1):  # from the letter before each letter to the word's end at most
        letter = data[np.minimum(at + i, len(data) - 1)]
        going = going & (letter > 0)
        runs = runs << np.uint64(8) | np.where(going, letter, 0).astype(np.uint64)
    return Words(hashes, runs, np.cumsum(count) - count, count), number, per_text


def _rows(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of ``values`` among the sorted ``known`` ones; all others share the row after the last."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, len(known))


def look_up(words: Words, weights: dict) -> Words:
    return words._replace(word=_rows(weights["known_words"], words.word), runs=_rows(weights["known_runs"], words.runs))


def new_weights(words: int, runs: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(_SEED)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return {"words": draw(FAINT, words + 1, INPUT), "runs": draw(FAINT, runs + 1, INPUT),
            "enter": draw(0.3, 2 * INPUT, 6 * STATES), "shift": np.zeros(6 * STATES, np.float32),
            "ahead": draw(0.25, STATES, 3 * STATES), "back": draw(0.25, STATES, 3 * STATES),
            "heed": draw(0.3, 2 * STATES), "judge": draw(0.3, 2 * STATES), "bias": np.zeros(1, np.float32)}


def _inputs(weights: dict, words: Words) -> np.ndarray:
    runs = np.add.reduceat(weights["runs"][words.runs], words.first, axis=0) if len(words.first) else np.zeros((0, INPUT), np.float32)
    return np.concatenate([weights["words"][words.word], runs / np.sqrt(words.count)[:, None].astype(np.float32)], axis=1)


def _some(words: Words, chosen: np.ndarray) -> Words:
    count = words.count[chosen]
    first = np.cumsum(count) - count
    return Words(words.word[chosen], words.runs[np.repeat(words.first[chosen] - first, count) + np.arange(count.sum())], first, count)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _recur(gates: np.ndarray, held: np.ndarray, recurrent: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States after each step of (steps, windows, 3 * STATES) gate inputs; where nothing is held they stay."""
    state, states = np.zeros((gates.shape[1], STATES), np.float32), np.empty((*gates.shape[:2], STATES), np.float32)
    for step in range(len(gates)):
        own = state @ recurrent
        both = _sigmoid(gates[step, :, :2 * STATES] + own[:, :2 * STATES])
        update, reset = both[:, :STATES] * held[step, :, None], both[:, STATES:]
        new = np.tanh(gates[step, :, 2 * STATES:] + reset * own[:, 2 * STATES:])
        if kept is not None:
            kept.append((state, both[:, :STATES], reset, new, own[:, 2 * STATES:]))
        state = state + update * (new - state)
        states[step] = state
    return states


def _recur_back(change: np.ndarray, held: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``recurrent``, from those of the states."""
    gates, total = np.empty((*change.shape[:2], 3 * STATES), np.float32), np.zeros_like(recurrent)
    later = np.zeros(change.shape[1:], np.float32)
    for step in range(len(change) - 1, -1, -1):
        later = later + change[step]
        state, update, reset, new, own = kept[step]
        there = held[step, :, None]
        into = later * update * there * (1 - new * new)
        gate = np.concatenate([later * there * (new - state) * update * (1 - update), into * own * reset * (1 - reset)], axis=1)
        gates[step] = np.concatenate([gate, into], axis=1)
        inner = np.concatenate([gate, into * reset], axis=1)
        total += state.T @ inner
        later = later * (1 - update * there) + inner @ recurrent.T
    return gates, total


def _attend(states: np.ndarray, held: np.ndarray, weights: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention of each step, the weighted mean of the states, and the log-odds of each window."""
    heed = np.where(held > 0, states @ weights["heed"], -np.inf)
    heed = np.exp(heed - np.maximum(heed.max(axis=0), -1e30))
    heed /= np.maximum(heed.sum(axis=0), 1e-30)
    mean = np.einsum("tb,tbh->bh", heed, states)
    return heed, mean, mean @ weights["judge"] + weights["bias"][0]


def _judge(gates: np.ndarray, held: np.ndarray, weights: dict) -> np.ndarray:
    ahead = _recur(gates[:, :, :3 * STATES], held, weights["ahead"])
    back = _recur(gates[::-1, :, 3 * STATES:], held[::-1], weights["back"])[::-1]
    return _attend(np.concatenate([ahead, back], axis=2), held, weights)[2]


def gradients(weights: dict, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy over ``windows`` (steps, windows) of word numbers, -1 where there is none."""
    held = (windows >= 0).astype(np.float32)
    used, place = np.unique(windows, return_inverse=True)
    own = _some(words, np.maximum(used, 0))
    inputs = _inputs(weights, own)
    gates = (inputs @ weights["enter"] + weights["shift"])[place.reshape(windows.shape)]
    kept_ahead, kept_back = [], []
    ahead = _recur(gates[:, :, :3 * STATES], held, weights["ahead"], kept_ahead)
    back = _recur(gates[::-1, :, 3 * STATES:], held[::-1], weights["back"], kept_back)[::-1]
    states = np.concatenate([ahead, back], axis=2)
    heed, mean, odds = _attend(states, held, weights)
    wrong = (_sigmoid(odds) - labels).astype(np.float32) / len(labels)
    to_mean = wrong[:, None] * weights["judge"]
    through = np.einsum("tbh,bh->tb", states, to_mean)
    to_heed = heed * (through - (heed * through).sum(axis=0))
    change = heed[:, :, None] * to_mean + to_heed[:, :, None] * weights["heed"]
    gates_ahead, recur_ahead = _recur_back(change[:, :, :STATES], held, weights["ahead"], kept_ahead)
    gates_back, recur_back = _recur_back(change[::-1, :, STATES:], held[::-1], weights["back"], kept_back)
    by_place = np.zeros((len(used), 6 * STATES), np.float32)
    np.add.at(by_place, place.ravel(), np.concatenate([gates_ahead, gates_back[::-1]], axis=2).reshape(-1, 6 * STATES))
    to_inputs = by_place @ weights["enter"].T
    out = {"enter": inputs.T @ by_place, "shift": by_place.sum(axis=0), "ahead": recur_ahead, "back": recur_back,
           "heed": np.einsum("tb,tbh->h", to_heed, states), "judge": wrong @ mean, "bias": wrong.sum(keepdims=True),
           "words": np.zeros_like(weights["words"]), "runs": np.zeros_like(weights["runs"])}
    np.add.at(out["words"], own.word, to_inputs[:, :INPUT])
    np.add.at(out["runs"], own.runs, np.repeat(to_inputs[:, INPUT:] / np.sqrt(own.count)[:, None], own.count, axis=0))
    return out


def window_starts(words: int) -> np.ndarray:
    """Where windows begin in a text: every ``STEP`` words, the last one at the text's end."""
    return np.append(np.arange(0, max(0, words - WINDOW), STEP), max(0, words - WINDOW))


def _windows(number: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word numbers (steps, windows) from ``starts`` on, -1 beyond ``ends``."""
    at = starts + np.arange(WINDOW)[:, None]
    return np.where(at < ends, np.append(number, -1)[np.minimum(at, len(number))], -1)


def _odds(weights: dict, gates: np.ndarray, number: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-odds of each window, for the gate inputs of all distinct words."""
    odds = []
    for i in range(0, len(starts), _WINDOWS_AT_ONCE):
        windows = _windows(number, starts[i:i + _WINDOWS_AT_ONCE], ends[i:i + _WINDOWS_AT_ONCE])
        odds.append(_judge(gates[windows], (windows >= 0).astype(np.float32), weights))
    return np.concatenate(odds)


def _gates(weights: dict, words: Words) -> np.ndarray:
    gates = _inputs(weights, words) @ weights["enter"] + weights["shift"]
    return np.concatenate([gates, np.zeros((1, 6 * STATES), np.float32)])  # -1: no word


def _telling(item: np.ndarray, text: np.ndarray, target: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For distinct (item, text) pairs: whether enough texts have an item to learn from it, as one of few texts tells
    only which texts they are, and how much likelier toxic texts have it than clean ones, as smoothed log-odds."""
    toxic, clean = (np.bincount(item[target[text] == label], minlength=size) for label in (1, 0))
    odds = np.log((toxic + 1) / (target.sum() + 2) * (len(target) - target.sum() + 2) / (clean + 1))
    return toxic + clean >= FAMILIAR, odds.astype(np.float32)


def train(texts: list[str], labels: list[int], passes: int = PASSES) -> dict[str, np.ndarray]:
    """Learn from texts with labels 0 and 1."""
    rng = np.random.default_rng(_SEED)
    words, number, per_text = read_words(texts)
    ends, target = np.cumsum(per_text), np.array(labels, np.float32)
    share = np.clip(target.mean() if len(target) else 0.5, 0.01, 0.99)
    pairs = np.unique(number * len(texts) + np.repeat(np.arange(len(texts)), per_text))
    word, text = np.divmod(pairs, max(1, len(texts)))
    familiar, telling = _telling(word, text, target, len(words.word))
    runs, run = np.unique(words.runs, return_inverse=True)
    own = _some(words._replace(runs=run), word)
    run, text = np.divmod(np.unique(own.runs * len(texts) + np.repeat(text, own.count)), max(1, len(texts)))
    familiar_runs, telling_runs = _telling(run, text, target, len(runs))
    weights = new_weights(familiar.sum(), familiar_runs.sum())
    known = {"known_words": words.word[familiar], "known_runs": runs[familiar_runs]}
    words = look_up(words, known)
    weights["words"][:, 0], weights["runs"][:, 0] = np.append(telling[familiar], 0), np.append(telling_runs[familiar_runs], 0)
    weights["words"][-1] = weights["runs"][-1] = 0
    weights["bias"][0] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        return weights | {"judge": np.zeros_like(weights["judge"])} | known
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    starts_of = [window_starts(n) + end - n for n, end in zip(per_text.tolist(), ends.tolist())]
    step = 0
    for turn in range(passes):
        looked_at = [s if len(s) <= LOOKED_AT else rng.choice(s, LOOKED_AT, replace=False) for s in starts_of]
        text = np.repeat(np.arange(len(texts)), [len(s) for s in looked_at])
        starts = np.concatenate(looked_at)
        if turn < RANDOM_PASSES:
            order = rng.permutation(len(starts))
            order = order[np.argsort(text[order], kind="stable")]
        else:
            odds = _odds(weights, _gates(weights, words), number, starts, ends[text])
            order = np.lexsort((-odds, text))
        nth = np.arange(len(order)) - np.searchsorted(text, text)
        chosen = rng.permutation(order[nth < (4 if turn < RANDOM_PASSES else 1)])
        for i in range(0, len(chosen), BATCH):
            batch = chosen[i:i + BATCH]
            step += 1
            rate = RATE * (1 - 0.9 * turn / passes) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            slopes = gradients(weights, words, _windows(number, starts[batch], ends[text[batch]]), target[text[batch]])
            slopes["words"][-1] = slopes["runs"][-1] = 0
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weights[name] -= (rate * SLOW if name in ("words", "runs") else rate) * mean / (np.sqrt(square) + 1e-7)
    return weights | known


def score(texts: list[str], weights: dict[str, np.ndarray]) -> np.ndarray:
    """The chance that each text is toxic: that of its worst window.  A text without words has the bias alone."""
    scores, start = [np.zeros(0)], 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= _BLOCK_BYTES):
            size += len(texts[end])
            end += 1
        words, number, per_text = read_words(texts[start:end])
        words = look_up(words, weights)
        ends = np.cumsum(per_text)
        starts = [window_starts(n) + e - n for n, e in zip(per_text.tolist(), ends.tolist())]
        counts = np.array([len(s) for s in starts])
        odds = _odds(weights, _gates(weights, words), number, np.concatenate(starts), np.repeat(ends, counts))
        scores.append(np.maximum.reduceat(odds, np.cumsum(counts) - counts))
        start = end
    return _sigmoid(np.concatenate(scores).astype(np.float64))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, longest: int = LONGEST) -> dict[str, np.ndarray]:
    """Weights for ``score_documents``, learned from up to ``size`` labelled texts of up to ``longest`` code
    points, half of them toxic if there are as many.  Labels other than 0 and 1 are left out."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).where("label in (0, 1) and doc_id is not null")
    # The smallest hashed ids, so that the choice doesn't depend on partitions.
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for label in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.char_length("text") <= longest)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["label"]))
    return train([r["text"] for r in rows], [int(r["label"]) for r in rows])


def score_documents(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every document; NULL texts count as empty."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(weights)  # under two megabytes

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score([t or "" for t in batch.column(1).to_pylist()], model.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, "doc_id long, score double")
