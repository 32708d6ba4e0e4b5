"""Spelling variants: words one edit apart, and the far more frequent word that each is a variant of.

The vocabulary is sorted, so neighbouring words share prefixes, and a prefix's row of the edit matrix
serves all words that begin with it.  Only the three cells around the diagonal can hold values up to
one.  A range of words whose shared prefix is already more than one edit away is left as a whole.

Two words one edit apart are equal before the edit or after it.  So each word is dealt out by its first
half, and once more, written backwards, by its last; both times the edit lies beyond the dealt part, and
only words that share it are searched.  The parts are cut for the shorter length of a pair: a word of n
letters is dealt out for pairs with n and with n - 1 letters.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import stored
from courtlens.session import ship_package

SHORTEST = 7  # code points
TASK_WORDS = 100_000  # about as many dealt words are searched at once
ASKED_AT_ONCE = 10_000
_NEAR = "word string, near long, form_n long, form string"


def vocabulary(words: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words long and frequent enough."""
    return (words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def _dealt(words: DataFrame, shortest: int, task_words: int) -> DataFrame:
    """Each word once per part it is searched by: ``text`` (backwards for the last half), the ``shorter``
    length of the pairs, the length ``same`` of the part, and the search (``task``, ``lot``) it goes to.

    A part that very many words share is searched in several lots.  Each has all of its words, but
    looks up (``asked``) only its own share of them.
    """
    length = F.char_length("word")
    shorter = F.explode(F.filter(F.array(length - 1, length), lambda x: x >= shortest))
    half = (F.col("shorter") / 2).cast("int")
    ways = F.explode(F.array(F.struct(F.col("word").alias("text"), half.alias("same"), F.lit(False).alias("backwards")),
                             F.struct(F.reverse("word").alias("text"), (F.col("shorter") - half).alias("same"), F.lit(True).alias("backwards"))))
    rows = (words.withColumn("shorter", shorter).select("n", "shorter", ways.alias("way")).select("n", "shorter", "way.*")
            .withColumn("part", F.substr("text", F.lit(1), F.col("same"))))
    part = ["shorter", "backwards", "part"]
    crowded = rows.groupBy(*part).count().where(F.col("count") > task_words).select(
        *part, F.ceil(F.col("count") / task_words).cast("int").alias("lots"))
    lots = F.coalesce("lots", F.lit(1))
    return (rows.join(crowded, part, "left").withColumn("lot", F.explode(F.sequence(F.lit(0), lots - 1)))
            .withColumn("asked", F.pmod(F.hash("text"), lots) == F.col("lot")).drop("lots"))


def _shared_with_last(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first code points each row has in common with the row before."""
    shared, todo, depth = np.zeros(len(starts), np.int64), np.arange(1, len(starts)), 0
    while len(todo):
        todo = todo[(lengths[todo] > depth) & (lengths[todo - 1] > depth)]
        todo = todo[points[starts[todo] + depth] == points[starts[todo - 1] + depth]]
        depth += 1
        shared[todo] = depth
    return shared


def one_edit_apart(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, beyond: np.ndarray, same: np.ndarray,
                   asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked row, other row) that are one edit apart within their group of a sorted list.

    ``beyond`` says how many code points more than the group's ``same`` a row shares with the row before;
    it is negative for the first row of a group.
    """
    group = np.flatnonzero(beyond < 0)
    at = np.searchsorted(group, asked, side="right")
    low, high = group[at - 1], np.append(group, len(starts))[at]
    alone = high - low < 2
    one, low, high = asked[~alone], low[~alone], high[~alone]
    # Cells of the edit matrix below, on and above the diagonal, for the prefix that [low, high) shares.
    below, on, above = np.ones(len(one), np.int8), np.zeros(len(one), np.int8), np.ones(len(one), np.int8)
    found, step = [], 0
    while len(one):
        depth = same[one] + step
        ended = lengths[low] == depth  # the prefix itself, first of its range
        if ended.any():
            left = lengths[one] - depth
            edits = np.select([left == 0, left == 1, left == -1], [on, above, below], 2)
            hit = ended & (edits == 1)
            found.append((one[hit], low[hit]))
            low = low + ended
        # The range falls into one range per next code point.
        cuts = np.flatnonzero(beyond <= step)
        first, last = np.searchsorted(cuts, low, side="right"), np.searchsorted(cuts, high)
        parts = np.where(low < high, last - first + 1, 0)
        of = np.repeat(np.arange(len(one)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        cuts = np.append(cuts, len(starts))
        begin = np.where(nth == 0, low[of], cuts[first[of] + nth - 1])
        end = np.where(nth == parts[of] - 1, high[of], cuts[np.minimum(first[of] + nth, len(cuts) - 1)])
        one, low, high, depth = one[of], begin, end, depth[of]
        letter, own, size = points[starts[low] + depth], starts[one] + depth, lengths[one]
        new_below = np.minimum(below[of] + (points[own - 1] != letter), on[of] + 1)
        new_below[depth > size] = 2
        new_on = np.minimum(np.minimum(on[of] + (points[own] != letter), above[of] + 1), new_below + 1)
        new_on[depth + 1 > size] = 2
        new_above = np.minimum(above[of] + (points[own + 1] != letter), new_on + 1)
        new_above[depth + 2 > size] = 2
        near = (np.minimum(np.minimum(new_below, new_on), new_above) < 2) & ~((high - low == 1) & (low == one))
        one, low, high = one[near], low[near], high[near]
        below, on, above = (np.minimum(cell[near], 2).astype(np.int8) for cell in (new_below, new_on, new_above))
        step += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _search(rows: pa.Table) -> pa.Table:
    """Near words of the asked rows: their number and the most frequent one, for pairs found by this task."""
    rows = rows.sort_by([(c, "ascending") for c in ("shorter", "backwards", "lot", "text")])
    texts = rows["text"].to_pylist()
    shorter, n, same, lot = (rows[c].to_numpy().astype(np.int64) for c in ("shorter", "n", "same", "lot"))
    backwards, asked = (np.array(rows[c].to_pylist(), bool) for c in ("backwards", "asked"))
    points = np.frombuffer("".join([*texts, "\0\0"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    beyond = _shared_with_last(points, starts, lengths) - same
    for column in (shorter, backwards, lot):
        beyond[1:][column[1:] != column[:-1]] = -1
    beyond[0] = -1
    asked = np.flatnonzero(asked)
    pairs = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(asked), ASKED_AT_ONCE):
        pairs.append(np.stack(one_edit_apart(points, starts, lengths, beyond, same, asked[i:i + ASKED_AT_ONCE])))
    one, other = np.concatenate(pairs, axis=1)
    right = np.minimum(lengths[one], lengths[other]) == shorter[one]  # longer pairs have a group of their own
    one, other = one[right], other[right]
    # Pairs with equal first halves are found by those, so they are left out where last halves are searched.
    ends, half = starts + lengths - 1, shorter // 2
    kept, todo, depth = np.ones(len(one), bool), np.flatnonzero(backwards[one]), 0
    while len(todo):
        done = half[one[todo]] == depth
        kept[todo[done]] = False
        todo = todo[~done]
        todo = todo[points[ends[one[todo]] - depth] == points[ends[other[todo]] - depth]]
        depth += 1
    one, other = one[kept], other[kept]
    words = np.array([t[::-1] if b else t for t, b in zip(texts, backwards)], object)
    involved = np.unique(other)
    place = np.zeros(len(texts), np.int64)
    place[involved[pc.sort_indices(pa.array(words[involved], pa.string())).to_numpy()]] = np.arange(len(involved))
    order = np.lexsort((place[other], -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.r_[True, one[1:] != one[:-1]]) if len(one) else one
    return pa.table([pa.array(words[one[first]], pa.string()), pa.array(np.diff(np.append(first, len(one))), pa.int64()),
                     pa.array(n[other[first]], pa.int64()), pa.array(words[other[first]], pa.string())], ["word", "near", "form_n", "form"])


def near_words(words: DataFrame, shortest: int = SHORTEST, task_words: int = TASK_WORDS) -> DataFrame:
    """``word``, ``near`` (how many other words are one edit away), and the most frequent of them, ``form``
    with its ``form_n``; the first in code-point order of equally frequent ones.  Words without any have no row."""
    ship_package(words.sparkSession)
    tasks = math.ceil((4 * words.count() + 1) / task_words)
    dealt = _dealt(words, shortest, task_words)
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("shorter", "backwards", "part", "lot"), F.lit(tasks))).drop("part")
    found = dealt.groupBy("task").applyInArrow(_search, _NEAR)
    return (found.groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "near", (-F.col("best.n")).alias("form_n"), "best.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that its forms lead to.  Each pass doubles the steps followed; forms
    grow at least tenfold in frequency, so there are few."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        if new.where("moved").isEmpty():
            return new.drop("moved")
        roots = new.drop("moved")


def group_variants(words: DataFrame, word: Column | str = "word", shortest: int = SHORTEST, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (one row per occurrence) with the spelling it is a variant of.

    Returns ``word``, ``form`` (its near word of largest frequency, if at least ``ratio`` times its own, else
    NULL), ``root`` (where following forms ends; the word itself without a form), ``n`` (occurrences),
    ``n_near`` (words one inserted, deleted or replaced code point away) and ``form_n``.  Words with fewer than
    ``shortest`` code points or ``least`` occurrences, and NULLs, are left out; an empty table gives no rows.
    Words are compared as they are: fold letter case before.  ``ratio`` must be over 1.
    """
    word = F.col(word) if isinstance(word, str) else word
    known = stored(vocabulary(words.select(word.alias("word")), shortest, least), "vocabulary")
    near = near_words(known, shortest)
    enough = F.col("form_n") >= ratio * F.col("n")
    judged = stored(known.join(near, "word", "left").select(
        "word", F.when(enough, F.col("form")).alias("form"), "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("form_n")).alias("form_n")), "forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
