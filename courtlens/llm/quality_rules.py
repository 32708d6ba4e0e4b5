"""Rules that reject junk documents, written in DataFrame functions only.

Besides plain counts, two histograms describe a document: its classes of characters, and how often it
uses the commonest words of its language.  Their Jensen-Shannon distances from the language's usual
histograms show text that no one wrote to be read (shouting, tables, word lists, strewn signs) without
a rule for each kind.  What is usual is the median over all documents of the language, which copies
of one document cannot move while they are fewer than half.  Short texts vary more, so the limits
widen as texts get shorter, and texts below a minimum length are not judged by a histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words
# The commonest function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in that is was for it with".split(),
    "de": "der die und in den von zu das mit nicht des auf".split(),
    "fr": "de la le et les des en un du une que est".split(),
    "es": "de la que el en y a los se del las un".split(),
}
# Histograms are judged from this many characters or words on, and make up the usual ones from as many.
FEWEST_CHARS, FEWEST_WORDS = 200, 50
REFERENCE_WORDS = 100
# A distance may be up to `base + spread / sqrt(words)`.
CHAR_LIMIT, WORD_LIMIT = (0.10, 1.4), (0.12, 1.2)


def _length_of(pattern: str) -> Column:
    """Characters left when everything that ``pattern`` matches is taken out."""
    return F.char_length(F.regexp_replace("text", pattern, ""))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """``n_repeat_words``: words inside windows of eight that the text has twice or more."""
    hashed = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), (F.col("n_words") - WINDOW + 1).cast("int")), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    docs = hashed.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>"))).drop("hashes")
    # Equal windows stand side by side once sorted; texts without any skip the sort.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    docs = docs.withColumn("ordered", F.when(some, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("ordered", lambda w, i: (F.get("ordered", i - 1)["h"] == w["h"]) | F.coalesce(F.get("ordered", i + 1)["h"] == w["h"], F.lit(False)))
    docs = docs.drop("windows").withColumn("starts", F.sort_array(F.transform(twice, lambda w: w["i"])))
    fresh = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    return docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("ordered", "starts")


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text; NULL texts count as empty."""
    lists = F.create_map(*(x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))))
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns({
        "words": F.filter(F.split("text", SPACE), lambda w: w != ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "common": F.coalesce(F.try_element_at(lists, F.col("lang")), F.array().cast("array<string>"))})
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"), "n_chars": F.char_length("text").cast("long"),
        "word_chars": _length_of(SPACE).cast("long"), "n_symbols": _length_of(r"[^#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "upper": _length_of(r"\P{Lu}+"), "digits": _length_of(r"\P{Nd}+"), "signs": _length_of(r"[^\p{P}\p{S}]+"),
        "used": F.filter("words", lambda w: F.array_contains("common", w))}).drop("lines", "text")
    docs = _repeated_words(docs).drop("words")
    others = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("signs")
    chars = F.array(others, "upper", "digits", F.col("n_chars") - F.col("word_chars"), "n_symbols", F.col("signs") - F.col("n_symbols"))
    words = F.concat(F.transform("common", lambda c: F.size(F.filter("used", lambda w: w == c))), F.array(F.col("n_words") - F.size("used")))
    share = lambda counts, total: F.transform(counts, lambda c: F.coalesce(F.try_divide(c, total), F.lit(0.0)).cast("double"))
    return docs.select("doc_id", "lang", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       share(chars, F.col("n_chars")).alias("char_shares"), share(words, F.col("n_words")).alias("word_shares"))


def usual_histograms(measured: DataFrame) -> DataFrame:
    """Per language the median share of each class of characters and each common word."""
    sizes = {"char_shares": 6, "word_shares": 1 + max(map(len, COMMON_WORDS.values()))}
    medians = {name: F.array(*(F.coalesce(F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000), F.lit(0.0)) for i in range(size)))
               for name, size in sizes.items()}
    return (measured.where(F.col("n_words") >= REFERENCE_WORDS).groupBy("lang")
            .agg(medians["char_shares"].alias("usual_chars"), medians["word_shares"].alias("usual_words"))
            .withColumnRenamed("lang", "usual_lang"))


def distance(shares: str, usual: str) -> Column:
    """The Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing in common)."""
    total = F.aggregate(usual, F.lit(0.0), lambda a, b: a + b)  # medians need not add up to 1

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    parts = F.zip_with(shares, F.transform(usual, lambda u: u / total), lambda p, q: part(F.coalesce(p, F.lit(0.0)), F.coalesce(q, F.lit(0.0))))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, both distances, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows.  A language
    without long enough texts, or without a word list, has no usual histogram and rejects nothing by it.
    """
    measured = stored(measure(docs), "quality-measures")
    judged = measured.join(usual_histograms(measured), F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
    judged = judged.withColumns({
        "char_distance": F.when(F.col("n_chars") >= FEWEST_CHARS, distance("char_shares", "usual_chars")),
        "word_distance": F.when((F.col("n_words") >= FEWEST_WORDS) & (F.size("word_shares") > 1), distance("word_shares", "usual_words")),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))})
    limit = lambda base, spread: base + spread / F.sqrt(F.greatest("n_words", F.lit(1)))
    odd = (F.coalesce(F.col("char_distance") > limit(*CHAR_LIMIT), F.lit(False))
           | F.coalesce(F.col("word_distance") > limit(*WORD_LIMIT), F.lit(False)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~odd).alias("kept"), "char_distance", "word_distance")
