"""Phrases in user questions that no synonym covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtlens.functions.text import fold
from courtlens.operators import questions as QN

LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def _starts(text: Column, before: Column) -> Column:
    """Where the pattern ``before`` finds a place in ``text``, counted in characters.

    The text is split at every place, so occurrences that overlap are all found.  A text must not begin
    with an occurrence, as no split happens there.
    """
    lengths = F.transform(F.split(text, before), F.length)
    ends = F.aggregate(lengths, F.array().cast("array<int>"),
                       lambda done, n: F.concat(done, F.array(n + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))
    return F.slice(ends, 1, F.size(ends) - 1)


def uncovered_words(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(text_id, words) with NULL in place of each word of ``texts.lt`` that lies inside a found phrase."""
    padded = texts.withColumn("lt", F.concat(F.lit(" "), "lt"))
    spans = (QN.phrase_matches(texts, phrases).join(phrases.select("phrase", "pattern"), "phrase").join(padded, "text_id")
             .select("text_id", F.col("plen"), F.explode(_starts(F.col("lt"), F.concat(F.lit("(?="), "pattern", F.lit(")")))).alias("start"))
             .groupBy("text_id").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("plen")).alias("end"))).alias("spans")))
    starts = _starts(F.col("lt"), F.lit(f"(?<!{LETTER_OR_DIGIT})(?={LETTER_OR_DIGIT})"))
    found = F.regexp_extract_all("lt", F.lit(f"{LETTER_OR_DIGIT}+"), F.lit(0))

    def word(pair: Column) -> Column:
        inside = F.exists("spans", lambda s: (s["start"] <= pair["start"]) & (pair["start"] + F.length(pair["word"]) <= s["end"]))
        return F.when(~F.coalesce(inside, F.lit(False)), pair["word"])

    placed = F.zip_with(starts, found, lambda start, text: F.struct(start.alias("start"), text.alias("word")))
    return padded.join(spans, "text_id", "left").select("text_id", F.transform(placed, word).alias("words"))


def synonym_gaps(messages: DataFrame, synonyms: DataFrame, max_words: int = 4) -> DataFrame:
    """Phrases of up to ``max_words`` neighbouring words that no synonym covers, with the questions that hold them.

    A word is covered where a synonym occurs as a whole phrase.  ``without_metric`` counts the questions in which
    no metric was recognised.  A question counts once per phrase, and equal texts are taken apart once.
    """
    questions = (messages.where((F.col("role") == "user") & F.col("content").isNotNull())
                 .select("conv_id", "turn", fold(F.col("content")).alias("lt")).withColumn("text_id", F.sha2("lt", 256)))
    words = uncovered_words(questions.select("text_id", "lt").dropDuplicates(["text_id"]), QN._phrases(QN.phrase_dictionary(synonyms)))
    run = lambda length: F.slice("words", F.col("place") + 1, length)
    phrases = (words.select("text_id", "words", F.posexplode("words").alias("place", "word")).where(F.col("word").isNotNull())
               .select("text_id", F.explode(F.array(*[
                   F.when((F.size(run(n)) == n) & F.forall(run(n), lambda w: w.isNotNull()), F.array_join(run(n), " "))
                   for n in range(1, max_words + 1)])).alias("phrase")).where(F.col("phrase").isNotNull()).distinct())
    metric = (QN.tag_question_terms(messages, synonyms).where(F.col("term_kind") == "metric").select("conv_id", "turn").distinct()
              .withColumn("metric", F.lit(True)))
    asked = questions.select("conv_id", "turn", "text_id").distinct().join(metric, ["conv_id", "turn"], "left")
    return (asked.join(phrases, "text_id").groupBy("phrase", "conv_id", "turn").agg(F.bool_or(F.col("metric").isNull()).alias("without"))
            .groupBy("phrase").agg(F.count("*").alias("questions"), F.count_if("without").alias("without_metric")))
