"""Stored summaries that break their instructions or contradict the match data they were written from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtlens.functions.scores import games, is_set, score_parts
from courtlens.operators.summary_store import PAIR


def _sets(prompt: Column) -> Column:
    """The sets in the last score line of a lower-cased prompt; none without such a line."""
    lines = F.filter(F.split(prompt, "\n"), lambda line: line.startswith("score:"))
    score = F.substring(F.coalesce(F.get(lines, F.size(lines) - 1), F.lit("score:")), 7, 2**31 - 1)
    return F.transform(F.filter(score_parts(score), is_set), games)


def _failed_checks() -> Column:
    summary, prompt = F.lower("match_summary"), F.lower("prompt")
    numbers = lambda text: F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))
    failed = {
        "several_paragraphs": F.regexp_replace(summary, r"^\s+|\s+$", "").contains("\n"),
        "unknown_number": F.size(F.array_except(numbers(summary), numbers(prompt))) > 0,
        "no_tie_break": summary.contains("tie-break") & ~F.arrays_overlap(_sets(prompt), F.array(F.lit("7-6"), F.lit("6-7"))),
        "not_five_sets": summary.contains("five-set") & (F.size(_sets(prompt)) != 5),
    }
    return F.filter(F.array(*[F.when(check, F.lit(name)) for name, check in failed.items()]), lambda name: name.isNotNull())


def check_summaries(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per stored summary and check that it fails.

    ``stored`` holds a summary per prompt hash and model; the prompts are those of the logged ``calls``.  A summary
    must be one paragraph, name no number that its prompt lacks, and mention a tie-break or five sets only if the
    score has them.
    """
    prompts = (calls.where(F.col("prompt").isNotNull()).select(F.sha2("prompt", 256).alias("prompt_hash"), "prompt")
               .dropDuplicates(["prompt_hash"]))
    return (stored.join(prompts, "prompt_hash")
            .select(*PAIR, F.explode(_failed_checks()).alias("failed_check"), "match_summary"))
