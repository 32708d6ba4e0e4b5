"""Enrichment: ten per-match percentages, the summary prompt and the generated summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtlens.functions import stats as S

PERCENTAGE_COLUMNS = [
    "winner_first_serve_percentage", "winner_first_serve_win_percentage",
    "winner_second_serve_win_percentage", "loser_first_serve_percentage",
    "loser_first_serve_win_percentage", "loser_second_serve_win_percentage",
    "winner_break_point_conversion_rate", "loser_break_point_conversion_rate",
    "winner_break_point_save_percentage", "loser_break_point_save_percentage",
]


def percentage_columns() -> dict[str, Column]:
    """The ten percentages, 0-100, unrounded, by output name."""
    out: dict[str, Column] = {}
    for side in S.SIDES:
        out[f"{side}_first_serve_percentage"] = S.first_serve_percentage(side)
        out[f"{side}_first_serve_win_percentage"] = S.first_serve_win_percentage(side)
        out[f"{side}_second_serve_win_percentage"] = S.second_serve_win_percentage(side)
    for side in S.SIDES:
        out[f"{side}_break_point_conversion_rate"] = S.break_point_conversion_rate(side)
    for side in S.SIDES:
        out[f"{side}_break_point_save_percentage"] = S.break_point_save_percentage(side)
    return out


def add_percentages(clean: DataFrame) -> DataFrame:
    """Clean matches plus the ten percentages (52 columns)."""
    return clean.withColumns(percentage_columns())


def enrich(clean: DataFrame, summarizer=None) -> DataFrame:
    """Clean matches to the enriched table (53 columns): percentages, then ``match_summary``.

    ``summarizer`` is a :class:`courtlens.operators.summaries.Summarizer`; the default writes
    the paragraph with built-in string expressions.  Only rows with a non-NULL prompt are
    summarized; the others get NULL without a model call.
    """
    from courtlens.operators.summaries import TemplateSummarizer

    summarizer = summarizer or TemplateSummarizer()
    return summarizer.add_summaries(add_percentages(clean))
