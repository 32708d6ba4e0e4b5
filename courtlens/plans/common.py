"""Loaders shared by the named queries: raw tables in, clean and enriched DataFrames out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlens.operators.clean import matches_clean, players_clean
from courtlens.operators.enrich import add_percentages, enrich
from courtlens.sources.tables import read_raw


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def clean_matches_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches_clean(raw(spark, data_dir, "match_results"))


def clean_players_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return players_clean(raw(spark, data_dir, "player_roster"))


def with_percentages_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matches plus the ten percentages: all the metrics need, without the summary."""
    return add_percentages(clean_matches_df(spark, data_dir))


def enriched_df(spark: SparkSession, data_dir: str, summarizer=None) -> DataFrame:
    return enrich(clean_matches_df(spark, data_dir), summarizer)
