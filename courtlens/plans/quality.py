"""Named data quality queries: the expectation report, its history and the offending rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtlens.operators import quality as Q
from courtlens.plans.common import clean_matches_df, clean_players_df
from courtlens.plans.sql_common import with_clean
from courtlens.session import run_dir


def dq_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.expectation_report(clean_matches_df(spark, data_dir), clean_players_df(spark, data_dir))


def dq_monitor_history(spark: SparkSession, data_dir: str, history_path: str | None = None,
                       measured_at: dt.datetime | None = None) -> DataFrame:
    """Measure the whole current clean tables once and append the run to the history table
    (a new history under the shared folder when none is named); returns the history."""
    history_path = history_path or run_dir(spark, "dq_history")
    Q.append_history(dq_expectation_report(spark, data_dir), history_path, measured_at)
    return spark.read.parquet(history_path)


def dq_violating_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.violating_rows(clean_matches_df(spark, data_dir), Q.MATCH_EXPECTATIONS, ["tournament_id", "match_id"])


def dq_violating_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.violating_rows(clean_players_df(spark, data_dir), Q.PLAYER_EXPECTATIONS, ["player_id", "hand"]) \
        .drop("expectation")


_MATCH_CHECKS_SQL = {
    "no_null_tournament_id": "tournament_id IS NULL",
    "no_null_match_id": "match_id IS NULL",
    "no_null_winner_id": "winner_id IS NULL",
    "no_null_loser_id": "loser_id IS NULL",
    "valid_round": "match_round IS NOT NULL AND match_round NOT IN ('R16', 'R32', 'F', 'SF', 'QF')",
    "valid_dates": "match_date IS NULL OR match_date < DATE '1950-01-01'",
    "no_invalid_first_serve": "coalesce(winner_first_serve_points_won > winner_first_serves_in, false) OR "
                              "coalesce(loser_first_serve_points_won > loser_first_serves_in, false)",
    "no_invalid_break_points": "coalesce(winner_break_points_saved > winner_break_points_faced, false) OR "
                               "coalesce(loser_break_points_saved > loser_break_points_faced, false)",
}
_HAND_CHECK_SQL = "hand IS NOT NULL AND hand NOT IN ('Right', 'Left', 'Unknown')"

DQ_EXPECTATION_REPORT_REFERENCE_SQL = with_clean(
    "SELECT table_name, expectation, value, value = 0 AS passed FROM ("
    + " UNION ALL ".join(
        f"SELECT 'matches_clean' AS table_name, '{n}' AS expectation, CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS value "
        "FROM clean_matches" for n, c in _MATCH_CHECKS_SQL.items())
    + f" UNION ALL SELECT 'players_clean', 'valid_winner_hand', CAST(count(*) FILTER (WHERE {_HAND_CHECK_SQL}) AS BIGINT) "
      "FROM clean_players)")

DQ_VIOLATING_MATCHES_REFERENCE_SQL = with_clean(" UNION ALL ".join(
    f"SELECT tournament_id, match_id, '{n}' AS expectation FROM clean_matches WHERE {c}"
    for n, c in _MATCH_CHECKS_SQL.items()))

DQ_VIOLATING_PLAYERS_REFERENCE_SQL = with_clean(f"SELECT player_id, hand FROM clean_players WHERE {_HAND_CHECK_SQL}")
