"""Named metric queries: the 29 metrics overall, by match dimensions, by player attributes and
under the named filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtlens.functions.players import RESTRICTED_ROLE
from courtlens.operators import metrics as M
from courtlens.plans.common import clean_matches_df, clean_players_df, with_percentages_df
from courtlens.plans.sql_common import METRICS_SQL, with_clean


def _overall(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return M.metrics_by(with_percentages_df(spark, data_dir), (), M.METRIC_GROUPS[group])


def match_volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match count, duration, games, aces and double faults over all matches."""
    return _overall(spark, data_dir, "match_volume")


def serve_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """First- and second-serve percentages, points per service game, service point totals."""
    return _overall(spark, data_dir, "serve")


def break_point_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break point frequency, long-match break points, clutch performance, conversion and saves."""
    return _overall(spark, data_dir, "break_point")


def ranking_age_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking, seed and age gaps, upsets and wins by the younger player."""
    return _overall(spark, data_dir, "ranking_age")


def hard_court_break_point_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average winner break point conversion rate on hard courts."""
    matches = M.apply_filters(with_percentages_df(spark, data_dir), ["hard_court_matches"])
    return matches.agg(F.avg("winner_break_point_conversion_rate").alias("average_breakpoint_conversion"))


def _by(spark: SparkSession, data_dir: str, by: Sequence[str]) -> DataFrame:
    return M.metrics_by(with_percentages_df(spark, data_dir), by)


def metrics_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["tournament_surface"])


def metrics_by_tournament_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["tournament_level"])


def metrics_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["match_round"])


def metrics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["match_year"])


def metrics_by_year_and_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["match_year", "tournament_surface"])


def metrics_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["tournament_name"])


def metrics_by_match_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["match_date"])


def metrics_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by(spark, data_dir, ["winner_entry", "loser_entry"])


def metrics_by_winner_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winning player.  The map-side partial aggregate folds a very frequent winner into one
    row per task before the shuffle, so the hot id costs no more than any other."""
    return _by(spark, data_dir, ["winner_id"])


def metrics_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 metrics for each league (as delivered, such as 'atp' and 'wta')."""
    return _by(spark, data_dir, ["tournament_league"])


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 metrics for each calendar month of the match date (first day of the month)."""
    return _by(spark, data_dir, ["match_month"])


def metrics_by_winner_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 metrics by the winner's age at the match in five-year bands (NULL when unknown)."""
    return _by(spark, data_dir, ["winner_age_band"])


def metrics_by_named_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics_by_named_filter(with_percentages_df(spark, data_dir))


def compare_periods(spark: SparkSession, data_dir: str,
                    earlier: tuple[dt.date, dt.date] = (dt.date(1991, 1, 1), dt.date(2000, 12, 31)),
                    later: tuple[dt.date, dt.date] = (dt.date(2015, 1, 1), dt.date(2024, 12, 31)),
                    values: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Every metric per court surface in two periods, at the top events unless ``values`` says otherwise."""
    values = {"tournament_level": ["Grand Slam", "Masters"]} if values is None else values
    return M.compare_periods(with_percentages_df(spark, data_dir), earlier, later, values)


def match_fact_profile(spark: SparkSession, data_dir: str, facts: Sequence[str] = tuple(M.FACTS)) -> DataFrame:
    """How complete each named match fact is and how its values spread."""
    return M.match_fact_profile(clean_matches_df(spark, data_dir), facts)


def _by_players(spark: SparkSession, data_dir: str, by: Sequence[str], role: str | None = None) -> DataFrame:
    return M.metric_query(with_percentages_df(spark, data_dir), clean_players_df(spark, data_dir),
                          by=by, role=role)


def metrics_by_winner_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_players(spark, data_dir, ["winner_country"])


def metrics_by_winner_country_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """As seen by the role restricted to USA players: hidden winners fall in the NULL group."""
    return _by_players(spark, data_dir, ["winner_country"], role=RESTRICTED_ROLE)


def metrics_by_player_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_players(spark, data_dir, ["winner_hand", "loser_hand"])


def metrics_by_winner_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_players(spark, data_dir, ["winner_generation"])


def metrics_by_winner_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_players(spark, data_dir, ["winner_gender"])


def format_surface_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The percentage metrics by surface as display text such as '62.50%'."""
    by_surface = M.metrics_by(with_percentages_df(spark, data_dir), ["tournament_surface"], M.PERCENT_METRICS)
    return M.format_percentages(by_surface, M.PERCENT_METRICS)


def metric_query(spark: SparkSession, data_dir: str, metrics: Sequence[str] | None = None,
                 by: Sequence[str] = ("tournament_surface", "winner_hand"),
                 filters: Sequence[str] = ("grand_slam_matches",), role: str | None = None) -> DataFrame:
    """Any metrics by any match or player dimensions under any named filters and a role.
    The defaults ask for upsets and durations of Grand Slam matches by surface and winner hand."""
    metrics = metrics or ["total_matches", "total_upsets", "upset_percentage", "average_match_duration",
                          "average_aces_per_match"]
    return M.metric_query(with_percentages_df(spark, data_dir), clean_players_df(spark, data_dir),
                          metrics=metrics, by=by, filters=filters, role=role)


# ---- reference SQL --------------------------------------------------------------------------

def _group_sql(keys: str, source: str = "enriched") -> str:
    return with_clean(f"SELECT {keys}, {METRICS_SQL} FROM {source} GROUP BY ALL")


def _select_sql(names: Sequence[str]) -> str:
    return with_clean(f"SELECT {', '.join(names)} FROM (SELECT {METRICS_SQL} FROM enriched)")


MATCH_VOLUME_METRICS_REFERENCE_SQL = _select_sql(M.METRIC_GROUPS["match_volume"])
SERVE_METRICS_REFERENCE_SQL = _select_sql(M.METRIC_GROUPS["serve"])
BREAK_POINT_METRICS_REFERENCE_SQL = _select_sql(M.METRIC_GROUPS["break_point"])
RANKING_AGE_METRICS_REFERENCE_SQL = _select_sql(M.METRIC_GROUPS["ranking_age"])
HARD_COURT_BREAK_POINT_CONVERSION_REFERENCE_SQL = with_clean(
    "SELECT avg(winner_break_point_conversion_rate) AS average_breakpoint_conversion "
    "FROM enriched WHERE tournament_surface = 'Hard'")
METRICS_BY_SURFACE_REFERENCE_SQL = _group_sql("tournament_surface")
METRICS_BY_TOURNAMENT_LEVEL_REFERENCE_SQL = _group_sql("tournament_level")
METRICS_BY_ROUND_REFERENCE_SQL = _group_sql("match_round")
METRICS_BY_YEAR_REFERENCE_SQL = _group_sql("CAST(year(match_date) AS BIGINT) AS match_year")
METRICS_BY_YEAR_AND_SURFACE_REFERENCE_SQL = _group_sql(
    "CAST(year(match_date) AS BIGINT) AS match_year, tournament_surface")
METRICS_BY_TOURNAMENT_REFERENCE_SQL = _group_sql("tournament_name")
METRICS_BY_MATCH_DATE_REFERENCE_SQL = _group_sql("match_date")
METRICS_BY_ENTRY_REFERENCE_SQL = _group_sql("winner_entry, loser_entry")
METRICS_BY_WINNER_ID_REFERENCE_SQL = _group_sql("winner_id")
METRICS_BY_LEAGUE_REFERENCE_SQL = _group_sql("tournament_league")
METRICS_BY_MONTH_REFERENCE_SQL = _group_sql("CAST(date_trunc('month', match_date) AS DATE) AS match_month")
METRICS_BY_WINNER_AGE_BAND_REFERENCE_SQL = _group_sql("CAST(floor(winner_age / 5) * 5 AS BIGINT) AS winner_age_band")

METRICS_BY_NAMED_FILTER_REFERENCE_SQL = with_clean(f"""
, tagged AS (
  SELECT 'clay_court_matches' AS filter_name, * FROM enriched WHERE tournament_surface = 'Clay'
  UNION ALL SELECT 'final_round_matches', * FROM enriched WHERE match_round = 'F'
  UNION ALL SELECT 'grand_slam_matches', * FROM enriched WHERE tournament_level = 'Grand Slam'
  UNION ALL SELECT 'grass_court_matches', * FROM enriched WHERE tournament_surface = 'Grass'
  UNION ALL SELECT 'hard_court_matches', * FROM enriched WHERE tournament_surface = 'Hard')
SELECT n.filter_name, m.* EXCLUDE (filter_name)
  REPLACE (coalesce(m.total_matches, 0) AS total_matches,
           coalesce(m.matches_with_age_advantage, 0) AS matches_with_age_advantage,
           coalesce(m.total_upsets, 0) AS total_upsets)
FROM (VALUES ('clay_court_matches'), ('final_round_matches'), ('grand_slam_matches'),
             ('grass_court_matches'), ('hard_court_matches')) n(filter_name)
LEFT JOIN (SELECT filter_name, {METRICS_SQL} FROM tagged GROUP BY filter_name) m USING (filter_name)
""".replace("\n, tagged", ", tagged", 1)).replace("clean_players AS (", "clean_players AS (", 1)

_PLAYER_PAIRS_SQL = """
, players_distinct AS (SELECT DISTINCT * FROM clean_players {where}),
paired AS (
  SELECT e.*, w.country AS winner_country, w.gender AS winner_gender, w.hand AS winner_hand,
         w.birthdate AS winner_birthdate {loser_cols}
  FROM enriched e
  LEFT JOIN players_distinct w ON e.winner_id = w.player_id
  {loser_join})
"""


def _player_group_sql(keys: str, where: str = "", losers: bool = False) -> str:
    loser_cols = ", l.hand AS loser_hand" if losers else ""
    loser_join = "LEFT JOIN players_distinct l ON e.loser_id = l.player_id" if losers else ""
    pairs = _PLAYER_PAIRS_SQL.format(where=where, loser_cols=loser_cols, loser_join=loser_join)
    return with_clean(f"{pairs} SELECT {keys}, {METRICS_SQL} FROM paired GROUP BY ALL").replace(
        "\n\n, players_distinct", ", players_distinct")


_GENERATION_SQL = """CASE WHEN year(winner_birthdate) <= 1927 THEN 'Greatest Generation'
  WHEN year(winner_birthdate) BETWEEN 1928 AND 1945 THEN 'Silent Generation'
  WHEN year(winner_birthdate) BETWEEN 1946 AND 1964 THEN 'Baby Boomers'
  WHEN year(winner_birthdate) BETWEEN 1965 AND 1980 THEN 'Gen X'
  WHEN year(winner_birthdate) BETWEEN 1981 AND 1996 THEN 'Millennials'
  WHEN year(winner_birthdate) BETWEEN 1997 AND 2012 THEN 'Gen Z' END AS winner_generation"""

METRICS_BY_WINNER_COUNTRY_REFERENCE_SQL = _player_group_sql("winner_country")
METRICS_BY_WINNER_COUNTRY_RESTRICTED_REFERENCE_SQL = _player_group_sql(
    "winner_country", where="WHERE country = 'USA'")
METRICS_BY_PLAYER_HANDS_REFERENCE_SQL = _player_group_sql("winner_hand, loser_hand", losers=True)
METRICS_BY_WINNER_GENERATION_REFERENCE_SQL = _player_group_sql(_GENERATION_SQL)
METRICS_BY_WINNER_GENDER_REFERENCE_SQL = _player_group_sql("winner_gender")

FORMAT_SURFACE_PERCENTAGES_REFERENCE_SQL = with_clean(
    "SELECT tournament_surface, "
    + ", ".join(f"printf('%.2f', floor({n} * 100.0 + 0.5) / 100.0) || '%' AS {n}" for n in M.PERCENT_METRICS)
    + f" FROM (SELECT tournament_surface, {METRICS_SQL} FROM enriched GROUP BY ALL)")


def _period_sql(first: str, last: str) -> str:
    """The metrics by surface in a range of dates, one row per metric."""
    own = f"match_date BETWEEN DATE '{first}' AND DATE '{last}' AND tournament_level IN ('Grand Slam', 'Masters')"
    doubles = (f"SELECT tournament_surface, COLUMNS(* EXCLUDE (tournament_surface))::DOUBLE FROM "
               f"(SELECT tournament_surface, {METRICS_SQL} FROM enriched WHERE {own} GROUP BY tournament_surface)")
    return f"SELECT * FROM ({doubles}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({', '.join(M.METRICS)}))"


COMPARE_PERIODS_REFERENCE_SQL = with_clean(f"""
, earlier AS ({_period_sql("1991-01-01", "2000-12-31")}), later AS ({_period_sql("2015-01-01", "2024-12-31")})
SELECT coalesce(e.tournament_surface, l.tournament_surface) AS tournament_surface, coalesce(e.metric, l.metric) AS metric,
  CASE WHEN e.metric IS NULL AND l.metric IN ('total_matches', 'matches_with_age_advantage', 'total_upsets') THEN 0 ELSE e.value END AS earlier_value,
  CASE WHEN l.metric IS NULL AND e.metric IN ('total_matches', 'matches_with_age_advantage', 'total_upsets') THEN 0 ELSE l.value END AS later_value
FROM earlier e FULL JOIN later l ON e.metric = l.metric AND e.tournament_surface IS NOT DISTINCT FROM l.tournament_surface
""")

MATCH_FACT_PROFILE_REFERENCE_SQL = with_clean(" UNION ALL ".join(
    f"""SELECT '{fact}' AS fact, count({fact}) AS known, count(*) - count({fact}) AS missing, min({fact})::DOUBLE AS minimum,
  quantile_disc({fact}, 0.25)::DOUBLE AS lower_quartile, quantile_disc({fact}, 0.5)::DOUBLE AS median,
  quantile_disc({fact}, 0.75)::DOUBLE AS upper_quartile, max({fact})::DOUBLE AS maximum, avg({fact})::DOUBLE AS mean
FROM clean_matches""" for fact in M.FACTS))
