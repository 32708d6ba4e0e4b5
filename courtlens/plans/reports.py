"""Named report queries over clean matches and players."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtlens.functions.players import DEFAULT_AS_OF, RESTRICTED_ROLE
from courtlens.operators import reports as R
from courtlens.plans.common import clean_matches_df, clean_players_df
from courtlens.plans.sql_common import with_clean


def player_win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.player_win_loss(clean_matches_df(spark, data_dir))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.player_careers(clean_matches_df(spark, data_dir))


def player_surface_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.player_surface_records(clean_matches_df(spark, data_dir))


def top_aces_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_aces_by_winner(clean_matches_df(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.head_to_head(clean_matches_df(spark, data_dir))


def grand_slam_finals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.grand_slam_finals(clean_matches_df(spark, data_dir))


def preview_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview_matches(clean_matches_df(spark, data_dir))


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.biggest_upsets(clean_matches_df(spark, data_dir))


def longest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.longest_matches(clean_matches_df(spark, data_dir))


def orphan_player_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orphan_player_references(clean_matches_df(spark, data_dir), clean_players_df(spark, data_dir))


def player_profiles(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.player_profiles(clean_players_df(spark, data_dir), as_of)


def players_visible_to_restricted_role(spark: SparkSession, data_dir: str, role: str = RESTRICTED_ROLE) -> DataFrame:
    return R.restrict_players(clean_players_df(spark, data_dir), role)


def matches_with_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.matches_with_players(clean_matches_df(spark, data_dir), clean_players_df(spark, data_dir))


PLAYER_WIN_LOSS_REFERENCE_SQL = with_clean("""
SELECT player_id, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses FROM (
  SELECT winner_id AS player_id, 1 AS w, 0 AS l FROM clean_matches
  UNION ALL SELECT loser_id, 0, 1 FROM clean_matches) WHERE player_id IS NOT NULL GROUP BY player_id
""")

PLAYER_CAREER_SUMMARY_REFERENCE_SQL = with_clean("""
SELECT player_id, CAST(count(*) AS BIGINT) AS matches, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses,
  count(DISTINCT t) AS titles, min(d) AS first_match_date, max(d) AS last_match_date FROM (
  SELECT winner_id AS player_id, 1 AS w, 0 AS l, CASE WHEN match_round = 'F' THEN {'a': tournament_id, 'b': match_id} END AS t,
    CASE WHEN match_date >= DATE '1950-01-01' THEN match_date END AS d
  FROM clean_matches
  UNION ALL SELECT loser_id, 0, 1, NULL, CASE WHEN match_date >= DATE '1950-01-01' THEN match_date END FROM clean_matches) WHERE player_id IS NOT NULL GROUP BY player_id
""")

PLAYER_SURFACE_RECORDS_REFERENCE_SQL = with_clean("""
SELECT player_id, tournament_surface, matches, wins, matches - wins AS losses, CAST(wins AS DOUBLE) / matches * 100.0 AS win_percentage
FROM (SELECT player_id, tournament_surface, CAST(count(*) AS BIGINT) AS matches, CAST(sum(w) AS BIGINT) AS wins FROM (
  SELECT winner_id AS player_id, tournament_surface, 1 AS w FROM clean_matches
  UNION ALL SELECT loser_id, tournament_surface, 0 FROM clean_matches) WHERE player_id IS NOT NULL GROUP BY ALL)
""")

TOP_ACES_BY_WINNER_REFERENCE_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY aces DESC, winner_id) AS BIGINT) AS rank, winner_id, aces FROM (
  SELECT winner_id, CAST(sum(winner_aces) AS BIGINT) AS aces FROM clean_matches
  WHERE winner_id IS NOT NULL GROUP BY winner_id HAVING sum(winner_aces) IS NOT NULL)
ORDER BY rank LIMIT 10
""")

HEAD_TO_HEAD_REFERENCE_SQL = with_clean("""
SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b,
  CAST(count(*) FILTER (WHERE winner_id < loser_id) AS BIGINT) AS a_wins,
  CAST(count(*) FILTER (WHERE winner_id > loser_id) AS BIGINT) AS b_wins
FROM clean_matches WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_id <> loser_id
GROUP BY ALL
""")

GRAND_SLAM_FINALS_REFERENCE_SQL = with_clean("""
SELECT tournament_id, match_id, tournament_name, match_date, winner_id, loser_id, match_score
FROM clean_matches WHERE tournament_level = 'Grand Slam' AND match_round = 'F'
""")

PREVIEW_MATCHES_REFERENCE_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY tournament_id NULLS FIRST, match_id NULLS FIRST, tournament_name NULLS FIRST,
  match_round NULLS FIRST, winner_id NULLS FIRST, loser_id NULLS FIRST, match_score NULLS FIRST) AS BIGINT) AS position,
  tournament_name, match_round, winner_id, loser_id, match_score
FROM clean_matches ORDER BY position LIMIT 10
""")

BIGGEST_UPSETS_REFERENCE_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY winner_rank - loser_rank DESC, tournament_id NULLS FIRST, match_id NULLS FIRST) AS BIGINT) AS rank,
  tournament_id, match_id, tournament_name, winner_id, loser_id, winner_rank, loser_rank,
  winner_rank - loser_rank AS gap
FROM clean_matches WHERE winner_rank > loser_rank ORDER BY rank LIMIT 10
""")

LONGEST_MATCHES_REFERENCE_SQL = with_clean("""
SELECT tournament_surface, rank, tournament_id, match_id, match_duration_minutes, match_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tournament_surface
     ORDER BY match_duration_minutes DESC, tournament_id NULLS FIRST, match_id NULLS FIRST) AS BIGINT) AS rank
  FROM clean_matches WHERE match_duration_minutes IS NOT NULL) WHERE rank <= 10
""")

ORPHAN_PLAYER_REFERENCES_REFERENCE_SQL = with_clean("""
SELECT player_id, role, CAST(count(*) AS BIGINT) AS matches FROM (
  SELECT winner_id AS player_id, 'winner' AS role FROM clean_matches
  UNION ALL SELECT loser_id, 'loser' FROM clean_matches) u
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM clean_players WHERE player_id IS NOT NULL)
GROUP BY ALL
""")

PLAYER_PROFILES_REFERENCE_SQL = with_clean("""
SELECT player_id, first_name || ' ' || last_name AS full_name, country, gender, hand,
  CASE WHEN year(birthdate) <= 1927 THEN 'Greatest Generation'
       WHEN year(birthdate) BETWEEN 1928 AND 1945 THEN 'Silent Generation'
       WHEN year(birthdate) BETWEEN 1946 AND 1964 THEN 'Baby Boomers'
       WHEN year(birthdate) BETWEEN 1965 AND 1980 THEN 'Gen X'
       WHEN year(birthdate) BETWEEN 1981 AND 1996 THEN 'Millennials'
       WHEN year(birthdate) BETWEEN 1997 AND 2012 THEN 'Gen Z' END AS generation,
  CAST(2025 - year(birthdate) AS BIGINT) AS age
FROM clean_players
""")

PLAYERS_VISIBLE_TO_RESTRICTED_ROLE_REFERENCE_SQL = with_clean(
    "SELECT * FROM clean_players WHERE country = 'USA'")

MATCHES_WITH_PLAYERS_REFERENCE_SQL = with_clean("""
, players_distinct AS (SELECT DISTINCT * FROM clean_players)
SELECT m.*, w.first_name AS winner_first_name, w.last_name AS winner_last_name, w.hand AS winner_hand,
  w.country AS winner_country, w.gender AS winner_gender, w.birthdate AS winner_birthdate,
  l.first_name AS loser_first_name, l.last_name AS loser_last_name, l.hand AS loser_hand,
  l.country AS loser_country, l.gender AS loser_gender, l.birthdate AS loser_birthdate
FROM clean_matches m
LEFT JOIN players_distinct w ON m.winner_id = w.player_id
LEFT JOIN players_distinct l ON m.loser_id = l.player_id
""")
