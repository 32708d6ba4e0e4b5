"""Named queries about players' form, chances and prestige."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtlens.operators import form as FM
from courtlens.operators import prestige as PR
from courtlens.operators.pressure import pressure_record
from courtlens.plans.common import clean_matches_df, with_percentages_df
from courtlens.plans.sql_common import with_clean
from courtlens.session import run_dir
from courtlens.sources.tables import materialize


def pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of both players before every match: record, recent form, rest, earlier meetings."""
    return FM.pre_match_form(FM.played_matches(clean_matches_df(spark, data_dir)))


def match_win_probability(spark: SparkSession, data_dir: str, test_from: str = "2020-01-01", target: str | None = None) -> DataFrame:
    """The chance to win in every match from ``test_from`` on, learned from the matches before.

    The model (a weight per feature), the predictions and their mean log loss are stored under ``target``.
    """
    target = target or run_dir(spark, "win_probability")
    form = FM.pre_match_form(FM.played_matches(clean_matches_df(spark, data_dir), attributes=True))
    compared = materialize(FM.comparisons(form), f"{target}/comparisons")
    late = F.col("match_date") >= F.lit(test_from).cast("date")
    model = materialize(FM.learn_weights(compared.where(~late)), f"{target}/model")
    predicted = materialize(FM.predict(compared.where(late), model), f"{target}/predictions")
    materialize(FM.log_loss(predicted), f"{target}/log_loss")
    return predicted.select("tournament_id", "match_id", "match_date", "player_a", "player_b", "a_won", "probability")


def player_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players rated by whom they beat, with their wins and losses."""
    return PR.player_prestige(clean_matches_df(spark, data_dir))


def player_pressure_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's tie-breaks, deciding sets, comebacks, lost leads and share of break points saved."""
    return pressure_record(with_percentages_df(spark, data_dir))


def _side_sql(side: str, other: str) -> str:
    player = f"m.{side}_id"
    prior = f"FROM played p WHERE p.match_date < m.match_date AND {player} IN (p.winner_id, p.loser_id)"
    year = f"{prior} AND m.match_date - p.match_date <= 365"
    return f"""
  (SELECT count(*) {prior}) AS {side}_prior_matches, (SELECT count(*) {prior} AND p.winner_id = {player}) AS {side}_prior_wins,
  (SELECT count(*) {year}) AS {side}_year_matches, (SELECT count(*) {year} AND p.winner_id = {player}) AS {side}_year_wins,
  m.match_date - (SELECT max(p.match_date) {prior}) AS {side}_days_since_last,
  (SELECT count(*) {prior} AND p.winner_id = {player} AND p.loser_id = m.{other}_id) AS {side}_meeting_wins"""


PRE_MATCH_FORM_REFERENCE_SQL = with_clean(f"""
, played AS (SELECT DISTINCT tournament_id, match_id, match_date, winner_id, loser_id FROM clean_matches
             WHERE winner_id <> loser_id AND match_date >= DATE '1950-01-01')
SELECT m.*, {_side_sql('winner', 'loser')}, {_side_sql('loser', 'winner')} FROM played m
""")

_SETS_SQL = r"""
, played AS (
  SELECT *, list_transform(regexp_extract_all(match_score, '\S+'), lambda p: regexp_extract(p, '^[0-9]+-[0-9]+')) AS sets FROM enriched
  WHERE regexp_full_match(match_score, '\s*[0-9]+-[0-9]+(\([0-9]+\))?(\s+[0-9]+-[0-9]+(\([0-9]+\))?)*\s*') AND winner_id IS DISTINCT FROM loser_id),
led AS (
  SELECT *, sign(split_part(sets[1], '-', 1)::INT - split_part(sets[1], '-', 2)::INT) AS first_set,
    CASE WHEN len(sets) = tournament_best_of_sets THEN sign(split_part(sets[-1], '-', 1)::INT - split_part(sets[-1], '-', 2)::INT) ELSE 0 END AS last_set,
    len(list_filter(sets, lambda s: s = '7-6')) AS up, len(list_filter(sets, lambda s: s = '6-7')) AS down FROM played),
sides AS (
  SELECT winner_id AS player_id, up AS a, down AS b, last_set AS decided, first_set < 0 AS comeback, false AS lead_lost,
    winner_break_point_save_percentage AS saved FROM led
  UNION ALL SELECT loser_id, down, up, -last_set, false, first_set < 0, loser_break_point_save_percentage FROM led)
SELECT player_id, count(*) AS matches, sum(a)::BIGINT AS tie_breaks_won, sum(b)::BIGINT AS tie_breaks_lost,
  count_if(decided > 0)::BIGINT AS deciding_sets_won, count_if(decided < 0)::BIGINT AS deciding_sets_lost,
  count_if(comeback)::BIGINT AS comebacks, count_if(lead_lost)::BIGINT AS leads_lost, avg(saved) AS break_point_save_percentage
FROM sides WHERE player_id IS NOT NULL GROUP BY player_id
"""
PLAYER_PRESSURE_RECORD_REFERENCE_SQL = with_clean(_SETS_SQL)
