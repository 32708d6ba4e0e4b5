"""SQL text of the cleaning and enrichment steps, for DuckDB over the raw tables registered as
views under their own names.  Queries' reference SQL builds on these as common table
expressions; tests compare each query with its reference SQL."""

CLEAN_MATCHES_SQL = """
SELECT
  tourney_id AS tournament_id,
  tourney_name AS tournament_name,
  CASE tourney_level WHEN 'G' THEN 'Grand Slam' WHEN 'M' THEN 'Masters' WHEN 'A' THEN 'ATP Tour'
       WHEN 'F' THEN 'Futures' ELSE tourney_level END AS tournament_level,
  draw_size AS tournament_draw_size,
  league AS tournament_league,
  best_of AS tournament_best_of_sets,
  surface AS tournament_surface,
  CAST(match_num AS VARCHAR) AS match_id,
  "round" AS match_round,
  tourney_date AS match_date,
  minutes AS match_duration_minutes,
  CAST(winner_id AS VARCHAR) AS winner_id,
  CASE WHEN TRY_CAST(winner_seed AS DECIMAL(38,18)) = floor(TRY_CAST(winner_seed AS DECIMAL(38,18)))
       THEN CAST(TRY_CAST(winner_seed AS DECIMAL(38,18)) AS BIGINT) END AS winner_seed,
  CASE winner_entry WHEN 'WC' THEN 'Wild Card' WHEN 'Q' THEN 'Qualifier' WHEN 'LL' THEN 'Lucky Loser'
       WHEN 'PR' THEN 'Protected Rating' ELSE 'Draw' END AS winner_entry,
  CASE WHEN isnan(winner_age) THEN NULL ELSE winner_age END AS winner_age,
  winner_rank, winner_rank_points,
  CAST(loser_id AS VARCHAR) AS loser_id,
  CASE WHEN TRY_CAST(loser_seed AS DECIMAL(38,18)) = floor(TRY_CAST(loser_seed AS DECIMAL(38,18)))
       THEN CAST(TRY_CAST(loser_seed AS DECIMAL(38,18)) AS BIGINT) END AS loser_seed,
  CASE loser_entry WHEN 'WC' THEN 'Wild Card' WHEN 'Q' THEN 'Qualifier' WHEN 'LL' THEN 'Lucky Loser'
       WHEN 'PR' THEN 'Protected Rating' ELSE NULLIF(loser_entry, 'nan') END AS loser_entry,
  CASE WHEN isnan(loser_age) THEN NULL ELSE loser_age END AS loser_age,
  loser_rank, loser_rank_points,
  score AS match_score,
  w_ace AS winner_aces, w_df AS winner_double_faults, w_svpt AS winner_service_points,
  w_1stIn AS winner_first_serves_in, w_1stWon AS winner_first_serve_points_won,
  w_2ndWon AS winner_second_serve_points_won, w_SvGms AS winner_service_games,
  w_bpSaved AS winner_break_points_saved, w_bpFaced AS winner_break_points_faced,
  l_ace AS loser_aces, l_df AS loser_double_faults, l_svpt AS loser_service_points,
  l_1stIn AS loser_first_serves_in, l_1stWon AS loser_first_serve_points_won,
  l_2ndWon AS loser_second_serve_points_won, l_SvGms AS loser_service_games,
  l_bpSaved AS loser_break_points_saved, l_bpFaced AS loser_break_points_faced
FROM match_results
"""

CLEAN_PLAYERS_SQL = """
SELECT
  CAST(player_id AS VARCHAR) AS player_id,
  name_first AS first_name,
  name_last AS last_name,
  CASE hand WHEN 'R' THEN 'Right' WHEN 'L' THEN 'Left' ELSE hand END AS hand,
  country, gender,
  CASE WHEN regexp_full_match(birthdate, '[0-9]{8}')
       THEN CAST(TRY_STRPTIME(birthdate, '%Y%m%d') AS DATE) END AS birthdate
FROM player_roster
"""

PERCENTAGES_SQL = """
SELECT *,
  (CAST(winner_first_serves_in AS DOUBLE) / NULLIF(winner_service_points, 0)) * 100 AS winner_first_serve_percentage,
  (CAST(winner_first_serve_points_won AS DOUBLE) / NULLIF(winner_first_serves_in, 0)) * 100 AS winner_first_serve_win_percentage,
  (CAST(winner_second_serve_points_won AS DOUBLE) / NULLIF(winner_service_points - winner_first_serves_in, 0)) * 100 AS winner_second_serve_win_percentage,
  (CAST(loser_first_serves_in AS DOUBLE) / NULLIF(loser_service_points, 0)) * 100 AS loser_first_serve_percentage,
  (CAST(loser_first_serve_points_won AS DOUBLE) / NULLIF(loser_first_serves_in, 0)) * 100 AS loser_first_serve_win_percentage,
  (CAST(loser_second_serve_points_won AS DOUBLE) / NULLIF(loser_service_points - loser_first_serves_in, 0)) * 100 AS loser_second_serve_win_percentage,
  CASE WHEN loser_break_points_faced > 0 THEN (CAST(loser_break_points_faced - loser_break_points_saved AS DOUBLE) / loser_break_points_faced) * 100 END AS winner_break_point_conversion_rate,
  CASE WHEN winner_break_points_faced > 0 THEN (CAST(winner_break_points_faced - winner_break_points_saved AS DOUBLE) / winner_break_points_faced) * 100 END AS loser_break_point_conversion_rate,
  CASE WHEN winner_break_points_faced > 0 THEN (CAST(winner_break_points_saved AS DOUBLE) / winner_break_points_faced) * 100 END AS winner_break_point_save_percentage,
  CASE WHEN loser_break_points_faced > 0 THEN (CAST(loser_break_points_saved AS DOUBLE) / loser_break_points_faced) * 100 END AS loser_break_point_save_percentage
FROM clean_matches
"""


def with_clean(body: str) -> str:
    """Prefix ``body`` with CTEs clean_matches, enriched (clean plus percentages) and clean_players."""
    return (f"WITH clean_matches AS ({CLEAN_MATCHES_SQL}),\n"
            f"enriched AS ({PERCENTAGES_SQL}),\n"
            f"clean_players AS ({CLEAN_PLAYERS_SQL})\n{body}")


# The 29 metrics over the rows of ``enriched`` (or any relation with the enriched columns).
METRICS_SQL = """
  CAST(count(match_id) AS BIGINT) AS total_matches,
  avg(match_duration_minutes) AS average_match_duration,
  max(match_duration_minutes) AS max_match_duration,
  min(match_duration_minutes) AS min_match_duration,
  avg(winner_service_games + loser_service_games) AS average_games_per_match,
  CAST(sum(winner_aces + loser_aces) AS BIGINT) AS total_aces,
  avg(winner_aces + loser_aces) AS average_aces_per_match,
  avg(CASE WHEN match_duration_minutes > 120 THEN winner_aces + loser_aces END) AS average_aces_in_long_matches,
  avg(winner_double_faults + loser_double_faults) AS average_double_faults_per_match,
  avg((winner_first_serve_percentage + loser_first_serve_percentage) / 2) AS average_first_serve_percentage,
  avg((winner_first_serve_win_percentage + loser_first_serve_win_percentage) / 2) AS average_first_serve_win_percentage,
  avg((winner_second_serve_win_percentage + loser_second_serve_win_percentage) / 2) AS average_second_serve_win_percentage,
  avg(winner_first_serve_percentage) AS winner_first_serve_percentage,
  avg(winner_first_serve_win_percentage) AS winner_first_serve_win_percentage,
  avg(CAST(winner_service_points + loser_service_points AS DOUBLE) / NULLIF(winner_service_games + loser_service_games, 0)) AS average_points_per_service_game,
  avg(winner_service_points + loser_service_points) AS average_total_points_per_match,
  CAST(sum(winner_service_points + loser_service_points) AS BIGINT) AS total_service_points,
  avg(winner_break_points_faced + loser_break_points_faced) AS break_point_frequency,
  avg(CASE WHEN match_duration_minutes > 120 THEN winner_break_points_faced + loser_break_points_faced END) AS average_break_points_in_long_matches,
  avg(CASE WHEN winner_break_points_faced + loser_break_points_faced > 10
           THEN (CAST((winner_break_points_faced + loser_break_points_faced) - (winner_break_points_saved + loser_break_points_saved) AS DOUBLE)
                 / (winner_break_points_faced + loser_break_points_faced)) * 100 END) AS average_clutch_performance,
  avg(winner_break_point_conversion_rate) AS winner_break_point_conversion_rate,
  avg(winner_break_point_save_percentage) AS winner_break_point_save_percentage,
  avg(loser_break_point_save_percentage) AS loser_break_point_save_percentage,
  avg(abs(winner_age - loser_age)) AS average_age_difference,
  avg(abs(winner_rank - loser_rank)) AS average_ranking_difference,
  avg(abs(winner_seed - loser_seed)) AS average_seed_difference,
  CAST(count(*) FILTER (WHERE winner_age < loser_age) AS BIGINT) AS matches_with_age_advantage,
  CAST(count(*) FILTER (WHERE winner_rank > loser_rank) AS BIGINT) AS total_upsets,
  (CAST(count(*) FILTER (WHERE winner_rank > loser_rank) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE winner_rank IS NOT NULL AND loser_rank IS NOT NULL), 0)) * 100 AS upset_percentage
"""
