"""Cleaning: one projection per raw table, no row dropped or deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtlens.functions import decode as D

# Raw serve statistic name -> clean statistic name.
STAT_NAMES = {
    "ace": "aces", "df": "double_faults", "svpt": "service_points", "1stIn": "first_serves_in",
    "1stWon": "first_serve_points_won", "2ndWon": "second_serve_points_won",
    "SvGms": "service_games", "bpSaved": "break_points_saved", "bpFaced": "break_points_faced",
}
SIDE_PREFIX = {"winner": "w", "loser": "l"}


def clean_match_columns() -> list[Column]:
    """The 42 clean match columns, in order, as expressions over the raw columns."""
    c = F.col
    cols = [
        c("tourney_id").alias("tournament_id"),
        c("tourney_name").alias("tournament_name"),
        D.decode_tournament_level(c("tourney_level")).alias("tournament_level"),
        c("draw_size").alias("tournament_draw_size"),
        c("league").alias("tournament_league"),
        c("best_of").alias("tournament_best_of_sets"),
        c("surface").alias("tournament_surface"),
        D.id_text(c("match_num")).alias("match_id"),
        c("round").alias("match_round"),
        c("tourney_date").alias("match_date"),
        c("minutes").alias("match_duration_minutes"),
    ]
    for side, entry in (("winner", D.decode_winner_entry), ("loser", D.decode_loser_entry)):
        cols += [
            D.id_text(c(f"{side}_id")).alias(f"{side}_id"),
            D.parse_seed(c(f"{side}_seed")).alias(f"{side}_seed"),
            entry(c(f"{side}_entry")).alias(f"{side}_entry"),
            D.nan_to_null(c(f"{side}_age")).alias(f"{side}_age"),
            c(f"{side}_rank").alias(f"{side}_rank"),
            c(f"{side}_rank_points").alias(f"{side}_rank_points"),
        ]
    cols.append(c("score").alias("match_score"))
    for side, prefix in SIDE_PREFIX.items():
        cols += [c(f"{prefix}_{raw}").alias(f"{side}_{name}") for raw, name in STAT_NAMES.items()]
    return cols


CLEAN_MATCH_COLUMNS = [
    "tournament_id", "tournament_name", "tournament_level", "tournament_draw_size", "tournament_league",
    "tournament_best_of_sets", "tournament_surface", "match_id", "match_round", "match_date",
    "match_duration_minutes",
    *[f"{s}_{n}" for s in ("winner", "loser") for n in ("id", "seed", "entry", "age", "rank", "rank_points")],
    "match_score",
    *[f"{s}_{n}" for s in ("winner", "loser") for n in STAT_NAMES.values()],
]


def matches_clean(raw: DataFrame) -> DataFrame:
    """Raw matches (42 columns) to the typed, decoded clean match table (42 columns)."""
    return raw.select(*clean_match_columns())


def players_clean(raw: DataFrame) -> DataFrame:
    """Raw players to the clean player table: string ids, decoded hand, parsed birth date."""
    c = F.col
    return raw.select(
        D.id_text(c("player_id")).alias("player_id"),
        c("name_first").alias("first_name"),
        c("name_last").alias("last_name"),
        D.decode_hand(c("hand")).alias("hand"),
        c("country"),
        c("gender"),
        D.parse_birthdate(c("birthdate")).alias("birthdate"),
    )
