"""Builders of small raw tables for hand-worked tests.  All values are made up for the tests."""

import datetime as dt

from courtlens.sources.schemas import MATCH_RESULTS, PLAYER_ROSTER, SERVE_STATS

WORKED_WINNER = {"svpt": 80, "1stIn": 50, "1stWon": 40, "2ndWon": 18, "bpSaved": 3, "bpFaced": 4}
WORKED_LOSER = {"svpt": 100, "1stIn": 60, "1stWon": 39, "2ndWon": 16, "bpSaved": 6, "bpFaced": 10}


def match(**over):
    row = {
        "tourney_id": "2020-001", "tourney_name": "Test Open", "tourney_level": "A", "draw_size": 32,
        "league": "atp", "best_of": 3, "surface": "Hard", "match_num": 1, "round": "F",
        "tourney_date": dt.date(2020, 1, 6), "minutes": 100, "winner_id": 1, "winner_seed": "nan",
        "winner_entry": "nan", "winner_age": 25.0, "winner_rank": 10, "winner_rank_points": 1000,
        "loser_id": 2, "loser_seed": "nan", "loser_entry": "nan", "loser_age": 27.0, "loser_rank": 20,
        "loser_rank_points": 500, "score": "6-4 7-6(3)",
    }
    for side, stats in (("w", WORKED_WINNER), ("l", WORKED_LOSER)):
        for s in SERVE_STATS:
            row[f"{side}_{s}"] = stats.get(s, 3)
    row.update(over)
    return tuple(row[f.name] for f in MATCH_RESULTS.fields)


def matches_df(spark, *rows):
    return spark.createDataFrame(list(rows), MATCH_RESULTS)


def player(**over):
    row = {"player_id": 1, "name_first": "Ana", "name_last": "Test", "hand": "R", "country": "USA",
           "gender": "female", "birthdate": "19900101"}
    row.update(over)
    return tuple(row[f.name] for f in PLAYER_ROSTER.fields)


def players_df(spark, *rows):
    return spark.createDataFrame(list(rows), PLAYER_ROSTER)
