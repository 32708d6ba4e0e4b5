"""Match versions over time, records under pressure and summary checks, on made-up rows."""

import datetime as dt

import pytest
from courtlens.operators.clean import matches_clean
from courtlens.operators.enrich import add_percentages
from courtlens.operators.pressure import pressure_record
from tests.rows import match, matches_df

START = dt.datetime(2021, 3, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_pressure_record_of_worked_matches(spark):
    rows = [match(match_num=1, score="6-7(5) 7-6(3) 7-6"),      # comeback and deciding set for 1
            match(match_num=2, score="6-4 6-4", loser_id=None),
            match(match_num=3, score="6-4 3-2 RET"), match(match_num=4, score=None), match(match_num=5, score=" "),
            match(match_num=6, score="6-4 6-4", winner_id=7, loser_id=7),
            match(match_num=7, score="7-6(2)  4-6 6-6", winner_id=2, loser_id=1, w_bpFaced=0)]
    got = {r["player_id"]: r.asDict() for r in pressure_record(add_percentages(matches_clean(matches_df(spark, *rows)))).collect()}
    names = ["matches", "tie_breaks_won", "tie_breaks_lost", "deciding_sets_won", "deciding_sets_lost", "comebacks", "leads_lost"]
    assert {k: [r[n] for n in names] for k, r in got.items()} == {"1": [3, 2, 2, 1, 0, 1, 0], "2": [2, 2, 2, 0, 1, 0, 1]}
    assert got["1"]["break_point_save_percentage"] == pytest.approx((75 + 75 + 60) / 3)
    assert got["2"]["break_point_save_percentage"] == pytest.approx(60)
