"""Hand-worked rows for cleaning, percentages and prompts."""

import datetime as dt

import pytest
from courtlens.operators.clean import CLEAN_MATCH_COLUMNS, matches_clean, players_clean
from courtlens.operators.enrich import add_percentages
from tests.rows import match, matches_df, player, players_df


def clean_one(spark, **over):
    return matches_clean(matches_df(spark, match(**over))).collect()[0]


def test_clean_keeps_every_row_and_column_order(spark):
    df = matches_df(spark, match(), match(), match(tourney_id=None))
    out = matches_clean(df)
    assert out.columns == CLEAN_MATCH_COLUMNS and out.count() == 3


@pytest.mark.parametrize("w,l,ew,el", [("nan", "nan", "Draw", None), ("SE", "SE", "Draw", "SE"),
                                       ("WC", "Q", "Wild Card", "Qualifier"), (None, None, "Draw", None),
                                       ("wc", "wc", "Draw", "wc")])
def test_entries(spark, w, l, ew, el):
    r = clean_one(spark, winner_entry=w, loser_entry=l)
    assert (r.winner_entry, r.loser_entry) == (ew, el)


@pytest.mark.parametrize("raw,expected", [("nan", None), ("3", 3), ("3.0", 3), ("2.5", None), (None, None),
                                          ("x", None)])
def test_seeds(spark, raw, expected):
    assert clean_one(spark, winner_seed=raw).winner_seed == expected


@pytest.mark.parametrize("raw,expected", [("G", "Grand Slam"), ("D", "D"), ("g", "g"), (None, None)])
def test_levels(spark, raw, expected):
    assert clean_one(spark, tourney_level=raw).tournament_level == expected


def test_nan_age_becomes_null(spark):
    assert clean_one(spark, winner_age=float("nan")).winner_age is None


def test_worked_match_percentages(spark):
    r = add_percentages(matches_clean(matches_df(spark, match()))).collect()[0]
    assert r.winner_first_serve_percentage == pytest.approx(62.5)
    assert r.winner_first_serve_win_percentage == pytest.approx(80)
    assert r.winner_second_serve_win_percentage == pytest.approx(60)
    assert r.winner_break_point_conversion_rate == pytest.approx(40)
    assert r.winner_break_point_save_percentage == pytest.approx(75)
    assert r.loser_first_serve_percentage == pytest.approx(60)
    assert r.loser_first_serve_win_percentage == pytest.approx(65)
    assert r.loser_second_serve_win_percentage == pytest.approx(40)
    assert r.loser_break_point_conversion_rate == pytest.approx(25)
    assert r.loser_break_point_save_percentage == pytest.approx(60)
    # One side's conversion plus the other's save rate is 100.
    assert r.winner_break_point_conversion_rate + r.loser_break_point_save_percentage == pytest.approx(100)


def test_zero_denominators_give_null(spark):
    r = add_percentages(matches_clean(matches_df(spark, match(w_svpt=0, w_1stIn=0)))).collect()[0]
    assert r.winner_first_serve_percentage is None and r.winner_first_serve_win_percentage is None
    r = add_percentages(matches_clean(matches_df(spark, match(w_svpt=50, w_1stIn=50)))).collect()[0]
    assert r.winner_second_serve_win_percentage is None


def test_players_clean(spark):
    df = players_df(spark, player(hand="L", birthdate="19810800"), player(hand="U", birthdate="20010229"),
                    player(hand=None, birthdate="19900101.0"), player(birthdate="20000229"))
    rows = players_clean(df).collect()
    assert [r.hand for r in rows] == ["Left", "U", None, "Right"]
    assert [r.birthdate for r in rows] == [None, None, None, dt.date(2000, 2, 29)]
    assert rows[0].player_id == "1"
