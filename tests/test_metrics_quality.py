"""Hand-worked rows for the metric layer, access policy, player attributes and quality checks."""

import datetime as dt

import pytest
from courtlens.operators import metrics as M
from courtlens.operators.clean import matches_clean
from courtlens.operators.enrich import add_percentages
from courtlens.operators.reports import restrict_players
from tests.rows import match, matches_df, player


def enriched(spark, *rows):
    return add_percentages(matches_clean(matches_df(spark, *rows)))


def test_worked_match_metrics(spark):
    r = M.metrics_by(enriched(spark, match())).collect()[0]
    assert r.average_clutch_performance == pytest.approx(100 * 5 / 14)
    assert r.average_first_serve_percentage == pytest.approx(61.25)
    assert r.average_first_serve_win_percentage == pytest.approx(72.5)
    assert r.average_second_serve_win_percentage == pytest.approx(50)
    assert r.average_total_points_per_match == pytest.approx(180)
    assert r.break_point_frequency == pytest.approx(14)


def test_aces_skip_a_missing_side(spark):
    r = M.metrics_by(enriched(spark, match(w_ace=5, l_ace=3), match(w_ace=7, l_ace=None))).collect()[0]
    assert r.total_aces == 8 and r.average_aces_per_match == 8


def test_long_matches_and_clutch_thresholds(spark):
    rows = [match(minutes=120, w_bpFaced=5, l_bpFaced=5, w_bpSaved=0, l_bpSaved=0, w_ace=1, l_ace=1),
            match(minutes=121, w_bpFaced=5, l_bpFaced=6, w_bpSaved=0, l_bpSaved=0, w_ace=2, l_ace=2)]
    r = M.metrics_by(enriched(spark, *rows)).collect()[0]
    assert r.average_aces_in_long_matches == 4
    assert r.average_break_points_in_long_matches == 11
    assert r.average_clutch_performance == pytest.approx(100)


def test_equal_ranks_and_ages_and_missing_rank(spark):
    rows = [match(winner_rank=5, loser_rank=5, winner_age=20.0, loser_age=20.0),
            match(winner_rank=None, loser_rank=3), match(winner_rank=9, loser_rank=3)]
    r = M.metrics_by(enriched(spark, *rows)).collect()[0]
    # The equal-age row counts for neither; the two default rows have the younger winner.
    assert r.total_upsets == 1 and r.matches_with_age_advantage == 2
    assert r.upset_percentage == pytest.approx(50)
    assert r.average_ranking_difference == pytest.approx(3)


def test_empty_input_counts_zero(spark):
    r = M.metrics_by(enriched(spark, match()).where("false")).collect()[0]
    assert r.total_matches == 0 and r.total_upsets == 0 and r.total_aces is None


def test_named_filters_always_five_rows(spark):
    rows = M.metrics_by_named_filter(enriched(spark, match(tourney_level="G", surface="Clay"))).collect()
    got = {r.filter_name: r.total_matches for r in rows}
    assert got == {"clay_court_matches": 1, "final_round_matches": 1, "grand_slam_matches": 1,
                   "grass_court_matches": 0, "hard_court_matches": 0}


def test_format_percentages(spark):
    df = spark.createDataFrame([(62.5,), (7.0,), (None,), (33.333333,), (1.005,)], "x double")
    out = [r.x for r in M.format_percentages(df, ["x"]).collect()]
    assert out == ["62.50%", "7.00%", None, "33.33%", "1.00%"]
