"""Plan shape: built-in expressions only in metric and quality plans, filters reach the scan,
players joined only when a player attribute is asked for, top-k without a global sort, and long texts and
vectors shuffled no more often than needed."""

import datetime as dt

import pytest

from courtlens.operators import form as FM
from courtlens.operators import prestige as PG
from courtlens.plans import metrics as PM
from courtlens.plans import quality as PQ
from courtlens.plans import reports as PR


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_metric_and_quality_plans_have_no_python(spark, small_dir):
    for df in [PM.metrics_by_surface(spark, small_dir), PM.metrics_by_winner_country(spark, small_dir),
               PQ.dq_expectation_report(spark, small_dir)]:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_no_player_scan_without_player_dimensions(spark, small_dir):
    assert "player_roster" not in plan(PM.metrics_by_surface(spark, small_dir))
    assert "player_roster" in plan(PM.metrics_by_winner_country(spark, small_dir))


def test_filter_pushed_to_scan(spark, small_dir):
    import re

    text = plan(PM.hard_court_break_point_conversion(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("EqualTo(surface,Hard)" in p for p in pushed)
    # Only the columns the aggregate needs are read.
    assert "w_ace" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_without_global_sort(spark, small_dir):
    text = plan(PR.biggest_upsets(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_form_joins_only_the_records_of_both_players(spark):
    played = spark.createDataFrame([("t", "1", dt.date(2001, 1, 1), "a", "b")],
                                   "tournament_id string, match_id string, match_date date, winner_id string, loser_id string")
    assert FM.pre_match_form(played)._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2


def test_a_round_of_prestige_shuffles_only_what_is_passed_on(spark, no_broadcast, scratch):
    spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "giver string, taker string, share double").write.parquet(f"{scratch}/passed")
    passed = PG._by_giver(spark.read.parquet(f"{scratch}/passed"))
    rated = spark.createDataFrame([("a", 1.0, 0.0)], "giver string, value double, last double")
    assert plan(PG._later(passed, rated, 3)).count("ENSURE_REQUIREMENTS") == 3 + 1  # and the first values
    passed.unpersist()
