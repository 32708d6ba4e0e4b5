"""Form, chances, prestige, answers to metric questions and stored summaries, on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtlens.operators import form as FM
from courtlens.operators import metrics as M
from courtlens.operators.clean import matches_clean
from courtlens.operators.enrich import add_percentages
from courtlens.operators.prestige import player_prestige
from tests.rows import match, matches_df

DAY = dt.date(2019, 1, 7)


def _random_matches(seed, count, people):
    random = np.random.default_rng(seed)
    rows = []
    for n in range(count):
        a, b = (int(x) for x in random.choice(people, 2, replace=False))
        rows.append(match(match_num=n, winner_id=min(a, b) if random.random() < 0.8 else max(a, b), loser_id=max(a, b) if random.random() < 0.8 else min(a, b),
                          winner_rank=min(a, b) + 1, loser_rank=max(a, b) + 1, tourney_date=DAY + dt.timedelta(int(random.integers(0, 900)))))
    return rows


def test_form_ignores_the_same_day_and_what_came_later(spark):
    rows = [match(match_num=1, winner_id=1, loser_id=2, tourney_date=DAY), match(match_num=2, winner_id=1, loser_id=3, tourney_date=DAY),
            match(match_num=3, winner_id=2, loser_id=1, tourney_date=DAY + dt.timedelta(365)),
            match(match_num=4, winner_id=2, loser_id=1, tourney_date=DAY + dt.timedelta(366)),
            match(match_num=5, winner_id=None, loser_id=1), match(match_num=6, winner_id=1, loser_id=1), match(match_num=7, tourney_date=dt.date(1900, 1, 1))]
    form = FM.pre_match_form(FM.played_matches(matches_clean(matches_df(spark, *rows, rows[0]))))
    got = {r["match_id"]: r for r in form.collect()}
    assert sorted(got) == ["1", "2", "3", "4"]
    assert (got["2"]["winner_prior_matches"], got["2"]["winner_days_since_last"]) == (0, None)
    assert [got["3"][c] for c in ("loser_prior_matches", "loser_year_wins", "loser_days_since_last", "loser_meeting_wins")] == [2, 2, 365, 1]
    assert [got["4"][c] for c in ("winner_prior_wins", "winner_meeting_wins", "loser_prior_matches", "loser_year_matches")] == [1, 1, 3, 1]


def test_chances_do_not_depend_on_who_won(spark):
    rows = _random_matches(3, 300, 12)
    form = FM.pre_match_form(FM.played_matches(matches_clean(matches_df(spark, *rows)), attributes=True))
    swapped = form.select("tournament_id", "match_id", "match_date", *[
        F.col(("loser" if side == "winner" else "winner") + c[len(side):]).alias(c)
        for side in FM.SIDES for c in form.columns if c.startswith(side)])
    compared = FM.comparisons(form)
    weights = FM.learn_weights(compared)
    one = {r["match_id"]: r for r in FM.predict(compared, weights).collect()}
    for other in FM.predict(FM.comparisons(swapped), weights).collect():
        same = one[other["match_id"]]
        assert 0 < same["probability"] < 1 and abs(same["probability"] - other["probability"]) < 1e-12
        assert same["a_won"] != other["a_won"] and same["player_a"] == other["player_a"]
    assert FM.log_loss(FM.predict(compared, weights)).first()["log_loss"] < 0.69


def test_nothing_to_learn_from_gives_even_chances(spark):
    form = FM.pre_match_form(FM.played_matches(matches_clean(matches_df(spark, match())), attributes=True))
    compared = FM.comparisons(form)
    assert FM.predict(compared, FM.learn_weights(compared.limit(0))).first()["probability"] == 0.5


def test_prestige_solves_its_equations(spark):
    rows = _random_matches(5, 120, 15) + [match(match_num=500, winner_id=90, loser_id=91), match(match_num=501, winner_id=90, loser_id=1)]
    clean = matches_clean(matches_df(spark, *rows, rows[0]))
    got = {r["player_id"]: r for r in player_prestige(clean).collect()}
    played = {(r[7], r[11], r[17]) for r in rows if r[11] != r[17]}
    names = sorted(got)
    passed = np.zeros((len(names), len(names)))
    for _, winner, loser in played:
        passed[names.index(str(winner)), names.index(str(loser))] += 1
    losses = passed.sum(0)
    passed = np.where(losses > 0, passed / np.maximum(losses, 1), 1 / len(names))
    expected = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    assert np.allclose([got[n]["prestige"] for n in names], expected, atol=1e-8)
    assert [got[n]["losses"] for n in names] == losses.tolist()
    assert player_prestige(clean.limit(0)).count() == 0


def test_queries_by_dates_and_values(spark):
    rows = [match(match_num=n, tourney_date=dt.date(2018 + n, 1, 1), surface=s) for n, s in enumerate(["Clay", "Hard", "Clay", None])]
    matches = add_percentages(matches_clean(matches_df(spark, *rows, match(tourney_date=None))))
    count = lambda **options: M.metric_query(matches, metrics=["total_matches"], **options).first()[0]
    assert count(dates=(dt.date(2018, 1, 1), dt.date(2020, 1, 1))) == 3
    assert count(values={"tournament_surface": ["Clay"]}) == 2
    with pytest.raises(ValueError):
        M.match_fact_profile(matches, ["no_such_fact"])
