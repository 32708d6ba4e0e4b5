"""What was known of both players before a match, and the chance to win that follows from it."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, functions as F

MATCH = ["tournament_id", "match_id", "match_date", "winner_id", "loser_id"]
SIDES = ("winner", "loser")
FIRST_DATE = "1950-01-01"  # earlier dates are placeholders
FORM = ["prior_matches", "prior_wins", "year_matches", "year_wins", "days_since_last", "meeting_wins"]
# What a prediction may know of each player besides the form.
KNOWN = ["age", "rank", "rank_points", "seed"]


def played_matches(clean: DataFrame, attributes: bool = False) -> DataFrame:
    """Each match once, with two different known players and a valid date.  With ``attributes`` it has
    the players' ages, ranks, points and seeds (the greatest, should versions of a match differ)."""
    valid = clean.where((F.col("winner_id") != F.col("loser_id")) & (F.col("match_date") >= F.lit(FIRST_DATE).cast("date")))
    if not attributes:
        return valid.select(*MATCH).distinct()
    return valid.groupBy(*MATCH).agg(*[F.max(f"{side}_{name}").alias(f"{side}_{name}") for side in SIDES for name in KNOWN])


def _count(c: Column, name: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint").alias(name)


def _records(matches: DataFrame) -> DataFrame:
    """Per player and date of a match: the player's record before that date.

    Matches are first counted per player and date, so a window never holds more rows than there are
    dates, however often someone plays.
    """
    sides = F.explode(F.array(F.struct(F.col("winner_id").alias("player"), F.lit(1).alias("won")),
                              F.struct(F.col("loser_id").alias("player"), F.lit(0).alias("won"))))
    daily = (matches.select("match_date", sides.alias("side")).groupBy("side.player", "match_date")
             .agg(F.count("*").alias("matches"), F.sum("side.won").alias("wins")).withColumn("day", F.unix_date("match_date")))
    by_day = Window.partitionBy("player").orderBy("day")
    before, year = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-365, -1)
    return daily.select(
        "player", "match_date",
        _count(F.sum("matches").over(before), "prior_matches"), _count(F.sum("wins").over(before), "prior_wins"),
        _count(F.sum("matches").over(year), "year_matches"), _count(F.sum("wins").over(year), "year_wins"),
        (F.col("day") - F.max("day").over(before)).cast("bigint").alias("days_since_last"))


def _with_meetings(matches: DataFrame) -> DataFrame:
    """``matches`` with what each of the two players had won against the other before that date."""
    before = (Window.partitionBy(F.least("winner_id", "loser_id"), F.greatest("winner_id", "loser_id")).orderBy(F.unix_date("match_date"))
              .rangeBetween(Window.unboundedPreceding, -1))
    first = F.col("winner_id") < F.col("loser_id")
    by_one, by_other = F.count_if(first).over(before), F.count_if(~first).over(before)
    return matches.withColumns({"winner_meeting_wins": F.when(first, by_one).otherwise(by_other),
                                "loser_meeting_wins": F.when(first, by_other).otherwise(by_one)})


def pre_match_form(matches: DataFrame) -> DataFrame:
    """``matches`` (as from :func:`played_matches`) with both players' record, form over the last 365
    days, days of rest and wins against each other.  Only matches of earlier dates count."""
    out, records = _with_meetings(matches), _records(matches)
    for side in SIDES:
        own = records.select(F.col("player").alias(f"{side}_id"), "match_date",
                             *[F.col(name).alias(f"{side}_{name}") for name in FORM[:-1]])
        out = out.join(own, [f"{side}_id", "match_date"])
    return out.select(*matches.columns, *[f"{side}_{name}" for side in SIDES for name in FORM])


# ---- chance to win ---------------------------------------------------------------------------------

def _strengths(side: str) -> dict[str, Column]:
    """What speaks for a player, as numbers to be compared with the opponent's."""
    c = lambda name: F.col(f"{side}_{name}")
    meetings = F.col("winner_meeting_wins") + F.col("loser_meeting_wins")
    return {
        "rank": -F.log(F.greatest(F.coalesce(c("rank"), F.lit(2000)), F.lit(1)).cast("double")),
        "rank_points": F.log1p(F.greatest(F.coalesce(c("rank_points"), F.lit(0)), F.lit(0)).cast("double")),
        "seed": F.coalesce(F.try_divide(F.lit(1.0), c("seed")), F.lit(0.0)),
        "age": F.coalesce(c("age"), F.lit(25.0)) / 10,
        "record": (c("prior_wins") + 1) / (c("prior_matches") + 2),
        "experience": F.log1p(c("prior_matches").cast("double")),
        "year": (c("year_wins") + 1) / (c("year_matches") + 2),
        "rest": F.least(F.coalesce(c("days_since_last"), F.lit(365)), F.lit(365)) / 365,
        "meetings": (c("meeting_wins") + 1) / (meetings + 2),
    }


def comparisons(form: DataFrame) -> DataFrame:
    """Each match with its players in id order and ``features``, what speaks for ``player_a`` more than
    for ``player_b``.  They are the same whoever won."""
    a_won = F.col("winner_id") < F.col("loser_id")
    winner, loser = _strengths("winner"), _strengths("loser")
    lead = F.array(*[winner[name] - loser[name] for name in winner])
    return form.select("tournament_id", "match_id", "match_date", F.least("winner_id", "loser_id").alias("player_a"),
                       F.greatest("winner_id", "loser_id").alias("player_b"), a_won.alias("a_won"),
                       F.transform(lead, lambda x: F.when(a_won, x).otherwise(-x)).alias("features"))


def learn_weights(compared: DataFrame) -> DataFrame:
    """A logistic regression without intercept, as one weight per feature: swapping the players turns
    the chance round.  Without any match, nothing is known and all weights are 0."""
    names = list(_strengths("winner"))
    weights = np.zeros(len(names))
    if not compared.isEmpty():
        rows = compared.select(array_to_vector("features").alias("features"), F.col("a_won").cast("double").alias("label"))
        weights = LogisticRegression(fitIntercept=False, regParam=0.001).fit(rows).coefficientMatrix.toArray()[0]
    return compared.sparkSession.createDataFrame(
        [(i, name, float(w)) for i, (name, w) in enumerate(zip(names, weights))], "place int, feature string, weight double")


def predict(compared: DataFrame, weights: DataFrame) -> DataFrame:
    """``probability`` that ``player_a`` wins, strictly between 0 and 1."""
    odds = sum((F.get("features", F.lit(row["place"])) * row["weight"] for row in weights.collect()), F.lit(0.0))
    chance = 1 / (1 + F.exp(-odds))
    return compared.withColumn("probability", F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))).drop("features")


def log_loss(predicted: DataFrame) -> DataFrame:
    """The number of predictions and their mean log loss (natural logarithm)."""
    loss = -F.log(F.when(F.col("a_won"), F.col("probability")).otherwise(1 - F.col("probability")))
    return predicted.agg(F.count("*").alias("matches"), F.avg(loss).alias("log_loss"))
