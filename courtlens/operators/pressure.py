"""How players do under pressure: tie-breaks, deciding sets, comebacks, lost leads, break points saved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtlens.functions.scores import games, only_sets, score_parts

COUNTS = ["tie_breaks_won", "tie_breaks_lost", "deciding_sets_won", "deciding_sets_lost", "comebacks", "leads_lost"]


def _lead(games_of_set: Column) -> Column:
    """Above 0 if the match's winner won the set, below 0 if the loser did, 0 if nobody."""
    side = lambda n: F.split_part(games_of_set, F.lit("-"), F.lit(n)).try_cast("decimal(38,0)")
    return F.when(side(1) > side(2), 1).when(side(1) < side(2), -1).otherwise(0)


def pressure_record(matches: DataFrame) -> DataFrame:
    """One row per player of enriched matches whose score has nothing but sets.

    A match of a player against themselves is left out.  A deciding set is the last one of a match that took as
    many sets as it could.  Each match gives one row per side, which is folded before the shuffle.
    """
    played = (matches.where(only_sets(F.col("match_score")) & ~F.coalesce(F.col("winner_id") == F.col("loser_id"), F.lit(False)))
              .withColumn("sets", F.transform(score_parts(F.col("match_score")), games)))
    tie_breaks = lambda score: F.size(F.filter("sets", lambda s: s == score))
    first, last = _lead(F.get("sets", F.lit(0))), _lead(F.element_at("sets", -1))
    decided = F.coalesce(F.size("sets") == F.col("tournament_best_of_sets"), F.lit(False))
    one = lambda condition: condition.cast("int")
    # What the winner won the loser lost, and the other way round.
    won = [tie_breaks("7-6"), tie_breaks("6-7"), one(decided & (last > 0)), one(decided & (last < 0)), one(first < 0), F.lit(0)]
    lost = [won[1], won[0], won[3], won[2], F.lit(0), one(first < 0)]
    sides = [F.struct(F.col(f"{side}_id").alias("player_id"), *[c.alias(name) for name, c in zip(COUNTS, counts)],
                      F.col(f"{side}_break_point_save_percentage").alias("saved"))
             for side, counts in (("winner", won), ("loser", lost))]
    return (played.select(F.inline(F.array(*sides))).where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.count("*").alias("matches"), *[F.sum(c).alias(c) for c in COUNTS], F.avg("saved").alias("break_point_save_percentage")))
