"""Player ratings in which a win counts more when the beaten player is strong.

A player's prestige is a small equal share plus most of what the players they beat pass on; everyone
passes their prestige to those they lost to, by number of losses.  Players who never lost pass theirs
to all alike.  That last part adds the same amount to everyone, so it only scales the solution: it is
left out while iterating, and the result is scaled to add up to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtlens.session import run_dir
from courtlens.sources.tables import materialize

PASSED_ON = 0.85
ROUNDS = 6  # rounds between two stored tables
_MATCH = ["tournament_id", "match_id", "winner_id", "loser_id"]


def _later(passed: DataFrame, rated: DataFrame, rounds: int) -> DataFrame:
    """The values after some more rounds, with those of the two rounds before."""
    own = F.col("giver") == F.col("taker")
    for _ in range(rounds):
        rated = (passed.join(rated, "giver").groupBy("taker").agg(
            (1 + PASSED_ON * F.sum(F.col("share") * F.col("value"))).alias("value"), F.max(F.when(own, F.col("value"))).alias("last"),
            F.max(F.when(own, F.col("last"))).alias("older")).withColumnRenamed("taker", "giver"))
    return rated


def _by_giver(passed: DataFrame) -> DataFrame:
    """Kept where the values of a round arrive, in their order: so a round moves and sorts only what is passed on."""
    parts = int(passed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = passed.repartition(parts, "giver").sortWithinPartitions("giver").persist()
    kept.count()  # only rows that are already kept count as dealt out and sorted when a round is planned
    return kept


def player_prestige(clean: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``player_id``, ``wins``, ``losses`` and ``prestige`` of everyone in a match of two different
    players.  Rounds end when the changes of one, summed over all players, are below ``tolerance``."""
    spark = clean.sparkSession
    matches = clean.where(F.col("winner_id") != F.col("loser_id")).select(*_MATCH).distinct()
    beaten = materialize(matches.groupBy("loser_id", "winner_id").agg(F.count("*").alias("n")), run_dir(spark, "prestige"))
    sides = F.explode(F.array(F.struct(F.col("winner_id").alias("player_id"), F.col("n").alias("wins"), F.lit(0).cast("bigint").alias("losses")),
                              F.struct(F.col("loser_id").alias("player_id"), F.lit(0).cast("bigint").alias("wins"), F.col("n").alias("losses"))))
    players = materialize(beaten.select(sides.alias("s")).groupBy("s.player_id").agg(
        F.sum("s.wins").alias("wins"), F.sum("s.losses").alias("losses")), run_dir(spark, "prestige"))
    passed = beaten.join(players.select(F.col("player_id").alias("loser_id"), "losses"), "loser_id").select(
        F.col("loser_id").alias("giver"), F.col("winner_id").alias("taker"), (F.col("n") / F.col("losses")).alias("share"))
    # Everyone passes nothing to themselves as well: so no one drops out, and each row sees its last value.
    passed = _by_giver(materialize(passed.unionByName(players.select(F.col("player_id").alias("giver"), F.col("player_id").alias("taker"),
                                                           F.lit(0.0).alias("share"))), run_dir(spark, "prestige")))
    rated = players.select(F.col("player_id").alias("giver"), F.lit(1.0).alias("value"), F.lit(0.0).alias("last"))
    while True:
        rated = materialize(_later(passed, rated, ROUNDS), run_dir(spark, "prestige"))
        total, change, gain, before = rated.agg(F.sum("value"), F.sum(F.abs(F.col("value") - F.col("last"))), F.sum(F.col("value") - F.col("last")),
                                                F.sum(F.col("last") - F.col("older"))).first()
        if total is None or change < tolerance * total:
            break
        # Changes soon shrink by the same factor every round: add what the rounds to come would.
        factor = gain / before if before else 0.0
        ahead = factor / (1 - factor) if 0 < factor <= PASSED_ON else 0.0
        rated = rated.select("giver", (F.col("value") + ahead * (F.col("value") - F.col("last"))).alias("value"), "last")
    passed.unpersist()
    return players.join(rated.select(F.col("giver").alias("player_id"), (F.col("value") / F.lit(total)).alias("prestige")), "player_id") \
        .select("player_id", "wins", "losses", "prestige")
