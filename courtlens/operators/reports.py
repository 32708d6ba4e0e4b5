"""Reports over clean matches and players: records, rankings of matches and previews.

Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k plus a
merge of k rows per partition, never a global sort.  Per-group top-k filters ``row_number``,
which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from courtlens.functions import players as P
from courtlens.functions.stats import pct


def _ranked(top: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number the (at most k) rows of an already limited result 1..k in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def player_win_loss(matches: DataFrame) -> DataFrame:
    """Wins and losses per player id seen as winner or loser.  Each match becomes two
    (id, win, loss) rows in the same projection, then one partial-aggregated shuffle."""
    sides = F.inline(F.array(
        F.struct(F.col("winner_id").alias("player_id"), F.lit(1).alias("w"), F.lit(0).alias("l")),
        F.struct(F.col("loser_id").alias("player_id"), F.lit(0).alias("w"), F.lit(1).alias("l"))))
    return (matches.select(sides).where(F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(F.sum("w").cast("bigint").alias("wins"), F.sum("l").cast("bigint").alias("losses")))


def player_careers(matches: DataFrame) -> DataFrame:
    """Per player id: matches, wins, losses, titles (finals won, each match counted once however often
    its row repeats) and the first and last match dates, placeholders before 1950 aside.  Like the win/loss record, each match becomes one row per side in a single projection
    and is folded by a partial aggregate, so a very frequent player costs one row per task."""
    title = F.when(F.col("match_round") == "F", F.struct("tournament_id", "match_id"))
    date = F.when(F.col("match_date") >= "1950-01-01", F.col("match_date")).alias("d")
    sides = F.inline(F.array(
        F.struct(F.col("winner_id").alias("player_id"), F.lit(1).alias("w"), F.lit(0).alias("l"),
                 title.alias("t"), date),
        F.struct(F.col("loser_id").alias("player_id"), F.lit(0).alias("w"), F.lit(1).alias("l"),
                 F.when(F.lit(False), title).alias("t"), date)))
    return (matches.select(sides).where(F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("w").cast("bigint").alias("wins"),
                 F.sum("l").cast("bigint").alias("losses"), F.count_distinct("t").alias("titles"),
                 F.min("d").alias("first_match_date"), F.max("d").alias("last_match_date")))


def player_surface_records(matches: DataFrame) -> DataFrame:
    """Per player id and surface (NULL surface kept as its own group): matches, wins, losses and
    the win percentage.  One row per side in a single projection, then one partial-aggregated
    shuffle on (player, surface)."""
    sides = F.inline(F.array(
        F.struct(F.col("winner_id").alias("player_id"), F.lit(1).alias("w")),
        F.struct(F.col("loser_id").alias("player_id"), F.lit(0).alias("w"))))
    records = (matches.select("tournament_surface", sides).where(F.col("player_id").isNotNull())
               .groupBy("player_id", "tournament_surface")
               .agg(F.count(F.lit(1)).alias("matches"), F.sum("w").cast("bigint").alias("wins")))
    return records.select("player_id", "tournament_surface", "matches", "wins",
                          (F.col("matches") - F.col("wins")).alias("losses"),
                          pct(F.col("wins"), F.col("matches")).alias("win_percentage"))


def top_aces_by_winner(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k winner ids with the most aces in their wins; ties by id."""
    totals = (matches.where(F.col("winner_id").isNotNull())
              .groupBy("winner_id").agg(F.sum("winner_aces").alias("aces"))
              .where(F.col("aces").isNotNull()))
    order = [F.col("aces").desc(), F.col("winner_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "winner_id", F.col("aces").cast("bigint"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Wins of each player against each opponent, one row per unordered pair."""
    w, l_ = F.col("winner_id"), F.col("loser_id")
    met = matches.where(w.isNotNull() & l_.isNotNull() & (w != l_)) \
        .select(F.least(w, l_).alias("player_a"), F.greatest(w, l_).alias("player_b"), w.alias("winner"))
    return met.groupBy("player_a", "player_b").agg(
        F.count_if(F.col("winner") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("winner") == F.col("player_b")).alias("b_wins"))


def grand_slam_finals(matches: DataFrame) -> DataFrame:
    return matches.where((F.col("tournament_level") == "Grand Slam") & (F.col("match_round") == "F")).select(
        "tournament_id", "match_id", "tournament_name", "match_date", "winner_id", "loser_id", "match_score")


PREVIEW_ORDER = ["tournament_id", "match_id", "tournament_name", "match_round", "winner_id", "loser_id",
                 "match_score"]


def preview_matches(matches: DataFrame, n: int = 10) -> DataFrame:
    """A stable n-row preview: the first rows in a fixed order of seven text columns."""
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = matches.select(*PREVIEW_ORDER).orderBy(*order).limit(n)
    return _ranked(top, order, "position").select(
        "position", "tournament_name", "match_round", "winner_id", "loser_id", "match_score")


def biggest_upsets(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k wins by the lower-ranked player with the largest ranking gap."""
    upsets = matches.where(F.col("winner_rank") > F.col("loser_rank")).select(
        "tournament_id", "match_id", "tournament_name", "winner_id", "loser_id", "winner_rank", "loser_rank",
        (F.col("winner_rank") - F.col("loser_rank")).alias("gap"))
    order = [F.col("gap").desc(), F.col("tournament_id").asc(), F.col("match_id").asc(),
             F.col("tournament_name").asc(), F.col("winner_id").asc(), F.col("loser_id").asc()]
    top = upsets.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "tournament_id", "match_id", "tournament_name", "winner_id",
                                      "loser_id", "winner_rank", "loser_rank", "gap")


def longest_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k longest matches per surface (NULL surface is a group of its own)."""
    w = Window.partitionBy("tournament_surface").orderBy(
        F.col("match_duration_minutes").desc(), F.col("tournament_id").asc(), F.col("match_id").asc(),
        F.col("match_score").asc())
    return (matches.where(F.col("match_duration_minutes").isNotNull())
            .select("tournament_surface", "tournament_id", "match_id", "match_duration_minutes", "match_score")
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("tournament_surface", "rank", "tournament_id", "match_id", "match_duration_minutes",
                    "match_score"))


def orphan_player_references(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Player ids used by matches that no player row carries, with match counts per role.
    Matches are counted per (id, role) first, so only those counts meet the player ids."""
    uses = F.inline(F.array(
        F.struct(F.col("winner_id").alias("player_id"), F.lit("winner").alias("role")),
        F.struct(F.col("loser_id").alias("player_id"), F.lit("loser").alias("role"))))
    counts = (matches.select(uses).where(F.col("player_id").isNotNull())
              .groupBy("player_id", "role").agg(F.count(F.lit(1)).alias("matches")))
    known = players.select("player_id").where(F.col("player_id").isNotNull()).distinct()
    return counts.join(known, "player_id", "left_anti")


def player_profiles(players: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    return players.select(
        "player_id", P.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "country", "gender", "hand", P.generation(F.col("birthdate")).alias("generation"),
        P.age_in_years(F.col("birthdate"), as_of).alias("age"))


def restrict_players(players: DataFrame, role: str) -> DataFrame:
    """Row access policy on the player table for ``role``."""
    return players.where(P.visible_to(role, F.col("country")))


PLAYER_FIELDS = ["first_name", "last_name", "hand", "country", "gender", "birthdate"]


def matches_with_players(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Each match with the player rows of its winner and loser (left joins; exact repeats of a
    player row count once).  The player side is deduplicated first; AQE broadcasts it when its
    measured size is under the broadcast threshold and otherwise keeps a shuffle join, splitting
    the partition of a very frequent player id."""
    distinct = players.distinct()
    out = matches
    for role in ("winner", "loser"):
        lookup = distinct.select(F.col("player_id").alias(f"__{role}_pid"),
                                 *[F.col(c).alias(f"{role}_{c}") for c in PLAYER_FIELDS])
        out = out.join(lookup, F.col(f"{role}_id") == F.col(f"__{role}_pid"), "left").drop(f"__{role}_pid")
    return out
