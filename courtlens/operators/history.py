"""Every version of each match with the time it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from courtlens.operators.changes import change_op, valid_changes
from courtlens.sources.schemas import MATCH_COLUMNS, MATCH_KEY


def match_history(matches: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: the match columns, the change that made it, and from when to when it was valid.

    Loaded rows have no change and no start; the newest version has no end.  A delete ends a version and makes
    none.  Of changes to a match at the same moment, the one with the greatest id counts.  Rows without a full key
    never end.

    The next change of a match is looked up within its day first, and then among the first changes of its days,
    so a match with very many changes is spread over many tasks.
    """
    row = F.struct("change_id", change_op().alias("op"), *MATCH_COLUMNS)
    day = [*MATCH_KEY, "day"]
    counting = (valid_changes(changes).groupBy(*MATCH_KEY, F.to_date("changed_at").alias("day"), F.col("changed_at").alias("valid_from"))
                .agg(F.max(row).alias("change")))
    days = counting.groupBy(*day).agg(F.min("valid_from").alias("first"))
    next_day = F.lead("first").over(Window.partitionBy(*MATCH_KEY).orderBy("day"))
    in_day = F.lead("valid_from").over(Window.partitionBy(*day).orderBy("valid_from"))
    made = (counting.withColumn("next", in_day).join(days.withColumn("next_day", next_day), day)
            .where(F.col("change.op") != "delete")
            .select(*[F.col(f"change.{c}").alias(c) for c in [*MATCH_COLUMNS, "change_id"]], "valid_from",
                    F.coalesce("next", "next_day").alias("valid_to")))
    ends = days.groupBy(*MATCH_KEY).agg(F.min("first").alias("valid_to"))
    loaded = matches.join(ends, MATCH_KEY, "left").select(
        *MATCH_COLUMNS, F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return loaded.unionByName(made)


def matches_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The match table as it stood at ``moment``, with the changes made up to then."""
    at = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*MATCH_COLUMNS)
