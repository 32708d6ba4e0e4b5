"""Stored metrics that are corrected when matches change, instead of computed from all matches again.

For each group the store keeps sums and counts, out of which a row can be taken as well as put in.  A maximum
or minimum can't be taken back that way, so the sums are kept per value that such a metric takes (one row per
match duration): the extremes are those of the values that still have rows.  Sums of doubles are kept as decimals,
so that taking a row out leaves exactly what was there before it came.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from courtlens.functions.stats import pct
from courtlens.operators import changes as CH
from courtlens.operators import metrics as M
from courtlens.operators.clean import matches_clean
from courtlens.operators.enrich import add_percentages
from courtlens.operators.refresh import season_part
from courtlens.sources.schemas import MATCH_CHANGES, MATCH_COLUMNS, MATCH_KEY
from courtlens.sources.versions import VersionedTables

GROUP_PARTS = 32  # folders that groups are dealt to
EXACT = "decimal(28,12)"
_ROWS = "rows__n"
_KEYS = [f"__{k}" for k in MATCH_KEY]


def group_sums(raw_matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """What raw match rows add to each group of match dimensions, per value of the metrics that are extremes."""
    matches = add_percentages(matches_clean(raw_matches))
    types = dict(matches.select(*[m.value().alias(m.name) for m in M.METRICS.values()]).dtypes)
    keys, sums = [M.MATCH_DIMENSIONS[name]().alias(name) for name in by], [F.count("*").alias(_ROWS)]
    for name, m in M.METRICS.items():
        value = m.value()
        if m.kind in ("max", "min"):
            keys.append(value.alias(name))
        elif m.kind in ("avg", "sum"):
            value = value.try_cast(EXACT) if types[name] == "double" else value
            sums += [F.sum(value).alias(f"{name}__s"), F.count(value).alias(f"{name}__n")]
        else:
            sums.append((F.count(value) if m.kind == "count" else F.count_if(value)).alias(f"{name}__n"))
            if m.kind == "pct":
                sums.append(F.count_if(m.base()).alias(f"{name}__base"))
    return matches.groupBy(*keys).agg(*sums)


def _summed(sums: DataFrame) -> list[str]:
    return [c for c in sums.columns if "__" in c]


def taken_out(sums: DataFrame) -> DataFrame:
    """The sums with their signs turned: adding them takes the rows out."""
    return sums.withColumns({c: F.negative(c) for c in _summed(sums)})


def corrected(sums: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sums after corrections; what has no rows left disappears."""
    columns = _summed(sums)
    return (sums.unionByName(corrections).groupBy(*[c for c in sums.columns if c not in columns])
            .agg(*[F.sum(c).alias(c) for c in columns]).where(F.col(_ROWS) > 0))


def metrics_of(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """All metrics of each group, as :func:`~courtlens.operators.metrics.metrics_by` gives them."""

    def metric(m: M.Metric) -> Column:
        if m.kind in ("max", "min"):
            return (F.max if m.kind == "max" else F.min)(m.name)
        n = F.sum(f"{m.name}__n")
        if m.kind == "avg":
            return F.try_divide(F.sum(f"{m.name}__s").cast("double"), n)
        if m.kind == "sum":
            return F.when(n > 0, F.sum(f"{m.name}__s"))
        return pct(n, F.sum(f"{m.name}__base")) if m.kind == "pct" else n

    return sums.groupBy(*by).agg(*[metric(m).alias(m.name) for m in M.METRICS.values()])


def _group_part(by: Sequence[str]) -> Column:
    return F.pmod(F.hash(*by), F.lit(GROUP_PARTS))


def _parts(rows: DataFrame, part: Column) -> list[int]:
    return [r[0] for r in rows.select(part).distinct().collect()]  # at most as many as there are parts


def load(store: VersionedTables, raw_matches: DataFrame, by: Sequence[str]) -> None:
    """Store the matches and their metrics ``by`` match dimensions, before any change."""
    none = raw_matches.sparkSession.createDataFrame([], MATCH_CHANGES)
    store.step("matches", lambda: raw_matches, season_part("tourney_id"))
    store.step("decisions", lambda: CH.deciding_changes(none), season_part("__tourney_id"))
    store.step("sums", lambda: group_sums(store.read("matches"), by), _group_part(by))
    store.step("metrics", lambda: metrics_of(store.read("sums"), by), _group_part(by))
    store.commit()


def _rows(taken: DataFrame, change: str) -> DataFrame:
    """The match rows that changes left; none for deletes."""
    return taken.where(F.col(f"{change}.op") != "delete").select(*[F.col(f"{change}.{c}").alias(c) for c in MATCH_COLUMNS])


def apply_changes(store: VersionedTables, changes: DataFrame) -> None:
    """Correct the stored metrics by ``changes`` and commit.

    A change counts only if it is newer than the one its match had before, so changes may come late, again
    or in any order.  The stored matches are never written again: the former rows of a match are those of its
    last change, or the loaded ones if it had none.  Only seasons and groups that the changes touch are read.
    """
    by = [c for c in store.read("metrics").columns if c not in M.METRICS]

    def newer() -> DataFrame:
        deciding = CH.deciding_changes(changes)
        known = store.read("decisions", _parts(deciding, season_part("__tourney_id"))).withColumnRenamed("d", "former")
        stamp = lambda change: F.struct(f"{change}.changed_at", f"{change}.change_id")
        return deciding.join(known, _KEYS, "left").where(F.col("former").isNull() | (stamp("d") > stamp("former")))

    taken = store.step("taken_changes", newer)
    seasons = _parts(taken, season_part("__tourney_id"))

    def corrections() -> DataFrame:
        loaded = taken.where(F.col("former").isNull()).select(*[F.col(f"__{k}").alias(k) for k in MATCH_KEY])
        before = store.read("matches", seasons).join(loaded, MATCH_KEY, "left_semi").unionByName(_rows(taken, "former"))
        return group_sums(_rows(taken, "d"), by).unionByName(taken_out(group_sums(before, by)))

    def decisions() -> DataFrame:
        return store.read("decisions", seasons).join(taken, _KEYS, "left_anti").unionByName(taken.select(*_KEYS, "d"))

    if seasons:
        found = store.step("corrections", corrections)
        groups = _parts(found, _group_part(by))
        store.step("sums", lambda: corrected(store.read("sums", groups), found), _group_part(by), groups)
        store.step("metrics", lambda: metrics_of(store.read("sums", groups), by), _group_part(by), groups)
        store.step("decisions", decisions, season_part("__tourney_id"), seasons)
    store.commit()
