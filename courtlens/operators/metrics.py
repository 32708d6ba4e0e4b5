"""The metric layer: named dimensions, filters and 29 metrics over enriched matches.

Every metric is an aggregate of a per-match value.  Each one has two forms:

* a direct aggregate, used when all grouping columns are match columns; Catalyst then plans a
  map-side partial aggregate, one shuffle and a final aggregate;
* a partial / merge / final decomposition, used when grouping by player attributes: matches are
  first aggregated per player id (and the match dimensions), and only those partial rows are
  joined to players.  The join input then holds one row per player id instead of one per
  match, so a player who won a large share of all matches no longer skews the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtlens.functions import players as P
from courtlens.functions.stats import both, pct


def _c(name: str) -> Column:
    return F.col(name)


def _long_match() -> Column:
    return _c("match_duration_minutes") > 120


def _clutch() -> Column:
    faced = both("break_points_faced")
    return F.when(faced > 10, pct(faced - both("break_points_saved"), faced))


@dataclass(frozen=True)
class Metric:
    """An aggregate over enriched matches.

    kind: 'avg', 'sum', 'max', 'min', 'count' (non-NULL values), 'count_if' (true conditions) or
    'pct' (100 * count_if(value) / count_if(base)).
    """

    name: str
    kind: str
    value: Callable[[], Column]
    base: Callable[[], Column] | None = None
    description: str = ""

    # -- direct form -------------------------------------------------------------------------
    def direct(self, where: Column | None = None) -> Column:
        v = self.value()
        if where is not None:
            v = (where & v) if self.kind in ("count_if", "pct") else F.when(where, v)
        if self.kind == "avg":
            out = F.avg(v)
        elif self.kind == "sum":
            out = F.sum(v)
        elif self.kind == "max":
            out = F.max(v)
        elif self.kind == "min":
            out = F.min(v)
        elif self.kind == "count":
            out = F.count(v)
        elif self.kind == "count_if":
            out = F.count_if(v)
        else:
            b = self.base()
            if where is not None:
                b = where & b
            out = pct(F.count_if(v), F.count_if(b))
        return out.alias(self.name)

    # -- partial / merge / final form -----------------------------------------------------------
    def _parts(self) -> list[str]:
        return {"avg": ["s", "n"], "pct": ["a", "b"]}.get(self.kind, ["x"])

    def partial(self) -> list[Column]:
        v, n = self.value(), self.name
        if self.kind == "avg":
            return [F.sum(v).alias(f"{n}__s"), F.count(v).alias(f"{n}__n")]
        if self.kind == "pct":
            return [F.count_if(v).alias(f"{n}__a"), F.count_if(self.base()).alias(f"{n}__b")]
        agg = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count, "count_if": F.count_if}[self.kind]
        return [agg(v).alias(f"{n}__x")]

    def merge(self) -> list[Column]:
        """Combine partial rows into coarser partial rows."""
        out = []
        for p in self._parts():
            col = _c(f"{self.name}__{p}")
            agg = {"max": F.max, "min": F.min}.get(self.kind, F.sum)
            out.append(agg(col).alias(f"{self.name}__{p}"))
        return out

    def final(self) -> Column:
        n = self.name
        if self.kind == "avg":
            return F.try_divide(F.sum(_c(f"{n}__s")).cast("double"), F.sum(_c(f"{n}__n"))).alias(n)
        if self.kind == "pct":
            return pct(F.sum(_c(f"{n}__a")), F.sum(_c(f"{n}__b"))).alias(n)
        agg = {"max": F.max, "min": F.min}.get(self.kind, F.sum)
        return agg(_c(f"{n}__x")).alias(n)


_W, _L = "winner_", "loser_"

# The 29 metrics, in report order: match volume, serve, break points, ranking and age.
METRICS: dict[str, Metric] = {m.name: m for m in [
    Metric("total_matches", "count", lambda: _c("match_id"), description="Matches with a match id (not distinct)"),
    Metric("average_match_duration", "avg", lambda: _c("match_duration_minutes")),
    Metric("max_match_duration", "max", lambda: _c("match_duration_minutes")),
    Metric("min_match_duration", "min", lambda: _c("match_duration_minutes")),
    Metric("average_games_per_match", "avg", lambda: both("service_games")),
    Metric("total_aces", "sum", lambda: both("aces")),
    Metric("average_aces_per_match", "avg", lambda: both("aces")),
    Metric("average_aces_in_long_matches", "avg", lambda: F.when(_long_match(), both("aces"))),
    Metric("average_double_faults_per_match", "avg", lambda: both("double_faults")),
    Metric("average_first_serve_percentage", "avg", lambda: both("first_serve_percentage") / 2),
    Metric("average_first_serve_win_percentage", "avg", lambda: both("first_serve_win_percentage") / 2),
    Metric("average_second_serve_win_percentage", "avg", lambda: both("second_serve_win_percentage") / 2),
    Metric("winner_first_serve_percentage", "avg", lambda: _c(_W + "first_serve_percentage")),
    Metric("winner_first_serve_win_percentage", "avg", lambda: _c(_W + "first_serve_win_percentage")),
    Metric("average_points_per_service_game", "avg",
           lambda: F.try_divide(both("service_points"), both("service_games"))),
    Metric("average_total_points_per_match", "avg", lambda: both("service_points")),
    Metric("total_service_points", "sum", lambda: both("service_points")),
    Metric("break_point_frequency", "avg", lambda: both("break_points_faced")),
    Metric("average_break_points_in_long_matches", "avg",
           lambda: F.when(_long_match(), both("break_points_faced"))),
    Metric("average_clutch_performance", "avg", _clutch),
    Metric("winner_break_point_conversion_rate", "avg", lambda: _c(_W + "break_point_conversion_rate")),
    Metric("winner_break_point_save_percentage", "avg", lambda: _c(_W + "break_point_save_percentage")),
    Metric("loser_break_point_save_percentage", "avg", lambda: _c(_L + "break_point_save_percentage")),
    Metric("average_age_difference", "avg", lambda: F.abs(_c(_W + "age") - _c(_L + "age"))),
    Metric("average_ranking_difference", "avg", lambda: F.abs(_c(_W + "rank") - _c(_L + "rank"))),
    Metric("average_seed_difference", "avg", lambda: F.abs(_c(_W + "seed") - _c(_L + "seed"))),
    Metric("matches_with_age_advantage", "count_if", lambda: _c(_W + "age") < _c(_L + "age")),
    Metric("total_upsets", "count_if", lambda: _c(_W + "rank") > _c(_L + "rank")),
    Metric("upset_percentage", "pct", lambda: _c(_W + "rank") > _c(_L + "rank"),
           base=lambda: _c(_W + "rank").isNotNull() & _c(_L + "rank").isNotNull()),
]}

METRIC_GROUPS = {
    "match_volume": list(METRICS)[0:9],
    "serve": list(METRICS)[9:17],
    "break_point": list(METRICS)[17:23],
    "ranking_age": list(METRICS)[23:29],
}

PERCENT_METRICS = [
    "average_first_serve_percentage", "average_first_serve_win_percentage",
    "average_second_serve_win_percentage", "winner_first_serve_percentage",
    "winner_first_serve_win_percentage", "average_clutch_performance",
    "winner_break_point_conversion_rate", "winner_break_point_save_percentage",
    "loser_break_point_save_percentage", "upset_percentage",
]

# Named match filters.
FILTERS: dict[str, Callable[[], Column]] = {
    "clay_court_matches": lambda: _c("tournament_surface") == "Clay",
    "final_round_matches": lambda: _c("match_round") == "F",
    "grand_slam_matches": lambda: _c("tournament_level") == "Grand Slam",
    "grass_court_matches": lambda: _c("tournament_surface") == "Grass",
    "hard_court_matches": lambda: _c("tournament_surface") == "Hard",
}

# Match dimensions: name -> expression over enriched columns.
MATCH_DIMENSIONS: dict[str, Callable[[], Column]] = {
    **{n: (lambda n=n: _c(n)) for n in [
        "tournament_id", "tournament_name", "tournament_level", "tournament_surface",
        "tournament_league", "tournament_best_of_sets", "tournament_draw_size", "match_round",
        "match_date", "winner_id", "loser_id", "winner_entry", "loser_entry"]},
    "match_year": lambda: F.year(_c("match_date")).cast("bigint"),
    "match_month": lambda: F.trunc(_c("match_date"), "month"),
    # Lower bound of the winner's five-year age band at the match (20 covers ages 20 to under 25).
    "winner_age_band": lambda: (F.floor(_c("winner_age") / 5) * 5).cast("bigint"),
}

# Player dimensions, available for both roles as winner_<name> and loser_<name>.
PLAYER_ATTRIBUTES: dict[str, Callable[[dt.date], Column]] = {
    "player_id": lambda as_of: _c("player_id"),
    "first_name": lambda as_of: _c("first_name"),
    "last_name": lambda as_of: _c("last_name"),
    "full_name": lambda as_of: P.full_name(_c("first_name"), _c("last_name")),
    "hand": lambda as_of: _c("hand"),
    "country": lambda as_of: _c("country"),
    "gender": lambda as_of: _c("gender"),
    "birthdate": lambda as_of: _c("birthdate"),
    "generation": lambda as_of: P.generation(_c("birthdate")),
    "player_age": lambda as_of: P.age_in_years(_c("birthdate"), as_of),
}
ROLES = ("winner", "loser")


def _player_dimension(name: str) -> tuple[str, str] | None:
    for role in ROLES:
        prefix = role + "_"
        if name.startswith(prefix) and name[len(prefix):] in PLAYER_ATTRIBUTES:
            return role, name[len(prefix):]
    return None


def metric_columns(names: Sequence[str] | None = None) -> list[Metric]:
    names = list(METRICS) if names is None else list(names)
    unknown = [n for n in names if n not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    return [METRICS[n] for n in names]


def apply_filters(matches: DataFrame, filters: Sequence[str] = ()) -> DataFrame:
    for name in filters:
        if name not in FILTERS:
            raise ValueError(f"unknown filter: {name}")
        matches = matches.where(FILTERS[name]())
    return matches


def in_dates(first: dt.date, last: dt.date) -> Column:
    """Matches from ``first`` to ``last``, both included; never a match without a date."""
    return F.coalesce(_c("match_date").between(F.lit(first), F.lit(last)), F.lit(False))


def with_values(matches: DataFrame, values: Mapping[str, Sequence] | None) -> DataFrame:
    """The rows whose columns equal one of the values allowed for them; NULL equals none."""
    for column, allowed in (values or {}).items():
        matches = matches.where(_c(column).isin(list(allowed)))
    return matches


def visible_players(players: DataFrame, role: str | None) -> DataFrame:
    """Clean players after the row access policy of ``role``."""
    return players.where(P.visible_to(role or "", F.col("country")))


def metrics_by(matches: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] | None = None) -> DataFrame:
    """All (or the named) metrics for each group of match dimensions; no grouping gives one row."""
    ms = metric_columns(metrics)
    keys = []
    for name in by:
        if name not in MATCH_DIMENSIONS:
            raise ValueError(f"not a match dimension: {name}")
        keys.append(MATCH_DIMENSIONS[name]().alias(name))
    if not keys:
        return matches.agg(*[m.direct() for m in ms])
    return matches.groupBy(*keys).agg(*[m.direct() for m in ms])


def metric_query(matches: DataFrame, players: DataFrame | None = None, metrics: Sequence[str] | None = None,
                 by: Sequence[str] = (), filters: Sequence[str] = (), role: str | None = None,
                 as_of: dt.date = P.DEFAULT_AS_OF, dates: tuple[dt.date, dt.date] | None = None,
                 values: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Answer a request naming metrics, dimensions, filters and a role.

    ``matches`` is the enriched match table and ``players`` the clean player table.  Players are
    joined only for the roles whose attributes are asked for (a many-to-one left join per role:
    unknown and NULL ids keep their match and get NULL attributes).  Exact repeats of a player row
    count once; differing versions of a player each pair with the match.  The row access policy
    of ``role`` is applied to players before the join, so hidden players join as NULL.
    ``dates`` (first and last day) and ``values`` (allowed values by column) restrict the matches.
    """
    ms = metric_columns(metrics)
    matches = with_values(apply_filters(matches, filters), values)
    if dates:
        matches = matches.where(_c("match_date").between(F.lit(dates[0]), F.lit(dates[1])))
    player_dims = {name: _player_dimension(name) for name in by}
    needed_roles = [r for r in ROLES if any(v and v[0] == r for v in player_dims.values())]
    if not needed_roles:
        return metrics_by(matches, by, [m.name for m in ms])
    if players is None:
        raise ValueError("player dimensions need the player table")
    unknown = [n for n, v in player_dims.items() if v is None and n not in MATCH_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions: {unknown}")

    match_keys = [n for n, v in player_dims.items() if v is None]
    partial = matches.groupBy(
        *[MATCH_DIMENSIONS[n]().alias(n) for n in match_keys],
        *[F.col(f"{r}_id").alias(f"__{r}_id") for r in needed_roles],
    ).agg(*[p for m in ms for p in m.partial()])

    distinct_players = visible_players(players, role).distinct()
    group_keys = list(match_keys)
    for i, r in enumerate(needed_roles):
        attrs = [v[1] for v in player_dims.values() if v and v[0] == r]
        lookup = distinct_players.select(
            F.col("player_id").alias(f"__{r}_pid"),
            *[PLAYER_ATTRIBUTES[a](as_of).alias(f"{r}_{a}") for a in attrs])
        partial = (partial.join(lookup, F.col(f"__{r}_id") == F.col(f"__{r}_pid"), "left")
                   .drop(f"__{r}_pid", f"__{r}_id"))
        group_keys += [f"{r}_{a}" for a in attrs]
        if i + 1 < len(needed_roles):
            # Collapse to the next role's id before its join, so that join's input stays small.
            later = [f"__{x}_id" for x in needed_roles[i + 1:]]
            partial = partial.groupBy(*group_keys, *later).agg(*[p for m in ms for p in m.merge()])
    out = partial.groupBy(*group_keys).agg(*[m.final() for m in ms])
    return out.select(*by, *[m.name for m in ms])


def metrics_by_named_filter(matches: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """One row per named filter, even when it keeps no row, with the metrics over its rows.

    A match is tagged with every filter it passes and exploded, so one scan and one shuffle
    serve all filters."""
    ms = metric_columns(metrics)
    names = list(FILTERS)
    tags = F.filter(F.array(*[F.when(FILTERS[n](), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    tagged = matches.withColumn("filter_name", F.explode(tags))
    grouped = tagged.groupBy("filter_name").agg(*[m.direct() for m in ms])
    spark = matches.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "filter_name string")
    out = all_names.join(F.broadcast(grouped), "filter_name", "left")
    fixes = {m.name: F.coalesce(F.col(m.name), F.lit(0).cast("bigint"))
             for m in ms if m.kind in ("count", "count_if")}
    return out.withColumns(fixes).select("filter_name", *[m.name for m in ms])


def compare_periods(matches: DataFrame, earlier: tuple[dt.date, dt.date], later: tuple[dt.date, dt.date],
                    values: Mapping[str, Sequence] | None = None, by: str = "tournament_surface") -> DataFrame:
    """Every metric in two ranges of dates, which may overlap, for each value of ``by`` found in either.

    Both ranges are aggregated in one pass over the matches.
    """
    ranges = {"earlier": in_dates(*earlier), "later": in_dates(*later)}
    own = with_values(matches, values).where(ranges["earlier"] | ranges["later"])
    wide = own.groupBy(by).agg(*[m.direct(where).alias(f"{m.name}__{period}") for m in METRICS.values() for period, where in ranges.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), *[_c(f"{name}__{period}").cast("double").alias(f"{period}_value") for period in ranges])
                     for name in METRICS])
    return wide.select(by, F.inline(rows))


# Numeric facts of a match that can be asked for by name.
FACTS = ["match_duration_minutes", "tournament_best_of_sets", "tournament_draw_size", *[f"{side}_{name}" for side in ROLES for name in [
    "age", "rank", "rank_points", "seed", "aces", "double_faults", "service_points", "first_serves_in", "first_serve_points_won",
    "second_serve_points_won", "service_games", "break_points_saved", "break_points_faced"]]]


def match_fact_profile(clean: DataFrame, facts: Sequence[str] = tuple(FACTS)) -> DataFrame:
    """Per named fact how many matches have it, and its range, mean and quartiles.

    A quartile is the smallest known value that enough values do not exceed.  Rows are counted per
    distinct value before the shuffle, so what is sorted grows with the values a fact takes, not with the matches.
    """
    unknown = [name for name in facts if name not in FACTS]
    if unknown:
        raise ValueError(f"unknown facts: {unknown}")
    names = list(dict.fromkeys(facts))
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("fact"), _c(n).cast("double").alias("value")) for n in names]))
    counted = clean.select(values.alias("v")).groupBy("v.fact", "v.value").agg(F.count("*").alias("n"))
    known = F.when(_c("value").isNotNull(), _c("n")).otherwise(0)
    ranked = counted.withColumns({
        "upto": F.sum(known).over(Window.partitionBy("fact").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum(known).over(Window.partitionBy("fact"))})
    quartile = lambda share: F.min(F.when(_c("upto") >= share * _c("total"), _c("value")))
    profile = ranked.groupBy("fact").agg(
        F.sum(known).alias("known"), F.sum(F.when(_c("value").isNull(), _c("n")).otherwise(0)).alias("missing"),
        F.min("value").alias("minimum"), quartile(0.25).alias("lower_quartile"), quartile(0.5).alias("median"),
        quartile(0.75).alias("upper_quartile"), F.max("value").alias("maximum"),
        F.try_divide(F.sum(_c("value") * _c("n")), F.sum(known)).alias("mean"))
    every = clean.sparkSession.createDataFrame([(n,) for n in names], "fact string")
    return every.join(profile, "fact", "left").fillna(0, ["known", "missing"])


def format_percentages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Percentages as display text: half-up to two decimals, exactly two printed, then '%'."""
    from courtlens.functions.stats import two_decimals

    return df.withColumns({
        c: F.when(F.col(c).isNotNull(),
                  F.concat(F.format_string("%.2f", two_decimals(F.col(c))), F.lit("%")))
        for c in columns})
