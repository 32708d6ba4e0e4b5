"""Serve and break-point arithmetic shared by enrichment and the metric layer."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SIDES = ("winner", "loser")


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double; NULL when an input is NULL or the
    denominator is 0 (a plain division would raise under ANSI mode)."""
    return F.try_divide(numerator.cast("double"), denominator) * F.lit(100.0)


def both(name: str) -> Column:
    """``winner_<name> + loser_<name>``; NULL when either side is NULL."""
    return F.col(f"winner_{name}") + F.col(f"loser_{name}")


def other(side: str) -> str:
    return "loser" if side == "winner" else "winner"


def first_serve_percentage(side: str) -> Column:
    return pct(F.col(f"{side}_first_serves_in"), F.col(f"{side}_service_points"))


def first_serve_win_percentage(side: str) -> Column:
    return pct(F.col(f"{side}_first_serve_points_won"), F.col(f"{side}_first_serves_in"))


def second_serve_win_percentage(side: str) -> Column:
    """Second-serve points won over all service points not served in on the first serve;
    double faults stay in the denominator."""
    return pct(F.col(f"{side}_second_serve_points_won"),
               F.col(f"{side}_service_points") - F.col(f"{side}_first_serves_in"))


def break_point_conversion_rate(side: str) -> Column:
    """Share of the opponent's break points that were not saved; NULL unless the opponent
    faced at least one."""
    faced, saved = F.col(f"{other(side)}_break_points_faced"), F.col(f"{other(side)}_break_points_saved")
    return F.when(faced > 0, pct(faced - saved, faced))


def break_point_save_percentage(side: str) -> Column:
    """Own break points saved over own faced; NULL unless at least one was faced."""
    faced, saved = F.col(f"{side}_break_points_faced"), F.col(f"{side}_break_points_saved")
    return F.when(faced > 0, pct(saved, faced))


def two_decimals(c: Column) -> Column:
    """Round half up to two decimals as ``floor(100 x + 0.5) / 100``; the same arithmetic gives
    the same double in every engine, unlike the engines' own rounding functions."""
    return F.floor(c * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
