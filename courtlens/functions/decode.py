"""Decoders for the coded raw columns.  All are built-in Column expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Tournament level codes and their labels.
TOURNAMENT_LEVELS = {"G": "Grand Slam", "M": "Masters", "A": "ATP Tour", "F": "Futures"}
# Entry codes and their labels.
ENTRY_TYPES = {"WC": "Wild Card", "Q": "Qualifier", "LL": "Lucky Loser", "PR": "Protected Rating"}
# Playing hand codes and their labels.
HANDS = {"R": "Right", "L": "Left"}


def _decode(c: Column, mapping: dict[str, str], otherwise: Column) -> Column:
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label)))
    return out.otherwise(otherwise)


def decode_tournament_level(c: Column) -> Column:
    """G, M, A, F to their labels; other codes and NULL pass through (case-sensitive)."""
    return _decode(c, TOURNAMENT_LEVELS, c)


def decode_winner_entry(c: Column) -> Column:
    """Known entry codes to labels; everything else, NULL and 'nan' included, is 'Draw'."""
    return _decode(c, ENTRY_TYPES, F.lit("Draw"))


def decode_loser_entry(c: Column) -> Column:
    """Known entry codes to labels; 'nan' and NULL give NULL; other codes pass through."""
    return _decode(c, ENTRY_TYPES, F.nullif(c, F.lit("nan")))


def decode_hand(c: Column) -> Column:
    """R and L to Right and Left; anything else, NULL included, passes through."""
    return _decode(c, HANDS, c)


def parse_seed(c: Column) -> Column:
    """Seed text to an integer: '3' and '3.0' give 3; 'nan', NULL and non-integers give NULL.

    The text goes through a wide decimal, because '3.0' is not a valid bigint literal and a
    cast to bigint would silently truncate '2.5'.
    """
    # Only numeric-looking text is cast: a failed cast per 'nan' row is far slower than a regex test.
    d = F.when(c.rlike(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"), c.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so comparisons and means skip it (NaN sorts above every number)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_birthdate(c: Column) -> Column:
    """Exactly eight digits yyyyMMdd naming a real date give that date; anything else NULL."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.call_function("try_to_date", c, F.lit("yyyyMMdd")))


def id_text(c: Column) -> Column:
    """A numeric id as its decimal digits."""
    return c.cast("string")
