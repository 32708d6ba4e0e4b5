"""Sets of a match score, such as ``6-4 6-7(5) 7-6(3)``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SET = r"^[0-9]+-[0-9]+(\([0-9]+\))?$"


def score_parts(score: Column) -> Column:
    """What stands between white space in a score."""
    return F.filter(F.split(score, r"\s+"), lambda part: part != "")


def is_set(part: Column) -> Column:
    return part.rlike(SET)


def games(part: Column) -> Column:
    """The games of both players in a set, as text and without the tie-break's points: ``7-6``."""
    return F.regexp_extract(part, r"^[0-9]+-[0-9]+", 0)


def only_sets(score: Column) -> Column:
    """Whether a score has sets and nothing else: no retirement, walkover or other text."""
    parts = score_parts(score)
    return (F.size(parts) > 0) & F.forall(parts, is_set)
