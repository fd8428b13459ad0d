"""Null-safe comparisons between two images of a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    """True when values differ, NULL against a value differing and two NULLs equal."""
    return ~a.eqNullSafe(b)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """True when some pair differs (null-safe)."""
    return reduce(lambda x, y: x | y, [differs(a, b) for a, b in pairs])


def changed_names(names: list[str], pairs: list[tuple[Column, Column]]) -> Column:
    """Array of the names whose pair differs, in the given order."""
    flagged = F.array(*[F.when(differs(a, b), F.lit(n)) for n, (a, b) in zip(names, pairs)])
    return F.filter(flagged, lambda x: x.isNotNull())
