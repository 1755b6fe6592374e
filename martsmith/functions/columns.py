"""Scalar column expressions: defaults, date shifts, ratios and validity tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_default(column: Column | str, default: str = "-1") -> Column:
    """Replace a NULL (or unmatched) value by a default label."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(default))


def date_shift(column: Column | str, days: int) -> Column:
    """Move a date by whole calendar days."""
    return F.date_add(F.col(column) if isinstance(column, str) else column, days)


def missing_ratio(missing: Column | str, total: Column | str) -> Column:
    """Share of missing rows relative to the mart size plus one, as a double."""
    m = F.col(missing) if isinstance(missing, str) else missing
    t = F.col(total) if isinstance(total, str) else total
    return m.cast("double") / (t.cast("double") + F.lit(1.0))


def valid_on(at: Column, valid_from: Column, valid_to: Column) -> Column:
    """True when ``at`` lies in the closed range; a NULL bound or date never matches."""
    return (valid_from <= at) & (valid_to >= at)
