"""General relational building blocks used by the marts, audits and repairs.

Each is a small composition of DataFrame calls, named for the warehouse operation it
performs, so jobs read as the steps they take: select required columns, rename to
mart names, keep complete rows, find mismatches, delete by key, update from
corrections, and join to a neighbouring day or to the version valid on a date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions import date_shift, valid_on


def required_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and order columns by name; extras are dropped, a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*columns)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select source columns under target names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which every listed column is present."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return df.filter(condition)


def filter_mismatch(df: DataFrame, left: str, right: str) -> DataFrame:
    """Keep rows where two values differ; a NULL on either side drops the row."""
    return df.filter(F.col(left) != F.col(right))


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is in ``keys`` (SQL ``IN``); NULL keys never match."""
    return df.join(keys.select(*on), list(on), "left_semi")


def missing_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target, duplicates kept; NULL never matches."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def delete_where_in(target: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The target without rows whose key is in ``keys``; rows with a NULL key stay."""
    return target.join(keys.select(*on).distinct(), list(on), "left_anti")


def update_from(
    target: DataFrame,
    corrections: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """Set target columns from matching correction rows; other rows stay as they are.

    ``assignments`` maps a target column to a correction column. When several
    corrections match one key the largest value is used, so the result does not
    depend on row order. Corrections are reduced to one row per key first, so the
    join never multiplies target rows.
    """
    reduced = corrections.groupBy(*on).agg(*[F.max(src).alias(f"__set_{dst}") for dst, src in assignments.items()])
    joined = target.join(reduced.withColumn("__matched", F.lit(True)), list(on), "left")
    updated = joined.select(
        *[
            F.when(F.col("__matched"), F.col(f"__set_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in target.columns
        ]
    )
    return updated


def neighbour_day_join(df: DataFrame, keys: Sequence[str], date: str, days: int, columns: Sequence[str]) -> DataFrame:
    """Left self-join of each row to the rows of the same key exactly ``days`` days away.

    Neighbour columns are returned as ``nb_<column>``. This is not an as-of join: a
    calendar gap means no neighbour.
    """
    neighbours = df.select(
        *[F.col(k).alias(f"__nb_{k}") for k in keys],
        date_shift(date, -days).alias("__nb_day"),
        *[F.col(c).alias(f"nb_{c}") for c in columns],
    )
    condition = F.col(date) == F.col("__nb_day")
    for k in keys:
        condition = condition & (F.col(k) == F.col(f"__nb_{k}"))
    return df.join(neighbours, condition, "left").drop("__nb_day", *[f"__nb_{k}" for k in keys])


def previous_day_join(df: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]) -> DataFrame:
    """Each row with the same key's rows one calendar day earlier."""
    return neighbour_day_join(df, keys, date, -1, columns)


def next_day_join(df: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]) -> DataFrame:
    """Each row with the same key's rows one calendar day later."""
    return neighbour_day_join(df, keys, date, 1, columns)


def effective_date_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[tuple[str, str]],
    at: str,
    valid_from: str = "effective_from_date",
    valid_to: str = "effective_to_date",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Left join each fact to the dimension versions valid on its date ``at``.

    ``on`` pairs fact and dimension key columns. Both range ends are inclusive and a
    NULL end never matches; overlapping versions give one row each.
    """
    dim = dimension.select(
        *[F.col(d).alias(f"__dim_{d}") for _, d in on],
        F.col(valid_from).alias("__dim_from"),
        F.col(valid_to).alias("__dim_to"),
        *columns,
    )
    condition: Column = valid_on(F.col(at), F.col("__dim_from"), F.col("__dim_to"))
    for f, d in on:
        condition = condition & (F.col(f) == F.col(f"__dim_{d}"))
    return facts.join(dim, condition, "left").drop("__dim_from", "__dim_to", *[f"__dim_{d}" for _, d in on])
