"""Row-by-row comparison of a stored table with a fresh build, as multisets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(fresh: DataFrame, existing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows whose number of copies differs between ``fresh`` and ``existing``.

    Both sides are tagged and unioned, then grouped on every column (NULL equals NULL)
    in a single shuffle; counts combine map-side. Returns ``columns`` plus
    ``fresh_count`` and ``existing_count``.
    """
    tagged_fresh = fresh.select(*columns, F.lit(1).alias("__f"), F.lit(0).alias("__e"))
    tagged_existing = existing.select(*columns, F.lit(0).alias("__f"), F.lit(1).alias("__e"))
    return (
        tagged_fresh.unionByName(tagged_existing)
        .groupBy(*columns)
        .agg(F.sum("__f").cast("bigint").alias("fresh_count"), F.sum("__e").cast("bigint").alias("existing_count"))
        .filter(F.col("fresh_count") != F.col("existing_count"))
    )


def row_hash(columns: Sequence[str]):
    """A hex digest of a whole row, stable across runs (64-bit xxHash)."""
    return F.lower(F.hex(F.xxhash64(*[F.col(c) for c in columns])))
