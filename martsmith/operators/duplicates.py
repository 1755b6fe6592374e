"""Duplicate versions in history tables: finding, ranking, purging and keeping the latest.

A *version key* (for clients ``client_rk, effective_from_date``) should identify one row.
Groups by version key treat NULL as an ordinary value, as SQL ``GROUP BY`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators.sequence import sequence_number


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Every key held by more than one row, with its row count (map-side combined)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def duplicate_group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the number of duplicate groups and the surplus rows they hold."""
    return duplicate_groups(df, keys).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("duplicate_count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def rank_versions(df: DataFrame, keys: Sequence[str], order_by: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each key by descending ``order_by``, NULL first.

    ``row_num`` is 1 for the row to keep; ``is_surplus`` marks the others. Ties are
    broken by ``tie_break`` so that the numbering is reproducible. Numbering uses
    :func:`sequence_number`, so one key holding most rows is still split over tasks.
    """
    order = [F.col(order_by).desc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    return sequence_number(df, keys, order).withColumn("is_surplus", F.col("row_num") > 1)


def affected_entities(
    df: DataFrame, entity_key: str, version_keys: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Distinct non-NULL entity keys that own at least one duplicate group.

    ``groups`` may pass duplicate groups already computed from ``df``.
    """
    found = groups if groups is not None else duplicate_groups(df, version_keys)
    return found.select(entity_key).filter(F.col(entity_key).isNotNull()).distinct()


def purge_duplicated_entities(
    df: DataFrame, entity_key: str, version_keys: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Drop every row of every entity that has a duplicate group.

    This removes the entity's clean versions and the top version of each group too.
    Rows with a NULL entity key always survive (``NULL IN (...)`` is never true).
    """
    return df.join(affected_entities(df, entity_key, version_keys, groups), entity_key, "left_anti")


def purged_rows(df: DataFrame, entity_key: str, version_keys: Sequence[str]) -> DataFrame:
    """The rows :func:`purge_duplicated_entities` removes."""
    return df.join(affected_entities(df, entity_key, version_keys), entity_key, "left_semi")


def dedup_keep_latest(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep one row per key: the greatest ``order_by``, where NULL ranks above any value.

    Written as an aggregation of ``max(struct(rank, row))`` rather than a window, so
    it combines map-side and a key holding a large share of rows never needs one
    task to hold it. Ties resolve to the greatest whole row, which makes the choice
    deterministic and the operator idempotent.
    """
    rank = F.struct(
        F.col(order_by).isNull().alias("__null_first"),
        F.col(order_by).alias("__order"),
        F.struct(*[F.col(c) for c in df.columns]).alias("__row"),
    )
    grouped = df.groupBy(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).agg(F.max(rank).alias("__best"))
    return grouped.select("__best.__row.*")


def version_variants(df: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Repeated keys with the number of distinct rows among them (NULL equals NULL).

    ``variant_count`` above 1 means a conflicting reload rather than an exact resend.
    """
    per_variant = df.groupBy(*keys, *[c for c in compare if c not in keys]).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_variant.groupBy(*keys)
        .agg(F.sum("__n").cast("bigint").alias("duplicate_count"), F.count(F.lit(1)).cast("bigint").alias("variant_count"))
        .filter(F.col("duplicate_count") > 1)
        .withColumn("conflicting", F.col("variant_count") > 1)
    )


def unbroken_timeline(
    df: DataFrame,
    entity_key: str,
    valid_from: str = "effective_from_date",
    valid_to: str = "effective_to_date",
    open_end: str = "2999-12-31",
    changed_flag: str | None = None,
) -> DataFrame:
    """One version for each day of an entity's history: no repeats, overlaps or gaps.

    Of each entity's versions that start on one day, the one :func:`dedup_keep_latest` keeps
    stays. It holds until the next one starts; the last keeps its end, or gets ``open_end`` if
    that is NULL or before its start. Rows without an entity or a start are left out. Applying
    it again changes nothing. ``changed_flag`` names an optional column that marks changed ends.

    After the first step an entity has one row a day at most, so the window that looks ahead
    never holds more than the calendar does, however often rows were repeated.
    """
    dated = df.filter(F.col(entity_key).isNotNull() & F.col(valid_from).isNotNull())
    kept = dedup_keep_latest(dated, [entity_key, valid_from], valid_to)
    following = F.lead(valid_from).over(Window.partitionBy(entity_key).orderBy(valid_from))
    own_end = F.when(F.col(valid_to) >= F.col(valid_from), F.col(valid_to)).otherwise(F.lit(open_end).cast("date"))
    end = F.coalesce(F.date_add(following, -1), own_end)
    closed = kept.withColumn("__end", end)
    if changed_flag:
        closed = closed.withColumn(changed_flag, ~F.col("__end").eqNullSafe(F.col(valid_to)))
    return closed.withColumn(valid_to, F.col("__end")).drop("__end")
