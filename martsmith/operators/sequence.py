"""Row numbering within groups that stays balanced when one group is huge.

``row_number()`` over a window sends each group to one task, so a group holding a
large share of the rows is sorted by a single task. Here the rows are instead range
partitioned on (group, order): the partitioner samples the data and cuts a large
group into several partitions. Each row's number is its position in its partition
plus the number of its group's rows in earlier partitions. Those counts come from a
small aggregate (one row per group and partition) and are joined back on
``(partition, group)``, a key under which the large group is split as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.sources.tables import materialize


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` in ``order`` (NULL keys form a group).

    Rows tied on ``order`` are numbered in an arbitrary but fixed order. The sorted,
    tagged rows are checkpointed, so the counts and the numbering see the same rows.
    """
    spark = df.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    tagged = materialize(
        df.repartitionByRange(count, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("__rt_pid", F.spark_partition_id())
        .withColumn("__rt_pos", F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy(*keys).orderBy("__rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = (
        tagged.groupBy("__rt_pid", *keys)
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__rt_pos").alias("__first"))
        .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        .select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.col("__rt_pid").alias("__s_pid"), "__first", "__before")
    )
    condition = F.col("__rt_pid") == F.col("__s_pid")
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"__s_{k}"))
    numbered = tagged.join(stats, condition, "inner").withColumn(
        name, (F.col("__rt_pos") - F.col("__first") + F.col("__before") + 1).cast("bigint")
    )
    return numbered.select(*df.columns, name)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, per output name, the running sum of a value within each group in ``order``.

    Inclusive of the current row. Balanced like :func:`sequence_number`: rows are
    range partitioned on (group, order); each partition sums its own rows of a group
    with a window over ``(partition, group)`` (a key under which a large group is
    split), and the totals of the group's earlier partitions are added.
    """
    spark = df.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    tagged = df.repartitionByRange(count, *sort_columns).sortWithinPartitions(*sort_columns).withColumn(
        "__rt_pid", F.spark_partition_id()
    ).withColumn("__rt_pos", F.monotonically_increasing_id())
    for name, value in values.items():
        tagged = tagged.withColumn(f"__v_{name}", value)
    tagged = materialize(tagged)
    local = Window.partitionBy("__rt_pid", *keys).orderBy("__rt_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in values:
        tagged = tagged.withColumn(f"__l_{name}", F.sum(f"__v_{name}").over(local))
    earlier = Window.partitionBy(*keys).orderBy("__rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = tagged.groupBy("__rt_pid", *keys).agg(*[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in values])
    for name in values:
        stats = stats.withColumn(f"__b_{name}", F.coalesce(F.sum(f"__t_{name}").over(earlier), F.lit(0)))
    stats = stats.select(
        *[F.col(k).alias(f"__s_{k}") for k in keys], F.col("__rt_pid").alias("__s_pid"), *[f"__b_{name}" for name in values]
    )
    condition = F.col("__rt_pid") == F.col("__s_pid")
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"__s_{k}"))
    joined = tagged.join(stats, condition, "inner")
    return joined.select(*df.columns, *[(F.col(f"__l_{name}") + F.col(f"__b_{name}")).alias(name) for name in values])
