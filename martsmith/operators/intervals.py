"""Validity ranges (closed at both ends): snapshots, overlapping pairs and uncovered days.

Overlapping pairs are found without comparing every pair of ranges of a key. Ranges
are numbered in (from, to) order; a range's partners are exactly the ranges numbered
after it that start on or before its end, a contiguous block of positions. Its end
position comes from a running count over starts and ends, and the block is expanded
and joined back on ``(key, position)``. The work is proportional to the input plus
the pairs actually reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import valid_on
from martsmith.operators.sequence import running_totals, sequence_number


def valid_on_date(df: DataFrame, at: str, from_col: str = "effective_from_date", to_col: str = "effective_to_date") -> DataFrame:
    """Rows whose closed validity range contains date ``at``; NULL bounds never match."""
    return df.filter(valid_on(F.to_date(F.lit(at)), F.col(from_col), F.col(to_col)))


def overlapping_pairs(
    df: DataFrame,
    key: str,
    from_col: str = "effective_from_date",
    to_col: str = "effective_to_date",
    extra: Sequence[str] = (),
    distinct: bool = True,
) -> DataFrame:
    """Unordered pairs of ranges of one key that share at least one day.

    Only rows with the key and both bounds set, and ranges that do not end before they
    start, take part. With ``distinct`` identical ranges are merged first; without it
    every row occurrence counts, so identical rows pair with each other. Side ``a`` is
    the smaller by ``(from, to, *extra)``, NULLs first. Output columns: the key, then
    ``from_a, to_a, <extra>_a, from_b, to_b, <extra>_b``.

    Ranges are numbered in order and each range's end event gets the running count of
    starts up to it; both use balanced numbering, so a key with very many ranges is
    still spread over tasks.
    """
    ranges = df.filter(
        F.col(key).isNotNull() & F.col(from_col).isNotNull() & F.col(to_col).isNotNull() & (F.col(from_col) <= F.col(to_col))
    ).select(key, from_col, to_col, *extra)
    if distinct:
        ranges = ranges.distinct()
    order = [F.col(from_col).asc(), F.col(to_col).asc(), *[F.col(c).asc_nulls_first() for c in extra]]
    ranges = sequence_number(ranges, [key], order, "__pos")

    # Each range appears once as a start and once as an end that carries side a.
    a_cols = [F.col(from_col).alias("from_a"), F.col(to_col).alias("to_a"), *[F.col(c).alias(f"{c}_a") for c in extra]]
    a_nulls = [F.lit(None).cast(ranges.schema[c].dataType).alias(a) for c, a in
               [(from_col, "from_a"), (to_col, "to_a"), *[(c, f"{c}_a") for c in extra]]]
    start = F.struct(F.col(from_col).alias("__at"), F.lit(0).alias("__kind"), F.lit(None).cast("bigint").alias("__pos"), *a_nulls)
    end = F.struct(F.col(to_col).alias("__at"), F.lit(1).alias("__kind"), F.col("__pos").alias("__pos"), *a_cols)
    events = ranges.select(key, F.explode(F.array(start, end)).alias("__e")).select(key, "__e.*")
    counted = running_totals(events, [key], [F.col("__at").asc(), F.col("__kind").asc()], {"__reach": 1 - F.col("__kind")})
    reach = counted.filter((F.col("__kind") == 1) & (F.col("__reach") > F.col("__pos"))).withColumn(
        "__partner", F.explode(F.sequence(F.col("__pos") + 1, F.col("__reach").cast("bigint")))
    )
    side_b = ranges.select(
        key, F.col("__pos").alias("__partner"), F.col(from_col).alias("from_b"), F.col(to_col).alias("to_b"),
        *[F.col(c).alias(f"{c}_b") for c in extra],
    )
    return reach.join(side_b, [key, "__partner"], "inner").select(
        key, "from_a", "to_a", *[f"{c}_a" for c in extra], "from_b", "to_b", *[f"{c}_b" for c in extra]
    )


def uncovered_runs(
    df: DataFrame,
    key: str,
    from_col: str = "effective_from_date",
    to_col: str = "effective_to_date",
) -> DataFrame:
    """Maximal runs of days that no range of a key covers, within the key's span.

    The span runs from the key's earliest start to its latest end over rows with the
    key and both bounds set. A range that ends before it starts covers nothing. Each
    range adds +1 on its first day and -1 the day after its last; a running sum over
    the event days gives the coverage, and a day where it drops to zero starts a gap
    that lasts until the next event day. Zero-weight events at the span start and the
    day after the span end close the head and tail. Output: ``key, gap_from, gap_to,
    gap_days``.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(from_col).isNotNull() & F.col(to_col).isNotNull()).select(
        key, F.col(from_col).alias("__from"), F.col(to_col).alias("__to")
    )
    span = rows.groupBy(key).agg(F.min("__from").alias("__lo"), F.max("__to").alias("__hi")).filter(F.col("__lo") <= F.col("__hi"))
    valid = rows.filter(F.col("__from") <= F.col("__to"))
    changes = valid.select(
        key, F.explode(F.array(
            F.struct(F.col("__from").alias("__day"), F.lit(1).alias("__delta")),
            F.struct(F.date_add("__to", 1).alias("__day"), F.lit(-1).alias("__delta")),
        )).alias("__c")
    ).select(key, "__c.*")
    edges = span.select(key, F.explode(F.array(
        F.struct(F.col("__lo").alias("__day"), F.lit(0).alias("__delta")),
        F.struct(F.date_add("__hi", 1).alias("__day"), F.lit(0).alias("__delta")),
    )).alias("__c")).select(key, "__c.*")
    per_day = changes.unionByName(edges).groupBy(key, "__day").agg(F.sum("__delta").alias("__delta"))
    covered = running_totals(per_day, [key], [F.col("__day").asc()], {"__cover": F.col("__delta"), "__n": F.lit(1)})
    following = covered.select(key, (F.col("__n") - 1).alias("__n"), F.col("__day").alias("__next"))
    gaps = covered.filter(F.col("__cover") == 0).join(following, [key, "__n"], "inner")
    return gaps.select(
        key,
        F.col("__day").alias("gap_from"),
        F.date_add("__next", -1).alias("gap_to"),
        F.datediff("__next", "__day").cast("int").alias("gap_days"),
    )


def has_overlap(df: DataFrame, key: str, from_col: str = "effective_from_date", to_col: str = "effective_to_date") -> DataFrame:
    """Per key, whether any two row occurrences (identical ones included) share a day.

    Coverage counts (+1 on a range's first day, -1 the day after its last) reach two
    exactly when two ranges overlap.
    """
    ranges = df.filter(
        F.col(key).isNotNull() & F.col(from_col).isNotNull() & F.col(to_col).isNotNull() & (F.col(from_col) <= F.col(to_col))
    )
    changes = ranges.select(key, F.explode(F.array(
        F.struct(F.col(from_col).alias("__day"), F.lit(1).alias("__delta")),
        F.struct(F.date_add(to_col, 1).alias("__day"), F.lit(-1).alias("__delta")),
    )).alias("__c")).select(key, "__c.*").groupBy(key, "__day").agg(F.sum("__delta").alias("__delta"))
    covered = running_totals(changes, [key], [F.col("__day").asc()], {"__cover": F.col("__delta")})
    return covered.groupBy(key).agg((F.max("__cover") > 1).alias("overlapping"))
