"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again up to a limit. A
document finishes at the virtual time *words its source has sent so far / words the source
is due*. Ordered by that time, the sources interleave in the wanted proportion from the
first document to the last, and cutting the order at the total budget ends the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.sources.tables import materialize

# Parts into which each source is split for its running sum, so that a source with a third
# of all documents is still summed by many tasks.
PARTS = 256


def source_targets(sizes: DataFrame, budget: Column, max_repeats: int) -> DataFrame:
    """Words due from each source.

    ``sizes`` has source, source_size and weight, one row for each source. Sources share
    ``budget`` by weight; none is due more than ``max_repeats`` times its size, and what is
    left over by such a source is shared again among the others. Sorted by how soon they
    reach that limit, the limited sources come first, so one running sum finds them all.
    """
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("budget", budget)
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("by_weight", F.col("left") * F.col("weight") / F.sum("weight").over(after))
        .withColumn("limited", F.col("by_weight") > F.col("most"))
        .withColumn("level", F.when(~F.col("limited"), F.col("by_weight") / F.col("weight")))
        .withColumn("level", F.first("level", ignorenulls=True).over(order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
        .select(
            "source",
            "source_size",
            F.when(F.col("level").isNull(), F.col("most").cast("double"))
            .otherwise(F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .alias("target"),
        )
    )


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Weights dealt to the sources in code point order, again and again; NULL comes last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    return sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def fair_takes(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has source, size (words; 0 or more) and order_key, a 64-bit hash that tells
    documents apart. Added columns: source_size, target (words due from the source), takes
    (0 to ``max_repeats``) and finish_time (virtual time at which the document is first
    sent; NULL if its source is due nothing). The budget is the total size of all documents.

    Each source is due its target just when virtual time reaches 1, where the budget ends and
    the order is cut. Documents are taken whole: one that is under way at the cut counts if at
    least half of it is sent, so a source ends up within half a document of its target.
    A document without words is never taken twice. Equal input gives equal results.
    """
    docs = docs.drop("source_size", "target", "takes", "finish_time", "queue", "shuffled", "part_done")
    shuffled = F.xxhash64("order_key", F.lit(seed))
    part = F.pmod(F.shiftright(shuffled, 32), F.lit(PARTS)).cast("int")
    parts = materialize(docs.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size")))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    total = parts.agg(F.coalesce(F.sum("part_size"), F.lit(0)).alias("total")).first()["total"]
    targets = source_targets(cycled_weights(sizes, weights), F.lit(float(total)), max_repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queue = F.xxhash64("source", "part")
    plan = materialize(
        parts.withColumn("part_done", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(queue.alias("queue"), "part_done", "source_size", "target")
    )
    # The join and the running sum share one key, so documents are shuffled once.
    so_far = Window.partitionBy("queue").orderBy("shuffled", "size")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = (
        docs.withColumns({"shuffled": shuffled, "queue": F.xxhash64("source", part)})
        .join(plan, "queue")
        .withColumn("done", F.col("part_done") + F.sum("size").over(so_far))
        .withColumn("finish_time", F.when(F.col("target") > 0, F.col("done") / F.col("target")))
    )
    # In round ``turn``, half of the document is sent when its source has sent this many words.
    half = F.col("done") - F.col("size") / 2
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    sent = sent.withColumn("half", half)
    takes = F.size(F.filter(rounds, lambda turn: F.col("half") + turn * F.col("source_size") <= F.col("target")))
    return sent.withColumn("takes", F.when(F.col("size") == 0, 1).otherwise(takes)).drop(
        "queue", "part_done", "done", "half", "shuffled"
    )


def in_mix_order(docs: DataFrame) -> DataFrame:
    """One row for each time a document is taken, sorted by virtual finish time over all partitions."""
    rounds = F.explode(F.sequence(F.lit(0), F.col("takes") - 1)).alias("turn")
    time = F.col("finish_time") + F.col("turn") * F.col("source_size") / F.col("target")
    return (
        docs.filter(F.col("takes") > 0)
        .select("*", rounds)
        .withColumn("finish_time", time)
        .orderBy(F.col("finish_time").asc_nulls_first(), "order_key")
        .drop("turn")
    )
