"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots. Slots, not records, are assigned to
shards, and the assignment is a small versioned table: changing the number of shards or
evening out their sizes edits that table and moves whole slots, as few as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.sources.tables import new_work_folder

SLOTS = 4096


def record_slot(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from its key columns alone. NULL keys share one slot."""
    return F.pmod(F.xxhash64(*[F.col(key) for key in keys]), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slot: str, size: str) -> DataFrame:
    """Bytes and rows of each slot that holds any record."""
    return records.groupBy(F.col(slot).alias("slot")).agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")
    )


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A map from slot to shard under which all shards hold nearly equal bytes.

    Slots of ``previous`` (slot, shard) stay where they are as far as their shard's share
    reaches; only the rest, new slots and slots of shards that no longer exist are placed.
    They go, largest first, each to the shard that holds the least so far. Empty slots are
    mapped too, evenly, so that records that come later find a shard. The table has one row
    for each slot, so its size is fixed whatever the number of records.
    """
    slots = sizes.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    sizes = slots.join(sizes, "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    known = sizes.select("slot", "bytes", share.alias("share"))
    if previous is None:
        known = known.withColumn("kept", F.lit(None).cast("int"))
    else:
        old = previous.select("slot", F.col("shard").alias("old")).filter(F.col("old") < shards)
        filled = F.sum("bytes").over(Window.partitionBy("old").orderBy("slot"))
        known = known.join(old, "slot", "left").withColumn(
            "kept", F.when(F.col("old").isNotNull() & (filled <= F.col("share")), F.col("old"))
        )
    spread = F.when(F.col("bytes") == 0, F.pmod("slot", F.lit(shards)).cast("int"))
    known = known.withColumn("kept", F.coalesce("kept", spread))
    slots = F.sort_array(F.collect_list(F.struct(F.col("bytes"), F.col("slot"), F.col("kept"))), asc=False)
    start = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate(
            F.filter("slots", lambda s: s["kept"] == shard), F.lit(0).cast("long"), lambda sum_, s: sum_ + s["bytes"]
        ),
    )

    def least(loads: Column) -> Column:
        return (F.array_position(loads, F.array_min(loads)) - 1).cast("int")

    empty = F.array().cast("array<struct<slot:int,shard:int>>")
    placed = F.aggregate(
        F.filter("slots", lambda s: s["kept"].isNull()),
        F.struct(F.col("loads"), empty.alias("placed")),
        lambda state, s: F.struct(
            F.transform(
                state["loads"],
                lambda load, shard: F.when(shard == least(state["loads"]), load + s["bytes"]).otherwise(load),
            ).alias("loads"),
            F.concat(
                state["placed"], F.array(F.struct(s["slot"].alias("slot"), least(state["loads"]).alias("shard")))
            ).alias("placed"),
        ),
    )["placed"]
    stayed = F.transform(
        F.filter("slots", lambda s: s["kept"].isNotNull()),
        lambda s: F.struct(s["slot"].alias("slot"), s["kept"].alias("shard")),
    )
    return (
        known.agg(slots.alias("slots"))
        .withColumn("loads", start)
        .select(F.inline(F.concat(placed, stayed)))
    )


def save_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store one version of the slot map below ``folder`` and return the stored table."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def load_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Read one stored version of the slot map."""
    return spark.read.parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, slot: str, slot_map: DataFrame) -> DataFrame:
    """Give each record its shard and its position there, counted from 0 without gaps.

    ``records`` needs the column named by ``slot`` and a column ``order_key`` that fixes the
    order inside a slot. Positions add a slot's start (a running sum over the slots of the
    shard, a table of fixed size) to the place inside the slot, so that no task ever sorts
    a whole shard. Both columns replace columns of the same name.
    """
    counts = records.groupBy(F.col(slot).alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    in_shard = Window.partitionBy("shard").orderBy("slot")
    starts = counts.join(slot_map, "slot").select(
        F.col("slot").alias(slot),
        "shard",
        (F.sum("rows").over(in_shard) - F.col("rows")).alias("slot_start"),
    )
    place = F.row_number().over(Window.partitionBy(slot).orderBy("order_key")) - 1
    return (
        records.drop("shard", "position", "slot_start")
        .join(starts, slot)
        .withColumn("position", F.col("slot_start") + place)
        .drop("slot_start")
    )


def shard_by_slots(
    records: DataFrame,
    keys: list[str],
    size: str,
    order: list[str],
    shards: int,
    previous: DataFrame | None = None,
    map_folder: str | None = None,
    version: int = 1,
) -> DataFrame:
    """Put records into shards 0 to ``shards - 1`` of nearly equal bytes.

    ``keys`` decide a record's slot and ``size`` holds its bytes; ``order`` fixes the order
    inside a slot. The slot map is stored as ``version`` in ``map_folder`` (a new folder in the
    cluster's shared folder if none is given); hand an earlier one over as ``previous`` to
    move only what must move. Added columns: virtual_slot, shard and position.

    Records with equal keys stay together. No records give no rows.
    """
    slotted = records.drop("virtual_slot", "order_key").withColumns(
        {"virtual_slot": record_slot(*keys), "order_key": F.struct(*order)}
    )
    sizes = slot_bytes(slotted, "virtual_slot", size)
    folder = map_folder or new_work_folder(records.sparkSession, "slot-map")
    slot_map = save_slot_map(assign_slots(sizes, shards, previous), folder, version)
    return shard_records(slotted, "virtual_slot", slot_map).drop("order_key")
