"""Balanced group numbering equals a window row_number, also with one huge group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martsmith.operators.sequence import sequence_number


def test_numbering_matches_row_number_with_a_hot_group(spark):
    rng = random.Random(11)
    # Made-up rows: key 0 holds about half of them, some keys are NULL.
    rows = [(i, 0 if rng.random() < 0.5 else rng.choice([None, *range(1, 40)]), rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["row_num"] for r in sequence_number(df, ["k"], order, partitions=16).collect()}
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert got == want
