"""Table replacement safety and the sampled load-strategy estimate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.operators import estimates, marts
from martsmith.sources.store import TableStore
from martsmith.sources.tables import read_tables
from tests.conftest import data_dir


def test_failed_replace_leaves_old_contents(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("t", spark.range(5).withColumnRenamed("id", "x"))
    failing = spark.range(5).select(F.when(F.col("id") < 10, F.raise_error(F.lit("boom"))).cast("bigint").alias("x"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r["x"] for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_replace_may_read_its_own_table(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("t", spark.range(3).withColumnRenamed("id", "x"))
    store.replace("t", store.read("t").withColumn("x", F.col("x") * 10))
    assert sorted(r["x"] for r in store.read("t").collect()) == [0, 10, 20]


def test_append_keeps_existing_files(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("t", spark.range(2).withColumnRenamed("id", "x"))
    before = set(os.listdir(store.location("t").replace("file:", "")))
    store.append("t", spark.range(2, 4).withColumnRenamed("id", "x"))
    after = set(os.listdir(store.location("t").replace("file:", "")))
    assert before <= after and store.read("t").count() == 4


def test_registered_source_is_never_written(spark, scratch):
    source = os.path.join(scratch, "src")
    spark.range(2).withColumnRenamed("id", "x").write.parquet(source)
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.register("t", source)
    store.append("t", spark.range(2, 3).withColumnRenamed("id", "x"))
    assert spark.read.parquet(source).count() == 2 and store.read("t").count() == 3


@pytest.fixture(scope="module")
def loan_inputs(spark):
    t = read_tables(spark, data_dir("sf0.01"), "deal_versions", "loan_holidays", "product_versions")
    return t["deal_versions"], t["loan_holidays"], t["product_versions"]


def test_estimate_is_exact_without_sampling(loan_inputs):
    source = marts.loan_holiday_mart(*loan_inputs)
    stale = source.filter(F.pmod("deal_rk", F.lit(10)) != 0)
    exact = marts.load_strategy(source, stale).first()
    est = estimates.estimate_load_strategy(*loan_inputs, stale, fraction=1.0).first()
    assert (est["total_rows"], est["est_missing_count"], est["strategy"]) == (
        exact["total_rows"], exact["missing_count"], exact["strategy"])


def test_sampled_estimate_stays_within_tolerance(loan_inputs):
    source = marts.loan_holiday_mart(*loan_inputs)
    stale = source.filter(F.pmod("deal_rk", F.lit(2)) != 0)
    exact = marts.load_strategy(source, stale).first()
    est = estimates.estimate_load_strategy(*loan_inputs, stale, fraction=0.8).first()
    assert est["total_rows"] == exact["total_rows"]
    assert abs(est["est_missing_count"] - exact["missing_count"]) <= max(100, 0.02 * exact["missing_count"])
    assert est["strategy"] == exact["strategy"]


def test_refresh_with_nothing_to_load_leaves_an_empty_mart(spark, scratch):
    from martsmith.plans import jobs
    from martsmith.schemas import DEAL_SCHEMA, HOLIDAY_COLUMNS

    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("deal_versions", spark.createDataFrame([], DEAL_SCHEMA))
    store.replace("product_versions", spark.createDataFrame([], "product_rk bigint, product_name string, effective_from_date date, effective_to_date date"))
    holiday_types = ", ".join(f"{c} {'boolean' if c.endswith('flg') else 'string' if c.endswith('cd') else 'date'}" for c in HOLIDAY_COLUMNS)
    store.replace("loan_holidays", spark.createDataFrame([], f"deal_rk bigint, {holiday_types}"))
    decision = jobs.refresh_loan_mart(store)
    assert decision["strategy"] is None and store.read("loan_holiday_info").count() == 0
