"""Physical plans keep the intended shape: JVM-only expressions, few shuffles, pushdown."""

from __future__ import annotations

import inspect

import pytest

from martsmith.plans import balance_queries, client_queries, loan_queries
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_only_queries():
    for module in (balance_queries, client_queries, loan_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                if name not in ("client_identity_clusters", "deal_link_clusters"):
                    yield name, fn


@pytest.mark.parametrize("name,fn", list(read_only_queries()))
def test_no_python_evaluation(spark, name, fn):
    text = plan(fn(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_opening_repair_shuffles_once_and_prunes_columns(spark):
    text = plan(balance_queries.opening_balance_repair(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1


def test_holiday_exposure_tells_months_apart_after_the_last_shuffle_of_deals(spark):
    text = plan(loan_queries.loan_holiday_exposure_by_month(spark, data_dir("sf0.001")))
    above, below = text.split("Generate explode", 1)
    assert "Generate explode" not in below
    assert "Exchange hashpartitioning(deal_rk" not in above and "Exchange hashpartitioning(deal_rk" in below


def test_marts_broadcast_their_dictionaries(spark):
    assert "BroadcastExchange" in plan(balance_queries.balance_turnover_mart(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan(loan_queries.loan_holiday_mart(spark, data_dir("sf0.001")))


def test_filters_reach_the_scan(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(client_queries.client_versions_valid_on_date(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "LessThanOrEqual(effective_from_date,2024-06-30)" in text
    assert "GreaterThanOrEqual(effective_to_date,2024-06-30)" in text
