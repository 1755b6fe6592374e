"""Loan-holiday mart fan-out, key-only audit and the load-strategy rule on hand-made deals."""

from __future__ import annotations

import datetime as dt

import pytest

from martsmith.operators import marts
from martsmith.schemas import DEAL_SCHEMA, HOLIDAY_COLUMNS

D = dt.date


def deal(rk, product, start):
    return (rk, f"N{rk}", "loan", None, 1, 1, start, 1, product, "CRED", start, D(2999, 12, 31), 1)


@pytest.fixture
def inputs(spark):
    deals = spark.createDataFrame([deal(1, 10, D(2023, 1, 1)), deal(2, 99, D(2023, 1, 1)), deal(3, 20, None)], DEAL_SCHEMA)
    holidays = spark.createDataFrame(
        [(1, "LH_LAW", D(2023, 2, 1), None, None, None, None), (1, "LH_BANK", D(2023, 3, 1), None, None, None, None)],
        "deal_rk bigint, " + ", ".join(f"{c} {'boolean' if c.endswith('flg') else 'string' if c.endswith('cd') else 'date'}" for c in HOLIDAY_COLUMNS),
    )
    products = spark.createDataFrame(
        [(10, "old", D(2000, 1, 1), D(2022, 12, 31)), (10, "new", D(2023, 1, 1), D(2999, 12, 31)), (20, "only", D(2000, 1, 1), None)],
        "product_rk bigint, product_name string, effective_from_date date, effective_to_date date",
    )
    return deals, holidays, products


def test_mart_fans_out_on_keys(inputs):
    mart = marts.loan_holiday_mart(*inputs)
    per_deal = {}
    for r in mart.collect():
        per_deal[r["deal_rk"]] = per_deal.get(r["deal_rk"], 0) + 1
    assert per_deal == {1: 4, 2: 1, 3: 1}
    assert mart.columns[11] == "deal_number"


def test_point_in_time_picks_the_valid_version(inputs):
    rows = marts.loan_holiday_mart_point_in_time(*inputs).collect()
    names = sorted((r["deal_rk"], r["product_name"]) for r in rows)
    assert names == [(1, "new"), (1, "new"), (2, None), (3, None)]


def test_missing_counts_null_keys_against_a_fresh_mart(inputs):
    mart = marts.loan_holiday_mart(*inputs)
    assert marts.loan_mart_missing_count(mart, mart.limit(0)).first()[0] == 6
    assert marts.loan_mart_missing_count(mart, mart).first()[0] == 1


def test_fanout_counts_match_the_mart(inputs):
    fan = {r["deal_rk"]: r for r in marts.loan_mart_fanout(*inputs).collect()}
    assert (fan[1]["holiday_rows"], fan[1]["product_versions"], fan[1]["mart_rows"], fan[1]["fanout"]) == (2, 2, 4, 4.0)
    assert fan[2]["mart_rows"] == 1 and fan[2]["product_versions"] == 0


@pytest.mark.parametrize(
    "missing,total,strategy",
    [(0, 0, None), (1, 0, "full"), (3, 9, "partial"), (3, 8, "full"), (21155, 0, "full")],
)
def test_strategy_rule(spark, missing, total, strategy):
    counts = spark.createDataFrame([(total, missing)], "total_rows bigint, missing_count bigint")
    assert marts.decide_strategy(counts).first()["strategy"] == strategy
