"""Balance repairs, breaks and the turnover mart on hand-made daily balances."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest

from martsmith.operators import balances as ops
from martsmith.operators import marts

D = dt.date
SCHEMA = "row int, account_rk bigint, effective_date date, account_in_sum decimal(18,2), account_out_sum decimal(18,2)"
# Invented balances: one real break, a calendar gap, NULL amounts, an unknown account and NULL keys.
ROWS = [
    (1, 1, D(2023, 1, 1), M(100), M(110)),
    (2, 1, D(2023, 1, 2), M(115), M(120)),
    (3, 1, D(2023, 1, 3), M(120), M(130)),
    (4, 1, D(2023, 1, 5), M(999), M(140)),
    (5, 1, D(2023, 1, 6), None, M(150)),
    (6, 2, D(2023, 1, 1), M(10), None),
    (7, 2, D(2023, 1, 2), M(20), M(30)),
    (8, 3, D(2023, 1, 1), M(5), M(6)),
    (9, None, D(2023, 1, 1), M(1), M(2)),
    (10, None, D(2023, 1, 2), M(3), M(4)),
]


@pytest.fixture
def balances(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame([(1, "643", 10), (2, "999", 20)], "account_rk bigint, currency_cd string, department_rk bigint")


@pytest.fixture
def currencies(spark):
    return spark.createDataFrame(
        [("643", "RUR", D(2023, 1, 1), D(2023, 1, 2)), ("643", "RUB", D(2023, 1, 3), D(2023, 1, 4)), ("643", "OPEN", D(2023, 1, 5), None)],
        "currency_cd string, currency_name string, effective_from_date date, effective_to_date date",
    )


def amounts(df):
    return {r["row"]: (r["account_in_sum"], r["account_out_sum"]) for r in df.collect()}


def changed(before, after):
    return {k for k in before if before[k] != after[k]}


def test_opening_repair_changes_only_the_break(balances):
    before, after = amounts(balances), amounts(ops.repair_opening_balance(balances))
    assert changed(before, after) == {2} and after[2] == (M(110), M(120))


def test_closing_repair_alone_changes_only_the_day_before_the_break(balances):
    before, after = amounts(balances), amounts(ops.repair_closing_balance(balances))
    assert changed(before, after) == {1} and after[1] == (M(100), M(115))


def test_closing_after_opening_changes_nothing(balances):
    assert amounts(ops.repair_balances(balances)) == amounts(ops.repair_opening_balance(balances))


def test_repairs_are_idempotent(balances):
    once = ops.repair_opening_balance(balances)
    assert amounts(ops.repair_opening_balance(once)) == amounts(once)
    closed = ops.repair_closing_balance(balances)
    assert amounts(ops.repair_closing_balance(closed)) == amounts(closed)


def test_changed_flag_and_change_log(balances):
    flagged = ops.repair_opening_balance(balances, "changed").filter("changed").collect()
    assert [r["row"] for r in flagged] == [2]
    log = ops.repair_change_log(balances).collect()
    assert [(r["account_rk"], r["amount"], r["old_value"], r["new_value"], r["changed_by"]) for r in log] == [
        (1, "account_in_sum", M(115), M(110), "opening")
    ]


def test_repeated_day_takes_largest_candidate(spark):
    rows = [
        (1, 7, D(2023, 1, 1), M(1), M(50)),
        (2, 7, D(2023, 1, 1), M(1), M(60)),
        (3, 7, D(2023, 1, 2), M(55), M(70)),
        (4, 7, D(2023, 1, 2), None, M(70)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    after = amounts(ops.repair_opening_balance(df))
    assert after[3][0] == M(60) and after[4][0] == M(60)
    amb = ops.ambiguous_repairs(df).first()
    assert (amb["candidates"], amb["chosen"], amb["smallest"]) == (2, M(60), M(50))


def test_breaks_and_gaps(balances):
    breaks = ops.balance_breaks(balances).collect()
    assert [(r["account_rk"], r["effective_date"], r["difference"]) for r in breaks] == [(1, D(2023, 1, 2), M(5))]
    gaps = ops.calendar_gaps(balances).collect()
    assert [(r["account_rk"], r["gap_from"], r["gap_to"], r["gap_days"]) for r in gaps] == [(1, D(2023, 1, 4), D(2023, 1, 4), 1)]


def test_turnover_mart_and_audit(balances, accounts, currencies):
    mart = marts.balance_turnover_mart(balances, accounts, currencies)
    rows = sorted((r["account_rk"], r["effective_date"], r["currency_name"]) for r in mart.collect())
    assert rows == [
        (1, D(2023, 1, 1), "RUR"), (1, D(2023, 1, 2), "RUR"), (1, D(2023, 1, 3), "RUB"),
        (1, D(2023, 1, 5), "-1"), (2, D(2023, 1, 2), "-1"),
    ]
    assert marts.turnover_missing_count(balances, accounts, mart.limit(0)).first()[0] == 7
    missing = marts.turnover_missing_rows(balances, accounts, mart).collect()
    assert sorted(r["effective_date"] for r in missing) == [D(2023, 1, 1), D(2023, 1, 6)]
    assert all(r["incomplete"] for r in missing)


def test_results_do_not_depend_on_partitioning(balances):
    assert amounts(ops.repair_balances(balances.repartition(5))) == amounts(ops.repair_balances(balances.coalesce(1)))
