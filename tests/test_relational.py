"""General operators, and the join form of the repairs against the window form."""

from __future__ import annotations

import datetime as dt

import pytest

from martsmith.operators import balances as ops
from martsmith.operators import marts, relational
from martsmith.sources.tables import read_tables
from tests.conftest import data_dir

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_join_form_repairs_equal_window_form(spark, scale):
    balances = read_tables(spark, data_dir(scale), "account_balances")["account_balances"]
    assert rows(ops.repair_opening_balance_by_join(balances)) == rows(ops.repair_opening_balance(balances))
    assert rows(ops.repair_closing_balance_by_join(balances)) == rows(ops.repair_closing_balance(balances))


def test_effective_date_join_matches_the_mart_join(spark):
    t = read_tables(spark, data_dir("sf0.01"), "account_balances", "accounts", "currency_dict")
    paired = marts.balances_with_accounts(t["account_balances"], t["accounts"])
    generic = relational.effective_date_join(
        paired, t["currency_dict"], [("currency_cd", "currency_cd")], "effective_date", columns=["currency_name"]
    )
    assert rows(generic) == rows(marts.currency_at_date(paired, t["currency_dict"]))


def test_update_delete_and_required_columns(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30), (2, "d", 40)], "k bigint, s string, v int")
    fixes = spark.createDataFrame([(2, 99), (2, 98), (None, 0), (7, 1)], "k bigint, nv int")
    updated = relational.update_from(target, fixes, ["k"], {"v": "nv"})
    assert rows(updated) == rows(spark.createDataFrame([(1, "a", 10), (2, "b", 99), (None, "c", 30), (2, "d", 99)], target.schema))
    kept = relational.delete_where_in(target, fixes, ["k"])
    assert sorted(r["s"] for r in kept.collect()) == ["a", "c"]
    with pytest.raises(ValueError, match="zz"):
        relational.required_columns(target, ["k", "zz"])
    assert relational.required_columns(target, ["v", "k"]).columns == ["v", "k"]
    assert relational.project_rename(target, {"s": "name", "k": "key"}).columns == ["name", "key"]
    assert relational.filter_mismatch(target.withColumn("w", target["v"]), "v", "w").count() == 0
    assert relational.filter_not_null(target, ["k"]).count() == 3
