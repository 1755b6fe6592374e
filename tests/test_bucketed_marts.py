"""A mart stored in buckets is audited without a shuffle of its rows."""

from __future__ import annotations

import os

from martsmith.operators import marts
from martsmith.plans import jobs
from martsmith.sources.store import TableStore
from martsmith.sources.tables import table_path
from tests.conftest import data_dir

MART = "account_balance_turnover"


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_repeated_audit_leaves_the_mart_in_place(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    for table in ("account_balances", "accounts", "currency_dict"):
        store.register(table, table_path(data_dir("sf0.001"), table))
    plain = jobs.refresh_turnover_mart(store)
    first = store.location(MART)
    reports = [jobs.refresh_turnover_mart(store, buckets=8) for _ in range(2)]
    # Afterwards only balances without an amount are missing, as with the plain mart.
    assert reports[0] == reports[1] and reports[0]["mart_rows"] == plain["mart_rows"] > 0
    assert store.location(MART) != first and len(store.read(MART).inputFiles()) == 8

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        balances, accounts = store.read("account_balances"), store.read("accounts")
        bucketed = marts.turnover_missing_rows(balances, accounts, store.read(MART))
        files = marts.turnover_missing_rows(balances, accounts, spark.read.parquet(store.location(MART)))
        # Balances and accounts meet by account, then go to the mart's buckets.
        assert (shuffles(bucketed), shuffles(files)) == (3, 4)
        assert bucketed.count() == files.count() == reports[1]["missing_count"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    tables = {row.tableName for row in spark.sql(f"SHOW TABLES IN `{store.database}`").collect()}
    assert tables == {"account_balances", "accounts", "currency_dict", MART}
    assert store.remove_superseded() == 2 and store.read(MART).count() == plain["mart_rows"]
