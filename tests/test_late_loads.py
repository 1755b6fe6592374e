"""Late balances change only the months they concern, with the result of a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.plans import late_loads
from martsmith.sources.store import TableStore
from martsmith.sources.tables import table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_batch_matches_a_full_rebuild(spark, scale):
    got = late_loads.balance_late_load_job(spark, data_dir(scale)).collect()
    assert_same_rows(got, duckdb_rows(data_dir(scale), late_loads.BALANCE_LATE_LOAD_SQL))


def files(table) -> set[str]:
    return {row[0] for row in table.select("_metadata.file_path").distinct().collect()}


def test_one_late_day_leaves_the_files_of_other_months_alone(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    for table in ("accounts", "currency_dict"):
        store.register(table, table_path(data_dir("sf0.001"), table))
    account = store.read("accounts").first().account_rk
    days = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-06-30')) AS effective_date")
    balances = days.select(
        F.lit(account).alias("account_rk"), "effective_date", *[F.lit(5).cast("decimal(18,2)").alias(f"account_{s}_sum") for s in ("in", "out")],
        F.lit("2024-07-01").cast("timestamp_ntz").alias("processed_dttm"),
    )
    late_loads.fold_in_balances(store, balances)
    marts, stored = files(store.read("account_balance_turnover")), files(store.read("account_balances"))
    # The last day of March closes at 7, so the first of April opens at 7.
    late = balances.filter("effective_date = '2024-03-31'").withColumns(
        {"account_out_sum": F.lit(7).cast("decimal(18,2)"), "processed_dttm": F.lit("2024-08-01").cast("timestamp_ntz")})
    report = {str(r.month)[:7]: (r.rows_removed, r.rows_added) for r in late_loads.fold_in_balances(store, late).collect()}
    assert {month for month, changes in report.items() if changes != (0, 0)} == {"2024-03", "2024-04"}
    after = files(store.read("account_balance_turnover"))
    assert all(("2024-03" in path or "2024-04" in path) for path in marts ^ after) and len(marts & after) >= 4
    assert stored < files(store.read("account_balances"))
    assert store.read("account_balance_turnover").filter("effective_date = '2024-04-01'").first().account_in_sum == 7
    again = late_loads.fold_in_balances(store, late)
    assert again.filter("rows_removed + rows_added > 0").count() == 0
    assert files(store.read("account_balance_turnover")) == after
    rows = store.read("account_balance_turnover").count()
    assert store.remove_superseded() > 3
    assert (store.read("account_balance_turnover").count(), store.read("account_balances").count()) == (rows, 183)
