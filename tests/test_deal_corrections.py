"""Re-sent deals correct the store and the mart, in the months concerned only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.operators import marts
from martsmith.plans import deal_corrections
from martsmith.plans.deal_corrections import MONTH, by_start_month, correct_deals, one_delivery
from martsmith.schemas import LOAN_MART_COLUMNS
from martsmith.sources.store import TableStore
from martsmith.sources.tables import read_table, table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_values_match_sql(spark, scale):
    got = deal_corrections.deal_correction_job(spark, data_dir(scale)).collect()
    assert got
    assert_same_rows(got, duckdb_rows(data_dir(scale), deal_corrections.DEAL_CORRECTION_SQL))


def files(table) -> set[str]:
    return {row[0] for row in table.select("_metadata.file_path").distinct().collect()}


@pytest.fixture
def store(spark, scratch):
    """Deals as first delivered, with their mart."""
    store = TableStore(spark, os.path.join(scratch, "store"))
    for table in ("loan_holidays", "product_versions"):
        store.register(table, table_path(data_dir("sf0.001"), table))
    deals = one_delivery(read_table(spark, data_dir("sf0.001"), "deal_versions"), F.min_by)
    store.append_parts("deal_versions", by_start_month(deals), MONTH)
    store.append_parts("loan_holiday_info", by_start_month(fresh_mart(store)), MONTH)
    return store


def fresh_mart(store):
    return marts.loan_holiday_mart(store.read("deal_versions").drop(MONTH), store.read("loan_holidays"), store.read("product_versions"))


def resent(store, amount: int, year: int):
    """The first deal with another amount, delivered in ``year``; made up for the test."""
    deal = store.read("deal_versions").drop(MONTH).orderBy("deal_rk", "effective_from_date").limit(1)
    return deal.withColumns({
        "deal_sum": F.lit(amount).cast("decimal(18,2)"), "processed_dttm": F.lit(f"{year}-01-01").cast("timestamp_ntz")})


def test_one_correction_rewrites_one_month(spark, store):
    batch = spark.createDataFrame(resent(store, 77, 2030).collect(), store.read("deal_versions").drop(MONTH).schema)
    month = batch.select(F.trunc("effective_from_date", "month")).first()[0]
    before = {table: files(store.read(table)) for table in ("deal_versions", "loan_holiday_info")}
    rows = store.read("deal_versions").count()
    assert correct_deals(store, batch.union(batch)) == {"rows_read": 2, "rows_corrected": 1}
    for table, old in before.items():
        assert all(f"{MONTH}={month}" in path for path in old ^ files(store.read(table)))
    assert store.read("deal_versions").count() == rows
    assert_same_rows(store.read("loan_holiday_info").select(*LOAN_MART_COLUMNS).collect(), fresh_mart(store).collect())
    assert [r.new_value for r in store.read("deal_corrections").collect()] == ["77.00"]

    after = {table: files(store.read(table)) for table in before}
    assert correct_deals(store, batch) == {"rows_read": 1, "rows_corrected": 0}
    assert {table: files(store.read(table)) for table in before} == after
    # What was sent before the stored row corrects nothing, however late it arrives.
    older = batch.withColumns({"deal_sum": F.lit(5).cast("decimal(18,2)"), "processed_dttm": F.lit("2029-01-01").cast("timestamp_ntz")})
    assert correct_deals(store, older)["rows_corrected"] == 0
    assert store.read("deal_corrections").count() == 1


def test_failed_switch_can_be_repeated(spark, store, monkeypatch):
    batch = spark.createDataFrame(resent(store, 78, 2031).collect(), store.read("deal_versions").drop(MONTH).schema)
    rows, replace = store.read("deal_versions").count(), store.replace_parts

    def failing(table, *rest):
        if table == "deal_versions":
            raise OSError("disk full")
        replace(table, *rest)

    monkeypatch.setattr(store, "replace_parts", failing)
    with pytest.raises(OSError, match="disk full"):
        correct_deals(store, batch)
    assert store.read("deal_versions").count() == rows
    monkeypatch.setattr(store, "replace_parts", replace)
    assert correct_deals(store, batch)["rows_corrected"] == 1
    assert store.read("deal_corrections").count() == 1
    assert store.read("deal_versions").filter("deal_sum = 78").count() == 1
