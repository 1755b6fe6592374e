"""The maintenance jobs: what they store, the counts they report, and what a rerun or a failure leaves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.operators import duplicates, marts
from martsmith.plans import balance_queries, jobs
from martsmith.schemas import CLIENT_HISTORY_COLUMNS, PRODUCT_SCHEMA
from martsmith.sources import csv
from martsmith.sources.store import TableStore
from martsmith.sources.tables import read_tables, table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, "store"))


def register(store, scale, *tables):
    for table in tables:
        store.register(table, table_path(data_dir(scale), table))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeline_matches_sql_and_a_second_run_changes_nothing(spark, store, scale):
    register(store, scale, "client_history")
    before = store.read("client_history").count()
    report = jobs.repair_client_timeline(store)
    once = store.read("client_history").collect()
    assert_same_rows(once, duckdb_rows(data_dir(scale), jobs.CLIENT_HISTORY_TIMELINE_SQL))
    assert before == len(once) + report["rows_removed"] + report["rows_set_aside"]
    assert store.read("client_history_set_aside").count() == report["rows_set_aside"] > 0
    again = jobs.repair_client_timeline(store)
    assert again == {"rows_removed": 0, "dates_changed": 0, "rows_set_aside": 0}
    assert_same_rows(store.read("client_history").collect(), once)


def test_timeline_covers_each_day_once(spark):
    rows = [  # made-up versions: an overlap, a gap, an inverted end, a repeated start, open ends
        (1, "2024-01-01", "2024-03-31"), (1, "2024-02-01", "2024-02-10"), (1, "2024-05-01", "2024-04-01"),
        (1, "2024-02-01", None), (2, "2024-01-01", "2024-01-05"), (3, "2024-01-01", None), (None, "2024-01-01", None), (4, None, None),
    ]
    history = spark.createDataFrame(rows, "client_rk int, f string, t string").select(
        "client_rk", F.to_date("f").alias("effective_from_date"), F.to_date("t").alias("effective_to_date"))
    got = duplicates.unbroken_timeline(history, "client_rk").orderBy("client_rk", "effective_from_date").collect()
    assert [(r[0], str(r[1]), str(r[2])) for r in got] == [
        (1, "2024-01-01", "2024-01-31"), (1, "2024-02-01", "2024-04-30"), (1, "2024-05-01", "2999-12-31"),
        (2, "2024-01-01", "2024-01-05"), (3, "2024-01-01", "2999-12-31")]


def test_purge_reports_what_it_removed_and_stops_without_duplicates(spark, store):
    register(store, "sf0.01", "client_history")
    before = store.read("client_history")
    rows, groups = before.count(), duplicates.duplicate_groups(before, ["client_rk", "effective_from_date"]).count()
    report = jobs.deduplicate_clients(store, "purge")
    assert report == {"duplicate_groups": groups, "rows_removed": rows - store.read("client_history").count(), "written": True}
    clean = store.read("client_history").filter("client_rk IS NOT NULL")
    store.replace("client_history", clean)
    place = store.location("client_history")
    assert jobs.deduplicate_clients(store, "purge") == {"duplicate_groups": 0, "rows_removed": 0, "written": False}
    assert store.location("client_history") == place
    assert store.read("client_history").columns == CLIENT_HISTORY_COLUMNS


def test_balance_job_counts_what_it_changes(spark, store):
    register(store, "sf0.01", "account_balances", "accounts", "currency_dict")
    report = jobs.balance_job(store)
    repaired = balance_queries.OPENING_BALANCE_REPAIR_SQL
    changed = duckdb_rows(data_dir("sf0.01"), f"SELECT COUNT(*) FROM (FROM account_balances EXCEPT ALL ({repaired}))")[0][0]
    known = duckdb_rows(data_dir("sf0.01"), "SELECT COUNT(*) FROM account_balances JOIN accounts USING (account_rk)")[0][0]
    assert report["opening_changed"] == changed and report["missing_count"] == known
    assert report["mart_rows"] == store.read("account_balance_turnover").count()
    balances, accounts, currencies = (store.read(t) for t in ("account_balances", "accounts", "currency_dict"))
    assert_same_rows(store.read("account_balance_turnover").collect(), marts.balance_turnover_mart(balances, accounts, currencies).collect())


def test_strategy_from_keys_equals_the_one_from_the_built_mart(spark):
    t = read_tables(spark, data_dir("odd"), "deal_versions", "loan_holidays", "product_versions")
    tables = t["deal_versions"], t["loan_holidays"], t["product_versions"]
    source = marts.loan_holiday_mart(*tables)
    for stale in (source.limit(0), source.filter("deal_rk % 10 != 0"), source):
        assert marts.load_strategy_from_keys(*tables, stale).collect() == marts.load_strategy(source, stale).collect()


def test_superseded_versions_go_and_given_folders_stay(spark, store, scratch):
    given = os.path.join(scratch, "given")
    spark.range(3).write.parquet(given)
    store.register("t", given)
    store.replace("t", store.read("t").withColumn("id", F.col("id") + 1))
    store.replace("t", store.read("t").withColumn("id", F.col("id") + 1))
    kept = store.location("t").removeprefix("file:")
    assert len(os.listdir(os.path.dirname(kept))) == 2
    assert store.remove_superseded() == 1 and store.remove_superseded() == 0
    assert os.listdir(os.path.dirname(kept)) == [os.path.basename(kept)]
    assert sorted(r.id for r in store.read("t").collect()) == [2, 3, 4] and spark.read.parquet(given).count() == 3


def test_counts_of_no_rows_are_zero(spark, store):
    empty = spark.range(5).filter("id > 9").withColumn("__flag", F.lit(True))
    assert store.replace("t", empty, {"rows": F.count(F.lit(1)), "marked": F.count_if("__flag")}) == {"rows": 0, "marked": 0}
    assert store.read("t").columns == ["id"]


HEADER = "product_rk,product_name,effective_from_date,effective_to_date"


def write(folder, name, lines, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as file:
        file.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_unreadable_rows_are_set_aside_with_their_exact_text(spark, store, scratch):
    # Made-up rows; 1 is unreadable at first, so the second row 1 is no repetition.
    lines = ['1,"Кредит ""А"", новый",2024-02-30, 1', "1,Карта,2024-02-01,None", "x7,Ипотека,05.03.2024,", "2,n/a,2024-01-01,#N/A"]
    path = write(scratch, "a.csv", lines, "cp1251")
    report, _ = jobs.load_products(store, [path], null_words=csv.ALL_NULL_WORDS, set_aside="aside")
    assert report["rows_per_file"] == {"a.csv": {"rows_read": 4, "rows_appended": 2, "rows_skipped": 0, "rows_set_aside": 2}}
    stored = sorted((r.product_rk, r.product_name, r.effective_to_date) for r in store.read("product_versions").collect())
    assert stored == [(1, "Карта", None), (2, None, None)]
    cells = sorted(tuple(r) for r in jobs.cells_to_correct(store.read("aside"), "product_rk").collect() if r.product_rk)
    assert cells == [("a.csv", 1, "effective_from_date", "2024-02-30"), ("a.csv", 1, "effective_to_date", " 1")]
    assert {r.product_name for r in store.read("aside").collect()} == {'Кредит "А", новый', "Ипотека"}
    with pytest.raises(Exception, match="unreadable"):
        jobs.load_products(store, [path], "strict")
    assert not store.exists("strict")


def test_files_are_split_unless_a_value_spans_lines(spark, scratch):
    plain = [f'{i},"Кредит ""{i}"", новый",2024-01-01,' for i in range(3000)]
    spanning = [*plain[:-1], '2999,"Кредит\nна дом",2024-01-01,']
    paths = [write(scratch, "plain.csv", plain), write(scratch, "spanning.csv", spanning)]
    flags = {r.file_name: r.spans_lines for r in csv.inspect_files(spark, paths).collect()}
    assert flags == {"plain.csv": False, "spanning.csv": True}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        one, _ = csv.read_files(spark, paths[:1], PRODUCT_SCHEMA)
        other, _ = csv.read_files(spark, paths[1:], PRODUCT_SCHEMA)
        assert one.rdd.getNumPartitions() > 3
        in_order = [r.product_rk for r in one.orderBy("__line").collect()]
        assert in_order == [r.product_rk for r in other.orderBy("__line").collect()] == list(range(3000))
        assert other.filter("product_rk = 2999").first().product_name == "Кредит\nна дом"
        assert {r.file_name: r.data_rows for r in csv.file_records(spark, paths).collect()} == {"plain.csv": 3000, "spanning.csv": 3000}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
