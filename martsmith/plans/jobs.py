"""The maintenance jobs: they read a :class:`TableStore`, report counts and write back.

Each job returns a report (a dict of the figures it computed) and leaves its results
in the store. Counts reach the driver as single numbers; the data never does. A write
goes to a new folder and the table switches only after it completes, so a failure
leaves every table readable with its old contents. Errors are raised to the caller.

The ``*_job`` functions at the end run a job over a folder of Parquet tables: the
tables are registered read-only in a fresh store below the shared folder, the job
writes its new versions there, and the resulting table is returned.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.operators import balances as balance_ops
from martsmith.operators import duplicates, marts
from martsmith.schemas import (
    BALANCE_KEY,
    CLIENT_HISTORY_COLUMNS,
    CLIENT_VERSION_KEY,
    DEAL_SCHEMA,
    DEAL_VERSION_KEY,
    LOAN_MART_SCHEMA,
    PRODUCT_SCHEMA,
    PRODUCT_VERSION_KEY,
    TURNOVER_MART_SCHEMA,
)
from martsmith.sources import csv
from martsmith.sources.store import TableStore
from martsmith.sources.tables import materialize, new_work_folder, table_path

log = logging.getLogger("martsmith.jobs")


# ------------------------------------------------------------------ client de-duplication


def deduplicate_clients(store: TableStore, mode: str, table: str = "client_history") -> dict:
    """Count duplicate version groups; if there are any, rewrite the client history.

    ``mode='purge'`` removes every row of each client that has a duplicate group,
    clean versions included; ``mode='keep_latest'`` keeps one top-ranked row per
    version key. With no duplicate group nothing is written.
    """
    if mode not in ("purge", "keep_latest"):
        raise ValueError(f"unknown de-duplication mode {mode!r}")
    history = store.read(table)
    # One aggregation of the history serves both the count and the purge.
    found = store.keep(duplicates.duplicate_groups(history, CLIENT_VERSION_KEY), "duplicate_groups")
    groups = found.count()
    report = {"duplicate_groups": groups, "rows_removed": 0, "written": False}
    log.info("client history: %d duplicate version groups", groups)
    if groups == 0:
        return report
    if mode == "purge":
        kept = duplicates.purge_duplicated_entities(history, "client_rk", CLIENT_VERSION_KEY, found)
    else:
        kept = duplicates.dedup_keep_latest(history, CLIENT_VERSION_KEY, "effective_to_date")
    rows = history.count()
    counts = store.replace(table, kept.select(*history.columns), {"rows": F.count(F.lit(1))})
    report.update(rows_removed=rows - counts["rows"], written=True)
    return report


def repair_client_timeline(
    store: TableStore, table: str = "client_history", set_aside: str = "client_history_set_aside"
) -> dict:
    """Rewrite the client history as one unbroken timeline per client.

    Rows without a client or a start date cannot be placed: they are added to ``set_aside``,
    before the history is replaced, so that a failure between the two steps loses none.
    """
    history = store.read(table)
    dateless = F.col("client_rk").isNull() | F.col("effective_from_date").isNull()
    rows = history.count()
    aside = store.append(set_aside, history.filter(dateless), {"rows": F.count(F.lit(1))})["rows"]
    timeline = duplicates.unbroken_timeline(history, "client_rk", changed_flag="__changed")
    counts = store.replace(table, timeline, {"rows": F.count(F.lit(1)), "changed": F.count_if("__changed")})
    report = {"rows_removed": rows - aside - counts["rows"], "dates_changed": counts["changed"], "rows_set_aside": aside}
    log.info("client timeline: %s", report)
    return report


# ------------------------------------------------------------------ balances


def repair_balances_in_place(store: TableStore, steps: tuple[str, ...] = ("opening", "closing"), table: str = "account_balances") -> dict:
    """Apply the balance repairs in order, write the result back and count changed rows.

    The rows are written once, and that write also counts them.
    """
    balances = store.read(table)
    unknown = [step for step in steps if step not in ("opening", "closing")]
    if unknown:
        raise ValueError(f"unknown repair steps {unknown!r}")
    flags = [(step, f"__{step}_changed") for step in steps]
    repaired = balance_ops.repair_steps(balances, flags)
    report = store.replace(table, repaired, {f"{step}_changed": F.count_if(flag) for step, flag in flags})
    log.info("balance repairs changed rows: %s", report)
    return report


def refresh_turnover_mart(
    store: TableStore,
    balances: str = "account_balances",
    accounts: str = "accounts",
    currencies: str = "currency_dict",
    mart: str = "account_balance_turnover",
    buckets: int | None = None,
) -> dict:
    """Audit the stored turnover mart, then rebuild it whatever the audit finds.

    The audit count is taken before the rebuild, while the old mart is still current. A mart
    that was never stored counts as empty. With ``buckets`` the mart is stored by account and
    day in so many parts, and the next audit reads it without a shuffle.
    """
    found = store.read_or_empty(mart, TURNOVER_MART_SCHEMA)
    missing = marts.turnover_missing_count(store.read(balances), store.read(accounts), found)
    report = {"missing_count": missing.first()["missing_count"]}
    log.info("turnover mart: %d rows missing before the rebuild", report["missing_count"])
    fresh = marts.balance_turnover_mart(store.read(balances), store.read(accounts), store.read(currencies))
    if buckets:
        store.replace_bucketed(mart, fresh, BALANCE_KEY, buckets)
        report["mart_rows"] = store.read(mart).count()
    else:
        report["mart_rows"] = store.replace(mart, fresh, {"rows": F.count(F.lit(1))})["rows"]
    return report


def balance_job(store: TableStore, mart: str = "account_balance_turnover") -> dict:
    """Repair openings, then closings, write them back, audit and rebuild the mart."""
    report = repair_balances_in_place(store, ("opening", "closing"))
    report.update(refresh_turnover_mart(store, mart=mart))
    return report


# ------------------------------------------------------------------ CSV loads


# So many keys are sent to every task rather than joined by a shuffle of whole rows.
FEW_KEYS = 100_000


def _not_stored(store: TableStore, rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame | None:
    """Rows of ``rows`` whose key ``existing`` lacks or that have none; None if more than ``FEW_KEYS`` keys are new.

    Only keys are shuffled to find that out, so files that were loaded before cost little.
    """
    found = rows.select(*keys).dropna().distinct().join(existing.select(*keys).distinct(), keys, "left_anti")
    new = store.keep(found, "new_keys")
    if new.count() > FEW_KEYS:
        return None
    loose = F.greatest(*[F.col(key).isNull() for key in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    return rows.filter(loose).unionByName(rows.join(F.broadcast(new), keys, "left_semi").select(*rows.columns))


def load_csv(
    store: TableStore,
    table: str,
    paths: list[str],
    schema: T.StructType,
    keys: list[str],
    null_words: Sequence[str] = csv.NULL_WORDS,
    set_aside: str | None = None,
) -> tuple[dict, DataFrame]:
    """Load CSV files into a store table, skipping rows whose key is already present.

    Encodings are chosen per file and reported; required columns are validated for
    every file before anything is written. Returns the report (files and encodings,
    rows read, appended, skipped and set aside, in all and per file) and the appended rows.

    A cell that its column can't hold ends the load, unless ``set_aside`` names a table: then
    its row goes there, all cells as text, with ``file_name`` and the ``unreadable`` cells, and
    conflicts with no other row. Set-aside rows are stored first, so that a failure between the
    two writes loses none.
    """
    read = csv.read_cells if set_aside else csv.read_files
    rows, summary = read(store.spark, paths, schema, null_words)
    staged = store.keep(rows, f"{table}_read")
    readable = staged.filter(F.size("__unreadable") == 0).drop("__unreadable", "__cells") if set_aside else staged
    existing = store.read(table) if store.exists(table) else None
    fresh = _not_stored(store, readable, existing, keys) if keys and existing is not None else None
    if fresh is not None:
        readable, existing = fresh, None
    new = csv.insert_ignore(existing, readable.withColumn("__from", F.col("__file")), keys, ["__file", "__line"])
    appended = store.keep(new, f"{table}_new")
    none = F.lit(0).cast("bigint")
    bad = F.count_if(F.size("__unreadable") > 0) if set_aside else F.max(none)
    per_file = (
        staged.groupBy("__file").agg(F.count(F.lit(1)).alias("read"), bad.alias("set_aside"), F.max(none).alias("appended"))
        .unionByName(appended.groupBy(F.col("__from").alias("__file")).agg(
            F.max(none).alias("read"), F.max(none).alias("set_aside"), F.count(F.lit(1)).alias("appended")))
        .groupBy("__file").agg(F.sum("read").alias("read"), F.sum("set_aside").alias("set_aside"), F.sum("appended").alias("appended"))
    )
    files = {s["file_name"]: {"rows_read": 0, "rows_appended": 0, "rows_skipped": 0, "rows_set_aside": 0} for s in summary}
    for row in per_file.collect():
        files[row["__file"]] = {
            "rows_read": row["read"], "rows_appended": row["appended"],
            "rows_skipped": row["read"] - row["appended"] - row["set_aside"], "rows_set_aside": row["set_aside"],
        }
    report = {"files": {s["file_name"]: s["encoding"] for s in summary}, "rows_per_file": files}
    for name in ("rows_read", "rows_appended", "rows_skipped", "rows_set_aside"):
        report[name] = sum(counts[name] for counts in files.values())
    log.info("CSV load into %s: %s", table, report)
    if set_aside:
        rejected = staged.filter(F.size("__unreadable") > 0)
        store.append(set_aside, rejected.select(F.col("__file").alias("file_name"), "__cells.*", F.col("__unreadable").alias("unreadable")))
    store.append(table, appended)
    return report, appended.drop("__from")


def load_deals(store: TableStore, paths: list[str], table: str = "deal_versions", **reading) -> tuple[dict, DataFrame]:
    """Load deal files (13 columns by name), skipping rows whose deal version key is stored.

    ``reading`` passes ``null_words`` and ``set_aside`` on to :func:`load_csv`.
    """
    return load_csv(store, table, paths, DEAL_SCHEMA, list(DEAL_VERSION_KEY), **reading)


def load_products(store: TableStore, paths: list[str], table: str = "product_versions", **reading) -> tuple[dict, DataFrame]:
    """Load product files (4 columns by name), skipping rows whose product version key is stored."""
    return load_csv(store, table, paths, PRODUCT_SCHEMA, list(PRODUCT_VERSION_KEY), **reading)


def cells_to_correct(set_aside: DataFrame, key: str) -> DataFrame:
    """One row per unreadable cell of rows a load set aside: its file, its row's ``key``, column and exact text.

    The key is NULL where it is itself unreadable.
    """
    return set_aside.select("file_name", F.col(key).try_cast("bigint").alias(key), F.inline("unreadable"))


# ------------------------------------------------------------------ loan-holiday mart


def refresh_loan_mart(
    store: TableStore,
    deals: str = "deal_versions",
    holidays: str = "loan_holidays",
    products: str = "product_versions",
    mart: str = "loan_holiday_info",
    threshold: float = 0.3,
) -> dict:
    """Choose the load strategy against the stored mart and rebuild it unless nothing is missing.

    ``'partial'`` and ``'full'`` both rebuild the whole mart; with nothing missing the
    mart is left as it is even if some of its values are stale.
    """
    tables = store.read(deals), store.read(holidays), store.read(products)
    if not store.exists(mart):
        store.replace(mart, store.spark.createDataFrame([], LOAN_MART_SCHEMA))
    decision = marts.load_strategy_from_keys(*tables, store.read(mart), threshold=threshold).first().asDict()
    log.info("loan mart: %s", decision)
    decision["mart_rows"] = decision["total_rows"]
    if decision["strategy"] is not None:
        decision["mart_rows"] = store.replace(mart, marts.loan_holiday_mart(*tables), {"rows": F.count(F.lit(1))})["rows"]
    return decision


def append_missing_loan_rows(store: TableStore, source: DataFrame, mart: str = "loan_holiday_info") -> dict:
    """Incremental load: append the source rows whose key the stored mart lacks.

    Existing mart files are never rewritten. Rows with a NULL key part never match, so
    they are appended on every run.
    """
    missing = materialize(marts.loan_mart_missing_rows(source, store.read(mart)))
    appended = missing.count()
    store.append(mart, missing)
    log.info("loan mart: %d rows appended", appended)
    return {"appended": appended}


# ------------------------------------------------------------------ jobs over a folder of tables


def loan_holiday_job(store: TableStore, deal_files: list[str], product_files: list[str]) -> dict:
    """Load the deal and product files, then choose the strategy and refresh the mart."""
    deals, _ = load_deals(store, deal_files)
    products, _ = load_products(store, product_files)
    decision = refresh_loan_mart(store)
    return {"deals": deals, "products": products, **decision}


def nightly_run(store: TableStore, deal_files: list[str], product_files: list[str]) -> dict:
    """The three jobs over one warehouse, in order: clients, loan holidays, balances.

    Returns every count they report. A failed step is raised and leaves its table, and those of
    later steps, as they were. What the run superseded is removed at its end.
    """
    clients = deduplicate_clients(store, "purge")
    loans = loan_holiday_job(store, deal_files, product_files)
    balances = balance_job(store)
    store.remove_superseded()
    return {
        "duplicate_groups": clients["duplicate_groups"],
        "client_rows_removed": clients["rows_removed"],
        "deals_appended": loans["deals"]["rows_appended"],
        "products_appended": loans["products"]["rows_appended"],
        "loan_mart_rows_before": loans["total_rows"],
        "loan_missing_count": loans["missing_count"],
        "load_strategy": loans["strategy"],
        "loan_mart_rows": loans["mart_rows"],
        "opening_rows_changed": balances["opening_changed"],
        "closing_rows_changed": balances["closing_changed"],
        "turnover_missing_count": balances["missing_count"],
        "turnover_mart_rows": balances["mart_rows"],
    }


def release(store: TableStore, tables: Sequence[str], steps: Sequence[Callable[[TableStore], dict]]) -> list[dict]:
    """Run ``steps`` in order, then publish ``tables`` together; returns the steps' reports.

    The steps start from the last release. If one fails, the tables go back to it, what the
    steps wrote is deleted and the error is raised: readers never see a part of their work.
    """
    earlier = store.versions()
    store.return_to_release()
    try:
        reports = [step(store) for step in steps]
        store.publish(tables)
    except Exception:
        log.error("release failed; readers keep the last one")
        store.return_to_release()
        store.remove_superseded(keep=earlier)
        raise
    return reports


def _store_over(spark: SparkSession, folder: str, *tables: str) -> TableStore:
    store = TableStore(spark, new_work_folder(spark, "store"))
    for name in tables:
        store.register(name, table_path(folder, name))
    return store


def client_dedup_purge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purging de-duplication of ``client_history``; returns the table afterwards."""
    store = _store_over(spark, folder, "client_history")
    deduplicate_clients(store, "purge")
    return store.read("client_history")


def client_dedup_keep_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-latest de-duplication of ``client_history``; returns the table afterwards."""
    store = _store_over(spark, folder, "client_history")
    deduplicate_clients(store, "keep_latest")
    return store.read("client_history")


def client_history_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """One unbroken timeline per client, in place of ``client_history``; returns the table afterwards."""
    store = _store_over(spark, folder, "client_history")
    repair_client_timeline(store)
    return store.read("client_history")


# Versions of one client and day, the greatest end first (NULL on top), then the greatest other values.
CLIENT_HISTORY_TIMELINE_SQL = f"""
WITH kept AS (
    SELECT * FROM client_history WHERE client_rk IS NOT NULL AND effective_from_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date ORDER BY effective_to_date DESC NULLS FIRST,
        {", ".join(f"{c} DESC NULLS LAST" for c in CLIENT_HISTORY_COLUMNS[3:])}) = 1)
SELECT client_rk, effective_from_date,
       ifnull((SELECT MIN(n.effective_from_date) FROM kept n
               WHERE n.client_rk = k.client_rk AND n.effective_from_date > k.effective_from_date) - 1,
              CASE WHEN effective_to_date >= effective_from_date THEN effective_to_date ELSE DATE '2999-12-31' END) AS effective_to_date,
       {", ".join(CLIENT_HISTORY_COLUMNS[3:])}
FROM kept k
"""


def opening_balance_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Opening repair written back to ``account_balances``; returns the table afterwards."""
    store = _store_over(spark, folder, "account_balances")
    repair_balances_in_place(store, ("opening",))
    return store.read("account_balances")


def closing_balance_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closing repair written back to ``account_balances``; returns the table afterwards."""
    store = _store_over(spark, folder, "account_balances")
    repair_balances_in_place(store, ("closing",))
    return store.read("account_balances")


def balance_repair_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both repairs, openings first, written back; returns ``account_balances`` afterwards."""
    store = _store_over(spark, folder, "account_balances")
    repair_balances_in_place(store, ("opening", "closing"))
    return store.read("account_balances")


def stored_turnover_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the turnover mart; returns the stored mart."""
    store = _store_over(spark, folder, "account_balances", "accounts", "currency_dict")
    refresh_turnover_mart(store)
    return store.read("account_balance_turnover")


def stored_loan_holiday_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the loan-holiday mart over the stored tables; returns the stored mart."""
    store = _store_over(spark, folder, "deal_versions", "loan_holidays", "product_versions")
    store.replace("loan_holiday_info", marts.loan_holiday_mart(
        store.read("deal_versions"), store.read("loan_holidays"), store.read("product_versions")
    ))
    return store.read("loan_holiday_info")
