"""Corrected deals: bring re-sent values into the deal store and the loan-holiday mart.

A plain load skips every row whose key is stored, so a corrected amount or end date never
arrives. Here the row delivered last replaces the stored one. Deals and mart are stored by the
month in which a deal version starts, and only months with corrected deals are written anew.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import marts
from martsmith.schemas import DEAL_COLUMNS, DEAL_VERSION_KEY, LOAN_MART_COLUMNS
from martsmith.sources.store import TableStore
from martsmith.sources.tables import new_work_folder, read_table, table_path

log = logging.getLogger("martsmith.jobs")

MONTH = "month"
VALUES = [c for c in DEAL_COLUMNS if c not in DEAL_VERSION_KEY]


def by_start_month(df: DataFrame) -> DataFrame:
    """Add the month in which a deal version starts, evenly dealt to tasks that write few files each."""
    return df.withColumn(MONTH, F.trunc("effective_from_date", "month")).hint("rebalance", F.col(MONTH))


def one_delivery(deals: DataFrame, choose: Callable[..., Column]) -> DataFrame:
    """One row per deal version: the one delivered first (``F.min_by``) or last (``F.max_by``).

    Of rows delivered at the same time the greatest counts, NULL being lowest. Rows without a
    deal or a start date have no key to be found by and are left out.
    """
    sent_at = F.unix_micros(F.col("processed_dttm").cast("timestamp"))
    if choose is F.min_by:
        # The greatest is the earliest, and a row without a time comes before all others.
        sent_at = F.coalesce(-sent_at, F.lit(2**63 - 1))
    rank = F.struct(sent_at.alias("at"), F.struct(*VALUES).alias("row"), "processed_dttm")
    found = deals.dropna(subset=DEAL_VERSION_KEY).groupBy(*DEAL_VERSION_KEY).agg(F.max(rank).alias("chosen"))
    return found.select(*DEAL_VERSION_KEY, "chosen.row.*", "chosen.processed_dttm").select(*DEAL_COLUMNS, "processed_dttm")


def _changed_cells() -> Column:
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"stored.{c}").cast("string").alias("old_value"), F.col(f"sent.{c}").cast("string").alias("new_value"))
        for c in VALUES
    ])
    return F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))


def correct_deals(
    store: TableStore,
    batch: DataFrame,
    deals: str = "deal_versions",
    mart: str = "loan_holiday_info",
    changes: str = "deal_corrections",
    holidays: str = "loan_holidays",
    products: str = "product_versions",
) -> dict:
    """Replace stored deals by rows of ``batch`` that were delivered later; returns the counts.

    Each changed value is added to the table ``changes``, with the time its row was delivered.
    Deals that are not stored yet are left to the load. The deals are switched last: if a step
    fails, all tables stay readable and the same batch can be applied again, without logging a
    change twice. A batch that was applied before changes nothing.
    """
    stored = store.read(deals)
    at = [F.col(f"stored.{key}") == F.col(f"sent.{key}") for key in DEAL_VERSION_KEY]
    later = F.col("sent.processed_dttm") > F.col("stored.processed_dttm")
    found = stored.alias("stored").join(one_delivery(batch, F.max_by).alias("sent"), [*at, later])
    newer = store.keep(found.select("sent.*", F.col(f"stored.{MONTH}"), _changed_cells().alias("cells")), "newer_deals")
    months = newer.groupBy(MONTH).agg(F.count_if(F.size("cells") > 0).alias("corrected")).collect()
    report = {"rows_read": batch.count(), "rows_corrected": sum(row["corrected"] for row in months)}
    log.info("deal corrections: %s", report)

    corrected = newer.filter(F.size("cells") > 0)
    changed = [row[MONTH] for row in months if row["corrected"]]
    others = store.read(mart).filter(F.col(MONTH).isin(changed)).join(corrected, DEAL_VERSION_KEY, "left_anti")
    fresh = marts.loan_holiday_mart(corrected.select(*DEAL_COLUMNS), store.read(holidays), store.read(products))
    rows = others.select(*LOAN_MART_COLUMNS).unionByName(fresh)
    store.replace_parts(mart, by_start_month(rows), MONTH, changed)

    entries = corrected.select(*DEAL_VERSION_KEY, F.inline("cells"), "processed_dttm")
    if store.exists(changes):
        entry = [*DEAL_VERSION_KEY, "column_name", "processed_dttm"]
        entries = entries.join(store.read(changes), entry, "left_anti")
    store.append(changes, entries)

    touched = [row[MONTH] for row in months]
    kept = stored.filter(F.col(MONTH).isin(touched)).join(newer, DEAL_VERSION_KEY, "left_anti")
    columns = [*DEAL_COLUMNS, "processed_dttm"]
    store.replace_parts(deals, by_start_month(kept.select(*columns).unionByName(newer.select(*columns))), MONTH, touched)
    return report


def deal_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each deal version as first delivered, then apply everything re-sent since; returns the changed values."""
    store = TableStore(spark, new_work_folder(spark, "store"))
    for table in ("loan_holidays", "product_versions"):
        store.register(table, table_path(folder, table))
    delivered = read_table(spark, folder, "deal_versions")
    store.append_parts("deal_versions", by_start_month(one_delivery(delivered, F.min_by)), MONTH)
    mart = marts.loan_holiday_mart(store.read("deal_versions").drop(MONTH), store.read("loan_holidays"), store.read("product_versions"))
    store.append_parts("loan_holiday_info", by_start_month(mart), MONTH)
    correct_deals(store, delivered)
    return store.read("deal_corrections").drop("processed_dttm")


_SAME_TIME = ", ".join(f"{c} DESC NULLS LAST" for c in VALUES)
DEAL_CORRECTION_SQL = f"""
WITH delivered AS (
    SELECT * FROM deal_versions WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date, processed_dttm ORDER BY {_SAME_TIME}) = 1),
o AS (FROM delivered QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY processed_dttm) = 1),
n AS (FROM delivered QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY processed_dttm DESC) = 1)
""" + " UNION ALL ".join(
    f"SELECT deal_rk, effective_from_date, '{c}' AS column_name, o.{c}::VARCHAR AS old_value, n.{c}::VARCHAR AS new_value "
    f"FROM o JOIN n USING (deal_rk, effective_from_date) WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in VALUES
)
