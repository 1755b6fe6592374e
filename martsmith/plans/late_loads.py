"""Late and re-sent balances: fold them in by rewriting only the months they change.

Balances and turnover mart are stored by month. A batch can change the mart on the days it holds
and on the days beside them, since a closing balance decides the next day's opening. Only the
months of those days are built anew, and of these only the ones that come out different are
replaced. The files of all other months stay as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.operators import balances as balance_ops
from martsmith.operators import marts
from martsmith.operators.compare import multiset_diff
from martsmith.plans.balance_queries import TURNOVER_OF_BALANCES_SQL, repair_sequence_sql
from martsmith.schemas import BALANCE_COLUMNS, TURNOVER_MART_COLUMNS, TURNOVER_MART_SCHEMA
from martsmith.sources.store import TableStore
from martsmith.sources.tables import new_work_folder, read_table, table_path

log = logging.getLogger("martsmith.jobs")

MONTH = "month"


def by_month(df: DataFrame) -> DataFrame:
    """Add the first day of the row's month, by which tables are stored."""
    return df.withColumn(MONTH, F.trunc("effective_date", "month"))


def fold_in_balances(
    store: TableStore,
    batch: DataFrame,
    balances: str = "account_balances",
    mart: str = "account_balance_turnover",
    accounts: str = "accounts",
    currencies: str = "currency_dict",
) -> DataFrame:
    """Add a batch of balances to the stored ones and bring the turnover mart up to date.

    Each day counts as it was loaded last, after both repairs; the mart then equals a full
    rebuild. Returns one row per month of the mart: rows_before, rows_after, rows_removed,
    rows_added and closing_total. A first batch fills empty tables. Rows that are stored already
    are skipped, so loading a batch again changes nothing. The mart is switched before the
    balances are added: if a step fails, the same batch can simply be loaded again.
    """
    schema = T.StructType([*batch.select(*BALANCE_COLUMNS).schema.fields, T.StructField(MONTH, T.DateType())])
    stored = store.read_or_empty(balances, schema)
    old, row = stored.select(*[F.col(c).alias(f"__{c}") for c in BALANCE_COLUMNS]), F.lit(True)
    for column in BALANCE_COLUMNS:
        row = row & F.col(column).eqNullSafe(F.col(f"__{column}"))
    new = store.keep(by_month(batch.select(*BALANCE_COLUMNS).join(old, row, "left_anti")), "new_balances")

    touched = new.select(F.explode(F.array(*[F.date_add("effective_date", shift) for shift in (-1, 0, 1)])).alias("day"))
    months = [r[MONTH] for r in touched.select(F.trunc("day", "month").alias(MONTH)).distinct().collect()]
    beside = F.array(*[F.add_months(F.lit(month), shift) for month in months for shift in (-1, 0, 1)]).cast("array<date>")
    known = stored.filter(F.array_contains(beside, F.col(MONTH))).select(*BALANCE_COLUMNS).unionByName(new.select(*BALANCE_COLUMNS))
    repaired = balance_ops.repair_balances(balance_ops.latest_day_rows(known))
    built = by_month(marts.balance_turnover_mart(repaired, store.read(accounts), store.read(currencies)))
    fresh = store.keep(built.filter(F.col(MONTH).isin(months)), "fresh_months")

    columns = [*TURNOVER_MART_COLUMNS, MONTH]
    mart_schema = T.StructType([*TURNOVER_MART_SCHEMA.fields, T.StructField(MONTH, T.DateType())])
    before = store.read_or_empty(mart, mart_schema).filter(F.col(MONTH).isin(months)).select(*columns)
    more, none = F.col("fresh_count") - F.col("existing_count"), F.lit(0).cast("bigint")
    counts = multiset_diff(fresh, before, columns).groupBy(MONTH).agg(
        F.sum(F.greatest(-more, none)).alias("rows_removed"), F.sum(F.greatest(more, none)).alias("rows_added")
    )
    changes = store.keep(counts, "changed_months")
    changed = [r[MONTH] for r in changes.select(MONTH).collect()]
    store.replace_parts(mart, fresh.select(*columns).filter(F.col(MONTH).isin(changed)), MONTH, changed)
    store.append_parts(balances, new.select(*BALANCE_COLUMNS, MONTH), MONTH)
    log.info("balances: %d months of the mart replaced", len(changed))

    after = store.read(mart).groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_after"), F.sum("account_out_sum").alias("total"))
    report = after.join(changes, MONTH, "full").select(
        MONTH, F.coalesce("rows_after", none).alias("rows_after"), F.coalesce("rows_removed", none).alias("rows_removed"),
        F.coalesce("rows_added", none).alias("rows_added"), F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("closing_total"),
    )
    before_rows = F.col("rows_after") + F.col("rows_removed") - F.col("rows_added")
    return store.keep(
        report.select(MONTH, before_rows.alias("rows_before"), "rows_after", "rows_removed", "rows_added", "closing_total"), "month_report"
    )


# Rows loaded from this day on arrive as the late batch.
LATE_FROM = "2024-12-01"


def balance_late_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the balances known at the end of November, then the rest as one late batch; returns the months' report."""
    store = TableStore(spark, new_work_folder(spark, "store"))
    for table in ("accounts", "currency_dict"):
        store.register(table, table_path(folder, table))
    balances = read_table(spark, folder, "account_balances")
    late = F.col("processed_dttm") >= F.lit(LATE_FROM).cast("timestamp_ntz")
    fold_in_balances(store, balances.filter(~late))
    return fold_in_balances(store, balances.filter(late))


def _mart_sql(loaded: str) -> str:
    latest = f"""
    SELECT * FROM account_balances WHERE account_rk IS NOT NULL AND {loaded}
    QUALIFY row_number() OVER (PARTITION BY account_rk, effective_date ORDER BY processed_dttm DESC,
                               account_out_sum DESC NULLS LAST, account_in_sum DESC NULLS LAST) = 1"""
    return TURNOVER_OF_BALANCES_SQL.format(balances=f"({repair_sequence_sql(f'({latest})')})")


BALANCE_LATE_LOAD_SQL = f"""
WITH old AS MATERIALIZED ({_mart_sql(f"processed_dttm < TIMESTAMP '{LATE_FROM}'")}),
new AS MATERIALIZED ({_mart_sql("TRUE")}),
counted AS (
    SELECT effective_date, 1 AS b, 0 AS a, 0 AS r, 0 AS i, 0 AS total FROM old
    UNION ALL SELECT effective_date, 0, 1, 0, 0, account_out_sum FROM new
    UNION ALL SELECT effective_date, 0, 0, 1, 0, 0 FROM (FROM old EXCEPT ALL FROM new)
    UNION ALL SELECT effective_date, 0, 0, 0, 1, 0 FROM (FROM new EXCEPT ALL FROM old))
SELECT date_trunc('month', effective_date)::DATE AS month, SUM(b)::BIGINT AS rows_before, SUM(a)::BIGINT AS rows_after,
       SUM(r)::BIGINT AS rows_removed, SUM(i)::BIGINT AS rows_added, SUM(total) AS closing_total
FROM counted GROUP BY 1
"""
