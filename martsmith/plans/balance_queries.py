"""Ready-made queries over the balance tables: ``account_balances``, ``accounts``, ``currency_dict``.

Each function takes a Spark session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame; nothing runs until it is collected or
written. The SQL constants beside some queries state the same result in plain SQL
over views named after the tables; the tests run them on DuckDB to cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import balances as ops
from martsmith.operators import intervals, marts
from martsmith.schemas import BALANCE_COLUMNS
from martsmith.sources.tables import read_tables


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    loaded = read_tables(spark, folder, *names)
    return [loaded[n] for n in names]


# ------------------------------------------------------------------ repairs


def repair_sql(source: str, target: str, neighbour: str, step: int) -> str:
    """SQL of one repair over the relation ``source``, as a self-join and grouped maximum."""
    return f"""
SELECT b.account_rk, b.effective_date,
       {"COALESCE(c.fix, b.account_in_sum)" if target == "account_in_sum" else "b.account_in_sum"} AS account_in_sum,
       {"COALESCE(c.fix, b.account_out_sum)" if target == "account_out_sum" else "b.account_out_sum"} AS account_out_sum,
       b.processed_dttm
FROM {source} b
LEFT JOIN (
    SELECT cur.account_rk, cur.effective_date, MAX(nb.{neighbour}) AS fix
    FROM {source} cur
    JOIN {source} nb ON cur.account_rk = nb.account_rk AND nb.effective_date = cur.effective_date + INTERVAL '{step} day'
    WHERE cur.{target} <> nb.{neighbour}
    GROUP BY cur.account_rk, cur.effective_date
) c ON b.account_rk = c.account_rk AND b.effective_date = c.effective_date
"""


def repair_sequence_sql(balances: str) -> str:
    """SQL of both repairs over the relation ``balances``, openings first."""
    openings = repair_sql(balances, "account_in_sum", "account_out_sum", -1)
    return repair_sql(f"({openings})", "account_out_sum", "account_in_sum", 1)


OPENING_BALANCE_REPAIR_SQL = repair_sql("account_balances", "account_in_sum", "account_out_sum", -1)
CLOSING_BALANCE_REPAIR_SQL = repair_sql("account_balances", "account_out_sum", "account_in_sum", 1)
BALANCE_REPAIR_SEQUENCE_SQL = repair_sequence_sql("account_balances")


def opening_balance_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Balances with each opening set to the previous calendar day's closing where they differ."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.repair_opening_balance(balances).select(*BALANCE_COLUMNS)


def closing_balance_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Balances with each closing set to the next calendar day's opening where they differ."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.repair_closing_balance(balances).select(*BALANCE_COLUMNS)


def balance_repair_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Opening repair, then the closing repair applied to its result."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.repair_balances(balances).select(*BALANCE_COLUMNS)


def balance_repair_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount the two repairs change, with old and new value and the step."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.repair_change_log(balances)


BALANCE_REPAIR_AMBIGUOUS_KEYS_SQL = """
SELECT cur.account_rk, cur.effective_date, COUNT(DISTINCT prev.account_out_sum) AS candidates,
       MAX(prev.account_out_sum) AS chosen, MIN(prev.account_out_sum) AS smallest
FROM account_balances cur
JOIN account_balances prev
  ON cur.account_rk = prev.account_rk AND prev.effective_date = cur.effective_date - INTERVAL 1 DAY
WHERE cur.account_in_sum <> prev.account_out_sum
GROUP BY cur.account_rk, cur.effective_date
HAVING COUNT(DISTINCT prev.account_out_sum) > 1
"""


def balance_repair_ambiguous_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Account days where the opening repair has several distinct candidate values."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.ambiguous_repairs(balances)


# ------------------------------------------------------------------ chain checks


def balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Openings that differ from the previous calendar day's closing."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.balance_breaks(balances)


BALANCE_BREAKS_SQL = """
SELECT cur.account_rk, cur.effective_date, cur.account_in_sum,
       prev.account_out_sum AS prev_out_sum, cur.account_in_sum - prev.account_out_sum AS difference
FROM account_balances cur
JOIN account_balances prev
  ON cur.account_rk = prev.account_rk AND cur.effective_date = prev.effective_date + INTERVAL 1 DAY
WHERE cur.account_in_sum <> prev.account_out_sum
"""


def balance_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing days inside each account's loaded period."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.calendar_gaps(balances)


# Brute force: every day of each account's span, minus the loaded days, grouped into
# runs of consecutive days (day number minus its rank is constant within a run).
BALANCE_CALENDAR_GAPS_SQL = """
WITH span AS (SELECT account_rk, MIN(effective_date) AS lo, MAX(effective_date) AS hi
              FROM account_balances WHERE account_rk IS NOT NULL GROUP BY account_rk),
days AS (SELECT account_rk, CAST(d AS DATE) AS day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(d)),
empty AS (SELECT account_rk, day FROM days
          WHERE NOT EXISTS (SELECT 1 FROM account_balances b WHERE b.account_rk = days.account_rk AND b.effective_date = days.day)),
runs AS (SELECT account_rk, day,
                datediff('day', DATE '2000-01-01', day) - ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY day) AS run
         FROM empty)
SELECT account_rk, MIN(day) AS gap_from, MAX(day) AS gap_to, CAST(COUNT(*) AS INTEGER) AS gap_days
FROM runs GROUP BY account_rk, run
"""


def balance_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Account days loaded more than once and whether their amounts conflict."""
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.repeated_days(balances)


BALANCE_DUPLICATE_KEYS_SQL = """
SELECT account_rk, effective_date, COUNT(*) AS duplicate_count,
       COUNT(DISTINCT (account_in_sum, account_out_sum)) AS amount_variants,
       COUNT(DISTINCT (account_in_sum, account_out_sum)) > 1 AS conflicting
FROM account_balances
GROUP BY account_rk, effective_date
HAVING COUNT(*) > 1
"""


# ------------------------------------------------------------------ turnover mart


def balance_turnover_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The six-column turnover mart over the balances as given."""
    balances, accounts, currencies = _tables(spark, folder, "account_balances", "accounts", "currency_dict")
    return marts.balance_turnover_mart(balances, accounts, currencies)


# Each currency code has one list of its names; a balance takes those valid on its day, or NULL.
NAMED_BALANCES_SQL = """
WITH dictionary AS (SELECT currency_cd, list(c) AS versions FROM currency_dict c GROUP BY currency_cd),
known AS (
    SELECT b.*, k.currency_cd, k.department_rk, list_filter(d.versions, lambda c:
           coalesce(b.effective_date BETWEEN c.effective_from_date AND c.effective_to_date, FALSE)) AS valid
    FROM {balances} b JOIN accounts k USING (account_rk) LEFT JOIN dictionary d USING (currency_cd)
)
SELECT *, unnest(CASE WHEN len(valid) > 0 THEN valid ELSE [NULL] END).currency_name AS valid_name FROM known
"""
TURNOVER_OF_BALANCES_SQL = f"""
SELECT account_rk, ifnull(valid_name, '-1') AS currency_name, department_rk, effective_date, account_in_sum, account_out_sum
FROM ({NAMED_BALANCES_SQL}) named WHERE account_in_sum IS NOT NULL AND account_out_sum IS NOT NULL
"""
BALANCE_TURNOVER_MART_SQL = TURNOVER_OF_BALANCES_SQL.format(balances="account_balances")


def balance_currency_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of known accounts with the currency name valid that day, NULL when none."""
    balances, accounts, currencies = _tables(spark, folder, "account_balances", "accounts", "currency_dict")
    return marts.balances_currency_names(balances, accounts, currencies)


BALANCE_CURRENCY_AT_DATE_SQL = f"""
SELECT account_rk, effective_date, currency_cd, valid_name AS currency_name
FROM ({NAMED_BALANCES_SQL.format(balances="account_balances")}) named
"""


def department_daily_balance_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover mart totals per department, currency name and day."""
    balances, accounts, currencies = _tables(spark, folder, "account_balances", "accounts", "currency_dict")
    return marts.department_daily_totals(marts.balance_turnover_mart(balances, accounts, currencies))


DEPARTMENT_DAILY_BALANCE_TOTALS_SQL = f"""
SELECT department_rk, currency_name, effective_date, COUNT(*) AS mart_rows,
       COUNT(DISTINCT account_rk) AS accounts,
       SUM(account_in_sum) AS total_in_sum, SUM(account_out_sum) AS total_out_sum
FROM ({BALANCE_TURNOVER_MART_SQL}) mart
GROUP BY department_rk, currency_name, effective_date
"""


# ------------------------------------------------------------------ dictionary and account checks


def balances_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Balances the turnover mart drops because their account is unknown or empty."""
    balances, accounts = _tables(spark, folder, "account_balances", "accounts")
    return marts.balances_without_account(balances, accounts).select(*BALANCE_COLUMNS)


BALANCES_WITHOUT_ACCOUNT_SQL = """
SELECT * FROM account_balances ab
WHERE ab.account_rk IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = ab.account_rk)
"""


def accounts_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Account keys stored more than once and their number of variants."""
    (accounts,) = _tables(spark, folder, "accounts")
    return marts.repeated_accounts(accounts)


ACCOUNTS_REPEATED_KEYS_SQL = """
SELECT account_rk, COUNT(*) AS account_rows, COUNT(DISTINCT (currency_cd, department_rk)) AS variants
FROM accounts GROUP BY account_rk HAVING COUNT(*) > 1
"""


def accounts_unknown_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose currency code is empty or not in the dictionary."""
    accounts, currencies = _tables(spark, folder, "accounts", "currency_dict")
    return marts.accounts_with_unknown_currency(accounts, currencies)


ACCOUNTS_UNKNOWN_CURRENCY_SQL = """
SELECT account_rk, currency_cd, department_rk FROM accounts a
WHERE a.currency_cd IS NULL OR a.currency_cd NOT IN (SELECT currency_cd FROM currency_dict)
"""


def currency_dict_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of dictionary rows of one code whose validity ranges share a day."""
    (currencies,) = _tables(spark, folder, "currency_dict")
    pairs = intervals.overlapping_pairs(currencies, "currency_cd", extra=["currency_name"], distinct=False)
    return pairs.select("currency_cd", "from_a", "to_a", "currency_name_a", "from_b", "to_b", "currency_name_b").toDF(
        "currency_cd", "from_a", "to_a", "name_a", "from_b", "to_b", "name_b"
    )


def uncovered_runs_sql(table: str, key: str) -> str:
    """SQL of the uncovered runs of a validity-range table.

    A run starts at the span start or the day after some range ends, on a day no
    range covers; it ends the day before the next range starts, or at the span end.
    """
    return f"""
WITH r AS (SELECT {key} AS k, effective_from_date AS f, effective_to_date AS t FROM {table}
           WHERE {key} IS NOT NULL AND effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL),
span AS (SELECT k, MIN(f) AS lo, MAX(t) AS hi FROM r GROUP BY k),
v AS (SELECT * FROM r WHERE f <= t),
starts AS (SELECT k, lo AS s FROM span
           UNION SELECT v.k, CAST(v.t + INTERVAL 1 DAY AS DATE) FROM v JOIN span USING (k) WHERE v.t < span.hi),
open_starts AS (SELECT * FROM starts WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.k = starts.k AND v.f <= starts.s AND v.t >= starts.s))
SELECT o.k AS {key}, o.s AS gap_from,
       COALESCE(CAST((SELECT MIN(v.f) FROM v WHERE v.k = o.k AND v.f > o.s) - INTERVAL 1 DAY AS DATE), span.hi) AS gap_to,
       CAST(datediff('day', o.s, COALESCE(CAST((SELECT MIN(v.f) FROM v WHERE v.k = o.k AND v.f > o.s) - INTERVAL 1 DAY AS DATE), span.hi)) + 1 AS INTEGER) AS gap_days
FROM open_starts o JOIN span USING (k)
WHERE o.s <= span.hi
"""


CURRENCY_DICT_COVERAGE_HOLES_SQL = uncovered_runs_sql("currency_dict", "currency_cd")

CURRENCY_DICT_OVERLAPS_SQL = """
WITH r AS (SELECT currency_cd, effective_from_date AS f, effective_to_date AS t, currency_name AS n,
                  ROW_NUMBER() OVER (ORDER BY currency_cd, effective_from_date, effective_to_date, currency_name NULLS FIRST) AS id
           FROM currency_dict WHERE effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL)
SELECT a.currency_cd, a.f AS from_a, a.t AS to_a, a.n AS name_a, b.f AS from_b, b.t AS to_b, b.n AS name_b
FROM r a JOIN r b ON a.currency_cd = b.currency_cd AND a.id < b.id
WHERE a.f <= b.t AND b.f <= a.t AND a.f <= a.t AND b.f <= b.t
"""


def currency_dict_coverage_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a currency code has no valid name."""
    (currencies,) = _tables(spark, folder, "currency_dict")
    runs = intervals.uncovered_runs(currencies, "currency_cd")
    return runs.select(
        "currency_cd", F.col("gap_from").alias("hole_from"), F.col("gap_to").alias("hole_to"), F.col("gap_days").alias("hole_days")
    )


def repaired_turnover_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover mart over balances after both repairs: what the balance job leaves behind."""
    balances, accounts, currencies = _tables(spark, folder, "account_balances", "accounts", "currency_dict")
    return marts.balance_turnover_mart(ops.repair_balances(balances), accounts, currencies)


REPAIRED_TURNOVER_MART_SQL = TURNOVER_OF_BALANCES_SQL.format(balances=f"({BALANCE_REPAIR_SEQUENCE_SQL})")


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate closing-balance percentiles per department and month.

    One aggregation per (department, month) with mergeable quantile sketches
    (``percentile_approx``, relative rank error 1/10,000), so no balance is sorted
    globally and a large department combines map-side like any other.
    """
    balances, accounts = _tables(spark, folder, "account_balances", "accounts")
    return marts.closing_quantiles(balances, accounts)


def account_monthly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statements per account: opening, money in, money out, closing, and what stays unexplained.

    Each day counts as it was loaded last, after both repairs.
    """
    (balances,) = _tables(spark, folder, "account_balances")
    return ops.monthly_turnover(ops.repair_balances(ops.latest_day_rows(balances)))


LATEST_DAY_ROWS_SQL = """
SELECT * FROM account_balances WHERE account_rk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_rk, effective_date ORDER BY processed_dttm DESC,
                           account_out_sum DESC NULLS LAST, account_in_sum DESC NULLS LAST) = 1
"""


ACCOUNT_MONTHLY_TURNOVER_SQL = f"""
WITH latest AS MATERIALIZED ({LATEST_DAY_ROWS_SQL}),
complete AS MATERIALIZED (SELECT *, date_trunc('month', effective_date)::DATE AS month FROM ({repair_sequence_sql("latest")})
             WHERE account_in_sum IS NOT NULL AND account_out_sum IS NOT NULL),
bounds AS (SELECT account_rk, month, MIN(effective_date) AS first_day, MAX(effective_date) AS last_day, COUNT(*) AS days,
                  SUM(account_out_sum - account_in_sum) FILTER (account_out_sum > account_in_sum) AS inflow,
                  SUM(account_in_sum - account_out_sum) FILTER (account_out_sum < account_in_sum) AS outflow
           FROM complete GROUP BY account_rk, month)
SELECT b.account_rk, b.month, b.days, f.account_in_sum AS opening_sum, ifnull(inflow, 0) AS inflow_sum,
       ifnull(outflow, 0) AS outflow_sum, l.account_out_sum AS closing_sum,
       l.account_out_sum - f.account_in_sum - ifnull(inflow, 0) + ifnull(outflow, 0) AS unexplained_sum
FROM bounds b
JOIN complete f ON f.account_rk = b.account_rk AND f.effective_date = b.first_day
JOIN complete l ON l.account_rk = b.account_rk AND l.effective_date = b.last_day
"""


def month_end_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far month-end balances changed after they were first reported, five days after the month's end."""
    balances, accounts = _tables(spark, folder, "account_balances", "accounts")
    return ops.month_end_restatements(balances, accounts, delay_days=5)


MONTH_END_RESTATEMENTS_SQL = """
WITH ends AS (SELECT * FROM account_balances WHERE account_rk IS NOT NULL AND effective_date = last_day(effective_date)),
ranked AS (SELECT *, processed_dttm < effective_date + INTERVAL 6 DAY AS in_time,
                  row_number() OVER w AS place, row_number() OVER (PARTITION BY account_rk, effective_date,
                      processed_dttm < effective_date + INTERVAL 6 DAY ORDER BY processed_dttm DESC,
                      account_out_sum DESC NULLS LAST, account_in_sum DESC NULLS LAST) AS place_in_time
           FROM ends WINDOW w AS (PARTITION BY account_rk, effective_date ORDER BY processed_dttm DESC,
                      account_out_sum DESC NULLS LAST, account_in_sum DESC NULLS LAST)),
current AS (SELECT account_rk, effective_date, account_out_sum AS now FROM ranked WHERE place = 1),
reported AS (SELECT account_rk, effective_date, account_out_sum AS told FROM ranked WHERE in_time AND place_in_time = 1),
homes AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY department_rk NULLS LAST, currency_cd NULLS LAST) = 1)
SELECT c.effective_date AS month_end, h.department_rk, h.currency_cd, COUNT(*) AS accounts, ifnull(SUM(told), 0) AS reported_sum,
       ifnull(SUM(now), 0) AS current_sum, COUNT(*) FILTER (now IS DISTINCT FROM told) AS restated_accounts
FROM current c LEFT JOIN reported r USING (account_rk, effective_date) LEFT JOIN homes h ON h.account_rk = c.account_rk
GROUP BY 1, 2, 3
"""
