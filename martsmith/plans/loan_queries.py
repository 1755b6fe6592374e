"""Ready-made queries over the deal, product and holiday tables and the loan-holiday mart.

Each function takes a Spark session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame. The SQL constants state the same result
in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import duplicates, graph, intervals, marts
from martsmith.plans.balance_queries import uncovered_runs_sql
from martsmith.schemas import DEAL_COLUMNS, DEAL_VERSION_KEY, PRODUCT_VERSION_KEY
from martsmith.sources.tables import read_tables

# Reporting date of the deal portfolio summary.
PORTFOLIO_DATE = "2024-12-31"


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    loaded = read_tables(spark, folder, *names)
    return [loaded[n] for n in names]


def loan_holiday_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The 19-column loan-holiday mart, joined on keys alone."""
    deals, holidays, products = _tables(spark, folder, "deal_versions", "loan_holidays", "product_versions")
    return marts.loan_holiday_mart(deals, holidays, products)


# Holidays and product versions are first gathered in one list for each key, and each deal
# version then takes every pair of entries, or NULL where a list is empty.
_MART_FROM_LISTS_SQL = """
WITH pauses AS (SELECT deal_rk, list(h) AS found FROM loan_holidays h WHERE deal_rk IS NOT NULL GROUP BY deal_rk),
names AS (SELECT product_rk, list(n) AS found FROM product_versions n WHERE product_rk IS NOT NULL GROUP BY product_rk),
gathered AS (
    SELECT v.*, pauses.found AS holidays, list_filter(names.found, lambda n: {fits}) AS products
    FROM deal_versions v LEFT JOIN pauses USING (deal_rk) LEFT JOIN names USING (product_rk)
),
with_holiday AS (SELECT *, unnest(CASE WHEN len(holidays) > 0 THEN holidays ELSE [NULL] END) AS holiday FROM gathered),
complete AS (SELECT *, unnest(CASE WHEN len(products) > 0 THEN products ELSE [NULL] END) AS product FROM with_holiday)
SELECT deal_rk, effective_from_date, effective_to_date, agreement_rk, client_rk, department_rk, product_rk,
       product.product_name, deal_type_cd, deal_start_date, deal_name, deal_num AS deal_number, deal_sum,
       holiday.loan_holiday_type_cd, holiday.loan_holiday_start_date, holiday.loan_holiday_finish_date,
       holiday.loan_holiday_fact_finish_date, holiday.loan_holiday_finish_flg, holiday.loan_holiday_last_possible_date
FROM complete
"""
LOAN_HOLIDAY_MART_SQL = _MART_FROM_LISTS_SQL.format(fits="TRUE")


def loan_holiday_mart_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """The loan-holiday mart with the product version valid on each deal version's start."""
    deals, holidays, products = _tables(spark, folder, "deal_versions", "loan_holidays", "product_versions")
    return marts.loan_holiday_mart_point_in_time(deals, holidays, products)


LOAN_HOLIDAY_MART_POINT_IN_TIME_SQL = _MART_FROM_LISTS_SQL.format(
    fits="coalesce(v.effective_from_date BETWEEN n.effective_from_date AND n.effective_to_date, FALSE)"
)


def loan_mart_fanout_by_deal(spark: SparkSession, folder: str) -> DataFrame:
    """Per deal, the mart rows its versions produce and why."""
    deals, holidays, products = _tables(spark, folder, "deal_versions", "loan_holidays", "product_versions")
    return marts.loan_mart_fanout(deals, holidays, products)


LOAN_MART_FANOUT_BY_DEAL_SQL = f"""
WITH mart AS ({LOAN_HOLIDAY_MART_SQL}),
d AS (SELECT deal_rk, COUNT(*) AS deal_rows FROM deal_versions WHERE deal_rk IS NOT NULL GROUP BY deal_rk),
h AS (SELECT deal_rk, COUNT(*) AS holiday_rows FROM loan_holidays GROUP BY deal_rk),
p AS (SELECT x.deal_rk, COUNT(*) AS product_versions
      FROM (SELECT DISTINCT deal_rk, product_rk FROM deal_versions) x
      JOIN product_versions pv ON pv.product_rk = x.product_rk GROUP BY x.deal_rk),
m AS (SELECT deal_rk, COUNT(*) AS mart_rows FROM mart GROUP BY deal_rk)
SELECT d.deal_rk, d.deal_rows, COALESCE(h.holiday_rows, 0) AS holiday_rows,
       COALESCE(p.product_versions, 0) AS product_versions, m.mart_rows,
       CAST(m.mart_rows AS DOUBLE) / d.deal_rows AS fanout
FROM d LEFT JOIN h ON d.deal_rk = h.deal_rk LEFT JOIN p ON d.deal_rk = p.deal_rk JOIN m ON d.deal_rk = m.deal_rk
"""


def deal_version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different validity ranges of one deal that share a day."""
    (deals,) = _tables(spark, folder, "deal_versions")
    return intervals.overlapping_pairs(deals, "deal_rk").select("deal_rk", "from_a", "to_a", "from_b", "to_b")


DEAL_VERSION_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT deal_rk, effective_from_date AS f, effective_to_date AS t FROM deal_versions
           WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL)
SELECT a.deal_rk, a.f AS from_a, a.t AS to_a, b.f AS from_b, b.t AS to_b
FROM r a JOIN r b ON a.deal_rk = b.deal_rk AND (a.f < b.f OR (a.f = b.f AND a.t < b.t))
WHERE a.f <= b.t AND b.f <= a.t AND a.f <= a.t AND b.f <= b.t
"""


def deal_duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deal version keys loaded more than once: exact resends versus conflicting reloads."""
    (deals,) = _tables(spark, folder, "deal_versions")
    return duplicates.version_variants(deals, DEAL_VERSION_KEY, DEAL_COLUMNS)


DEAL_DUPLICATE_VERSIONS_SQL = f"""
SELECT deal_rk, effective_from_date, SUM(n) AS duplicate_count, COUNT(*) AS variant_count, COUNT(*) > 1 AS conflicting
FROM (SELECT {", ".join(DEAL_COLUMNS)}, COUNT(*) AS n FROM deal_versions GROUP BY ALL) v
GROUP BY deal_rk, effective_from_date HAVING SUM(n) > 1
"""


def product_duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Products with repeated version keys or overlapping versions."""
    (products,) = _tables(spark, folder, "product_versions")
    keyed = products.filter(F.col("product_rk").isNotNull())
    per_key = keyed.groupBy(*PRODUCT_VERSION_KEY).agg(F.count(F.lit(1)).alias("__n"))
    per_product = per_key.groupBy("product_rk").agg(
        F.sum("__n").cast("bigint").alias("version_rows"),
        F.count(F.when(F.col("__n") > 1, 1)).cast("bigint").alias("repeated_keys"),
    )
    overlapping = intervals.has_overlap(keyed, "product_rk")
    return (
        per_product.join(overlapping, "product_rk", "left")
        .withColumn("overlapping", F.coalesce(F.col("overlapping"), F.lit(False)))
        .filter((F.col("repeated_keys") > 0) | F.col("overlapping"))
    )


PRODUCT_DUPLICATE_VERSIONS_SQL = """
WITH k AS (SELECT * FROM product_versions WHERE product_rk IS NOT NULL),
per_key AS (SELECT product_rk, effective_from_date, COUNT(*) AS n FROM k GROUP BY product_rk, effective_from_date),
agg AS (SELECT product_rk, SUM(n) AS version_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_keys
        FROM per_key GROUP BY product_rk),
r AS (SELECT product_rk, effective_from_date AS f, effective_to_date AS t, ROW_NUMBER() OVER () AS id FROM k
      WHERE effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL AND effective_from_date <= effective_to_date),
ov AS (SELECT DISTINCT a.product_rk AS p FROM r a JOIN r b
       ON a.product_rk = b.product_rk AND a.id < b.id AND a.f <= b.t AND b.f <= a.t)
SELECT agg.product_rk, agg.version_rows, agg.repeated_keys, ov.p IS NOT NULL AS overlapping
FROM agg LEFT JOIN ov ON ov.p = agg.product_rk
WHERE agg.repeated_keys > 0 OR ov.p IS NOT NULL
"""


def deals_without_product(spark: SparkSession, folder: str) -> DataFrame:
    """Deal product keys that match no product, with their deal rows and deals."""
    deals, products = _tables(spark, folder, "deal_versions", "product_versions")
    return marts.deals_without_product(deals, products)


DEALS_WITHOUT_PRODUCT_SQL = """
SELECT product_rk, COUNT(*) AS deal_rows, COUNT(DISTINCT deal_rk) AS deals FROM deal_versions d
WHERE d.product_rk IS NULL OR NOT EXISTS (SELECT 1 FROM product_versions p WHERE p.product_rk = d.product_rk)
GROUP BY product_rk
"""


def holidays_without_deal(spark: SparkSession, folder: str) -> DataFrame:
    """Holidays whose deal key matches no deal version."""
    holidays, deals = _tables(spark, folder, "loan_holidays", "deal_versions")
    return marts.holidays_without_deal(holidays, deals)


HOLIDAYS_WITHOUT_DEAL_SQL = """
SELECT * FROM loan_holidays h
WHERE h.deal_rk IS NULL OR NOT EXISTS (SELECT 1 FROM deal_versions d WHERE d.deal_rk = h.deal_rk)
"""


def deal_portfolio_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Deal versions valid at the reporting date, per product."""
    deals, products = _tables(spark, folder, "deal_versions", "product_versions")
    return marts.deal_portfolio(deals, products, PORTFOLIO_DATE)


DEAL_PORTFOLIO_BY_PRODUCT_SQL = f"""
SELECT product_rk, COUNT(*) AS deal_rows, COUNT(DISTINCT deal_rk) AS deals, SUM(deal_sum) AS total_sum,
       product_rk IN (SELECT product_rk FROM product_versions) AND product_rk IS NOT NULL AS known_product
FROM deal_versions
WHERE effective_from_date <= DATE '{PORTFOLIO_DATE}' AND effective_to_date >= DATE '{PORTFOLIO_DATE}'
GROUP BY product_rk
"""


def deal_link_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Deals grouped transitively by shared agreements or accounts."""
    (deals,) = _tables(spark, folder, "deal_versions")
    keyed = deals.filter(F.col("deal_rk").isNotNull())
    edges = graph.star_edges(keyed, "deal_rk", "agreement_rk").unionByName(graph.star_edges(keyed, "deal_rk", "account_rk"))
    return graph.clusters(keyed.select("deal_rk"), edges, "deal_rk")


def approx_distinct_clients_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per product and an HLL estimate of its distinct clients.

    One aggregation with mergeable sketches (DataSketches HLL, about 1.6% standard
    error, exact while a product has few clients), so the hot product costs no more
    than any other and no per-client shuffle is needed.
    """
    (deals,) = _tables(spark, folder, "deal_versions")
    return deals.groupBy("product_rk").agg(
        F.count(F.lit(1)).cast("bigint").alias("deal_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("client_rk", 12)), F.lit(0)).cast("bigint").alias("approx_clients"),
    )


def holiday_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Holidays whose finished flag is missing or disagrees with the actual end date.

    ``reason`` is ``'flag missing'``, ``'finished without end date'`` or
    ``'end date but not finished'``.
    """
    (holidays,) = _tables(spark, folder, "loan_holidays")
    flag, ended = F.col("loan_holiday_finish_flg"), F.col("loan_holiday_fact_finish_date").isNotNull()
    reason = (
        F.when(flag.isNull(), F.lit("flag missing"))
        .when(flag & ~ended, F.lit("finished without end date"))
        .when(~flag & ended, F.lit("end date but not finished"))
    )
    return holidays.withColumn("reason", reason).filter(F.col("reason").isNotNull())


HOLIDAY_FLAG_CONFLICTS_SQL = """
SELECT *, CASE WHEN loan_holiday_finish_flg IS NULL THEN 'flag missing'
               WHEN loan_holiday_finish_flg THEN 'finished without end date'
               ELSE 'end date but not finished' END AS reason
FROM loan_holidays
WHERE loan_holiday_finish_flg IS NULL
   OR (loan_holiday_finish_flg AND loan_holiday_fact_finish_date IS NULL)
   OR (NOT loan_holiday_finish_flg AND loan_holiday_fact_finish_date IS NOT NULL)
"""


def deal_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside a deal's life that no deal version covers, as maximal runs."""
    (deals,) = _tables(spark, folder, "deal_versions")
    return intervals.uncovered_runs(deals, "deal_rk")


DEAL_VERSION_GAPS_SQL = uncovered_runs_sql("deal_versions", "deal_rk")


# First and last month end of the holiday exposure report.
EXPOSURE_MONTH_ENDS = ("2020-03-31", "2024-12-31")


def loan_holiday_exposure_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Deals and their amount per department and month end, in all and on a repayment holiday."""
    deals, holidays = _tables(spark, folder, "deal_versions", "loan_holidays")
    return marts.holiday_exposure(deals, holidays, *EXPOSURE_MONTH_ENDS)


LOAN_HOLIDAY_EXPOSURE_BY_MONTH_SQL = f"""
WITH month_ends AS (
    SELECT last_day(m::DATE) AS day
    FROM generate_series(DATE '{EXPOSURE_MONTH_ENDS[0][:8]}01', DATE '{EXPOSURE_MONTH_ENDS[1]}', INTERVAL 1 MONTH) t(m)),
valid AS (
    SELECT day, v.* FROM deal_versions v JOIN month_ends ON day BETWEEN effective_from_date AND effective_to_date
    WHERE deal_rk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_rk, day ORDER BY effective_from_date DESC, processed_dttm DESC,
                               deal_sum DESC NULLS LAST, department_rk DESC NULLS LAST) = 1),
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM loan_holidays h WHERE h.deal_rk = valid.deal_rk AND h.loan_holiday_start_date <= day
                      AND (h.loan_holiday_fact_finish_date IS NULL OR h.loan_holiday_fact_finish_date > day)) AS paused
    FROM valid)
SELECT day AS month_end, department_rk, COUNT(*) AS deals, ifnull(SUM(deal_sum), 0) AS total_sum,
       COUNT(*) FILTER (paused) AS holiday_deals, ifnull(SUM(deal_sum) FILTER (paused), 0) AS holiday_sum
FROM marked GROUP BY day, department_rk
"""
