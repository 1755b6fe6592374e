"""Ready-made queries over ``client_history``: duplicate versions, ranges and identities.

Each function takes a Spark session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame. The SQL constants state the same result
in plain SQL over a view named ``client_history``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import duplicates, graph, intervals
from martsmith.plans.balance_queries import uncovered_runs_sql
from martsmith.schemas import CLIENT_HISTORY_COLUMNS, CLIENT_VERSION_KEY
from martsmith.sources.tables import read_table

# Reporting date of the client snapshot query.
SNAPSHOT_DATE = "2024-06-30"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "client_history")


def client_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Client version keys held by more than one row, with their row counts."""
    return duplicates.duplicate_groups(_history(spark, folder), CLIENT_VERSION_KEY)


CLIENT_DUPLICATE_GROUPS_SQL = """
SELECT client_rk, effective_from_date, COUNT(*) AS duplicate_count
FROM client_history GROUP BY client_rk, effective_from_date HAVING COUNT(*) > 1
"""


def client_duplicate_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of duplicate version groups and the surplus rows in them."""
    return duplicates.duplicate_group_count(_history(spark, folder), CLIENT_VERSION_KEY)


CLIENT_DUPLICATE_GROUP_COUNT_SQL = f"""
SELECT COUNT(*) AS duplicate_groups, COALESCE(SUM(duplicate_count - 1), 0) AS surplus_rows
FROM ({CLIENT_DUPLICATE_GROUPS_SQL}) g
"""


def client_version_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every row numbered within its version key by descending end date, NULL first."""
    history = _history(spark, folder)
    ties = [c for c in history.columns if c not in (*CLIENT_VERSION_KEY, "effective_to_date")]
    return duplicates.rank_versions(history, CLIENT_VERSION_KEY, "effective_to_date", ties)


def client_rows_purged(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the purging de-duplication deletes: every row of a client with a duplicate group."""
    return duplicates.purged_rows(_history(spark, folder), "client_rk", CLIENT_VERSION_KEY).select(*CLIENT_HISTORY_COLUMNS)


CLIENT_ROWS_PURGED_SQL = """
SELECT * FROM client_history
WHERE client_rk IN (SELECT client_rk FROM client_history
                    GROUP BY client_rk, effective_from_date HAVING COUNT(*) > 1)
"""


def client_version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different validity ranges of one client that share a day."""
    pairs = intervals.overlapping_pairs(_history(spark, folder), "client_rk")
    return pairs.select("client_rk", "from_a", "to_a", "from_b", "to_b")


CLIENT_VERSION_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT client_rk, effective_from_date AS f, effective_to_date AS t FROM client_history
           WHERE client_rk IS NOT NULL AND effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL)
SELECT a.client_rk, a.f AS from_a, a.t AS to_a, b.f AS from_b, b.t AS to_b
FROM r a JOIN r b ON a.client_rk = b.client_rk AND (a.f < b.f OR (a.f = b.f AND a.t < b.t))
WHERE a.f <= b.t AND b.f <= a.t AND a.f <= a.t AND b.f <= b.t
"""


def client_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside a client's history that no version covers, as maximal runs."""
    return intervals.uncovered_runs(_history(spark, folder), "client_rk")


CLIENT_VERSION_GAPS_SQL = uncovered_runs_sql("client_history", "client_rk")


def client_versions_valid_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """The client history as of the reporting date."""
    return intervals.valid_on_date(_history(spark, folder), SNAPSHOT_DATE).select(*CLIENT_HISTORY_COLUMNS)


CLIENT_VERSIONS_VALID_ON_DATE_SQL = f"""
SELECT * FROM client_history
WHERE effective_from_date <= DATE '{SNAPSHOT_DATE}' AND effective_to_date >= DATE '{SNAPSHOT_DATE}'
"""


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Client keys grouped transitively by shared tax numbers (white space removed)."""
    history = _history(spark, folder).filter(F.col("client_rk").isNotNull())
    tax = F.regexp_replace(F.col("inn"), r"\s", "")
    memberships = history.select("client_rk", F.when(tax != "", tax).alias("tax_number"))
    edges = graph.star_edges(memberships, "client_rk", "tax_number")
    return graph.clusters(history.select("client_rk"), edges, "client_rk")


def approx_clients_in_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients, and rows, the purging de-duplication would remove.

    Two aggregations: rows per version key, then per client the total rows and whether
    any version key repeats. The second runs on the already reduced data, so the
    figures come out exact at the cost of the one shuffle the duplicate search needs
    anyway.
    """
    per_key = _history(spark, folder).groupBy(*CLIENT_VERSION_KEY).agg(F.count(F.lit(1)).alias("__n"))
    per_client = (
        per_key.filter(F.col("client_rk").isNotNull())
        .groupBy("client_rk")
        .agg(F.sum("__n").alias("__rows"), F.max("__n").alias("__largest"))
        .filter(F.col("__largest") > 1)
    )
    return per_client.agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_clients"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("approx_rows"),
    )


def client_inverted_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Client versions whose validity range ends before it starts, so they cover no day."""
    history = _history(spark, folder)
    return history.filter(F.col("effective_to_date") < F.col("effective_from_date")).select(*CLIENT_HISTORY_COLUMNS)


CLIENT_INVERTED_VERSIONS_SQL = """
SELECT * FROM client_history WHERE effective_to_date < effective_from_date
"""


# The purging de-duplication's result: with no duplicate group it is the whole table.
CLIENT_DEDUP_PURGE_JOB_SQL = """
SELECT * FROM client_history
WHERE client_rk IS NULL
   OR client_rk NOT IN (SELECT client_rk FROM client_history WHERE client_rk IS NOT NULL
                        GROUP BY client_rk, effective_from_date HAVING COUNT(*) > 1)
"""
