"""Merge client keys that denote one client, and move their deals to one key.

Two keys denote one client if the back office decided so, or if it decided nothing and the keys
share a tax number. Groups are closed transitively. A group that holds two keys decided to be
different clients contradicts itself: it is set aside for review and keeps its keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import graph
from martsmith.sources.store import TableStore
from martsmith.sources.tables import materialize, new_work_folder, table_path

log = logging.getLogger("martsmith.jobs")


def decided_pairs(reviews: DataFrame, keys: DataFrame) -> DataFrame:
    """The decision that holds for each reviewed pair of known keys: low, high, same.

    The latest review counts, then the one loaded last, then one that says they are the same.
    """
    pairs = reviews.filter(F.col("same_client_flg").isNotNull() & (F.col("client_rk_a") != F.col("client_rk_b")))
    when = F.struct("review_date", "processed_dttm", "same_client_flg")
    latest = pairs.groupBy(F.least("client_rk_a", "client_rk_b").alias("low"), F.greatest("client_rk_a", "client_rk_b").alias("high")).agg(
        F.max(when)["same_client_flg"].alias("same")
    )
    for side in ("low", "high"):
        latest = latest.join(keys.select(F.col("client_rk").alias(side)), side, "left_semi")
    return latest.select("low", "high", "same")


def tax_number_links(cards: DataFrame, different: DataFrame) -> DataFrame:
    """Edges that connect the keys sharing a tax number, except through pairs in ``different``.

    ``cards`` has distinct (client_rk, tax_number). A key about whose fellows nothing was decided
    links to all of them, so one such key serves as the hub of its tax number. Only where every key
    was judged different from another are pairs formed; their number is bounded by the decisions.
    """
    low = cards.select(F.col("client_rk").alias("low"), "tax_number")
    high = cards.select(F.col("client_rk").alias("high"), "tax_number")
    apart = different.select("low", "high").join(low, "low").join(high, ["high", "tax_number"])
    judged = apart.select("tax_number", F.explode(F.array("low", "high")).alias("client_rk")).distinct().withColumn("judged", F.lit(True))
    members = cards.join(judged, ["tax_number", "client_rk"], "left")
    hubs = members.groupBy("tax_number").agg(F.min(F.when(F.col("judged").isNull(), F.col("client_rk"))).alias("hub"))
    around_hubs = cards.join(hubs.filter("hub IS NOT NULL"), "tax_number").filter(F.col("client_rk") != F.col("hub"))
    hubless = hubs.filter("hub IS NULL").select("tax_number")
    pairs = low.join(hubless, "tax_number").join(high, "tax_number").filter(F.col("low") < F.col("high"))
    undecided = pairs.join(different, ["low", "high"], "left_anti")
    return around_hubs.select(F.col("client_rk").alias("src"), F.col("hub").alias("dst")).unionByName(
        undecided.select(F.col("low").alias("src"), F.col("high").alias("dst"))
    )


def master_keys(history: DataFrame, branches: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per client key: client_rk, master_client_rk, group_size, disputed, group_key.

    The master key is the smallest of the group, or the key itself if the group is disputed.
    ``group_key`` is the smallest in both cases. Repeated rows change nothing.
    """
    tax = F.regexp_replace("inn", r"\s", "")
    both = history.select("client_rk", "inn").unionByName(branches.select("client_rk", "inn"))
    cards = materialize(both.filter("client_rk IS NOT NULL").select("client_rk", F.when(tax != "", tax).alias("tax_number")).distinct())
    keys = cards.select("client_rk").distinct()
    decided = materialize(decided_pairs(reviews, keys))
    different = decided.filter("NOT same").select("low", "high")
    same = decided.filter("same").select(F.col("low").alias("src"), F.col("high").alias("dst"))
    links = tax_number_links(cards.filter("tax_number IS NOT NULL"), different).unionByName(same)
    groups = materialize(graph.clusters(keys, links, "client_rk"))
    low = groups.select(F.col("client_rk").alias("low"), "cluster_id")
    high = groups.select(F.col("client_rk").alias("high"), "cluster_id")
    disputes = different.join(low, "low").join(high, ["high", "cluster_id"]).select("cluster_id", F.lit(True).alias("disputed")).distinct()
    disputed = F.coalesce("disputed", F.lit(False))
    return groups.join(disputes, "cluster_id", "left").select(
        "client_rk",
        F.when(disputed, F.col("client_rk")).otherwise(F.col("cluster_id")).alias("master_client_rk"),
        F.col("cluster_size").alias("group_size"),
        disputed.alias("disputed"),
        F.col("cluster_id").alias("group_key"),
    )


def merge_clients(
    store: TableStore,
    history: str = "client_history",
    branches: str = "branch_clients",
    reviews: str = "client_pair_reviews",
    deals: str = "deal_versions",
    masters: str = "client_master_keys",
    disputes: str = "client_merge_disputes",
) -> dict:
    """Move the deals of merged keys to their master key; returns keys merged, deals moved and keys disputed.

    The map of keys is stored before the deals are replaced, so a failed write leaves the old deals
    readable and the merge can be repeated. A repeated merge finds no deals left to move.
    """
    found = store.keep(master_keys(store.read(history), store.read(branches), store.read(reviews)), "merged_keys")
    merged = found.filter("client_rk != master_client_rk").select("client_rk", "master_client_rk")
    stored = store.read(deals)
    moving = stored.join(merged.select("client_rk"), "client_rk", "left_semi").filter("deal_rk IS NOT NULL")
    moved = moving.select("client_rk", "deal_rk").distinct().groupBy("client_rk").agg(F.count(F.lit(1)).alias("deals_moved"))
    rows = found.join(moved, "client_rk", "left").withColumn("deals_moved", F.coalesce("deals_moved", F.lit(0).cast("bigint")))
    counts = store.replace(masters, rows.drop("group_key"), {
        "keys_merged": F.count_if(F.col("client_rk") != F.col("master_client_rk")),
        "deals_moved": F.coalesce(F.sum("deals_moved"), F.lit(0)),
        "keys_disputed": F.count_if("disputed"),
    })
    store.replace(disputes, found.filter("disputed").select("group_key", "client_rk"))
    renamed = stored.join(merged, "client_rk", "left").withColumn("client_rk", F.coalesce("master_client_rk", "client_rk"))
    store.replace(deals, renamed.select(*stored.columns))
    log.info("client merge: %s", counts)
    return counts


def client_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the clients of the history and of the branches taken over; returns the map of keys."""
    store = TableStore(spark, new_work_folder(spark, "store"))
    for table in ("client_history", "branch_clients", "client_pair_reviews", "deal_versions"):
        store.register(table, table_path(folder, table))
    merge_clients(store)
    return store.read("client_master_keys")


CLIENT_MERGE_SQL = r"""
WITH RECURSIVE cards AS MATERIALIZED (
    SELECT DISTINCT client_rk, regexp_replace(inn, '\s', '', 'g') AS tax
    FROM (SELECT client_rk, inn FROM client_history UNION ALL SELECT client_rk, inn FROM branch_clients) WHERE client_rk IS NOT NULL),
decided AS MATERIALIZED (
    SELECT least(client_rk_a, client_rk_b) AS a, greatest(client_rk_a, client_rk_b) AS b, same_client_flg AS same
    FROM client_pair_reviews
    WHERE same_client_flg IS NOT NULL AND client_rk_a <> client_rk_b
      AND client_rk_a IN (SELECT client_rk FROM cards) AND client_rk_b IN (SELECT client_rk FROM cards)
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY review_date DESC NULLS LAST, processed_dttm DESC NULLS LAST, same DESC) = 1),
linked AS (
    SELECT a, b FROM decided WHERE same
    UNION SELECT x.client_rk, y.client_rk FROM cards x JOIN cards y ON x.tax = y.tax AND x.client_rk < y.client_rk
    WHERE x.tax <> '' AND NOT EXISTS (SELECT 1 FROM decided d WHERE d.a = x.client_rk AND d.b = y.client_rk)),
both_ways AS MATERIALIZED (SELECT a, b FROM linked UNION SELECT b, a FROM linked),
reached AS (
    SELECT client_rk AS k, client_rk AS r FROM cards
    UNION SELECT k, b FROM reached JOIN both_ways ON a = r),
grouped AS MATERIALIZED (SELECT k, MIN(r) AS root, COUNT(*) AS n FROM reached GROUP BY k),
disputes AS (SELECT DISTINCT g.root FROM decided JOIN grouped g ON g.k = a JOIN grouped h ON h.k = b WHERE NOT same AND g.root = h.root),
mapped AS (
    SELECT k, n, d.root IS NOT NULL AS disputed, CASE WHEN d.root IS NULL THEN g.root ELSE k END AS master
    FROM grouped g LEFT JOIN disputes d ON d.root = g.root)
SELECT k AS client_rk, master AS master_client_rk, n AS group_size, disputed,
       CASE WHEN master = k THEN 0 ELSE (SELECT COUNT(DISTINCT deal_rk) FROM deal_versions d WHERE d.client_rk = k) END AS deals_moved
FROM mapped
"""
