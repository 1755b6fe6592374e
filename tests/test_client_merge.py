"""Client keys merge by decisions and tax numbers; contradictory groups keep their keys."""

from __future__ import annotations

import os

import pytest

from martsmith.plans import client_merge
from martsmith.sources.store import TableStore
from martsmith.sources.tables import table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_map_matches_sql(spark, scale):
    got = client_merge.client_merge_job(spark, data_dir(scale)).collect()
    assert_same_rows(got, duckdb_rows(data_dir(scale), client_merge.CLIENT_MERGE_SQL))


def merged(spark, cards: list[tuple], reviews: list[tuple]) -> dict:
    """Master key and dispute of each key; cards and reviews are made up for the test."""
    history = spark.createDataFrame(cards, "client_rk long, inn string")
    reviewed = spark.createDataFrame(
        [(a, b, same, None, None) for a, b, same in reviews],
        "client_rk_a long, client_rk_b long, same_client_flg boolean, review_date date, processed_dttm timestamp_ntz",
    )
    rows = client_merge.master_keys(history, history.limit(0), reviewed).collect()
    return {row.client_rk: (row.master_client_rk, row.disputed) for row in rows}


def test_keys_judged_different_do_not_link(spark):
    assert merged(spark, [(1, "7 7"), (2, "77"), (3, None), (4, " ")], [(2, 1, False)]) == {key: (key, False) for key in (1, 2, 3, 4)}


def test_third_key_connects_two_that_were_judged_different(spark):
    assert merged(spark, [(1, "77"), (2, "77"), (3, "77")], [(1, 2, False)]) == {key: (key, True) for key in (1, 2, 3)}


def test_every_key_judged_different_from_another(spark):
    # 1 and 2, and 3 and 4, are different clients; 1-3, 1-4, 2-3 and 2-4 still share the number.
    found = merged(spark, [(key, "77") for key in (1, 2, 3, 4)], [(1, 2, False), (3, 4, False)])
    assert found == {key: (key, True) for key in (1, 2, 3, 4)}
    # All pairs but 2-3 are decided: these two merge, and 1 stays alone.
    assert merged(spark, [(key, "77") for key in (1, 2, 3)], [(1, 2, False), (3, 1, False)]) == {1: (1, False), 2: (2, False), 3: (2, False)}


def test_no_clients(spark):
    assert merged(spark, [], [(1, 2, True), (None, 2, True)]) == {}


def test_second_merge_moves_nothing(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    for table in ("client_history", "branch_clients", "client_pair_reviews", "deal_versions"):
        store.register(table, table_path(data_dir("sf0.01"), table))
    deals = store.read("deal_versions").count()
    first, second = client_merge.merge_clients(store), client_merge.merge_clients(store)
    assert first["deals_moved"] > 0 and second == {**first, "deals_moved": 0}
    assert store.read("deal_versions").count() == deals
    masters = store.read("client_master_keys").filter("client_rk != master_client_rk")
    assert store.read("deal_versions").join(masters, "client_rk", "left_semi").isEmpty()
    assert store.read("client_merge_disputes").count() == first["keys_disputed"]
