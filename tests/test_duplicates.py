"""Duplicate versions: groups, ranking, purge and keep-latest on hand-made client rows."""

from __future__ import annotations

import datetime as dt

import pytest

from martsmith.operators import duplicates

D = dt.date
FAR = D(2999, 12, 31)
SCHEMA = "src_id int, client_rk bigint, effective_from_date date, effective_to_date date"
# Invented client versions: repeated keys, NULL keys, NULL dates and exact ties.
ROWS = [
    (1, 1, D(2023, 1, 1), D(2023, 6, 30)),
    (2, 1, D(2023, 1, 1), FAR),
    (3, 1, D(2022, 1, 1), D(2022, 12, 31)),
    (4, 2, D(2023, 1, 1), FAR),
    (5, 3, D(2023, 1, 1), None),
    (6, 3, D(2023, 1, 1), FAR),
    (7, None, D(2023, 1, 1), D(2023, 6, 30)),
    (8, None, D(2023, 1, 1), FAR),
    (9, 4, None, D(2023, 6, 30)),
    (10, 4, None, D(2023, 6, 30)),
]
KEY = ["client_rk", "effective_from_date"]


@pytest.fixture
def history(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(r["src_id"] for r in df.collect())


def test_groups_count_nulls_as_values(history):
    groups = duplicates.duplicate_groups(history, KEY).collect()
    assert len(groups) == 4 and all(g["duplicate_count"] == 2 for g in groups)
    counts = duplicates.duplicate_group_count(history, KEY).first()
    assert (counts["duplicate_groups"], counts["surplus_rows"]) == (4, 4)


def test_purge_removes_whole_clients_but_keeps_null_keys(history):
    kept = duplicates.purge_duplicated_entities(history, "client_rk", KEY)
    assert ids(kept) == [4, 7, 8]
    assert ids(duplicates.purged_rows(history, "client_rk", KEY)) == [1, 2, 3, 5, 6, 9, 10]
    assert ids(duplicates.purge_duplicated_entities(kept, "client_rk", KEY)) == [4, 7, 8]


def test_keep_latest_takes_top_end_date_with_null_first(history):
    kept = duplicates.dedup_keep_latest(history, KEY, "effective_to_date")
    chosen = ids(kept)
    assert chosen[:5] == [2, 3, 4, 5, 8] and chosen[5] in (9, 10) and len(chosen) == 6
    assert ids(duplicates.dedup_keep_latest(kept, KEY, "effective_to_date")) == chosen


def test_rank_versions_numbers_every_row(history):
    ranked = duplicates.rank_versions(history, KEY, "effective_to_date", ["src_id"]).collect()
    by_id = {r["src_id"]: (r["row_num"], r["is_surplus"]) for r in ranked}
    assert by_id[2] == (1, False) and by_id[1] == (2, True)
    assert by_id[5] == (1, False) and by_id[6] == (2, True)
    assert by_id[9] == (1, False) and by_id[10] == (2, True)
    assert by_id[3] == (1, False) and by_id[4] == (1, False)


def test_no_duplicates_means_no_groups(spark):
    clean = spark.createDataFrame([r for r in ROWS if r[0] in (3, 4, 7)], SCHEMA)
    assert duplicates.duplicate_group_count(clean, KEY).first()["duplicate_groups"] == 0
