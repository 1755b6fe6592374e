"""Readers of a release see all its tables change together, or none."""

from __future__ import annotations

import os

import pytest

from martsmith.plans import jobs
from martsmith.sources.store import TableStore


def filling(value: int, *tables: str):
    def step(store: TableStore) -> dict:
        for table in tables:
            store.replace(table, store.spark.range(value))
        return {"rows": value}

    return step


def seen(release) -> dict[str, int]:
    return {table: rows.count() for table, rows in release.items()}


def test_tables_change_together_or_not_at_all(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    assert store.open_release() == {}
    assert jobs.release(store, ["a", "b"], [filling(1, "a", "b")]) == [{"rows": 1}]
    first, folders = store.open_release(), store.versions()

    def failing(store: TableStore) -> dict:
        assert store.read("a").count() == 2 and seen(store.open_release()) == {"a": 1, "b": 1}
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        jobs.release(store, ["a", "b"], [filling(2, "a"), failing])
    assert seen(store.open_release()) == {"a": 1, "b": 1} and store.read("a").count() == 1
    assert store.versions() == folders, "what the failed steps wrote is gone"

    jobs.release(store, ["a", "b"], [filling(3, "a", "b")])
    assert seen(store.open_release()) == {"a": 3, "b": 3}
    assert seen(first) == {"a": 1, "b": 1}, "a reader of the earlier release can finish"
    store.append("a", spark.range(1))
    assert (store.read("a").count(), seen(store.open_release())["a"]) == (4, 3)
    # Two folders of the first release and none of those that readers see now.
    assert store.remove_superseded() == 2
    assert seen(store.open_release()) == {"a": 3, "b": 3}
