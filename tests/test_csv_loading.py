"""CSV loading: encodings, header handling, NULL tokens, quoting and insert-ignore.

The files are written by the tests; their rows are made up.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from martsmith.sources import csv
from martsmith.sources.store import TableStore
from martsmith.plans import jobs
from martsmith.schemas import PRODUCT_SCHEMA

HEADER = "product_rk,product_name,effective_from_date,effective_to_date"
ROWS = [
    '1,"Ипотека ""Дом"", плюс",2023-01-01,2999-12-31',
    "2,Ёлка №5,2023-01-01,",
    "3,NA,2023-01-01,2023-12-31",
    "4,NULL,2023-02-01,NaN",
    "5,007,2023-03-01,2023-03-31",
]


def write(folder, name, text, encoding, bom=False):
    path = os.path.join(folder, name)
    data = text.encode(encoding)
    with open(path, "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + data)
    return path


def rows(df):
    return sorted(tuple(r) for r in df.select(*PRODUCT_SCHEMA.fieldNames()).collect())


EXPECTED = [
    (1, 'Ипотека "Дом", плюс', dt.date(2023, 1, 1), dt.date(2999, 12, 31)),
    (2, "Ёлка №5", dt.date(2023, 1, 1), None),
    (3, None, dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    (4, None, dt.date(2023, 2, 1), None),
    (5, "007", dt.date(2023, 3, 1), dt.date(2023, 3, 31)),
]


@pytest.mark.parametrize("encoding,bom", [("utf-8", False), ("utf-8", True), ("cp1251", False)])
def test_each_encoding_reads_the_same_rows(spark, scratch, encoding, bom):
    path = write(scratch, "p.csv", "\n".join([HEADER, *ROWS]) + "\n", encoding, bom)
    df, summary = csv.read_files(spark, [path], PRODUCT_SCHEMA)
    assert rows(df) == EXPECTED
    assert summary[0]["encoding"] == ("utf-8" if encoding == "utf-8" else "windows-1251")
    assert summary[0]["header"] == HEADER.split(",")


def test_mixed_encodings_and_column_orders_match_by_name(spark, scratch):
    reordered = "effective_to_date,extra,product_rk,effective_from_date,product_name"

    def reorder(line):
        rk, name, start, end = next(__import__("csv").reader([line]))
        quoted = '"' + name.replace('"', '""') + '"'
        return ",".join([end, "x", rk, start, quoted])

    a = write(scratch, "a.csv", "\n".join([HEADER, *ROWS[:1]]) + "\n", "utf-8", bom=True)
    b = write(scratch, "b.csv", "\n".join([reordered, *[reorder(r) for r in ROWS[1:]]]) + "\n", "cp1251")
    df, summary = csv.read_files(spark, [a, b], PRODUCT_SCHEMA)
    assert rows(df) == EXPECTED
    assert {s["file_name"]: s["encoding"] for s in summary} == {"a.csv": "utf-8", "b.csv": "windows-1251"}


def test_a_folder_of_parts_is_one_file(spark, scratch):
    folder = os.path.join(scratch, "p.csv")
    os.mkdir(folder)
    # Only the second part has letters beyond ASCII, and it makes the whole file Windows-1251.
    write(folder, "part-00000-a.csv", "\n".join([HEADER, "9,plain,2023-01-01,"]) + "\n", "cp1251")
    write(folder, "part-00001-a.csv", "\n".join([HEADER, *ROWS]) + "\n", "cp1251")
    df, summary = csv.read_files(spark, [folder], PRODUCT_SCHEMA)
    assert rows(df) == [*EXPECTED, (9, "plain", dt.date(2023, 1, 1), None)]
    assert [(s["file_name"], s["encoding"]) for s in summary] == [("p.csv", "windows-1251")]
    assert [r.product_rk for r in df.orderBy("__line").collect()] == [9, 1, 2, 3, 4, 5]
    assert [tuple(r) for r in csv.file_records(spark, [folder]).collect()] == [("p.csv", "windows-1251", 6)]


def test_missing_column_fails_before_any_write(spark, scratch):
    bad = write(scratch, "bad.csv", "product_rk,product_name,effective_from_date\n1,x,2023-01-01\n", "utf-8")
    store = TableStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(ValueError, match="effective_to_date"):
        jobs.load_csv(store, "products", [bad], PRODUCT_SCHEMA, ["product_rk"])
    assert not store.exists("products")
    report = csv.header_report(csv.inspect_files(spark, [bad]), PRODUCT_SCHEMA.fieldNames()).first()
    assert report["missing_columns"] == ["effective_to_date"] and report["ok"] is False


def test_insert_ignore_keeps_existing_then_first_row(spark):
    target = spark.createDataFrame([(1, "old"), (None, "n0")], "k bigint, v string")
    batch = spark.createDataFrame(
        [(1, "new", 1), (2, "first", 2), (2, "second", 3), (None, "n1", 4), (None, "n2", 5)], "k bigint, v string, o int"
    )
    keyed = sorted(r["v"] for r in csv.insert_ignore(target, batch, ["k"], ["o"]).collect())
    assert keyed == ["first", "n1", "n2"]
    assert len(csv.insert_ignore(target, batch, [], ["o"]).collect()) == 5


def test_rows_whose_key_no_other_row_has_are_not_shuffled(spark, scratch):
    rows = [(k, f"name {k}", k) for k in range(4_000)] + [(7, "again", -1), (8, "again", 9_000), (None, "loose", 0)]
    spark.createDataFrame(rows, "k bigint, v string, o int").write.parquet(f"{scratch}/batch")
    target = spark.createDataFrame([(5, "old")], "k int, v string")
    new = csv.insert_ignore(target, spark.read.parquet(f"{scratch}/batch"), ["k"], ["o"])
    found = {(row.k, row.v) for row in new.collect()}
    assert found == {(k, v) for k, v, _ in rows if k != 5 and (k, v) not in ((7, "name 7"), (8, "again"))}
    marked, contested = csv._contested(target, spark.read.parquet(f"{scratch}/batch").filter("k IS NOT NULL"), ["k"])
    assert {row.k for row in marked.filter(contested).collect()} == {5, 7, 8}


def test_keyed_reload_appends_only_keyless_rows(spark, scratch):
    path = write(scratch, "p.csv", "\n".join([HEADER, *ROWS, ",orphan,2023-01-01,"]) + "\n", "utf-8")
    store = TableStore(spark, os.path.join(scratch, "store"))
    first, _ = jobs.load_csv(store, "products", [path], PRODUCT_SCHEMA, ["product_rk", "effective_from_date"])
    second, appended = jobs.load_csv(store, "products", [path], PRODUCT_SCHEMA, ["product_rk", "effective_from_date"])
    assert (first["rows_read"], first["rows_appended"], second["rows_appended"]) == (6, 6, 1)
    assert [r["product_name"] for r in appended.collect()] == ["orphan"]
    assert store.read("products").count() == 7


@pytest.mark.parametrize("few", [0, 100])
def test_a_later_file_adds_the_first_row_of_each_new_key(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(jobs, "FEW_KEYS", few)
    store = TableStore(spark, os.path.join(scratch, "store"))
    keys = ["product_rk", "effective_from_date"]
    jobs.load_csv(store, "products", [write(scratch, "a.csv", "\n".join([HEADER, *ROWS]) + "\n", "utf-8")], PRODUCT_SCHEMA, keys)
    later = [HEADER, "1,stored,2023-01-01,", "8,first,2023-01-01,", "8,second,2023-01-01,", ",loose,2023-01-01,", ",loose,2023-01-01,"]
    report, appended = jobs.load_csv(store, "products", [write(scratch, "b.csv", "\n".join(later) + "\n", "utf-8")], PRODUCT_SCHEMA, keys)
    assert sorted(row.product_name for row in appended.collect()) == ["first", "loose", "loose"]
    assert (report["rows_appended"], report["rows_skipped"], store.read("products").count()) == (3, 2, 8)


def test_a_reload_shuffles_no_whole_rows(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    keys = ["product_rk", "effective_from_date"]
    rows = spark.createDataFrame([(1, "x", dt.date(2023, 1, 1), None)], PRODUCT_SCHEMA)
    left = jobs._not_stored(store, rows, rows, keys)
    assert left.count() == 0 and "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()


def test_windows_1251_round_trip(spark):
    text = "Съешь же ещё этих мягких французских булок, да выпей чаю №1"
    df = spark.createDataFrame([(text,)], "s string")
    back = df.select(csv.decode_windows_1251(csv.encode_windows_1251(df["s"]))).first()[0]
    assert back == text
    assert df.select(csv.encode_windows_1251(df["s"])).first()[0].encode("latin-1") == text.encode("cp1251")
