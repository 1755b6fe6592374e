"""Archives are read back as they were written; pages are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import zstandard

from martsmith.llm import warc


@pytest.fixture
def pages(spark):
    rng = random.Random(2)
    rows = [(i, f"http://example.net/{i}", "".join(rng.choices("abcd é\r\n", k=rng.choice([5, 99, 100, 4000])))) for i in range(10, 200)]
    rows += [(5, None, rows[3][2] + "x" * 100), (6, "http://x/\r\nWARC-Type: no", rows[3][2] + "x" * 100), (300, "u", "short"), (301, "u", "short")]
    rows += [(7, "u", None), (8, "u", ""), (None, "u", "n" * 200), (None, "u", "m" * 200), (400, "u", "n" * 200), (500, "u", "l" * 300_000)]
    rows += [(9, "u", "r" * 150), (9, "u", "r" * 150), (600, "u", "r" * 150)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def expected(rows: list) -> list[tuple]:
    payloads = [(row.page_id, (row.html or "").encode()) for row in rows]
    firsts = {}
    for page, payload in payloads:
        if page is not None and len(payload) >= 100:
            firsts[payload] = min(page, firsts.get(payload, page))
    return sorted(
        (str(page), len(payload), hashlib.sha256(payload).hexdigest(), str(firsts[payload]) if firsts.get(payload, page) != page else "")
        for page, payload in payloads
    )


def test_all_records_come_back(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 20_000)
    folder = str(tmp_path / "archive")
    index = warc.write_bundles(warc.mark_revisits(pages.repartition(3), "page_id", "html"), folder)
    records = warc.read_bundles(index).collect()
    assert sorted((str(r.record_id), r.payload_bytes, r.payload_digest, r.refers_to or "") for r in records) == expected(pages.collect())
    for record in records:
        assert record.record_type == ("revisit" if record.refers_to else "response")
        assert (record.payload is None) == (record.refers_to is not None)
        assert record.payload is None or hashlib.sha256(record.payload).hexdigest() == record.payload_digest
    bundles = [name for name in os.listdir(folder) if name.endswith(".warc.zst")]
    assert len(bundles) == index.select("bundle").distinct().count() > 3


def test_single_records_are_found_by_the_index(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    folder = "file:" + str(tmp_path / "archive")
    warc.write_bundles(warc.mark_revisits(pages, "page_id", "html"), folder)
    wanted = warc.read_index(spark, folder).filter("record_id IN ('12', '6', '500')")
    found = {r.record_id: r for r in warc.fetch_records(wanted).collect()}
    texts = {str(row.page_id): row.html for row in pages.collect()}
    assert set(found) == {"12", "6", "500"} and found["6"].refers_to == "5"
    assert found["6"].url == "http://x/%0D%0AWARC-Type:%20no"
    assert all(found[key].payload.decode() == texts[key] for key in ("12", "500"))


def test_other_readers_see_plain_zstandard(spark, pages, tmp_path):
    index = warc.write_bundles(warc.mark_revisits(pages.coalesce(1), "page_id", "html"), str(tmp_path / "a"))
    with open(index.first().bundle, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == pages.count()


def test_no_pages(spark, pages, tmp_path):
    index = warc.write_bundles(warc.mark_revisits(pages.limit(0), "page_id", "html"), str(tmp_path / "empty"))
    assert index.count() == 0 and warc.read_bundles(index).collect() == []
