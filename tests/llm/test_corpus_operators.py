"""Corpus operators against brute force on small invented rows, odd rows included."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martsmith.llm import decontamination, language, mixing, ngram_join, sanitise, simhash, slots, toxicity, url_rules


def words(count: int, seed: int, letters: str = "abcdefgh") -> list[str]:
    """Invented words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(60, 1)
    near = [*base[:58], "other", "end"]
    rows = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(words(80, 2))),
        (5, None), (6, ""), (7, "two words"), (8, "Two  WORDS"), (9, "!?"), (10, " ".join(words(3000, 3))),
        (10, " ".join(words(3000, 3))), (None, " ".join(base[:20] + words(40, 4))),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))


def smallest_linked(rows: list) -> list[tuple[str, int, str]]:
    """Key, set size and smallest linked key of each row, by comparing all pairs."""
    sets = []
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    ids = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id), default=None) for g in group}
    return sorted((str(r.doc_id), len(s), str(ids[g])) for r, s, g in zip(rows, sets, group, strict=True))


def test_similar_groups_match_all_pairs(docs):
    got = ngram_join.similar_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == smallest_linked(docs.collect())
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "4", "5", "6", "7", "9", "10", "None"])


def test_copies_of_edited_copies_are_linked_as_by_all_pairs(spark):
    rng = random.Random(11)
    texts = [words(90, seed) for seed in (21, 22)]
    while len(texts) < 150:
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "changed", "word"])
        texts.append(copy[: len(copy) - rng.randint(0, 4)])
    rows = spark.createDataFrame([(i + 1, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    expected = smallest_linked(rows.collect())
    assert 5 < len({component for _, _, component in expected}) < 140
    got = ngram_join.similar_groups(rows).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected


def test_links_are_counted_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LINK_SETS", 8)
    rng = random.Random(12)
    texts = [words(90, 31), words(90, 32), words(3, 33), []]
    while len(texts) < 80:
        copy = list(rng.choice(texts[:2]))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "other"])
        texts.append(copy)
    sets = [{tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))} if text else set() for text in texts]
    expected = [sum(100 * len(a & b) >= 75 * len(a | b) for b in sets) - 1 if a else 0 for a in sets]
    assert len(set(expected)) > 5
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in ngram_join.similar_groups(rows, count_links=True).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_contamination_matches_a_scan_of_all_windows(spark, docs):
    base = words(60, 1)
    items = [("a", " ".join(base[5:25])), ("b", "WORDS"), ("c", None), ("d", ""), (None, " ".join(words(80, 2)[:14]))]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_keys) for r in found.collect()}
    assert got[1] == (60, 20, ["a"]) and got[2] == (60, 20, ["a"])
    assert got[4] == (80, 14, [])
    assert got[5] == got[6] == got[9] == (0, 0, [])
    assert got[8] == (2, 1, ["b"])


def test_fingerprint_search_matches_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(40)]
    values += [value ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for value in values[:20]] + [values[0]]
    prints = spark.createDataFrame([(v,) for v in [*values, None]], "fingerprint long")
    expected = {(a, b) for a in values for b in values if 0 < ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {(r.query, r.match) for r in simhash.within_radius(prints, prints, 3).collect()} == expected


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    text = words(400, 6)
    rows = [(" ".join(text),), (" ".join(text),), (" ".join([*text[:390], *words(10, 7)]),), (" ".join(words(400, 8)),), (None,), ("",)]
    texts = spark.createDataFrame(rows, "t string")
    found = {r.text_key: r.fingerprint % (1 << 64) for r in simhash.fingerprints(texts, "t").collect()}
    got = [found[r[0]] for r in texts.select(simhash.text_key(F.col("t"))).collect()]
    assert got[0] == got[1] and got[4] == got[5]
    assert (got[0] ^ got[2]).bit_count() < 12 < (got[0] ^ got[3]).bit_count()


def test_shards_are_even_and_rebalancing_moves_little(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("size"))
    sharded = slots.shard_by_slots(rows, ["doc_id"], "size", ["doc_id"], 4)
    places = {}
    for row in sharded.collect():
        places.setdefault(row.shard, []).append((row.position, row.size))
    assert all(sorted(p for p, _ in found) == list(range(len(found))) for found in places.values())
    loads = [sum(size for _, size in found) for found in places.values()]
    assert len(loads) == 4 and max(loads) - min(loads) <= 50
    sizes = slots.slot_bytes(rows.withColumn("s", slots.record_slot("doc_id")), "s", "size")
    first = slots.assign_slots(sizes, 4)
    moved = first.join(slots.assign_slots(sizes, 5, first).withColumnRenamed("shard", "new"), "slot").filter("shard != new").count()
    assert 0 < moved < 0.3 * first.count()


def test_mix_comes_near_its_targets(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.lit("a")).when(F.col("id") % 2 == 0, F.lit("b")).alias("source"),
        (F.col("id") % 40).alias("size"), F.xxhash64("id").alias("order_key"),
    )
    taken = mixing.fair_takes(rows, (1, 5, 1), 3)
    sums = taken.groupBy("source", "target", "source_size").agg(F.sum(F.col("takes") * F.col("size")).alias("words"), F.max("takes").alias("most"))
    for row in sums.collect():
        assert abs(row.words - row.target) <= 40 and row.most <= 3 and row.target <= 3 * row.source_size
    again = mixing.fair_takes(rows.repartition(5), (1, 5, 1), 3)
    assert taken.select("order_key", "takes").exceptAll(again.select("order_key", "takes")).isEmpty()
    assert mixing.fair_takes(rows.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    alphabets = {"xx": "abcde", "yy": "defgh", "zz": "ghijk"}
    rows = [(" ".join(words(30, seed, letters)), lang) for seed in range(40) for lang, letters in alphabets.items()]
    known = spark.createDataFrame(rows[:90], "text string, lang string")
    model = language.fit_language_model(known)
    tested = spark.createDataFrame([*rows[90:], (None, "und"), ("12 !?", "und")], "text string, lang string")
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in language.identify_language(tested, model).collect())


def test_documents_of_unnamed_languages_stay(spark):
    rows = [(1, "plain words", None), (2, "слова", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_personal_data_positions(spark):
    # Addresses and numbers are made up for the test.
    text = "é a@b.c_d@e.f 1.2.3.4.5 1.2.3.999 or 4111 1111 1111 1111 +1 (555) 010-9999 x"
    row = spark.createDataFrame([(text,)], "text string").select(sanitise.protected_spans(F.col("text")).alias("s")).first()
    assert [(s.kind, text[s.start : s.end]) for s in row.s] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_digits_before_a_card_number_belong_to_the_match(spark):
    # The number is made up for the test. With 999 before it, the match has a wrong check digit and is dropped.
    row = spark.createDataFrame([("999 4111 1111 1111 1111",)], "text string").select(sanitise.protected_spans(F.col("text"))).first()
    assert row[0] == []


def test_terms_beside_one_value_disclose_it(spark):
    # The name and the address are made up for the test.
    rows = [(i, f"{' '.join(words(6, i))} Quillon write to q@x.org now {' '.join(words(6, i + 99))}") for i in range(6)]
    rows += [(9, "Quillon was here"), (10, None), (11, "write to me now")] + [(20 + i, f"write to a{i}@x.org now or never") for i in range(9)]
    found = {r.doc_id: r for r in sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in found[9].spans] == ["Quillon"]
    assert found[10].spans == [] and found[11].spans == []


def test_terms_far_from_a_value_or_at_the_edge_disclose_it(spark):
    # The names and addresses are made up for the test.
    rows = [(i, f"Quillon {' '.join(words(60, i))} q@x.org") for i in range(4)]
    rows += [(10 + i, f"{' '.join(words(20, i + 50))} z@x.org 李") for i in range(4)]
    rows += [(20, "Quillon was here"), (21, "李 was here")]
    found = {r.doc_id: r for r in sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in found[20].spans] == ["Quillon"]
    assert [s.value for s in found[21].spans] == ["李"]


def test_toxic_texts_score_higher(spark):
    rows = [(" ".join([*words(40, i), *(["grobnik"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(200)]
    frame = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_toxicity_model(frame.limit(150))
    scores = toxicity.score_toxicity(frame, model).collect()
    assert min(r.score for r in scores if r.toxic) > 0.7 > max(r.score for r in scores if not r.toxic)


def test_url_rules(spark):
    urls = [(i, f"https://S{i % 7}.Bad.net/{'shop' if i % 2 else 'news'}/{i}?q=1#x") for i in range(200)] + [(900, None), (901, "no host"), (902, "http://a.com/shop/1")]
    rules = {"net/shop/": "block", "net/news/": "allow"}
    got = {r.page_id: r for r in url_rules.filter_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("s1.bad.net", "/shop/1", "net/shop/", "block")
    assert got[902].rule is None and got[902].verdict == "block" and got[900].host == got[901].path == ""


def test_rules_from_equal_urls_of_many_words(spark):
    path = "/".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz") + "/" + "/".join(letter * 4 for letter in "abcdefghijklmn")
    urls = [(i, f"https://bad.net/{path}") for i in range(25)] + [(i, f"https://good.org/news/{i}") for i in range(25, 60)]
    urls += [(100, "https://other.com/ccc"), (101, "https://other.com/news"), (102, "https://other.com/unseen")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = url_rules.filter_urls(pages, {"net/": "block", "org/": "allow"}, default="none")
    got = {r.page_id: (r.verdict, r.mined_tokens) for r in found.filter("page_id >= 100").collect()}
    assert got == {100: ("block", ["host:bad"]), 101: ("allow", got[101][1]), 102: ("none", None)}


def test_later_records_find_a_shard_in_a_stored_map(spark, tmp_path):
    first = spark.range(60).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"))
    slots.shard_by_slots(first, ["doc_id"], "size", ["doc_id"], 4, map_folder=str(tmp_path))
    stored = slots.load_slot_map(spark, str(tmp_path), 1)
    assert stored.count() == stored.select("slot").distinct().count() == slots.SLOTS
    later = spark.range(1000, 4000).select(slots.record_slot("id").alias("s"), F.col("id").alias("order_key"))
    found = slots.shard_records(later, "s", stored)
    assert found.count() == 3000
    assert all(600 < row["count"] < 900 for row in found.groupBy("shard").count().collect())


def test_long_domains_and_long_lists_of_addresses(spark):
    # Made-up texts: one address whose domain has very many labels, and a directory of people.
    domain = "me@" + ".".join(["a"] * 100_000)
    people = " ".join(f"name{i} name{i}@x.org" for i in range(1500))
    rows = spark.createDataFrame([(1, domain), (2, people)], "doc_id long, text string")
    found = {row.doc_id: row.spans for row in sanitise.find_personal_data(rows).collect()}
    assert [(s.start, s.end) for s in found[1]] == [(0, len(domain))]
    assert len(found[2]) == 1500


def test_stages_keep_columns_whose_names_they_use(spark, tmp_path):
    names = ["size", "target", "lang_pred", "bytes", "score", "ambiguous", "n_words", "row_key", "order_key", "takes", "shard"]
    texts = [" ".join(words(40, seed)) for seed in range(12)] + [None, ""]
    rows = [(i, text, "en", "web", *[f"given {i}"] * len(names)) for i, text in enumerate(texts)]
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([("b", " ".join(words(20, 99)))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, given, str(tmp_path))
        kept = [n for n in names if name != "shards" or n != "shard"]
        assert set(given.columns) <= set(found.columns) and (name == "shards" or found.columns == given.columns)
        assert found.count() > 0
        assert all(row[n] == f"given {row.doc_id}" for row in found.collect() for n in kept)
