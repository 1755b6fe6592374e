"""Validity ranges and link clusters against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from martsmith.operators import graph, intervals

BASE = dt.date(2024, 1, 1)


def random_ranges(seed, keys=6, rows=60):
    rng = random.Random(seed)
    out = []
    for _ in range(rows):
        k = rng.choice([*range(keys), None])
        f = BASE + dt.timedelta(days=rng.randint(0, 40))
        t = f + dt.timedelta(days=rng.randint(-3, 15))
        if rng.random() < 0.08:
            f = None
        if rng.random() < 0.08:
            t = None
        out.append((k, f, t, rng.choice(["a", "b", None])))
    return out


def brute_pairs(rows, distinct):
    items = [(k, f, t, n) for k, f, t, n in rows if k is not None and f is not None and t is not None and f <= t]
    if distinct:
        items = sorted({(k, f, t) for k, f, t, _ in items})
        return Counter(
            (a[0], a[1], a[2], b[1], b[2])
            for i, a in enumerate(items) for b in items[i + 1:]
            if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
        )
    key = lambda r: (r[1], r[2], (r[3] is not None, r[3] or ""))
    out = Counter()
    for k in {r[0] for r in items}:
        group = sorted([r for r in items if r[0] == k], key=key)
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                if a[1] <= b[2] and b[1] <= a[2]:
                    out[(k, a[1], a[2], a[3], b[1], b[2], b[3])] += 1
    return out


def brute_gaps(rows):
    out = set()
    by_key = {}
    for k, f, t, _ in rows:
        if k is not None and f is not None and t is not None:
            by_key.setdefault(k, []).append((f, t))
    for k, ranges in by_key.items():
        lo, hi = min(f for f, _ in ranges), max(t for _, t in ranges)
        day, run = lo, None
        while day <= hi:
            covered = any(f <= day <= t for f, t in ranges)
            if not covered and run is None:
                run = day
            if covered and run is not None:
                out.add((k, run, day - dt.timedelta(days=1)))
                run = None
            day += dt.timedelta(days=1)
        if run is not None:
            out.add((k, run, hi))
    return out


SCHEMA = "k bigint, effective_from_date date, effective_to_date date, name string"


def test_overlapping_pairs_match_brute_force(spark):
    for seed in range(3):
        rows = random_ranges(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = Counter(tuple(r) for r in intervals.overlapping_pairs(df, "k").collect())
        assert got == brute_pairs(rows, distinct=True)
        got_rows = Counter(tuple(r) for r in intervals.overlapping_pairs(df, "k", extra=["name"], distinct=False).collect())
        assert got_rows == brute_pairs(rows, distinct=False)


def test_uncovered_runs_match_brute_force(spark):
    for seed in range(3):
        rows = random_ranges(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {(r["k"], r["gap_from"], r["gap_to"]) for r in intervals.uncovered_runs(df, "k").collect()}
        assert got == brute_gaps(rows)
        assert all(r["gap_days"] == (r["gap_to"] - r["gap_from"]).days + 1 for r in intervals.uncovered_runs(df, "k").collect())


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_match_union_find(spark):
    rng = random.Random(5)
    # Made-up memberships: 200 entities, each holding one or two of 120 link values,
    # with a chain of links so some components are long.
    memberships = [(e, rng.randrange(120)) for e in range(200)] + [(e, rng.randrange(120)) for e in range(0, 200, 3)]
    memberships += [(1000 + i, 500 + i) for i in range(30)] + [(1000 + i + 1, 500 + i) for i in range(30)]
    memberships += [(2000, None), (None, 7)]
    df = spark.createDataFrame(memberships, "entity bigint, link bigint")
    edges = graph.star_edges(df, "entity", "link")
    got = {r["entity"]: (r["cluster_id"], r["cluster_size"]) for r in graph.clusters(df.filter("entity IS NOT NULL"), edges, "entity").collect()}
    nodes = {e for e, _ in memberships if e is not None}
    holders = {}
    for e, l in memberships:
        if e is not None and l is not None:
            holders.setdefault(l, []).append(e)
    links = [(h[0], x) for h in holders.values() for x in h[1:]]
    assert got == union_find(nodes, links)
