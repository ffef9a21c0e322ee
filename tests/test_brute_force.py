"""Queries without result SQL, checked against plain Python on the same rows."""

import collections
import os

import pytest

from surfrank.operators import rank as R
from surfrank.plans import crawl_edges


def python_keep_until(edges, tol=1e-9, max_steps=200, d=0.85):
    """Keep-mode steps in plain Python until the relative change is at most ``tol``."""
    out = collections.defaultdict(list)
    for s, t in edges:
        if t is not None:
            out[s].append(t)
    pages = set(out) | {t for ts in out.values() for t in ts}
    prev = {p: 1.0 for p in out}
    for step in range(1, max_steps + 1):
        inbound = collections.defaultdict(float)
        for s, ts in out.items():
            for t in ts:
                inbound[t] += prev.get(s, 0.0) / len(ts)
        cur = {p: (1 - d) + d * inbound.get(p, 0.0) for p in pages}
        rel = max(abs(cur[p] - prev.get(p, 0.0)) / cur[p] for p in pages)
        prev = cur
        if rel <= tol:
            return cur, step
    return prev, max_steps


def test_rank_until_converged_matches_plain_iteration(spark):
    rows = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e"), ("e", "e"), ("a", "b"), ("f", None)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    run = R.pagerank_edges(edges, "keep", 200, tolerance=1e-9)
    want, steps = python_keep_until(rows)
    got = {r["page"]: r["rank"] for r in run.ranks.collect()}
    assert abs(run.steps - steps) <= 1
    assert got.keys() == want.keys()
    for p in want:
        assert got[p] == pytest.approx(want[p], rel=1e-8)


def test_rank_until_converged_query_on_small_tables(spark, small_tables_dir):
    df = crawl_edges.rank_until_converged(spark, small_tables_dir)
    rows = [(r["src"], r["dst"]) for r in spark.read.parquet(f"{small_tables_dir}/link_edges.parquet").collect()]
    want, steps = python_keep_until(rows)
    got = df.collect()
    assert {r["page"] for r in got} == set(want)
    assert abs(got[0]["steps"] - steps) <= 1
    for r in got:
        assert r["rank"] == pytest.approx(want[r["page"]], rel=1e-7)


def test_rank_delta_between_crawls_joins_two_rankings(spark, small_tables_dir):
    from surfrank.operators import feed as FD
    from surfrank.plans import crawl_feed

    got = {r["page"]: r for r in crawl_feed.rank_delta_between_crawls(spark, small_tables_dir).collect()}
    feed = spark.read.parquet(f"{small_tables_dir}/adjacency_feed.parquet")

    def plain(adj):
        lists = {r["page"]: r["links"] for r in adj.collect()}
        pages = set(lists) | {t for ls in lists.values() for t in ls}
        ranks = {p: 1.0 for p in lists}
        for _ in range(10):
            inbound = collections.defaultdict(float)
            for s, ls in lists.items():
                for t in ls:
                    inbound[t] += ranks.get(s, 0.0) / len(ls)
            ranks = {p: 0.15000000000000002 + 0.85 * inbound.get(p, 0.0) for p in pages}
        return ranks

    before = plain(FD.current_adjacency(feed, crawl_feed.SNAPSHOT_AS_OF))
    after = plain(FD.current_adjacency(feed))
    assert set(got) == set(before) | set(after)
    for p, r in got.items():
        b, a = before.get(p), after.get(p)
        assert (r["before_rank"] is None) == (b is None)
        assert (r["after_rank"] is None) == (a is None)
        assert r["change"] == pytest.approx((a or 0.0) - (b or 0.0), abs=1e-9)
