"""Streaming jobs give the batch answer whatever the micro-batches and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from surfrank.operators import feed as FD
from surfrank.operators import graph as G
from surfrank.plans import streams
from surfrank.streaming import common
from surfrank.streaming import jobs as SJ
from surfrank.streaming.common import file_stream

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


FEED = [
    (1, "a", ["b", "c"], ts(1)),
    (2, "b", ["a"], ts(2)),
    (3, "a", ["c"], ts(5)),
    (3, "a", ["c"], ts(5)),  # a repeated delivery of record 3
    (4, "c", None, ts(6)),  # a failed fetch
    (5, "a", ["b", "b", "a"], ts(3)),  # arrives late, older than record 3
    (6, "c", [], ts(7)),
    (7, "b", ["c"], ts(2)),  # same crawl time as record 2, greater id
    (3, "a", ["c"], ts(5)),  # record 3 delivered again, in a later batch
]

EDGES = [
    ("a", "b", ts(1.2)),
    ("a", "b", ts(1.5)),
    ("b", None, ts(1.7)),
    ("b", "c", ts(2.1)),
    ("c", "a", ts(0.5)),  # late
    ("a", "c", ts(-300)),  # far before the others
    ("c", "c", ts(2.9)),
    ("a", "b", ts(2.2)),
]


def write_parts(spark, rows, schema, folder, parts):
    """Write ``rows`` as ``parts`` files, in order, one per future micro-batch."""
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step : (i + 1) * step]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


FEED_SCHEMA = "feed_id bigint, page string, links array<string>, crawled_at timestamp"
EDGE_SCHEMA = "src string, dst string, seen_at timestamp"


def run_in_two_deliveries(spark, scratch_dir, data, schema, job):
    """Deliver the first half, run, deliver the rest, run again (a restart)."""
    src = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    half = len(data) // 2
    write_parts(spark, data[:half], schema, os.path.join(src, "first"), 2)
    job(file_stream(spark, src + "/*/*", "parquet", spark.createDataFrame([], schema).schema, files_per_batch=1), out)
    write_parts(spark, data[half:], schema, os.path.join(src, "second"), 3)
    job(file_stream(spark, src + "/*/*", "parquet", spark.createDataFrame([], schema).schema, files_per_batch=1), out)
    return out


def test_feed_dedup(spark, scratch_dir):
    out = run_in_two_deliveries(spark, scratch_dir, FEED, FEED_SCHEMA, SJ.feed_history_stream)
    got = rows(SJ.read_feed_history(spark, out))
    assert [r[0] for r in got] == [1, 2, 3, 4, 5, 6, 7]


def test_adjacency_upsert(spark, scratch_dir):
    out = run_in_two_deliveries(spark, scratch_dir, FEED, FEED_SCHEMA, SJ.adjacency_upsert_stream)
    want = rows(FD.current_adjacency(spark.createDataFrame(FEED, FEED_SCHEMA)))
    assert rows(SJ.read_current_adjacency(spark, out)) == want
    assert want == [("a", ["c"], ts(5), 3), ("b", ["c"], ts(2), 7), ("c", [], ts(7), 6)]


def test_in_degree(spark, scratch_dir):
    out = run_in_two_deliveries(spark, scratch_dir, EDGES, EDGE_SCHEMA, SJ.in_degree_stream)
    got = rows(SJ.read_in_degree(spark, out))
    assert got == [("a", 1, ts(0.5)), ("b", 3, ts(2.2)), ("c", 3, ts(2.9))]


def test_links_per_hour(spark, scratch_dir):
    out = run_in_two_deliveries(spark, scratch_dir, EDGES, EDGE_SCHEMA, SJ.links_per_hour_stream)
    got = rows(SJ.read_links_per_hour(spark, out))
    assert got == [
        (ts(-300), 1, 1),
        (ts(0), 1, 1),
        (ts(1), 3, 1),
        (ts(2), 3, 2),
    ]


def test_edges_to_adjacency(spark, scratch_dir):
    out = run_in_two_deliveries(spark, scratch_dir, EDGES, EDGE_SCHEMA, SJ.edges_to_adjacency_stream)
    got = [(p, sorted(l), n) for p, l, n in rows(SJ.read_stream_adjacency(spark, out))]
    want = [(p, sorted(l), n) for p, l, n in rows(G.from_edges(spark.createDataFrame(EDGES, EDGE_SCHEMA)))]
    assert got == want


def test_build_graph_stream(spark, scratch_dir):
    lines = [("A\tB,C",), ("B\tC",), ("bad",), ("A\tB,C",), ("C\tA",), ("",)]
    out = run_in_two_deliveries(spark, scratch_dir, lines, "value string", SJ.build_graph_stream)
    got = rows(SJ.read_built_state(spark, out))
    assert got == [("A", 1.0, ["B", "C"]), ("A", 1.0, ["B", "C"]), ("B", 1.0, ["C"]), ("C", 1.0, ["A"])]


def refreshed_ranks(batches):
    """Ranks after the last batch, each ranking started from the one before."""
    current, ranks = {}, {}
    for batch in batches:
        for feed_id, page, links, at in batch:
            if links is not None and (page not in current or (at, feed_id) > current[page][0]):
                current[page] = ((at, feed_id), links)
        lists = {page: links for page, (_, links) in current.items()}
        pages = set(lists).union(*lists.values())
        old = {p: ranks.get(p, 1.0) if p in lists else 0.0 for p in pages}
        for _ in range(10):
            ranks = {p: 0.15 + 0.85 * sum(old[s] * x.count(p) / len(x) for s, x in lists.items() if x) for p in pages}
            moved = max(abs(ranks[p] - old[p]) / ranks[p] for p in pages)
            old = ranks
            if moved <= 1e-6:
                break
    return ranks


def test_rank_refresh_warm_starts(spark, scratch_dir):
    out = run_in_two_deliveries(spark, scratch_dir, FEED, FEED_SCHEMA, SJ.rank_refresh_stream)
    got = {r["page"]: r["rank"] for r in SJ.read_refreshed_ranks(spark, out).collect()}
    assert got == pytest.approx(refreshed_ranks([FEED[0:2], FEED[2:4], FEED[4:6], FEED[6:8], FEED[8:]]), rel=1e-9)


def test_streams_read_a_table_of_many_files(spark, scratch_dir, small_tables_dir):
    for name in ("adjacency_feed", "link_edges", "link_lines"):
        table = spark.read.parquet(f"{small_tables_dir}/{name}.parquet")
        table.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    jobs = (
        streams.stream_adjacency_upsert,
        streams.stream_build_graph,
        streams.stream_edges_to_adjacency,
        streams.stream_feed_dedup,
        streams.stream_in_degree,
        streams.stream_links_per_hour,
        streams.stream_rank_refresh,
    )
    for job in jobs:
        one, many = job(spark, small_tables_dir), job(spark, scratch_dir)
        if "links" in one.columns and job is streams.stream_edges_to_adjacency:
            one, many = (df.withColumn("links", F.array_sort("links")) for df in (one, many))
        if job is streams.stream_rank_refresh:
            one, many = (df.select("page", F.round("rank", 3)) for df in (one, many))
        assert one.count() > 0
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty(), job.__name__


def test_host_outages(spark, scratch_dir, monkeypatch):
    """Late rows split and join outages; blocks of two fetches give what one block gives."""
    monkeypatch.setattr(FD, "BLOCK", 2)
    up, a, b = ["x"], "http://H.test/a", "http://h.test/b"
    feed = [(1, a, None, ts(1)), (2, b, None, ts(2)), (3, a, None, ts(4)), (4, b, None, ts(5)), (5, a, None, ts(6)), (6, a, up, ts(7))]
    late = [(7, b, up, ts(3)), (3, a, None, ts(4)), (8, a, None, ts(8)), (9, "no host", None, ts(9)), (10, "http://i.test", up, ts(1))]
    out = run_in_two_deliveries(spark, scratch_dir, feed + late, FEED_SCHEMA, SJ.host_outages_stream)
    assert rows(SJ.read_host_outages(spark, out).fillna(0).orderBy("first_feed_id").drop("ended_at")) == [
        ("h.test", 1, ts(1), 2, 2), ("h.test", 3, ts(4), 3, 2), ("h.test", 8, ts(8), 1, 1)
    ]
    assert [r.ended_at for r in SJ.read_host_outages(spark, out).orderBy("started_at").collect()] == [ts(3), ts(7), None]


def test_merged_tables(spark, scratch_dir, monkeypatch):
    """Batches are merged into the table; one that runs again afterwards changes nothing."""
    monkeypatch.setattr(common, "MERGE_EVERY", 2)
    for job, read, data, schema in (
        (SJ.edges_to_adjacency_stream, SJ.read_stream_adjacency, EDGES, EDGE_SCHEMA),
        (SJ.in_degree_stream, SJ.read_in_degree, EDGES, EDGE_SCHEMA),
        (SJ.links_per_hour_stream, SJ.read_links_per_hour, EDGES, EDGE_SCHEMA),
        (SJ.adjacency_upsert_stream, SJ.read_current_adjacency, FEED, FEED_SCHEMA),
    ):
        folder = os.path.join(scratch_dir, job.__name__)
        out = run_in_two_deliveries(spark, folder, data, schema, job)
        table = f"{out}/current"
        merged, parts = common.saved_parts(spark, table)
        assert merged == 3 and len(parts) == 2
        assert len(os.listdir(table)) < 9  # replaced folders of the same run are gone
        before = rows(read(spark, out))
        for part in parts:  # batches 3 and 4 once more
            number = part.rsplit("=", 1)[1].split("-")[0]
            spark.read.parquet(part).write.parquet(f"{table}/batch={number}-again")
        assert rows(read(spark, out)) == before
        whole = os.path.join(folder, "whole")
        job(file_stream(spark, f"{folder}/in/*/*", "parquet", spark.createDataFrame([], schema).schema), whole)
        in_order = [tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in before]
        assert in_order == [tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in rows(read(spark, whole))]


def test_tables_of_empty_streams(spark, scratch_dir):
    for read in (SJ.read_feed_history, SJ.read_refreshed_ranks, SJ.read_in_degree):
        assert read(spark, os.path.join(scratch_dir, "nothing")).count() == 0
