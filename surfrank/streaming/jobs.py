"""Streaming jobs over crawl output arriving over time.

Each ``*_stream`` function drives a streaming DataFrame into an output
folder with its checkpoint inside it (``<out>/_checkpoint*``), processes
what is available and returns; calling it again with the same folder after a
stop continues where the last committed micro-batch ended.  The matching
``read_*`` function returns the table as it stands.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import feed as FD
from surfrank.operators import rank as R
from surfrank.sources import adjacency as A
from surfrank.sources import state as S
from surfrank.sources.files import literal, path_exists
from surfrank.streaming.common import append_to_files, merge_stream, read_merged, saved_parts

FEED_SCHEMA = "feed_id bigint, page string, links array<string>, crawled_at timestamp"
FETCH_SCHEMA = "feed_id bigint, host string, page string, crawled_at timestamp, failed boolean"
OUTAGE_SCHEMA = "host string, first_feed_id bigint, started_at timestamp, ended_at timestamp, fetches bigint, pages bigint"
CURRENT_SCHEMA = "page string, links array<string>, crawled_at timestamp, feed_id bigint"


# --- crawl feed history ----------------------------------------------------


def feed_history_stream(feed: DataFrame, out: str) -> None:
    """Append every record once to ``<out>/history``, dropping repeated deliveries.

    The seen ``feed_id`` values live in the state store, so a repeat is
    dropped even when its first delivery came in an earlier micro-batch.
    """
    deduped = feed.dropDuplicates(["feed_id"])
    append_to_files(deduped, f"{out}/history", f"{out}/_checkpoint")


def read_feed_history(spark: SparkSession, out: str) -> DataFrame:
    if not path_exists(spark, f"{out}/history"):
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(literal(f"{out}/history"))


# --- current adjacency from the feed ---------------------------------------


def adjacency_upsert_stream(feed: DataFrame, out: str) -> None:
    """Merge each micro-batch's newest successful crawl per page into ``<out>/current``.

    The newest crawl of a page wins whatever the order of arrival, so late
    rows and repeated deliveries leave the table unchanged.
    """
    crawls = feed.select("feed_id", "page", "links", "crawled_at")
    merge_stream(crawls, f"{out}/current", f"{out}/_checkpoint", FD.current_adjacency, FD.current_adjacency)


def read_current_adjacency(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, f"{out}/current", CURRENT_SCHEMA, FD.current_adjacency)


# --- initial state from arriving adjacency text ----------------------------


def build_graph_stream(lines: DataFrame, out: str) -> None:
    """Append the state line of every good line to ``<out>/state``; bad ones to ``<out>/rejects``.

    Two file sinks over the same input, each with its own checkpoint, so
    each output is exactly-once on its own.
    """
    state = S.state_lines(A.parse_adjacency_lines(lines).select("page", F.lit(1.0).alias("rank"), "links"))
    append_to_files(state, f"{out}/state", f"{out}/_checkpoint_state", fmt="text")
    rejects = A.validate_adjacency_lines(lines)
    append_to_files(rejects, f"{out}/rejects", f"{out}/_checkpoint_rejects", fmt="json")


def read_built_state(spark: SparkSession, out: str) -> DataFrame:
    return S.parse_state_lines(A.read_lines(spark, literal(f"{out}/state")))


# --- in-degree and latest sighting ------------------------------------------


def in_degree_stream(edges: DataFrame, out: str) -> None:
    """Running in-link counts and latest sighting per target.

    The counts live in the state store; each micro-batch brings the new
    totals of the targets it touched.  Totals only grow, so the greatest
    total of a target is the current one.
    """
    running = (
        edges.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count("*").alias("in_links"), F.max("seen_at").alias("last_seen"))
    )
    merge_stream(running, f"{out}/current", f"{out}/_checkpoint", lambda b: b, _latest_totals, output_mode="update")


def _latest_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("page").agg(F.max("in_links").alias("in_links"), F.max("last_seen").alias("last_seen"))


def read_in_degree(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, f"{out}/current", "page string, in_links bigint, last_seen timestamp", _latest_totals)


# --- links per hour ----------------------------------------------------------


def links_per_hour_stream(edges: DataFrame, out: str) -> None:
    """Per-hour link counts and distinct targets, late rows included.

    No watermark: a row counts in its own hour however late it arrives.  The
    table kept in ``<out>/current`` has one row for each hour and target.
    """
    # Windows aligned to the epoch are UTC hours whatever the session zone.
    hour = F.window("seen_at", "1 hour").start.alias("hour_start")
    merge_stream(
        edges.select(hour, "dst", F.lit(1).cast("long").alias("links")),
        f"{out}/current",
        f"{out}/_checkpoint",
        _links_by_target,
        _links_by_target,
    )


def _links_by_target(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "dst").agg(F.sum("links").alias("links"))


def read_links_per_hour(spark: SparkSession, out: str) -> DataFrame:
    rows = read_merged(spark, f"{out}/current", "hour_start timestamp, dst string, links bigint", _links_by_target)
    return rows.groupBy("hour_start").agg(F.sum("links").alias("links"), F.count("dst").alias("targets"))


# --- adjacency from arriving edges ------------------------------------------


def edges_to_adjacency_stream(edges: DataFrame, out: str) -> None:
    """Merge each micro-batch's new links into one list per source in ``<out>/current``."""
    merge_stream(
        edges.where(F.col("dst").isNotNull()).select("src", "dst"),
        f"{out}/current",
        f"{out}/_checkpoint",
        lambda b: b.groupBy(F.col("src").alias("page")).agg(F.collect_list("dst").alias("links")),
        _joined_lists,
    )


def _joined_lists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("page").agg(F.flatten(F.collect_list("links")).alias("links"))


def read_stream_adjacency(spark: SparkSession, out: str) -> DataFrame:
    lists = read_merged(spark, f"{out}/current", "page string, links array<string>", _joined_lists)
    return lists.select("page", "links", F.array_size("links").cast("int").alias("out_degree"))


# --- outages of hosts --------------------------------------------------------


def host_outages_stream(feed: DataFrame, out: str) -> None:
    """Report the outages of all hosts anew after each micro-batch, lasting ones included.

    Every fetch is kept once in ``<out>/fetches``, so a late row lengthens,
    splits or joins outages that were reported before it came.
    """
    spark = feed.sparkSession

    def report(batch_id: int) -> None:
        fetches = read_merged(spark, f"{out}/fetches", FETCH_SCHEMA, _once)
        FD.host_outages(fetches).write.parquet(f"{out}/outages/upto={batch_id}-{uuid.uuid4().hex}")

    crawls = feed.select("feed_id", "page", "links", "crawled_at")
    merge_stream(crawls, f"{out}/fetches", f"{out}/_checkpoint", FD.fetches_by_host, _once, after=report)


def _once(fetches: DataFrame) -> DataFrame:
    return fetches.dropDuplicates(["feed_id"])


def read_host_outages(spark: SparkSession, out: str) -> DataFrame:
    """The outages reported after the newest micro-batch; empty if there was none."""
    _, newest = saved_parts(spark, f"{out}/outages")
    return spark.read.schema(OUTAGE_SCHEMA).parquet(*map(literal, newest)) if newest else spark.createDataFrame([], OUTAGE_SCHEMA)


# --- ranks refreshed per micro-batch ----------------------------------------


def rank_refresh_stream(feed: DataFrame, out: str, max_steps: int = 10, tolerance: float = 1e-6) -> None:
    """After each micro-batch, update the current adjacency and re-rank it.

    The ranking warm-starts from the ranks saved after the previous batch
    (pages new to the graph start at 1.0) and runs keep-mode steps until no
    rank moves by more than ``tolerance`` of itself, at most ``max_steps``.
    The ranks after batch ``n`` are saved under ``<out>/ranks/upto=<n>-<attempt>``.
    """
    spark = feed.sparkSession

    def refresh(batch_id: int) -> None:
        run = R.pagerank(
            read_current_adjacency(spark, out).select("page", "links"),
            "keep",
            max_steps,
            unique_pages=True,
            initial=read_refreshed_ranks(spark, out, before=batch_id) if batch_id else None,
            tolerance=tolerance,
        )
        run.ranks.write.parquet(f"{out}/ranks/upto={batch_id}-{uuid.uuid4().hex}")

    crawls = feed.select("feed_id", "page", "links", "crawled_at")
    merge_stream(crawls, f"{out}/current", f"{out}/_checkpoint", FD.current_adjacency, FD.current_adjacency, after=refresh)


def read_refreshed_ranks(spark: SparkSession, out: str, before: float = math.inf) -> DataFrame:
    """Ranks after the newest refreshed batch (ahead of batch ``before`` if given); empty if none."""
    _, newest = saved_parts(spark, f"{out}/ranks", before)
    ranks = spark.read.schema("page string, rank double")
    return ranks.parquet(*map(literal, newest)) if newest else spark.createDataFrame([], "page string, rank double")
