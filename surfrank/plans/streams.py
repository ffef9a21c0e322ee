"""Streaming jobs run over the tables read as streams.

Each function streams one table's files through its streaming job into a
fresh folder under the shared checkpoint directory, processes everything
available (``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surfrank.plans.adjacency_text import BUILD_GRAPH_SQL
from surfrank.plans.crawl_edges import FROM_EDGES_SQL
from surfrank.plans.crawl_feed import CURRENT_ADJACENCY_SQL
from surfrank.session import new_run_dir
from surfrank.streaming import jobs as SJ
from surfrank.streaming.common import table_stream


def stream_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl feed appended to a history table once per record."""
    out = new_run_dir(spark, "feed-history")
    SJ.feed_history_stream(table_stream(spark, tables_dir, "adjacency_feed"), out)
    return SJ.read_feed_history(spark, out)


def stream_adjacency_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current adjacency kept up to date from the crawl feed."""
    out = new_run_dir(spark, "adjacency-upsert")
    SJ.adjacency_upsert_stream(table_stream(spark, tables_dir, "adjacency_feed"), out)
    return SJ.read_current_adjacency(spark, out)


def stream_build_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial ranking state built from arriving adjacency text."""
    out = new_run_dir(spark, "stream-build")
    SJ.build_graph_stream(table_stream(spark, tables_dir, "link_lines").select("value"), out)
    return SJ.read_built_state(spark, out)


def stream_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running in-link counts and latest sighting per target."""
    out = new_run_dir(spark, "stream-in-degree")
    SJ.in_degree_stream(table_stream(spark, tables_dir, "link_edges"), out)
    return SJ.read_in_degree(spark, out)


def stream_links_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and distinct targets per hour of crawl time."""
    out = new_run_dir(spark, "links-per-hour")
    SJ.links_per_hour_stream(table_stream(spark, tables_dir, "link_edges"), out)
    return SJ.read_links_per_hour(spark, out)


def stream_edges_to_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One link list per source, kept from the edge table read as a stream."""
    out = new_run_dir(spark, "stream-adjacency")
    SJ.edges_to_adjacency_stream(table_stream(spark, tables_dir, "link_edges"), out)
    return SJ.read_stream_adjacency(spark, out)


def stream_rank_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep-mode ranks of the current adjacency, refreshed per micro-batch."""
    out = new_run_dir(spark, "rank-refresh")
    SJ.rank_refresh_stream(table_stream(spark, tables_dir, "adjacency_feed"), out)
    return SJ.read_refreshed_ranks(spark, out)


def stream_host_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each web host stopped answering and when it answered again."""
    out = new_run_dir(spark, "host-outages")
    SJ.host_outages_stream(table_stream(spark, tables_dir, "adjacency_feed"), out)
    return SJ.read_host_outages(spark, out)


# --- result SQL (DuckDB) ---------------------------------------------------
# A stream's final table equals the batch query over the whole table.

STREAM_FEED_DEDUP_SQL = """
SELECT DISTINCT feed_id, page, links, (crawled_at AT TIME ZONE 'UTC') AS crawled_at FROM adjacency_feed"""

STREAM_ADJACENCY_UPSERT_SQL = CURRENT_ADJACENCY_SQL

STREAM_BUILD_GRAPH_SQL = BUILD_GRAPH_SQL

STREAM_IN_DEGREE_SQL = """
SELECT dst AS page, count(*)::BIGINT AS in_links, max(seen_at AT TIME ZONE 'UTC') AS last_seen
FROM link_edges WHERE dst IS NOT NULL GROUP BY dst"""

STREAM_LINKS_PER_HOUR_SQL = """
SELECT date_trunc('hour', seen_at AT TIME ZONE 'UTC') AS hour_start, count(*)::BIGINT AS links,
       count(DISTINCT dst)::BIGINT AS targets
FROM link_edges GROUP BY 1"""

STREAM_EDGES_TO_ADJACENCY_SQL = FROM_EDGES_SQL

STREAM_HOST_OUTAGES_SQL = """WITH fetches AS (
  SELECT DISTINCT feed_id, page, crawled_at AT TIME ZONE 'UTC' AS fetched, links IS NULL AS failed,
         lower(regexp_extract(page, '(?s)://([^/?]*)', 1)) AS host
  FROM adjacency_feed WHERE strpos(page, '://') > 0),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY fetched, feed_id) AS i,
         row_number() OVER (PARTITION BY host, failed ORDER BY fetched, feed_id) AS j,
         lead(fetched) OVER (PARTITION BY host ORDER BY fetched, feed_id) AS next_fetched
  FROM fetches)
SELECT host, first(feed_id ORDER BY i) AS first_feed_id, min(fetched) AS started_at, last(next_fetched ORDER BY i) AS ended_at,
       count(*)::BIGINT AS fetches, count(DISTINCT page)::BIGINT AS pages
FROM ordered WHERE failed GROUP BY host, i - j"""
