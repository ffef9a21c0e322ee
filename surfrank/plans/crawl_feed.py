"""Jobs over the crawl feed (``adjacency_feed``) read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import feed as FD
from surfrank.operators import rank as R
from surfrank.operators import update as U
from surfrank.plans.sql_text import keep_steps_sql
from surfrank.plans.tables import adjacency_feed
from surfrank.session import new_run_dir, snapshot

# The moment feed_snapshot_as_of reconstructs, as an instant with its zone.
SNAPSHOT_AS_OF = "2026-03-16T00:00:00Z"


def feed_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The adjacency as it stood at ``as_of``: each page's newest crawl by then."""
    return FD.current_adjacency(adjacency_feed(spark, tables_dir), as_of)


def feed_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links added and removed between each page's two newest crawls."""
    return FD.link_changes(adjacency_feed(spark, tables_dir))


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each link of the feed appeared and when it vanished."""
    return FD.link_history(adjacency_feed(spark, tables_dir))


def rank_feed_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten keep-mode steps over the current adjacency of the feed."""
    current = FD.current_adjacency(adjacency_feed(spark, tables_dir))
    return R.pagerank(current.select("page", "links"), "keep", 10, unique_pages=True).ranks


def rank_delta_between_crawls(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Keep-mode ranks of the feed as it stood at ``as_of`` and as it stands now.

    One row per page ranked in either: ``before_rank`` (NULL if the page was
    not in the earlier graph), ``after_rank`` (NULL if it left the graph) and
    ``change``, the difference with a missing rank counted as 0.
    """
    feed = adjacency_feed(spark, tables_dir)
    before = R.pagerank(FD.current_adjacency(feed, as_of).select("page", "links"), "keep", 10, unique_pages=True)
    after = R.pagerank(FD.current_adjacency(feed).select("page", "links"), "keep", 10, unique_pages=True)
    both = before.ranks.select("page", F.col("rank").alias("before_rank")).join(
        after.ranks.select("page", F.col("rank").alias("after_rank")), "page", "full"
    )
    change = F.coalesce("after_rank", F.lit(0.0)) - F.coalesce("before_rank", F.lit(0.0))
    return both.select("page", "before_rank", "after_rank", change.alias("change"))


def rank_update(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Exact ranks of the current lists, from those saved at ``as_of`` and the crawls since then."""
    feed = adjacency_feed(spark, tables_dir)
    saved = U.update_ranks(spark, U.SavedRanks(), FD.current_adjacency(feed, as_of))
    since = feed.where(F.col("crawled_at") > F.lit(as_of).cast("timestamp"))
    return U.current_ranks(spark, U.update_ranks(spark, saved, FD.current_adjacency(since)))


def crawl_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages still to be fetched, written in order of rank, pages without a rank last."""
    waiting = FD.crawl_queue(adjacency_feed(spark, tables_dir), rank_feed_current(spark, tables_dir))
    in_order = waiting.orderBy(F.desc_nulls_last("rank"), "page")
    return snapshot(in_order, new_run_dir(spark, "crawl-queue"))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links whose target failed at its latest fetch, with the rank they pass on for nothing."""
    return FD.broken_links(adjacency_feed(spark, tables_dir), rank_feed_current(spark, tables_dir))


# --- result SQL (DuckDB) ---------------------------------------------------

_FEED_ROWS = """feed AS (
  SELECT DISTINCT feed_id, page, links, (crawled_at AT TIME ZONE 'UTC') AS crawled_at
  FROM adjacency_feed WHERE links IS NOT NULL)"""

FEED_SNAPSHOT_AS_OF_SQL = f"""WITH {_FEED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY crawled_at DESC, feed_id DESC) AS rn
  FROM feed WHERE crawled_at <= TIMESTAMP '2026-03-16 00:00:00')
SELECT page, links, crawled_at, feed_id FROM ranked WHERE rn = 1"""

CURRENT_ADJACENCY_SQL = f"""WITH {_FEED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY crawled_at DESC, feed_id DESC) AS rn FROM feed)
SELECT page, links, crawled_at, feed_id FROM ranked WHERE rn = 1"""

FEED_LINK_CHANGES_SQL = f"""WITH {_FEED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY crawled_at DESC, feed_id DESC) AS rn FROM feed),
a AS (SELECT * FROM ranked WHERE rn = 1),
b AS (SELECT * FROM ranked WHERE rn = 2)
SELECT a.page, b.crawled_at AS previous_at, a.crawled_at AS latest_at,
       list_sort(list_distinct(list_filter(a.links, lambda x: NOT list_contains(b.links, x)))) AS added,
       list_sort(list_distinct(list_filter(b.links, lambda x: NOT list_contains(a.links, x)))) AS removed
FROM a JOIN b USING (page)"""

RANK_FEED_CURRENT_SQL = f"""WITH {_FEED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY crawled_at DESC, feed_id DESC) AS rn FROM feed),
cur AS MATERIALIZED (SELECT page, links FROM ranked WHERE rn = 1),
ce AS MATERIALIZED (SELECT page AS src, unnest(links) AS dst, len(links)::DOUBLE AS n FROM cur),
universe AS MATERIALIZED (SELECT page FROM cur UNION SELECT dst FROM ce),
r0 AS (SELECT page, 1.0::DOUBLE AS rank FROM cur),
{keep_steps_sql(10)}
SELECT page, rank FROM r10"""

CRAWL_QUEUE_SQL = f"""WITH ranks AS ({RANK_FEED_CURRENT_SQL}), cur AS ({CURRENT_ADJACENCY_SQL}),
named AS (
  SELECT target AS page, count(DISTINCT page) AS linked_from
  FROM (SELECT page, unnest(links) AS target FROM cur) GROUP BY target),
tried AS (
  SELECT page, count(DISTINCT feed_id) AS failures, bool_or(links IS NOT NULL) AS fetched
  FROM adjacency_feed GROUP BY page)
SELECT page, rank, coalesce(linked_from, 0)::BIGINT AS linked_from, coalesce(failures, 0)::BIGINT AS failures
FROM named FULL JOIN tried USING (page) LEFT JOIN ranks USING (page)
WHERE NOT coalesce(fetched, false)"""

BROKEN_LINKS_SQL = f"""WITH ranks AS ({RANK_FEED_CURRENT_SQL}), cur AS ({CURRENT_ADJACENCY_SQL}),
fetches AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY fetched_at, feed_id) AS i
  FROM (SELECT DISTINCT feed_id, page, links IS NULL AS failed, crawled_at AT TIME ZONE 'UTC' AS fetched_at FROM adjacency_feed)),
ends AS (SELECT page, coalesce(max(i) FILTER (NOT failed), 0) AS ok, max(i) AS latest FROM fetches GROUP BY page),
broken AS (SELECT f.page, f.fetched_at FROM ends e JOIN fetches f ON f.page = e.page AND f.i = e.ok + 1 WHERE e.latest > e.ok),
named AS (SELECT page, len(links) AS n, unnest(links) AS target FROM cur)
SELECT n.page, n.target, count(*)::BIGINT AS times, any_value(b.fetched_at) AS broken_since,
       any_value(r.rank) * count(*) / any_value(n.n) AS passed_rank
FROM named n JOIN broken b ON b.page = n.target JOIN ranks r ON r.page = n.page GROUP BY n.page, n.target"""

LINK_HISTORY_SQL = """WITH counted AS (
  SELECT page, crawled_at AT TIME ZONE 'UTC' AS fetched, arg_max(links, feed_id) AS links
  FROM adjacency_feed WHERE links IS NOT NULL GROUP BY page, crawled_at),
crawls AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY fetched) AS i,
         lead(fetched) OVER (PARTITION BY page ORDER BY fetched) AS next_fetched
  FROM counted),
named AS (SELECT page, fetched, next_fetched, i, unnest(list_distinct(links)) AS target FROM crawls),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY page, target ORDER BY i) AS run FROM named)
SELECT page, target, min(fetched) AS appeared_at, last(next_fetched ORDER BY i) AS gone_at, count(*)::BIGINT AS crawls
FROM runs GROUP BY page, target, run"""
