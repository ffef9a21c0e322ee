"""Crawl-feed operators: current and past adjacency, and link churn.

A feed row ``(feed_id, page, links, crawled_at)`` is one delivered crawl
result.  ``links`` is NULL when the fetch failed; such rows never replace a
page's list.  A record may be delivered twice (identical rows, same
``feed_id``), and rows may arrive late; every choice here is made on
``(crawled_at, feed_id)``, never on arrival order, and repeated deliveries
carry the same key, so neither changes a result.

"Newest" means the greatest ``crawled_at``, ties by the greatest ``feed_id``.
The choices are aggregations with ``max`` over a struct led by that key, so
they run with partial aggregation and a page crawled very often does not
gather its crawls in one task.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.functions.text import host_of
from surfrank.operators.report import with_positions
from surfrank.session import new_run_dir, snapshot


def _newest(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("crawled_at", "feed_id", "links")).alias("_b")
    return rows.groupBy("page").agg(best).select(
        "page",
        F.col("_b.links").alias("links"),
        F.col("_b.crawled_at").alias("crawled_at"),
        F.col("_b.feed_id").alias("feed_id"),
    )


def successful(feed: DataFrame) -> DataFrame:
    """Feed rows of fetches that succeeded (an empty list is a success)."""
    return feed.where(F.col("links").isNotNull())


def _instant(as_of) -> F.Column:
    """A timestamp literal; give text with a zone (``...Z``) to be independent of the session zone."""
    return F.lit(as_of).cast("timestamp")


def current_adjacency(feed: DataFrame, as_of=None) -> DataFrame:
    """One row per page from its newest successful crawl (at or before ``as_of``).

    Columns ``page, links, crawled_at, feed_id``.  An empty list is a valid
    current list.
    """
    rows = successful(feed)
    if as_of is not None:
        rows = rows.where(F.col("crawled_at") <= _instant(as_of))
    return _newest(rows)


def link_changes(feed: DataFrame, as_of: Optional[str] = None) -> DataFrame:
    """Out-links added and removed between each page's two newest successful crawls.

    The newest crawl is found by one aggregation; the one before it by a
    second aggregation over the crawls strictly older than the newest (so a
    repeated delivery of the newest is not mistaken for an earlier crawl).
    ``added`` and ``removed`` hold distinct targets, sorted on UTF-8 bytes.
    """
    rows = successful(feed)
    if as_of is not None:
        rows = rows.where(F.col("crawled_at") <= _instant(as_of))
    rows = rows.select("page", "feed_id", "crawled_at", "links")
    latest = _newest(rows).select(
        "page",
        F.col("links").alias("latest_links"),
        F.col("crawled_at").alias("latest_at"),
        F.col("feed_id").alias("latest_id"),
    )
    older = rows.join(latest, "page").where(
        F.struct("crawled_at", "feed_id") < F.struct("latest_at", "latest_id")
    )
    previous = _newest(older.select("page", "feed_id", "crawled_at", "links")).select(
        "page", F.col("links").alias("previous_links"), F.col("crawled_at").alias("previous_at")
    )
    both = latest.join(previous, "page")
    return both.select(
        "page",
        "previous_at",
        "latest_at",
        F.array_sort(F.array_except("latest_links", "previous_links")).alias("added"),
        F.array_sort(F.array_except("previous_links", "latest_links")).alias("removed"),
    )


def link_history(feed: DataFrame) -> DataFrame:
    """``page, target, appeared_at, gone_at, crawls``: when each link appeared and vanished.

    One row for each unbroken run of ``crawls`` successful crawls of the page
    that name the target.  ``gone_at`` is the time of the next crawl, which
    does not name it, or NULL.  Of crawls at one time the one with the
    greatest ``feed_id`` counts.

    All crawls are numbered by page and time, so each meets the one before and
    the one after it by number, however often its page was crawled.  Only
    links that appear or vanish there go any further.
    """
    rows = successful(feed).groupBy("page", "crawled_at").agg(F.max(F.struct("feed_id", "links")).getField("links").alias("links"))
    numbered = with_positions(rows, ["page", "crawled_at"])
    crawls = snapshot(numbered, f"{new_run_dir(feed.sparkSession, 'history')}/crawls")
    before = crawls.select("page", (F.col("position") + 1).alias("position"), F.col("links").alias("before"))
    after = crawls.select("page", (F.col("position") - 1).alias("position"), F.col("links").alias("after"), F.col("crawled_at").alias("next_at"))
    met = crawls.join(before, ["page", "position"], "left").join(after, ["page", "position"], "left")

    none = F.array().cast("array<string>")
    came = F.array_except("links", F.coalesce("before", none))
    went = F.array_except("links", F.coalesce("after", none))
    first = met.select("page", F.explode(came).alias("target"), "position", F.lit(False).alias("last"), F.col("crawled_at").alias("at"))
    last = met.select("page", F.explode(went).alias("target"), "position", F.lit(True).alias("last"), F.col("next_at").alias("at"))
    order = Window.partitionBy("page", "target").orderBy("position", "last")  # a run's last crawl follows its first
    runs = first.unionByName(last).select(
        "page",
        "target",
        "last",
        F.col("at").alias("appeared_at"),
        F.lead("at").over(order).alias("gone_at"),
        (F.lead("position").over(order) - F.col("position") + 1).alias("crawls"),
    )
    return runs.where("not last").drop("last")


BLOCK = 1_000_000  # fetches of one host that are followed in one task


def fetches_by_host(feed: DataFrame) -> DataFrame:
    """``feed_id, host, page, crawled_at, failed``, once for each record whose page has a host."""
    rows = feed.select("feed_id", host_of("page").alias("host"), "page", "crawled_at", F.col("links").isNull().alias("failed"))
    return rows.where(F.col("host").isNotNull()).dropDuplicates(["feed_id"])


def host_outages(fetches: DataFrame) -> DataFrame:
    """``host, first_feed_id, started_at, ended_at, fetches, pages``: unbroken runs of failed fetches.

    ``fetches`` is a result of :func:`fetches_by_host`.  A host's fetches are
    ordered by time, then ``feed_id``; ``ended_at`` is the time of the next
    one after the run, NULL while the outage lasts.

    All fetches are numbered in that order, so each meets the one before and
    after it by number.  A failed fetch belongs to the last outage that began
    at or before it: in its own block of numbers, or else in an earlier one.
    """
    numbered = with_positions(fetches, ["host", "crawled_at", "feed_id"])
    near = numbered.select("host", "position", "crawled_at", "failed")
    before = near.select("host", (F.col("position") + 1).alias("position"), F.col("failed").alias("down"))
    after = near.select("host", (F.col("position") - 1).alias("position"), F.col("crawled_at").alias("next_at"))
    failed = numbered.where("failed").join(before, ["host", "position"], "left").join(after, ["host", "position"], "left")
    starts = F.when(~F.coalesce("down", F.lit(False)), F.col("position"))
    failed = failed.withColumn("start", starts).withColumn("block", F.floor(F.col("position") / BLOCK))

    blocks = failed.groupBy("host", "block").agg(F.max("start").alias("latest"))
    earlier = Window.partitionBy("host").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("host", "block", F.max("latest").over(earlier).alias("carried"))
    within = Window.partitionBy("host", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    runs = failed.withColumn("begun", F.max("start").over(within)).join(blocks, ["host", "block"])
    return (
        runs.groupBy("host", F.coalesce("begun", "carried").alias("begun"))
        .agg(
            F.min(F.struct("position", "feed_id", "crawled_at")).alias("first"),
            F.max(F.struct("position", "next_at")).alias("last"),
            F.count("*").alias("fetches"),
            F.count_distinct("page").alias("pages"),
        )
        .select("host", F.col("first.feed_id").alias("first_feed_id"), F.col("first.crawled_at").alias("started_at"), F.col("last.next_at").alias("ended_at"), "fetches", "pages")
    )


def crawl_queue(feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """``page, rank, linked_from, failures`` of the pages that were never fetched.

    These are the targets of current lists and the pages tried in vain.
    ``ranks`` holds ``(page, rank)`` of the current lists; a page that no
    current list names has no rank.
    """
    links = current_adjacency(feed).select(F.explode(F.array_distinct("links")).alias("page"))
    named = links.groupBy("page").agg(F.count("*").alias("linked_from"))
    deliveries = feed.select("page", "feed_id", F.col("links").isNotNull().alias("ok")).distinct()
    tried = deliveries.groupBy("page").agg(F.max("ok").alias("fetched"), F.count("*").alias("failures"))
    waiting = named.join(tried, "page", "full").where(~F.coalesce("fetched", F.lit(False)))
    return waiting.join(ranks, "page", "left").select(
        "page",
        "rank",
        F.coalesce("linked_from", F.lit(0)).cast("long").alias("linked_from"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )


def broken_pages(feed: DataFrame) -> DataFrame:
    """``page, broken_since`` of the pages whose latest fetch failed.

    ``broken_since`` is the time of the first failure after the last success,
    or of the first fetch if none succeeded.
    """
    at = F.struct("crawled_at", "feed_id")
    failed = F.col("links").isNull()
    state = feed.groupBy("page").agg(F.max(F.when(~failed, at)).alias("last_ok"), F.max(F.when(failed, at)).alias("last_bad"))
    state = state.where(F.col("last_bad").isNotNull() & (F.col("last_ok").isNull() | (F.col("last_bad") > F.col("last_ok"))))
    misses = feed.where(failed).select("page", "crawled_at", at.alias("at")).join(state, "page")
    misses = misses.where(F.col("last_ok").isNull() | (F.col("at") > F.col("last_ok")))
    return misses.groupBy("page").agg(F.min("crawled_at").alias("broken_since"))


def broken_links(feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """``page, target, times, broken_since, passed_rank`` of current links to broken pages.

    ``passed_rank`` is what the page's ``times`` links to the target pass on
    of its rank.  Links are narrowed to broken targets before they are
    counted, so only those are shuffled by page.
    """
    broken = broken_pages(feed).withColumnRenamed("page", "target")
    current = current_adjacency(feed).where(F.size("links") > 0)
    links = current.select("page", F.size("links").alias("n"), F.explode("links").alias("target"))
    counted = links.join(broken, "target").groupBy("page", "target", "n", "broken_since").agg(F.count("*").alias("times"))
    passed = F.col("rank") * F.col("times") / F.col("n")
    return counted.join(ranks, "page").select("page", "target", "times", "broken_since", passed.alias("passed_rank"))
