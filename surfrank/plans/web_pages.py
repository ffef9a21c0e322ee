"""Jobs over crawled web pages (``pages``: ``page_id, url, html``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import rank as R
from surfrank.plans.tables import load
from surfrank.session import new_run_dir, snapshot
from surfrank.sources.html import html_adjacency


def rank_html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten keep-mode steps over the links found in the pages' HTML, with each page's in-links."""
    lists = snapshot(html_adjacency(load(spark, tables_dir, "pages")), new_run_dir(spark, "html-links"))
    named = lists.select(F.explode("links").alias("page")).groupBy("page").agg(F.count("*").alias("in_links"))
    ranks = R.pagerank(lists, "keep", 10, unique_pages=True).ranks
    return ranks.join(named, "page", "left").select("page", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"), "rank")
