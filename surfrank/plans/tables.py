"""Loading the crawl tables that the plans run on.

Each table is one Parquet file or folder named after it inside a tables
folder given by the caller:

``link_lines``      adjacency text, one line per row (``value``)
``state_lines``     a saved ranking state, one line per row (``value``)
``link_edges``      crawled links ``src, dst, anchor, seen_at``
``adjacency_feed``  crawl results ``feed_id, page, links, crawled_at``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; columns are pruned and filters pushed down by Spark."""
    return spark.read.parquet(table_path(tables_dir, name))


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "link_lines").select("value")


def state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "state_lines").select("value")


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "link_edges")


def adjacency_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "adjacency_feed")
