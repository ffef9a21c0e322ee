"""Table-level steps of link ranking, each a DataFrame-to-DataFrame function.

The graph is a directed multigraph held as adjacency rows
``(page, links ARRAY<STRING>)``.  Repeated links and self-links are ordinary
links: they count in the out-degree and each receives a share.  A page exists
because it heads a row or is named as a link target.

A *state* adds a ``rank DOUBLE`` to each adjacency row; ``links`` is NULL for a
page that holds no list.  One page may appear on several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def init_ranks(adjacency: DataFrame, value: float = 1.0) -> DataFrame:
    """Every adjacency row becomes a state row with the starting rank."""
    return adjacency.select("page", F.lit(float(value)).alias("rank"), "links")


def linking_pages(state: DataFrame) -> DataFrame:
    """The state rows that carry a link list (empty lists included)."""
    return state.where(F.col("links").isNotNull())


def out_degree(adjacency: DataFrame) -> DataFrame:
    """Number of links per row, repeats, self-links and empty names counted."""
    return adjacency.where(F.col("links").isNotNull()).select(
        "page", F.array_size("links").cast("int").alias("out_degree")
    )


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per link occurrence."""
    return adjacency.select(F.col("page").alias("src"), F.explode("links").alias("dst"))


def contributions(state: DataFrame) -> DataFrame:
    """The share each link passes on: the row's rank over its list length.

    The division happens after the explode, so an empty list, which yields
    no row, never divides by zero.
    """
    exploded = state.select(
        F.col("page").alias("src"),
        F.explode("links").alias("dst"),
        "rank",
        F.array_size("links").alias("_n"),
    )
    return exploded.select("src", "dst", (F.col("rank") / F.col("_n")).alias("contrib"))


def sum_inbound(contribs: DataFrame) -> DataFrame:
    """Total share received per page; pages receiving nothing have no row.

    A hash aggregation with partial sums per partition, so a page with
    millions of in-links costs one partial row per partition in the shuffle.
    """
    return contribs.groupBy(F.col("dst").alias("page")).agg(F.sum("contrib").alias("inbound"))


def damp(inbound: DataFrame, damping: float = DAMPING, column: str = "inbound") -> DataFrame:
    """``(1 - d) + d * inbound``; a missing sum counts as zero."""
    return inbound.select("page", damped_rank(F.col(column), damping).alias("rank"))


def damped_rank(inbound, damping: float = DAMPING):
    """The random-surfer update as a column; ``1 - d`` is taken in doubles."""
    base = 1.0 - float(damping)
    return F.lit(base) + F.lit(float(damping)) * F.coalesce(inbound, F.lit(0.0))


def select_ranks(state: DataFrame) -> DataFrame:
    """Drop the link lists."""
    return state.select("page", "rank")


def attach_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Inner join of link lists with ranks on the page.

    Every list row pairs with every rank row of its page; a page without a
    rank drops out, which is how prune mode loses pages.
    """
    lists = adjacency.where(F.col("links").isNotNull()).select("page", "links")
    return lists.join(ranks.select("page", "rank"), "page", "inner").select("page", "rank", "links")


def one_list_per_page(state: DataFrame) -> DataFrame:
    """One link list per page: the greatest of its non-NULL lists.

    Lists compare element by element on UTF-8 bytes and a proper prefix is
    smaller, which is Spark's own array ordering; identical lists count once.
    """
    return (
        state.where(F.col("links").isNotNull())
        .groupBy("page")
        .agg(F.max("links").alias("links"))
    )


def attach_links(inbound: DataFrame, lists: DataFrame) -> DataFrame:
    """Full outer join of inbound sums with link lists on the page.

    A page with a list but no share gets inbound 0; a page with shares but
    no list gets NULL links.
    """
    joined = inbound.select("page", "inbound").join(lists.select("page", "links"), "page", "full")
    return joined.select("page", F.coalesce("inbound", F.lit(0.0)).alias("inbound"), "links")


def from_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Adjacency rows from an edge table, one row per source page.

    Rows with a NULL endpoint are dropped; repeated rows stay repeated links.
    ``collect_list`` runs as a partial aggregation, so each source's list is
    assembled from per-partition pieces.
    """
    kept = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    grouped = kept.groupBy(F.col(src).alias("page")).agg(F.collect_list(dst).alias("links"))
    return grouped.select("page", "links", F.array_size("links").cast("int").alias("out_degree"))
