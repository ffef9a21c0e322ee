"""Jobs over the crawled edge table (``link_edges``).

The ranking jobs turn the edge table into one adjacency row per source
(NULL targets dropped, repeated rows kept as repeated links) and rank it;
page names are taken exactly as crawled, so spelling variants are different
pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surfrank.operators import edges as E
from surfrank.operators import graph as G
from surfrank.operators import rank as R
from surfrank.operators import hubs, neighbours, reach, regions, related
from surfrank.operators import walks as W
from surfrank.plans import jobs
from surfrank.plans.tables import link_edges
from surfrank.plans.sql_text import (
    EDGE_GRAPH_CTE,
    edge_keep_ranks_sql,
    edge_prune_ranks_sql,
    keep_steps_sql,
    prune_steps_sql,
    report_positions_sql,
)
from surfrank.session import new_run_dir, snapshot

# Convergence test of rank_until_converged: relative change and step bound.
CONVERGENCE_TOLERANCE = 1e-9
MAX_STEPS = 200

# Pages that trust starts from: those of the portal.
TRUSTED_PREFIX = "https://www.portal-hub.example/"


def _adjacency(spark, tables_dir) -> DataFrame:
    return G.from_edges(link_edges(spark, tables_dir))


def _run(spark, tables_dir, mode, **kw) -> R.RankRun:
    return R.pagerank_edges(link_edges(spark, tables_dir), mode, kw.pop("iterations", 10), **kw)


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, pages, pages without in- or out-links, self-links."""
    return E.graph_summary(link_edges(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links per target, with and without repeated sources."""
    return E.in_degree(link_edges(spark, tables_dir))


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets without out-links."""
    return E.dangling_pages(link_edges(spark, tables_dir))


def source_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources without in-links."""
    return E.source_pages(link_edges(spark, tables_dir))


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links recorded more than once."""
    return E.repeated_links(link_edges(spark, tables_dir))


def target_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that are probably one page written several ways."""
    return E.target_spelling_variants(link_edges(spark, tables_dir))


def host_link_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between web hosts, with the number of linking pages."""
    return E.host_link_matrix(link_edges(spark, tables_dir))


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct pages and targets."""
    return E.approx_distinct_pages(link_edges(spark, tables_dir))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of in-degree quantiles."""
    return E.approx_in_degree_quantiles(link_edges(spark, tables_dir))


def heavy_hitter_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets taking at least half a percent of all links."""
    return E.heavy_hitter_targets(link_edges(spark, tables_dir))


def from_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One adjacency row per source page."""
    return _adjacency(spark, tables_dir)


def rank_edges_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten keep-mode steps over the edge table."""
    return _run(spark, tables_dir, "keep").ranks


def rank_edges_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten prune-mode steps over the edge table."""
    return _run(spark, tables_dir, "prune").ranks


def bow_tie_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's place in the web: core, leading into it, reached from it, or apart."""
    return regions.bow_tie_regions(link_edges(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten link targets most alike to each in who links to them."""
    return related.related_pages(link_edges(spark, tables_dir))


def page_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each page sits in a group of pages that link among themselves."""
    return neighbours.page_core_numbers(link_edges(spark, tables_dir))


def link_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each page's neighbours are neighbours of each other."""
    return neighbours.link_triangles(link_edges(spark, tables_dir))


def hub_authority_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's score as an authority and as a hub after ten steps."""
    return hubs.hub_authority_scores(link_edges(spark, tables_dir))


def host_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep-mode rank collected per web host."""
    return E.host_rank_totals(rank_edges_keep(spark, tables_dir))


def mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep and prune rank of every page side by side; both runs share one page numbering."""
    edges = link_edges(spark, tables_dir)
    graph = R.number_edges(edges, in_blocks=True)
    keep = R.pagerank_edges(edges, "keep", graph=graph).ranks.select("page", F.col("rank").alias("keep_rank"))
    prune = R.pagerank_edges(edges, "prune", graph=graph).ranks.select("page", F.col("rank").alias("prune_rank"))
    graph.release()
    both = keep.join(prune, "page", "left")
    return both.select("page", "keep_rank", "prune_rank", F.col("prune_rank").isNull().alias("pruned"))


def _trace_frame(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def rank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, total rank and change from the step before, for steps 1 to 10."""
    run = _run(spark, tables_dir, "keep", trace=True)
    rows = [(s.step, s.pages, s.total_rank, s.l1_change, s.max_change) for s in run.trace]
    return _trace_frame(
        spark, rows, "step int, pages bigint, total_rank double, l1_change double, max_change double"
    )


def prune_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages still ranked, and their total, after each prune step 0 to 10."""
    run = _run(spark, tables_dir, "prune", trace=True)
    rows = [(s.step, s.pages, s.total_rank) for s in run.trace]
    return _trace_frame(spark, rows, "step int, pages bigint, total_rank double")


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest keep-mode ranks with positions.

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move; the position window then
    runs over at most ``k`` rows.
    """
    top = rank_edges_keep(spark, tables_dir).orderBy(F.desc("rank"), F.asc("page")).limit(k)
    w = Window.orderBy(F.desc("rank"), F.asc("page"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "page", "rank")


def rank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep steps until no rank moves by more than 1e-9 of itself (at most 200)."""
    run = _run(spark, tables_dir, "keep", iterations=MAX_STEPS, tolerance=CONVERGENCE_TOLERANCE)
    return run.ranks.select("page", "rank", F.lit(run.steps).cast("int").alias("steps"))


def monte_carlo_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep-mode ranks estimated from random walks."""
    return W.monte_carlo_ranks(link_edges(spark, tables_dir))


def rank_report_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keep-mode report of the edge table, one text file in rank order."""
    out = new_run_dir(spark, "edge-report")
    ranks = rank_edges_keep(spark, tables_dir)
    return jobs.write_report(ranks, f"{out}/{jobs.REPORT_DIR}", "numeric", "half_even", True)


def export_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table written as adjacency text."""
    return jobs.export_adjacency_lines(link_edges(spark, tables_dir), new_run_dir(spark, "export"))


def trust_ranks(spark: SparkSession, tables_dir: str, trusted: str = TRUSTED_PREFIX) -> DataFrame:
    """Rank that reaches each page from pages whose name starts with ``trusted``, beside its whole rank."""
    edges = link_edges(spark, tables_dir)
    graph = R.number_edges(edges)
    ranks = R.pagerank_edges(edges, "keep", graph=graph).ranks
    trust = reach.trust(graph, F.col("page").startswith(trusted))
    graph.release()
    named = graph.names.join(trust, "id", "left").select("page", F.coalesce("trust", F.lit(0.0)).alias("trust"))
    return named.join(ranks, "page").select("page", "trust", "rank")


def anchor_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by the words of the anchors that link to them, highest rank first.

    The index is dealt by word and rank and sorted, so a reader of one word
    skips the files and row groups of all others, and a word that most anchors
    have is spread over several files.
    """
    entries = E.anchor_entries(link_edges(spark, tables_dir), rank_edges_keep(spark, tables_dir))
    order = ["word", F.desc("rank"), "page"]
    return snapshot(entries.repartitionByRange(*order).sortWithinPartitions(*order), new_run_dir(spark, "anchor-index"))


# --- result SQL (DuckDB) ---------------------------------------------------

GRAPH_SUMMARY_SQL = """
WITH e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
names AS (SELECT src AS name FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT count(*) FROM names)::BIGINT AS pages,
       (SELECT count(*) FROM names WHERE name NOT IN (SELECT dst FROM e))::BIGINT AS no_in_links,
       (SELECT count(*) FROM names WHERE name NOT IN (SELECT src FROM e))::BIGINT AS no_out_links,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS self_links
"""

IN_DEGREE_SQL = """
SELECT dst AS page, count(*)::BIGINT AS in_links, count(DISTINCT src)::BIGINT AS sources
FROM link_edges WHERE dst IS NOT NULL GROUP BY dst
"""

DANGLING_PAGES_SQL = """
SELECT dst AS page, count(*)::BIGINT AS in_links FROM link_edges
WHERE dst IS NOT NULL AND dst NOT IN (SELECT src FROM link_edges WHERE dst IS NOT NULL)
GROUP BY dst
"""

SOURCE_PAGES_SQL = """
SELECT src AS page, count(*)::BIGINT AS out_links FROM link_edges
WHERE dst IS NOT NULL AND src NOT IN (SELECT dst FROM link_edges WHERE dst IS NOT NULL)
GROUP BY src
"""

REPEATED_LINKS_SQL = """
SELECT src, dst, count(*)::BIGINT AS times FROM link_edges WHERE dst IS NOT NULL
GROUP BY src, dst HAVING count(*) >= 2
"""

HEAVY_HITTER_TARGETS_SQL = """
SELECT dst AS page, count(*)::BIGINT AS in_links FROM link_edges WHERE dst IS NOT NULL
GROUP BY dst HAVING count(*) >= 0.005 * (SELECT count(*) FROM link_edges WHERE dst IS NOT NULL)
"""

FROM_EDGES_SQL = """
SELECT src AS page, list(dst) AS links, count(*)::INT AS out_degree
FROM link_edges WHERE dst IS NOT NULL GROUP BY src
"""

TARGET_SPELLING_VARIANTS_SQL = """
WITH d AS (
  SELECT dst, count(*)::BIGINT AS rows,
         nfc_normalize(regexp_replace(dst, '^\\s+|\\s+$', '', 'g')) AS s
  FROM link_edges WHERE dst IS NOT NULL GROUP BY dst),
c AS (
  SELECT dst, rows,
         CASE WHEN strpos(s, '://') > 0
              THEN regexp_extract(s, '(?s)^(.*?://)', 1)
                   || lower(regexp_extract(s, '(?s)^.*?://([^/]*)', 1))
                   || regexp_extract(s, '(?s)^.*?://[^/]*(.*)$', 1)
              ELSE s END AS canonical
  FROM d)
SELECT dst, canonical, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""

HOST_LINK_MATRIX_SQL = """
WITH h AS (
  SELECT src,
         CASE WHEN strpos(src, '://') > 0 THEN lower(regexp_extract(src, '(?s)://([^/?]*)', 1)) END AS src_host,
         CASE WHEN strpos(dst, '://') > 0 THEN lower(regexp_extract(dst, '(?s)://([^/?]*)', 1)) END AS dst_host
  FROM link_edges WHERE dst IS NOT NULL)
SELECT src_host, dst_host, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS source_pages
FROM h GROUP BY src_host, dst_host
"""

RANK_EDGES_KEEP_SQL = edge_keep_ranks_sql() + "SELECT page, rank FROM r10"

RANK_EDGES_PRUNE_SQL = edge_prune_ranks_sql() + "SELECT page, rank FROM r10"

MODE_COMPARISON_SQL = f"""
WITH {EDGE_GRAPH_CTE},
{keep_steps_sql(10, "k")},
{prune_steps_sql(10, "p")}
SELECT k10.page, k10.rank AS keep_rank, p10.rank AS prune_rank, p10.rank IS NULL AS pruned
FROM k10 LEFT JOIN p10 USING (page)
"""

HOST_RANK_TOTALS_SQL = (
    edge_keep_ranks_sql()
    + """, h AS (
  SELECT CASE WHEN strpos(page, '://') > 0 THEN lower(regexp_extract(page, '(?s)://([^/?]*)', 1)) END AS host,
         page, rank
  FROM r10)
SELECT host, count(*)::BIGINT AS pages, sum(rank) AS total_rank,
       first(page ORDER BY rank DESC, page) AS top_page
FROM h GROUP BY host"""
)

TOP_RANKED_PAGES_SQL = (
    edge_keep_ranks_sql()
    + """SELECT row_number() OVER (ORDER BY rank DESC, page)::INT AS position, page, rank
FROM r10 ORDER BY rank DESC, page LIMIT 100"""
)

RANK_REPORT_EDGES_SQL = edge_keep_ranks_sql() + report_positions_sql("r10")

PRUNE_SURVIVORS_SQL = (
    edge_prune_ranks_sql()
    + "\nUNION ALL ".join(
        [f"SELECT {k}::INT AS step, count(*)::BIGINT AS pages, coalesce(sum(rank), 0)::DOUBLE AS total_rank FROM r{k}" for k in range(11)]
    )
)

RANK_CONVERGENCE_SQL = (
    edge_keep_ranks_sql()
    + "\nUNION ALL ".join(
        [
            f"""SELECT {k}::INT AS step,
       (SELECT count(*) FROM r{k})::BIGINT AS pages,
       (SELECT sum(rank) FROM r{k}) AS total_rank,
       sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) AS l1_change,
       max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) AS max_change
FROM r{k} a FULL OUTER JOIN r{k - 1} b USING (page)"""
            for k in range(1, 11)
        ]
    )
)

_TRUSTED = f"starts_with(page, '{TRUSTED_PREFIX}')::INT"

TRUST_RANKS_SQL = (
    edge_keep_ranks_sql().rstrip()
    + f",\nt0 AS (SELECT page, {_TRUSTED}::DOUBLE AS trust FROM universe)"
    + "".join(
        f""",
t{k} AS MATERIALIZED (
  SELECT page, (1 - 0.85::DOUBLE) * {_TRUSTED} + 0.85::DOUBLE * coalesce(s.inbound, 0) AS trust
  FROM universe LEFT JOIN (
    SELECT ce.dst AS page, sum(t.trust / ce.n) AS inbound
    FROM ce JOIN t{k - 1} t ON t.page = ce.src GROUP BY ce.dst) s USING (page))"""
        for k in range(1, 11)
    )
    + "\nSELECT page, trust, rank FROM t10 JOIN r10 USING (page)"
)

ANCHOR_SEARCH_INDEX_SQL = (
    edge_keep_ranks_sql().rstrip()
    + r""",
words AS (
  SELECT dst AS page, unnest(list_distinct(regexp_split_to_array(lower(anchor), '[\s\x0B\x{85}\pZ]+'))) AS word
  FROM link_edges WHERE dst IS NOT NULL AND anchor IS NOT NULL)
SELECT word, page, count(*)::BIGINT AS links, any_value(rank) AS rank
FROM words JOIN r10 USING (page) WHERE word <> '' GROUP BY word, page"""
)

LINK_TRIANGLES_SQL = """WITH e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
near AS MATERIALIZED (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
counted AS (SELECT a, count(*) AS n FROM near GROUP BY a),
closed AS (
  SELECT x.a, count(*) AS t FROM near x JOIN near y ON y.a = x.b JOIN near z ON z.a = x.a AND z.b = y.b
  WHERE x.b < y.b GROUP BY x.a)
SELECT page, coalesce(n, 0)::BIGINT AS neighbours, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END::DOUBLE AS clustering
FROM (SELECT src AS page FROM e UNION SELECT dst FROM e) LEFT JOIN counted c ON c.a = page LEFT JOIN closed d ON d.a = page"""

HUB_AUTHORITY_SCORES_SQL = (
    """WITH e AS MATERIALIZED (SELECT src, dst, count(*)::DOUBLE AS w FROM link_edges WHERE dst IS NOT NULL GROUP BY src, dst),
h0 AS (SELECT DISTINCT src AS page, 1.0::DOUBLE AS s FROM e)"""
    + "".join(
        f""",
a{k} AS MATERIALIZED (SELECT dst AS page, sum(w * s) AS s FROM e JOIN h{k - 1} ON page = src GROUP BY dst),
h{k} AS MATERIALIZED (SELECT src AS page, sum(w * s) AS s FROM e JOIN a{k} ON page = dst GROUP BY src)"""
        for k in range(1, 11)
    )
    + """
SELECT page, coalesce(a10.s / (SELECT sqrt(sum(s * s)) FROM a10), 0) AS authority,
       coalesce(h10.s / (SELECT sqrt(sum(s * s)) FROM h10), 0) AS hub
FROM a10 FULL JOIN h10 USING (page)"""
)
