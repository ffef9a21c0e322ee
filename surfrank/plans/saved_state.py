"""Jobs over a saved ranking state (the ``state_lines`` table).

Each function takes ``(spark, tables_dir)``.  Unless a job is strict, lines
that cannot be read are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators import rank as R
from surfrank.operators import report as P
from surfrank.plans import jobs
from surfrank.plans.tables import state_lines
from surfrank.plans.sql_text import (
    BASE,
    DAMP,
    HALF_UP_TEXT,
    LINES_CTE,
    PARSED_STATE_CTE,
    RANK_PATTERN,
    general_keep_steps_sql,
    report_positions_sql,
)
from surfrank.session import new_run_dir
from surfrank.sources import state as S


def _state(spark, tables_dir):
    return S.parse_state_lines(state_lines(spark, tables_dir))


def parse_state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page, rank and list of every readable line."""
    return _state(spark, tables_dir)


def read_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict load: fails on the first unreadable line, quoting it."""
    return S.read_state(state_lines(spark, tables_dir))


def validate_state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable lines with the reason, also written to a rejects folder."""
    bad = S.validate_state_lines(state_lines(spark, tables_dir))
    out = new_run_dir(spark, "state-rejects")
    bad.write.json(out)
    return spark.read.schema(bad.schema).json(out)


def linking_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows that carry a list and so pass rank on."""
    return G.linking_pages(_state(spark, tables_dir))


def contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share each link passes on in a step."""
    return G.contributions(_state(spark, tables_dir))


def sum_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total share each page receives."""
    return G.sum_inbound(G.contributions(_state(spark, tables_dir)))


def damp_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The damped rank of each page that receives a share."""
    return G.damp(G.sum_inbound(G.contributions(_state(spark, tables_dir))))


def attach_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list row paired with every rank row of its page."""
    st = _state(spark, tables_dir)
    return G.attach_ranks(st, G.select_ranks(st))


def attach_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound sums joined with the chosen lists, pages of either side kept."""
    st = _state(spark, tables_dir)
    return G.attach_links(G.sum_inbound(G.contributions(st)), G.one_list_per_page(st))


def one_list_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest list of each page that has one."""
    return G.one_list_per_page(_state(spark, tables_dir))


def step_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prune-mode step on the saved state."""
    st = _state(spark, tables_dir)
    return R.step_prune(G.linking_pages(st), G.select_ranks(st))


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, pages, listed and repeated pages, links and rank totals.

    Per-page figures come from one aggregation by page; the totals from a
    second, global one over its output.
    """
    st = _state(spark, tables_dir)
    per_page = st.groupBy("page").agg(
        F.count("*").alias("n"),
        F.count("links").alias("lists"),
        F.sum(F.coalesce(F.array_size("links"), F.lit(0))).alias("links"),
        F.sum("rank").alias("total"),
        F.min("rank").alias("lo"),
        F.max("rank").alias("hi"),
    )
    return per_page.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("pages"),
        F.count_if(F.col("lists") > 0).cast("bigint").alias("listed_pages"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated_pages"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("bigint").alias("links"),
        F.sum("total").alias("total_rank"),
        F.min("lo").alias("min_rank"),
        F.max("hi").alias("max_rank"),
    )


def format_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rank printed with ten decimals under both roundings."""
    return P.format_ranks(G.select_ranks(_state(spark, tables_dir)))


def write_state_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state saved as text and read back."""
    return jobs.write_state_roundtrip(state_lines(spark, tables_dir), new_run_dir(spark, "roundtrip"))


def iterate_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keep step from the saved state, saved as the next state."""
    return jobs.iterate_state(state_lines(spark, tables_dir), new_run_dir(spark, "iterate-state"))


def view_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted report of the saved state, one text file."""
    return jobs.view_ranks(state_lines(spark, tables_dir), new_run_dir(spark, "view-ranks"))


def resume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps 5 to 10 of a run whose state after step 4 was saved."""
    return jobs.resume_ranking(state_lines(spark, tables_dir), new_run_dir(spark, "resume"))


# --- result SQL (DuckDB) ---------------------------------------------------

PARSE_STATE_LINES_SQL = f"WITH {PARSED_STATE_CTE}\nSELECT page, rank, links FROM parsed"

VALIDATE_STATE_LINES_SQL = f"""
WITH {LINES_CTE.format(table="state_lines")}
SELECT value AS line,
       CASE WHEN line = '' THEN 'blank'
            WHEN NOT regexp_matches(line, '\\t[^\\t]') THEN 'no_rank'
            ELSE 'bad_rank' END AS problem
FROM lines
WHERE NOT (regexp_matches(line, '\\t[^\\t]') AND regexp_full_match(split_part(line, chr(9), 2), '{RANK_PATTERN}'))
"""

LINKING_PAGES_SQL = f"WITH {PARSED_STATE_CTE}\nSELECT page, rank, links FROM parsed WHERE links IS NOT NULL"

CONTRIBUTIONS_SQL = f"""WITH {PARSED_STATE_CTE}
SELECT page AS src, unnest(links) AS dst, rank / len(links) AS contrib FROM parsed WHERE links IS NOT NULL"""

_INBOUND = f"""WITH {PARSED_STATE_CTE},
c AS (SELECT unnest(links) AS dst, rank / len(links) AS contrib FROM parsed WHERE links IS NOT NULL),
inbound AS (SELECT dst AS page, sum(contrib) AS inbound FROM c GROUP BY dst)
"""

SUM_INBOUND_SQL = _INBOUND + "SELECT page, inbound FROM inbound"

DAMP_INBOUND_SQL = _INBOUND + f"SELECT page, {BASE} + {DAMP} * inbound AS rank FROM inbound"

ATTACH_RANKS_SQL = f"""WITH {PARSED_STATE_CTE}
SELECT l.page, r.rank, l.links FROM parsed l JOIN parsed r ON l.page = r.page WHERE l.links IS NOT NULL"""

ONE_LIST_PER_PAGE_SQL = f"""WITH {PARSED_STATE_CTE}
SELECT page, max(links) AS links FROM parsed WHERE links IS NOT NULL GROUP BY page"""

ATTACH_LINKS_SQL = (
    _INBOUND
    + """, lists AS (SELECT page, max(links) AS links FROM parsed WHERE links IS NOT NULL GROUP BY page)
SELECT coalesce(i.page, l.page) AS page, coalesce(i.inbound, 0) AS inbound, l.links
FROM inbound i FULL OUTER JOIN lists l ON i.page = l.page"""
)

STEP_PRUNE_SQL = f"""WITH {PARSED_STATE_CTE},
mass AS (SELECT page, sum(rank) AS rank FROM parsed GROUP BY page),
c AS (SELECT unnest(l.links) AS dst, m.rank / len(l.links) AS contrib
      FROM parsed l JOIN mass m ON l.page = m.page WHERE l.links IS NOT NULL)
SELECT dst AS page, {BASE} + {DAMP} * sum(contrib) AS rank FROM c GROUP BY dst"""

STATE_SUMMARY_SQL = f"""WITH {PARSED_STATE_CTE}
SELECT count(*)::BIGINT AS rows,
       count(DISTINCT page)::BIGINT AS pages,
       count(DISTINCT CASE WHEN links IS NOT NULL THEN page END)::BIGINT AS listed_pages,
       (SELECT count(*) FROM (SELECT page FROM parsed GROUP BY page HAVING count(*) >= 2))::BIGINT AS repeated_pages,
       coalesce(sum(len(links)), 0)::BIGINT AS links,
       sum(rank) AS total_rank, min(rank) AS min_rank, max(rank) AS max_rank
FROM parsed"""

FORMAT_RANKS_SQL = f"""WITH {PARSED_STATE_CTE}
SELECT page, rank, printf('%.10f', rank) AS half_even, {HALF_UP_TEXT} AS half_up FROM parsed"""

WRITE_STATE_ROUNDTRIP_SQL = PARSE_STATE_LINES_SQL

_STATES = f"""WITH {PARSED_STATE_CTE},
s0 AS MATERIALIZED (SELECT page, rank, links FROM parsed),
{general_keep_steps_sql(6)}
"""

ITERATE_STATE_SQL = _STATES + "SELECT page, rank, links FROM s1"

RESUME_RANKING_SQL = _STATES + "SELECT page, rank, links FROM s6"

VIEW_RANKS_SQL = f"WITH {PARSED_STATE_CTE}\n" + report_positions_sql("parsed")
