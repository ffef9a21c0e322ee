"""Building blocks of the result SQL (DuckDB dialect) kept beside the queries.

The parsing CTEs restate the text rules of :mod:`surfrank.sources` in SQL;
the ranking generators unroll a fixed number of steps into one CTE per step.
"""

from __future__ import annotations

# Lines of a text table with one trailing carriage return dropped.
LINES_CTE = "lines AS (SELECT value, regexp_replace(value, '\\r$', '') AS line FROM {table})"

# Adjacency rows of the good lines of link_lines.
PARSED_ADJACENCY_CTE = (
    LINES_CTE.format(table="link_lines")
    + """,
good AS (SELECT line, split_part(line, chr(9), 2) AS f2 FROM lines WHERE regexp_matches(line, '\\t[^\\t]')),
parsed AS (
  SELECT split_part(line, chr(9), 1) AS page,
         CASE WHEN f2 = '' THEN NULL
              WHEN regexp_replace(f2, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(f2, ',+$', ''), ',') END AS links
  FROM good)"""
)

# State rows of the readable lines of state_lines.
RANK_PATTERN = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
PARSED_STATE_CTE = (
    LINES_CTE.format(table="state_lines")
    + f""",
good AS (
  SELECT line, split_part(line, chr(9), 2) AS f2, split_part(line, chr(9), 3) AS f3
  FROM lines
  WHERE regexp_matches(line, '\\t[^\\t]') AND regexp_full_match(split_part(line, chr(9), 2), '{RANK_PATTERN}')),
parsed AS (
  SELECT split_part(line, chr(9), 1) AS page,
         CAST(f2 AS DOUBLE) AS rank,
         CASE WHEN f3 = '' THEN NULL
              WHEN regexp_replace(f3, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(f3, ',+$', ''), ',') END AS links
  FROM good)"""
)

BASE = "(1 - 0.85::DOUBLE)"
DAMP = "0.85::DOUBLE"


def keep_steps_sql(steps: int, prefix: str = "r") -> str:
    """CTEs ``<prefix>1``..``<prefix><steps>`` of keep steps over ``ce(src, dst, n)`` and ``universe(page)``.

    Step 0 is the CTE ``r0``.
    """
    parts = []
    prev = "r0"
    for k in range(1, steps + 1):
        parts.append(
            f"""{prefix}{k} AS MATERIALIZED (
  SELECT u.page, {BASE} + {DAMP} * coalesce(s.inbound, 0) AS rank
  FROM universe u LEFT JOIN (
    SELECT ce.dst AS page, sum(r.rank / ce.n) AS inbound
    FROM ce JOIN {prev} r ON r.page = ce.src GROUP BY ce.dst) s ON s.page = u.page)"""
        )
        prev = f"{prefix}{k}"
    return ",\n".join(parts)


def prune_steps_sql(steps: int, prefix: str = "r") -> str:
    """CTEs ``<prefix>1``..``<prefix><steps>`` of prune steps over ``ce(src, dst, n)`` from ``r0``."""
    parts = []
    prev = "r0"
    for k in range(1, steps + 1):
        parts.append(
            f"""{prefix}{k} AS MATERIALIZED (
  SELECT ce.dst AS page, {BASE} + {DAMP} * sum(r.rank / ce.n) AS rank
  FROM ce JOIN {prev} r ON r.page = ce.src GROUP BY ce.dst)"""
        )
        prev = f"{prefix}{k}"
    return ",\n".join(parts)


def general_keep_steps_sql(steps: int, start: str = "s0", prefix: str = "s") -> str:
    """CTEs of keep steps on a state ``(page, rank, links)`` with repeated pages allowed."""
    parts = []
    prev = start
    for k in range(1, steps + 1):
        parts.append(
            f"""{prefix}{k} AS MATERIALIZED (
  SELECT coalesce(i.page, l.page) AS page, {BASE} + {DAMP} * coalesce(i.inbound, 0) AS rank, l.links
  FROM (SELECT dst AS page, sum(share) AS inbound
        FROM (SELECT rank / len(links) AS share, unnest(links) AS dst FROM {prev} WHERE links IS NOT NULL)
        GROUP BY dst) i
  FULL OUTER JOIN (SELECT page, max(links) AS links FROM {prev} WHERE links IS NOT NULL GROUP BY page) l
  ON i.page = l.page)"""
        )
        prev = f"{prefix}{k}"
    return ",\n".join(parts)


def report_positions_sql(ranks: str, text: str = "printf('%.10f', rank)", order: str = "rank DESC, page, value") -> str:
    """``(position, value)`` of a report over ``ranks(page, rank)``."""
    return f"""SELECT row_number() OVER (ORDER BY {order})::BIGINT AS position, value
FROM (SELECT page, rank, {text} AS rank_text, '(' || page || ',' || {text} || ')' AS value FROM {ranks})"""


HALF_UP_TEXT = "CAST(CAST(CAST(rank AS VARCHAR) AS DECIMAL(38, 10)) AS VARCHAR)"


# Edges of the crawled edge table as one unique list per source.
EDGE_GRAPH_CTE = """e AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS n FROM e GROUP BY src),
ce AS MATERIALIZED (SELECT e.src, e.dst, deg.n FROM e JOIN deg USING (src)),
universe AS MATERIALIZED (SELECT src AS page FROM deg UNION SELECT dst FROM e),
r0 AS (SELECT src AS page, 1.0::DOUBLE AS rank FROM deg)"""


def edge_keep_ranks_sql(steps: int = 10) -> str:
    return f"WITH {EDGE_GRAPH_CTE},\n{keep_steps_sql(steps)}\n"


def edge_prune_ranks_sql(steps: int = 10) -> str:
    return f"WITH {EDGE_GRAPH_CTE},\n{prune_steps_sql(steps)}\n"
