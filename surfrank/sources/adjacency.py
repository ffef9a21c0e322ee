"""Adjacency text: ``page<TAB>t1,t2,...`` lines, one page and its out-links.

Every function here takes a DataFrame of lines with one string column
``value``, as ``spark.read.text`` returns it (use :func:`read_lines`) or as a
table of stored lines provides it, so that files and tables go through the
same code.

A line is *bad* when it has no second tab-separated field: it is blank, has no
tab, or has nothing but tabs after the page.  Everything else parses:

* one trailing carriage return is dropped;
* field 1 is the page (it may be empty), field 2 the link list, later fields
  are ignored;
* the link list loses its trailing commas and is split on commas, keeping
  inner empty tokens; a field of commas only is an empty list, and an empty
  field 2 followed by a later field gives NULL links.

Nothing is trimmed, case-folded or Unicode-normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions import text as T

ADJACENCY_SCHEMA = "page string, links array<string>"

# The irregularities that parsing tolerates, in report order.
PROFILE_KINDS = (
    "crlf",
    "extra_fields",
    "no_list",
    "empty_list",
    "trailing_comma",
    "empty_token",
    "space_after_comma",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (a file, folder or glob) as a ``value`` column.

    Lines are split on line feeds only, so a carriage return before the line
    feed stays on the line and is dropped by the parsers.
    """
    return spark.read.option("lineSep", "\n").text(path)


def _classified(lines: DataFrame) -> DataFrame:
    line = T.drop_cr("value")
    return lines.select(
        F.col("value"),
        line.alias("_line"),
        T.has_second_field(line).alias("_good"),
    )


def _problem(line) -> F.Column:
    return (
        F.when(line == "", F.lit("blank"))
        .when(F.instr(line, "\t") == 0, F.lit("no_tab"))
        .otherwise(F.lit("no_links"))
    )


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """One ``(page, links)`` row per good line; bad lines give no row.

    Repeated lines and pages on several lines stay separate rows.
    """
    c = _classified(lines)
    return c.where("_good").select(
        T.first_field("_line").alias("page"),
        T.link_list(T.field("_line", 2)).alias("links"),
    )


def validate_adjacency_lines(lines: DataFrame) -> DataFrame:
    """The bad lines with the reason: ``blank``, ``no_tab`` or ``no_links``.

    ``line`` is the text as stored, carriage return included.
    """
    c = _classified(lines)
    return c.where(~F.col("_good")).select(
        F.col("value").alias("line"), _problem(F.col("_line")).alias("problem")
    )


def read_adjacency(lines: DataFrame) -> DataFrame:
    """Strict parse: the job fails on the first bad line, quoting it.

    The check is a filter evaluated on the executors as the lines stream by,
    so a clean input costs no extra pass.
    """
    c = _classified(lines)
    checked = c.where(
        F.when(
            ~F.col("_good"),
            F.raise_error(F.concat(F.lit("unparsable adjacency line: "), F.to_json(F.array("value")))),
        ).otherwise(F.lit(True))
    )
    return checked.select(
        T.first_field("_line").alias("page"),
        T.link_list(T.field("_line", 2)).alias("links"),
    )


def adjacency_line_profile(lines: DataFrame) -> DataFrame:
    """How many good lines show each tolerated irregularity.

    One row per kind in :data:`PROFILE_KINDS`, zero counts included; a line may
    count under several kinds.  Computed as a single global aggregation with
    partial counts per partition.
    """
    c = _classified(lines).where("_good")
    f2 = T.field("_line", 2)
    fields = F.split("_line", "\t", -1)
    stripped = F.regexp_replace(f2, r",+\z", "")
    flags = {
        "crlf": F.col("value").endswith("\r"),
        "extra_fields": F.exists(F.slice(fields, 3, 1 << 30), lambda x: x != ""),
        "no_list": f2 == "",
        "empty_list": f2.rlike(r"\A,+\z"),
        "trailing_comma": f2.endswith(",") & ~f2.rlike(r"\A,+\z"),
        "empty_token": F.instr(stripped, ",,") > 0,
        "space_after_comma": F.instr(f2, ", ") > 0,
    }
    counts = c.agg(
        *[F.count_if(F.coalesce(flags[k], F.lit(False))).alias(k) for k in PROFILE_KINDS]
    )
    stack = ", ".join(f"'{k}', `{k}`" for k in PROFILE_KINDS)
    return counts.selectExpr(f"stack({len(PROFILE_KINDS)}, {stack}) as (kind, lines)").select(
        "kind", F.col("lines").cast("bigint")
    )
