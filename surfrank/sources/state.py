"""Saved ranking state: ``page<TAB>rank[<TAB>t1,t2,...]`` lines.

The state is what one ranking step reads and writes, so a run can stop after
any step and continue later.  As a DataFrame it has the columns
``page STRING, rank DOUBLE, links ARRAY<STRING>``; ``links`` is NULL for a page
that has no link field (a page that so far was only a link target).

Reading: one trailing carriage return is dropped and the line is split on
tabs.  Field 2 must be a decimal or exponent number with an optional sign; a
missing or empty field 3 gives NULL links, anything else is parsed like the
link field of adjacency text.

Writing prints the rank so that it reads back to the identical double, writes
an empty list as ``,`` and leaves the third field out for NULL links.  Names
that the format cannot carry make the write fail, naming the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.functions import text as T

STATE_SCHEMA = "page string, rank double, links array<string>"


def _classified(lines: DataFrame) -> DataFrame:
    line = T.drop_cr("value")
    return lines.select(F.col("value"), line.alias("_line")).select(
        "value",
        "_line",
        T.has_second_field("_line").alias("_has_rank"),
        T.field("_line", 2).alias("_rank_text"),
    )


def _state_columns():
    return [
        T.first_field("_line").alias("page"),
        F.col("_rank_text").cast("double").alias("rank"),
        T.link_list(T.field("_line", 3)).alias("links"),
    ]


def _good():
    return F.col("_has_rank") & T.is_rank_number("_rank_text")


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """One ``(page, rank, links)`` row per readable line; others are skipped."""
    return _classified(lines).where(_good()).select(*_state_columns())


def validate_state_lines(lines: DataFrame) -> DataFrame:
    """The unreadable lines with the reason.

    ``blank`` for an empty line, ``no_rank`` when there is no second field,
    ``bad_rank`` when the second field is not a number.
    """
    c = _classified(lines)
    problem = (
        F.when(F.col("_line") == "", F.lit("blank"))
        .when(~F.col("_has_rank"), F.lit("no_rank"))
        .otherwise(F.lit("bad_rank"))
    )
    return c.where(~_good()).select(F.col("value").alias("line"), problem.alias("problem"))


def read_state(lines: DataFrame) -> DataFrame:
    """Strict parse: the job fails on the first unreadable line, quoting it."""
    c = _classified(lines)
    checked = c.where(
        F.when(
            ~_good(),
            F.raise_error(F.concat(F.lit("unreadable state line: "), F.to_json(F.array("value")))),
        ).otherwise(F.lit(True))
    )
    return checked.select(*_state_columns())


def _bad_name(page, links):
    bad_page = page.rlike("[\t\r\n]")
    bad_elem = F.exists(links, lambda x: x.rlike("[,\t\r\n]"))
    ends_empty = F.coalesce(F.get(links, F.array_size(links) - 1) == "", F.lit(False))
    return bad_page | F.coalesce(bad_elem, F.lit(False)) | ends_empty


def state_lines(state: DataFrame) -> DataFrame:
    """Render a state as text lines in a ``value`` column.

    Rows whose page holds a tab or line break, or whose list holds an element
    with a comma, tab or line break, or ends in an empty element, cannot be
    carried by the format; evaluating the result then fails naming the page.
    """
    page, rank, links = F.col("page"), F.col("rank"), F.col("links")
    links_text = F.when(F.array_size(links) == 0, F.lit(",")).otherwise(F.array_join(links, ","))
    line = F.when(links.isNull(), F.concat(page, F.lit("\t"), T.rank_text(rank))).otherwise(
        F.concat(page, F.lit("\t"), T.rank_text(rank), F.lit("\t"), links_text)
    )
    checked = F.when(
        _bad_name(page, links),
        F.raise_error(
            F.concat(F.lit("state row cannot be written as text, page "), F.to_json(F.array(page)))
        ),
    ).otherwise(line)
    return state.select(checked.alias("value"))


def write_state(state: DataFrame, path: str, compression: str = "none") -> None:
    """Save a state as text lines; fails if ``path`` already exists."""
    state_lines(state).write.mode("errorifexists").text(path, compression=compression)
