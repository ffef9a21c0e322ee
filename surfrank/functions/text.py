"""Column expressions for the text formats and report rendering.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Conventions of the text formats:

* adjacency line: ``page<TAB>t1,t2,...[<TAB>ignored]``
* state line:     ``page<TAB>rank[<TAB>t1,t2,...]``
* report line:    ``(page,rank)`` with the rank printed to ten decimals

A line is split on tabs the way the JVM's ``String.split`` does: trailing
empty fields do not count, so ``A<TAB>`` has a single field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Decimal or exponent number with an optional sign: "1.0", "12", "-3.", ".5", "2.5E-4".
RANK_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Ten decimals, no digit grouping, at least one digit before the point.
HALF_EVEN_PATTERN = "0.0000000000"
HALF_UP_FORMAT = "%.10f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_cr(line) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def has_second_field(line) -> Column:
    """True when a tab is followed by something other than tabs.

    That is exactly when the JVM split of the line on tabs, which drops
    trailing empty fields, yields at least two fields.
    """
    return _col(line).rlike("\t[^\t]")


def field(line, n: int) -> Column:
    """The ``n``-th tab-separated field (1-based), NULL past the end."""
    return F.get(F.split(_col(line), TAB, -1), n - 1)


def first_field(line) -> Column:
    """Everything before the first tab (the whole line if there is none)."""
    return F.substring_index(_col(line), TAB, 1)


def link_list(raw) -> Column:
    """Parse a comma-separated link field.

    Trailing commas are dropped, inner empty tokens stay (``B,,C`` has three
    links), a field of commas only is an empty list, an empty or missing
    field is NULL.  Nothing is trimmed.
    """
    raw = _col(raw)
    stripped = F.rtrim(raw, F.lit(","))
    return (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("array<string>"))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def is_rank_number(raw) -> Column:
    """True when the text is a decimal or exponent number with optional sign."""
    return F.coalesce(_col(raw).rlike(RANK_NUMBER_PATTERN), F.lit(False))


def rank_value(raw) -> Column:
    """The rank text as a double; NULL when it is not a number."""
    raw = _col(raw)
    return F.when(is_rank_number(raw), raw.cast("double"))


def rank_text(rank) -> Column:
    """Print a double so that it reads back to the identical value."""
    return _col(rank).cast("string")


def format_half_even(rank) -> Column:
    """Ten decimals, rounding the exact binary value half to even."""
    return F.call_function("format_number", _col(rank), F.lit(HALF_EVEN_PATTERN))


def format_half_up(rank) -> Column:
    """Ten decimals, rounding the shortest decimal form half away from zero."""
    return F.format_string(HALF_UP_FORMAT, _col(rank))


def report_line(page, formatted_rank) -> Column:
    """``(page,rank)`` with the page written as it is."""
    return F.concat(F.lit("("), _col(page), F.lit(","), _col(formatted_rank), F.lit(")"))


def host_of(page, stop_chars: str = "/?") -> Column:
    """Lower-cased text between the first ``://`` and the next stop character.

    NULL when the page has no ``://``.
    """
    page = _col(page)
    cls = "".join("\\" + c if c in "]\\^-" else c for c in stop_chars)
    return F.when(
        F.instr(page, "://") > 0,
        F.lower(F.regexp_extract(page, f"://([^{cls}]*)", 1)),
    )
