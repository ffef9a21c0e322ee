"""Parsing and writing of adjacency text, saved states and report lines."""

import pytest
from conftest import lines_df
from pyspark.errors import PySparkException
from surfrank.sources import adjacency as A
from surfrank.sources import state as S


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_adjacency_line_rules(spark):
    lines = [
        "A\tB,C",
        "A2\tB,C\r",
        "B\tB,C,",
        "C\tB,,C",
        "D\t,",
        "E\tB, C",
        "F\tB\tx",
        "G\t\tx",
        "\tB",
        "页\t甲,乙",
        'J\t"B",C',
        "K\t,,B",
        "|L\tA",
    ]
    got = rows(A.parse_adjacency_lines(lines_df(spark, lines)))
    assert got == [
        ("A", ["B", "C"]),
        ("A2", ["B", "C"]),
        ("B", ["B", "C"]),
        ("C", ["B", "", "C"]),
        ("D", []),
        ("E", ["B", " C"]),
        ("F", ["B"]),
        ("G", None),
        ("", ["B"]),
        ("页", ["甲", "乙"]),
        ("J", ['"B"', "C"]),
        ("K", ["", "", "B"]),
        ("|L", ["A"]),
    ]


def test_bad_adjacency_lines_are_classified(spark):
    lines = ["H\t", "I", "", "\r", "M\t\t", "ok\tB"]
    got = rows(A.validate_adjacency_lines(lines_df(spark, lines)))
    assert got == [
        ("H\t", "no_links"),
        ("I", "no_tab"),
        ("", "blank"),
        ("\r", "blank"),
        ("M\t\t", "no_links"),
    ]
    assert rows(A.parse_adjacency_lines(lines_df(spark, lines))) == [("ok", ["B"])]


def test_strict_read_fails_quoting_the_line(spark):
    with pytest.raises(PySparkException, match="unparsable adjacency line.*lonely"):
        A.read_adjacency(lines_df(spark, ["A\tB", "lonely"])).collect()
    assert rows(A.read_adjacency(lines_df(spark, ["A\tB"]))) == [("A", ["B"])]


def test_profile_counts_every_kind(spark):
    lines = ["A\tB,C\r", "B\tB,C,\tx", "C\t,", "D\tB,,C", "E\tB, C", "F\t\tx", "bad"]
    got = dict(rows(A.adjacency_line_profile(lines_df(spark, lines))))
    assert got == {
        "crlf": 1,
        "extra_fields": 2,
        "no_list": 1,
        "empty_list": 1,
        "trailing_comma": 1,
        "empty_token": 1,
        "space_after_comma": 1,
    }


def test_state_lines(spark):
    lines = ["A\t1.0\tB,C", "C\t0.575", "A\t1.0E-4", "D\t12\t,", "E\t-.5\tB,", "x\tn/a", "y\t1,25", "z", "w\t\t1.0"]
    got = rows(S.parse_state_lines(lines_df(spark, lines)))
    assert got == [
        ("A", 1.0, ["B", "C"]),
        ("C", 0.575, None),
        ("A", 0.0001, None),
        ("D", 12.0, []),
        ("E", -0.5, ["B"]),
    ]
    bad = rows(S.validate_state_lines(lines_df(spark, lines)))
    assert bad == [("x\tn/a", "bad_rank"), ("y\t1,25", "bad_rank"), ("z", "no_rank"), ("w\t\t1.0", "bad_rank")]
    with pytest.raises(PySparkException, match="unreadable state line"):
        S.read_state(lines_df(spark, lines)).collect()


def test_state_round_trip_is_exact(spark):
    state = spark.createDataFrame(
        [
            ("A", 0.15000000000000002, ["B", "", "C"]),
            ("B", 1e-300, []),
            ("C", 3.86778143444311, None),
            ("", 123456789.123456789, ['"q"', " s"]),
            ("A", 2.5e-4, ["A", "A"]),
        ],
        S.STATE_SCHEMA,
    )
    back = S.parse_state_lines(S.state_lines(state))
    assert rows(back) == rows(state)


@pytest.mark.parametrize(
    "row",
    [("A\tB", 1.0, ["C"]), ("A", 1.0, ["B,C"]), ("A", 1.0, ["B", ""]), ("A\nB", 1.0, None)],
)
def test_state_write_rejects_what_text_cannot_carry(spark, row):
    state = spark.createDataFrame([row], S.STATE_SCHEMA)
    with pytest.raises(PySparkException, match="cannot be written"):
        S.state_lines(state).collect()
