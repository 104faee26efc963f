"""The small operators on their own."""

from __future__ import annotations

from ashgrove.functions.markers import NULL_MARKERS
from ashgrove.functions.text import format_line
from ashgrove.operators.aggregate import distinct_values, global_count, group_count, group_non_null_counts
from ashgrove.operators.keyed import drop_nulls, keyed, markers_as_null


def _df(spark):
    # Made-up rows: keys with every kind of "empty", and a second column.
    rows = [("A", "x"), ("A", None), ("", "y"), (None, "z"), (" ", None), ("NA", "w"), ("null", "v"), ("Null", "u")]
    return spark.createDataFrame(rows, "k string, v string")


def test_keyed_drops_null_and_empty_only(spark):
    assert sorted(r.k for r in keyed(_df(spark), "k").collect()) == [" ", "A", "A", "NA", "Null", "null"]


def test_drop_nulls_keeps_empty_strings(spark):
    assert sorted(r.k for r in drop_nulls(_df(spark), ["k", "v"]).collect()) == ["", "A", "NA", "Null", "null"]


def test_markers_become_null_exactly(spark):
    out = markers_as_null(_df(spark), "k", NULL_MARKERS)
    assert sorted(r.k for r in out.collect() if r.k is not None) == [" ", "A", "A", "Null"]


def test_counts(spark):
    df = _df(spark)
    assert global_count(df).first().n == 8
    assert global_count(df.where("k = 'nothing'")).first().n == 0
    assert {r.k: r.n for r in group_count(df, "k").collect()}["A"] == 2
    fill = {r.k: r.v for r in group_non_null_counts(df, "k", ["v"]).collect()}
    assert fill["A"] == 1 and fill[" "] == 0
    assert distinct_values(df, "k").count() == 7


def test_format_line_renders_nulls_and_numbers(spark):
    df = spark.createDataFrame([("a,b", None, 3)], "s string, t string, n bigint")
    assert df.select(format_line("s", "t", "n").alias("line")).first().line == "a,b,None,3"
