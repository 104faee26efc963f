"""Edge cases of keys, ties, order and reports, on small made-up records."""

from __future__ import annotations

import os
import unicodedata

import pytest

from ashgrove.plans import parks, yearly
from ashgrove.plans.reports import text_report
from ashgrove.sources.tables import FIELD_NAMES

COLUMNS = ["source_file", "line_no", "list_year", *FIELD_NAMES, "loaded_at"]
SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ('line_no', 'tree_id') else 'int' if c == 'list_year' else 'timestamp_ntz' if c == 'loaded_at' else 'string'}"
    for c in COLUMNS
)


def records(spark, *rows):
    """Records of made-up trees: each row is (list_year, park) or
    (list_year, park, borough); the other fields stay null."""
    out = []
    for i, row in enumerate(rows):
        year, park, borough = (row + (None,))[:3]
        values = dict.fromkeys(COLUMNS)
        values.update(source_file="made-up.csv", line_no=i + 2, list_year=year, park=park, borough=borough)
        out.append(tuple(values[c] for c in COLUMNS))
    return spark.createDataFrame(out, SCHEMA)


def ordered(df, *cols, by="pos"):
    return [tuple(r[c] for c in cols) for r in df.orderBy(by).collect()]


def test_missing_key_is_never_a_park(spark):
    df = records(spark, (2016, "A"), (2016, "A"), (2016, "B"), (2016, ""), (2016, None), (2016, ""))
    assert ordered(parks.park_counts_of(df), "park", "n") == [("A", 2), ("B", 1)]
    assert ordered(parks.top_parks_of(df), "park", "n") == [("A", 2), ("B", 1)]
    assert parks.park_tree_count_of(df).first().n == 3
    assert parks.tree_count_of(df).first().n == 6
    with_missing = {r.park: r.n for r in parks.park_counts_with_missing_of(df).collect()}
    assert with_missing == {"A": 2, "B": 1, "": 2, None: 1}


def test_ties_at_the_cut_go_to_the_smaller_name(spark):
    df = records(spark, *[(2016, f"K{i:02d}") for i in range(12, 0, -1)])
    top = ordered(parks.top_parks_of(df), "park", "n", "pos")
    assert top == [(f"K{i:02d}", 1, i) for i in range(1, 11)]


def test_top_parks_fewer_than_k(spark):
    df = records(spark, (2016, "B"), (2016, "A"), (2016, "B"))
    assert ordered(parks.top_parks_of(df), "park", "n") == [("B", 2), ("A", 1)]


def test_code_point_order(spark):
    df = records(spark, *[(2016, p) for p in ["É", "z", "Z", "3", "A", "A B", " A", "Ga", "GU"]])
    assert [p for (p,) in ordered(parks.park_list_of(df), "park")] == [" A", "3", "A", "A B", "GU", "Ga", "Z", "z", "É"]


def test_blank_and_marker_names_are_parks_unless_markers_asked_for(spark):
    df = records(spark, (2016, ""), (2016, '""'), (2016, " "), (2016, "NA"), (2016, "null"), (2016, "Null"))
    assert parks.park_tree_count_of(df).first().n == 5
    assert parks.null_token_park_count_of(df).first().n == 3
    values = sorted((r.park is None, r.park or "") for r in parks.park_values_of(df).collect())
    assert values[-1] == (True, "")
    assert parks.missing_park_dropped_of(df).count() == 6


def test_variants_are_different_parks(spark):
    nfc = unicodedata.normalize("NFC", "PARC DES TROIS-FRÊNES")
    nfd = unicodedata.normalize("NFD", nfc)
    assert nfc != nfd
    df = records(spark, (2016, nfc), (2016, nfd), (2016, nfc + " "), (2016, nfc.lower()), (2016, "PARC  X"))
    assert parks.park_list_of(df).count() == 5


def test_report_lines_are_unquoted(spark):
    df = records(spark, (2016, 'L "B", P'), (2016, "P, Q"), (2016, "A"), (2016, "A B"))
    counts = parks.park_counts_of(df)
    report = parks.park_counts_report(counts).first().report
    assert report == 'A,1\nA B,1\nL "B", P,1\nP, Q,1\n'
    assert parks.park_list_text_of(df).first().report == 'A\nA B\nL "B", P\nP, Q\n'
    assert parks.top_parks_report(parks.top_parks_of(df)).first().report == report


def test_empty_year_gives_zero_and_empty_reports(spark):
    df = records(spark, (2015, "A"))
    assert parks.tree_count_of(df, 2016).first().n == 0
    assert parks.park_tree_count_of(df, 2016).first().n == 0
    assert parks.park_list_of(df, 2016).count() == 0
    assert parks.park_list_text_of(df, 2016).first().report == ""
    assert parks.park_counts_report(parks.park_counts_of(df, 2016)).first().report == ""


def test_record_lines_write_none_for_nulls(spark):
    df = records(spark, (2016, None, "B1"), (2016, "P, Q", None), (2016, "", ""), (2015, "X", "Y"))
    assert sorted(r.line for r in parks.record_lines_of(df).collect()) == [",", "B1,None", "None,P, Q"]


def test_fill_counts_count_non_null_values(spark):
    df = records(spark, (2016, "A", "b"), (2016, "A", None), (2016, "A", ""))
    row = parks.park_column_fill_counts_of(df).first()
    assert (row.park, row.borough, row.site_type) == ("A", 2, 0)


def test_common_parks_is_symmetric_and_skips_missing(spark):
    df = records(spark, (2016, "A"), (2016, "B"), (2016, ""), (2016, None), (2015, "B"), (2015, "A"), (2015, ""))
    a = ordered(parks.common_parks_of(df, 2016, 2015), "park")
    b = ordered(parks.common_parks_of(df, 2015, 2016), "park")
    assert a == b == [("A",), ("B",)]
    assert ordered(parks.common_parks_of(df, 2016, 2016), "park") == ordered(parks.park_list_of(df, 2016), "park")


def test_skip_first_keeps_positions(spark):
    df = records(spark, (2016, "C"), (2016, "A"), (2016, "B"))
    assert ordered(parks.park_counts_skip_first_of(df, 2016, 1), "park", "pos") == [("B", 2), ("C", 3)]
    assert parks.park_counts_skip_first_of(df, 2016, 5).count() == 0


def test_record_join_is_the_product_of_counts(spark):
    df = records(spark, (2016, "A"), (2016, "A"), (2016, "B"), (2015, "A"), (2015, "A"), (2015, "A"), (2015, ""), (2016, ""))
    pairs = parks.park_record_join_of(df)
    assert pairs.count() == 6
    assert {r.park for r in pairs.collect()} == {"A"}


def test_parks_in_all_years(spark):
    df = records(spark, (2014, "A"), (2015, "A"), (2016, "A"), (2014, "B"), (2016, "B"), (2015, None))
    assert ordered(yearly.parks_in_all_years_of(df), "park") == [("A",)]


def test_consecutive_years_need_the_year_before(spark):
    df = records(spark, (2014, "A"), (2016, "A"), (2017, "A"), (2017, "B"), (2016, ""), (2017, ""))
    got = sorted((r.list_year, r.park) for r in yearly.common_parks_consecutive_years_of(df).collect())
    assert got == [(2017, "A")]


def test_text_report_of_no_rows_is_empty(spark):
    empty = spark.createDataFrame([], "line string, pos bigint")
    assert text_report(empty, "line", "pos").first().report == ""


@pytest.mark.parametrize("year", [2013, 2016, 2024])
def test_year_laws_on_the_dataset(spark, small, year):
    totals = {r.list_year: r for r in yearly.tree_totals_by_year(spark, small).collect()}
    assert totals[year].n == parks.tree_count(spark, small, year).first().n
    assert totals[year].n_keyed == parks.park_tree_count(spark, small, year).first().n
    assert totals[year].n_parks == parks.park_list(spark, small, year).count()
    by_year = yearly.top_parks_by_year(spark, small).where(f"list_year = {year}").drop("list_year")
    assert ordered(by_year, "park", "n", "pos") == ordered(parks.top_parks(spark, small, year), "park", "n", "pos")
    counts = parks.park_counts(spark, small, year)
    assert sum(r.n for r in counts.collect()) == totals[year].n_keyed
    positions = sorted(r.pos for r in counts.collect())
    assert positions == list(range(1, len(positions) + 1))


def test_text_folder_rereads_in_position_order(spark, small, scratch):
    out = os.path.join(scratch, "report")
    lines = parks.park_counts_text_folder(spark, small, out)
    expected = "".join(r.line + "\n" for r in lines.orderBy("pos").collect())
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in parts)
    assert text == expected


def test_repeated_rows_with_a_dominant_group(spark):
    from ashgrove.plans.quality import repeated_records_of

    # Made-up rows: one row repeated 30 times, one twice, one once, one null row twice.
    rows = [("f", 2, "A")] * 30 + [("f", 3, "B")] * 2 + [("f", 4, "C"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, park string").repartition(4)
    got = sorted((r.line_no or 0, r.copies) for r in repeated_records_of(df).collect())
    assert got == [(0, 2), (2, 30), (3, 2)]


def test_repeated_rows_when_too_many_to_broadcast(spark, monkeypatch):
    from ashgrove.operators import per_file
    from ashgrove.plans import quality

    monkeypatch.setattr(per_file, "MAX_BROADCAST_ROWS", 0)
    # Made-up rows, as above.
    rows = [("f", 2, "A")] * 30 + [("f", 3, "B")] * 2 + [("f", 4, "C"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, park string").repartition(4)
    got = sorted((r.line_no or 0, r.copies) for r in quality.repeated_records_of(df).collect())
    assert got == [(0, 2), (2, 30), (3, 2)]
