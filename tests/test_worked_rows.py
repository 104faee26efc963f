"""Queries on a few made-up records, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ashgrove.plans import parks, pending_files, programme, quality
from ashgrove.sources.tables import STANDARD_HEADER
from tests.test_edge_cases import COLUMNS, SCHEMA

# Trees made up for these tests: list year, borough, park, species, treated on, tree.
TREES = [
    (2014, "Nord", "Parc A", "FRPE", "2014-07-01", 1),
    (2014, "Nord", "Parc A", "FRPE", "2014-07-01", 1),
    (2015, "Nord", "Parc A", "FRPE", "03/07/2015", 2),
    (2015, "Sud", "", "FRAM", "no date", 3),
    (2016, "Nord", "Parc A", "FRPE", "2016-07-02", 1),
    (2016, "Nord", None, None, "2016-07-02", 3),
    (2016, "Sud", "Parc B", "FRAM", "04/07/2016", 4),
    (2016, "Sud", "Parc B", "FRPE", "2016-02-30", None),
    (2016, "", "Parc B", None, None, None),
    (2016, None, "", "FRPE", "2016-07-09", 4),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    home = str(tmp_path_factory.mktemp("worked"))
    rows = []
    for i, (year, borough, park, species, treated_on, tree_id) in enumerate(TREES):
        values = dict.fromkeys(COLUMNS) | {"source_file": f"{year}.csv", "line_no": i + 2, "list_year": year, "borough": borough}
        values |= {"park": park, "species": species, "treated_on": treated_on, "tree_id": tree_id}
        rows.append(tuple(values[c] for c in COLUMNS))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{home}/injections.parquet")
    received = [("2014.csv", 2014, dt.datetime(2016, 1, 1)), ("2015.csv", 2015, dt.datetime(2016, 12, 31)), ("lost.csv", 2013, dt.datetime(2016, 5, 5))]
    spark.createDataFrame(received, "file_name string, list_year int, received_at timestamp_ntz").write.parquet(f"{home}/list_files.parquet")
    lines = [("a.csv", 1, STANDARD_HEADER), ("a.csv", 2, "x"), ("b.csv", 1, "\ufeffspecies,park\r"), ("c.csv", 1, "species,street")]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string").write.parquet(f"{home}/injection_lines.parquet")
    doses = [(1, 7, 1, 2.0), (1, 7, 1, 2.0), (2, 7, 1, 0.5), (3, 7, 9, 4.0), (4, 7, 2, None), (5, None, 1, 1.0)]
    spark.createDataFrame(doses, "dose_id bigint, tree_id bigint, lot_id bigint, dose_ml double").write.parquet(f"{home}/doses.parquet")
    lots = [(1, "TreeAzin", 4.0), (2, "Other", 1.0)]
    spark.createDataFrame(lots, "lot_id bigint, product string, price_per_ml double").write.parquet(f"{home}/product_lots.parquet")
    return home


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


WORKED = {
    parks.borough_counts: [("Nord", 2, 1), ("Sud", 2, 2)],
    pending_files.header_mismatch_files: [("b.csv", "species,park", 1), ("c.csv", "species,street", None)],
    # Received in the second calendar year after its own, by a day; the year after is in time.
    quality.late_files: [("2014.csv", 2014, dt.datetime(2016, 1, 1), 2, 2), ("lost.csv", 2013, dt.datetime(2016, 5, 5), 3, 0)],
    quality.species_counts_by_year: [
        (2014, "FRPE", 2), (2015, "FRPE", 1), (2015, "FRAM", 1), (2016, "FRPE", 3), (2016, "FRAM", 1), (2016, None, 2),
    ],
    quality.tree_treatment_history: [
        (1, 3, 2, 2014, 2016, [2014, 2016]), (2, 1, 1, 2015, 2015, [2015]), (3, 2, 2, 2015, 2016, [2015, 2016]), (4, 2, 1, 2016, 2016, [2016]),
    ],
    quality.retreatment_intervals: [(1, 2016, 2014, 2), (3, 2016, 2015, 1)],
    quality.borough_park_coverage: [
        (2014, "Nord", 2, 2, 1.0), (2015, "Nord", 1, 1, 1.0), (2015, "Sud", 1, 0, 0.0),
        (2016, "Nord", 2, 1, 0.5), (2016, "Sud", 2, 2, 1.0), (2016, "", 1, 1, 1.0), (2016, None, 1, 0, 0.0),
    ],
    programme.park_count_changes: [("Parc A", 1, 1, 0), ("Parc B", 3, 0, 3)],
    programme.park_first_treatment_year: [("Parc A", 2014, 2), ("Parc B", 2016, 3)],
    # 30 February is no date.
    programme.season_progress: [
        (2014, day("2014-07-01"), 2, 2, 1.0), (2015, day("2015-07-03"), 1, 1, 1.0),
        (2016, day("2016-07-02"), 2, 2, 0.5), (2016, day("2016-07-04"), 1, 3, 0.75), (2016, day("2016-07-09"), 1, 4, 1.0),
    ],
    # The repeated dose counts once; an unlisted lot and a dose without an amount have no price.
    programme.tree_product_costs: [(7, "TreeAzin", 2, 2.5, 10.0, 0), (7, None, 1, 4.0, 0.0, 1), (7, "Other", 1, 0.0, 0.0, 1)],
}


@pytest.mark.parametrize("query", WORKED, ids=lambda q: q.__name__)
def test_gives_the_worked_rows(spark, folder, query):
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(WORKED[query], key=repr)


def test_keyed_records_stay_whole(spark, folder):
    got = parks.keyed_records(spark, folder)
    assert got.columns == COLUMNS
    assert sorted((r.line_no, r.park) for r in got.collect()) == [(6, "Parc A"), (8, "Parc B"), (9, "Parc B"), (10, "Parc B")]
