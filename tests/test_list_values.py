"""Profiles, street names and clean lists, against plain SQL and brute force."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from ashgrove.plans import list_values
from ashgrove.sources.tables import injections
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(list_values.list_field_profile(spark, folder), folder, list_values.LIST_FIELD_PROFILE_SQL)


def _neighbours(a: str, b: str) -> bool:
    if len(a) == len(b):
        apart = [(x, y) for x, y in zip(a, b) if x != y]
        return len(apart) == 1 and not set("".join(apart[0])) & set("0123456789")
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short and long[i] not in "0123456789" for i in range(len(long)))


def test_likely_names_match_all_pairs(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("aabé1 2", k=rng.randint(1, 5))): rng.randint(1, 6) for _ in range(250)}
    got = {tuple(r) for r in list_values.likely_names(spark.createDataFrame(list(names.items()), "name string, n bigint")).collect()}
    want = set()
    for name, n in names.items():
        near = [(-m, other) for other, m in names.items() if m > n and _neighbours(name, other)]
        if near:
            want.add((name, n, min(near)[1], -min(near)[0]))
    assert got == want


def test_street_names_ignore_case_and_spaces(spark, scratch):
    # Made-up names: the accent of the second is encoded in two ways.
    rows = [("Rue  Érable ", "rue érable", None), ("rue erable", "", "12e rue"), ("13e rue", "13e rue", None)]
    spark.createDataFrame(rows, "street string, street_from string, street_to string").write.parquet(f"{scratch}/injections.parquet")
    assert [tuple(r) for r in list_values.street_name_corrections(spark, scratch).collect()] == [("rue erable", 1, "rue érable", 2)]


def test_clean_lists(spark, small, scratch):
    table = list_values.publish_clean_lists(injections(spark, small), scratch)
    assert table.count() == injections(spark, small).distinct().count()
    review = spark.read.parquet(f"{scratch}/review")
    assert review.count() == table.selectExpr("sum(size(problems))").first()[0]


def test_clean_records_of_made_up_rows(spark):
    given = {"source_file": "f", "line_no": 1, "list_year": 2016, "park": "PARC A", "treated_on": "02/06/2016", "dbh_cm": "12.5", "longitude": "-73", "latitude": ""}
    rows = [given, given, {**given, "line_no": 2}, {**given, "line_no": 3, "park": "parc a", "treated_on": "2016", "dbh_cm": "12,5"}, {**given, "line_no": 4, "park": "NA"}]
    texts = ["park", "treated_on", "dbh_cm", "longitude", "latitude", "borough", "site_type", "civic_no", "street", "street_from", "street_to", "species"]
    schema = "source_file string, line_no bigint, list_year int, tree_id bigint, loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in texts)
    records = spark.createDataFrame([{"tree_id": None, "loaded_at": None, **dict.fromkeys(texts), **r} for r in rows], schema)
    got = {r.line_no: (r.park, r.treated_date, r.dbh_cm, r.longitude, r.latitude, r.problems) for r in list_values.cleaned_records(records).collect()}
    day = datetime.date(2016, 6, 2)
    assert got == {
        1: ("PARC A", day, 12.5, -73.0, None, []),
        2: ("PARC A", day, 12.5, -73.0, None, []),
        3: ("PARC A", None, None, -73.0, None, ["treated_on", "dbh_cm"]),
        4: (None, day, 12.5, -73.0, None, []),
    }
