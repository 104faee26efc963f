"""Queries on how the programme develops, against plain SQL and made-up rows."""

from __future__ import annotations

import math
import os

import pytest

from ashgrove.plans import programme
from ashgrove.sources.published import latest, publish
from tests.sql_check import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["park_count_changes", "park_first_treatment_year", "season_progress", "tree_register"]
)
def test_matches_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(getattr(programme, name)(spark, folder), folder, getattr(programme, f"{name.upper()}_SQL"))


def test_costs_match_sql(spark, small):
    names, got = spark_rows(programme.tree_product_costs(spark, small))
    want_names, want = duckdb_rows(small, programme.TREE_PRODUCT_COSTS_SQL)
    key = lambda r: (r[0], r[1] or "")
    assert names == want_names and len(got) == len(want)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert a[:3] == b[:3] and a[5] == b[5]
        assert math.isclose(a[3], b[3], abs_tol=1e-9) and math.isclose(a[4], b[4], abs_tol=1e-9)


def test_variants_share_the_most_used_spelling(spark, scratch):
    # Made-up names: the last two are one name, its accent encoded in two ways.
    names = ["PARC A"] * 2 + ["parc  a "] + ["PARC B"] + ["Pré"] + ["Pré"]
    rows = [(name, 2016) for name in names]
    spark.createDataFrame(rows, "park string, list_year int").write.parquet(f"{scratch}/injections.parquet")
    got = {tuple(r) for r in programme.park_name_variants(spark, scratch).collect()}
    assert got == {
        ("PARC A", 2, "PARC A"),
        ("parc  a ", 1, "PARC A"),
        ("Pré", 1, "Pré"),
        ("Pré", 1, "Pré"),
    }


def test_register_is_the_same_in_parts_and_on_reruns(spark, small, scratch):
    from ashgrove.sources.tables import injections

    records = injections(spark, small)
    whole = programme.latest_records(records).collect()
    for part in (records.where("list_year > 2018"), records.where("list_year <= 2018"), records):
        register = programme.update_register(part, f"{scratch}/register")
    assert {tuple(r) for r in register.collect()} == {tuple(r) for r in whole}


def test_a_version_counts_only_once_it_is_whole(spark, scratch):
    publish(spark.range(3), scratch, 0)
    spark.range(1).write.parquet(f"{scratch}/version-left-by-a-stopped-run")
    rows, version = latest(spark, scratch)
    assert (rows.count(), version) == (3, 0)
