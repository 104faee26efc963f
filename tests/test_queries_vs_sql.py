"""Every query with a plain-SQL statement returns the same rows as DuckDB,
on the regular dataset and on the one with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from ashgrove.plans import parks, pending_files, quality, yearly
from tests.sql_check import assert_same_rows

CASES = [
    (parks.tree_count, parks.TREE_COUNT_SQL),
    (parks.park_tree_count, parks.PARK_TREE_COUNT_SQL),
    (parks.null_token_park_count, parks.NULL_TOKEN_PARK_COUNT_SQL),
    (parks.park_values, parks.PARK_VALUES_SQL),
    (parks.keyed_records, parks.KEYED_RECORDS_SQL),
    (parks.missing_park_dropped, parks.MISSING_PARK_DROPPED_SQL),
    (parks.record_lines, parks.RECORD_LINES_SQL),
    (parks.park_list, parks.PARK_LIST_SQL),
    (parks.park_list_text, parks.PARK_LIST_TEXT_SQL),
    (parks.park_counts, parks.PARK_COUNTS_SQL),
    (parks.park_counts_skip_first, parks.PARK_COUNTS_SKIP_FIRST_SQL),
    (parks.park_counts_with_missing, parks.PARK_COUNTS_WITH_MISSING_SQL),
    (parks.borough_counts, parks.BOROUGH_COUNTS_SQL),
    (parks.park_column_fill_counts, parks.PARK_COLUMN_FILL_COUNTS_SQL),
    (parks.top_parks, parks.TOP_PARKS_SQL),
    (parks.common_parks, parks.COMMON_PARKS_SQL),
    (parks.park_record_join, parks.PARK_RECORD_JOIN_SQL),
    (yearly.tree_totals_by_year, yearly.TREE_TOTALS_BY_YEAR_SQL),
    (yearly.park_counts_by_year, yearly.PARK_COUNTS_BY_YEAR_SQL),
    (yearly.top_parks_by_year, yearly.TOP_PARKS_BY_YEAR_SQL),
    (yearly.common_parks_consecutive_years, yearly.COMMON_PARKS_CONSECUTIVE_YEARS_SQL),
    (yearly.parks_in_all_years, yearly.PARKS_IN_ALL_YEARS_SQL),
    (pending_files.drop_header_lines, pending_files.DROP_HEADER_LINES_SQL),
    (pending_files.header_mismatch_files, pending_files.HEADER_MISMATCH_FILES_SQL),
    (quality.late_files, quality.LATE_FILES_SQL),
    (quality.repeated_records, quality.REPEATED_RECORDS_SQL),
    (quality.tree_treatment_history, quality.TREE_TREATMENT_HISTORY_SQL),
    (quality.species_counts_by_year, quality.SPECIES_COUNTS_BY_YEAR_SQL),
    (quality.retreatment_intervals, quality.RETREATMENT_INTERVALS_SQL),
    (quality.borough_park_coverage, quality.BOROUGH_PARK_COVERAGE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, dataset, query, sql):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(query(spark, folder), folder, sql)


def test_text_folder_lines_match_sql(spark, small, scratch):
    lines = parks.park_counts_text_folder(spark, small, os.path.join(scratch, "report"))
    assert_same_rows(lines, small, parks.PARK_COUNTS_TEXT_FOLDER_SQL)


def test_record_join_with_hot_parks_split(spark, small):
    from ashgrove.sources.tables import injections

    pairs = parks.park_record_join_of(injections(spark, small), rows_per_task=20)
    assert_same_rows(pairs, small, parks.PARK_RECORD_JOIN_SQL)
