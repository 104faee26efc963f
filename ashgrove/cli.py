"""Run one query by name from the command line.

    python -m ashgrove park_counts /data/lists --year 2016
    python -m ashgrove top_parks_by_year /data/lists --out /data/reports/top --format parquet
    python -m ashgrove tree_count /data/lists --conf spark.sql.shuffle.partitions=64

Without ``--out`` the first rows are shown; with it the whole result is
written by the cluster in the chosen format. ``--report`` prints the text
report of queries that have one, one 'park' or 'key,n' line per row.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ashgrove.plans import list_values, original_files, parks, pending_files, programme, quality, trees, yearly
from ashgrove.streaming import park_counts, repeat_injections

QUERIES: dict[str, Callable[..., DataFrame]] = {
    "tree_count": parks.tree_count,
    "park_tree_count": parks.park_tree_count,
    "park_values": parks.park_values,
    "keyed_records": parks.keyed_records,
    "missing_park_dropped": parks.missing_park_dropped,
    "null_token_park_count": parks.null_token_park_count,
    "record_lines": parks.record_lines,
    "park_list": parks.park_list,
    "park_list_text": parks.park_list_text,
    "park_counts": parks.park_counts,
    "park_counts_skip_first": parks.park_counts_skip_first,
    "park_counts_text_folder": parks.park_counts_text_folder,
    "park_counts_with_missing": parks.park_counts_with_missing,
    "borough_counts": parks.borough_counts,
    "park_column_fill_counts": parks.park_column_fill_counts,
    "top_parks": parks.top_parks,
    "common_parks": parks.common_parks,
    "park_record_join": parks.park_record_join,
    "tree_totals_by_year": yearly.tree_totals_by_year,
    "park_counts_by_year": yearly.park_counts_by_year,
    "top_parks_by_year": yearly.top_parks_by_year,
    "common_parks_consecutive_years": yearly.common_parks_consecutive_years,
    "parks_in_all_years": yearly.parks_in_all_years,
    "park_counts_incremental": park_counts.park_counts_incremental,
    "csv_line_fields": pending_files.csv_line_fields,
    "drop_header_lines": pending_files.drop_header_lines,
    "header_mismatch_files": pending_files.header_mismatch_files,
    "file_line_summary": pending_files.file_line_summary,
    "yearly_list_ingest": pending_files.yearly_list_ingest,
    "well_formed_records": pending_files.well_formed_records,
    "malformed_records": pending_files.malformed_records,
    "late_files": quality.late_files,
    "repeated_records": quality.repeated_records,
    "tree_treatment_history": quality.tree_treatment_history,
    "species_counts_by_year": quality.species_counts_by_year,
    "retreatment_intervals": quality.retreatment_intervals,
    "borough_park_coverage": quality.borough_park_coverage,
    "park_count_changes": programme.park_count_changes,
    "park_first_treatment_year": programme.park_first_treatment_year,
    "park_name_variants": programme.park_name_variants,
    "season_progress": programme.season_progress,
    "tree_product_costs": programme.tree_product_costs,
    "tree_register": programme.tree_register,
    "original_list_answers": original_files.original_list_answers,
    "quarantined_list_files": original_files.quarantined_list_files,
    "unclosed_quote_files": original_files.unclosed_quote_files,
    "park_record_groups": parks.park_record_groups,
    "same_spot_trees": trees.same_spot_trees,
    "dose_rates": trees.dose_rates,
    "unmatched_treatments": trees.unmatched_treatments,
    "distinct_tree_estimates": trees.distinct_tree_estimates,
    "street_name_corrections": list_values.street_name_corrections,
    "list_field_profile": list_values.list_field_profile,
    "clean_yearly_lists": list_values.clean_yearly_lists,
    "repeat_injections": repeat_injections.repeat_injections,
}

# Text reports: one line per row in position order, as 'park' or 'key,n'.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "park_list": parks.park_list_report,
    "common_parks": parks.park_list_report,
    "parks_in_all_years": parks.park_list_report,
    "park_counts": parks.park_counts_report,
    "park_counts_skip_first": parks.park_counts_report,
    "top_parks": parks.top_parks_report,
    "borough_counts": parks.borough_counts_report,
}

# Command-line options and the query parameters they set.
PARAMETERS = {"year": "year", "other": "other", "k": "k", "skip": "skip"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ashgrove", description="Run a query over a dataset folder.")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("folder", help="folder holding injections.parquet, injection_lines.parquet, list_files.parquet")
    parser.add_argument("--year", type=int, help="list year (default 2016)")
    parser.add_argument("--other", type=int, help="second list year (default 2015)")
    parser.add_argument("-k", type=int, help="number of top parks (default 10)")
    parser.add_argument("--skip", type=int, help="leading rows to skip (default 1)")
    parser.add_argument("--out", help="write the whole result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--report", action="store_true", help="print the text report (" + ", ".join(REPORTS) + ")")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="a Spark setting")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"ashgrove {args.query}")
    for setting in args.conf:
        key, _, value = setting.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    query = QUERIES[args.query]
    accepted = inspect.signature(query).parameters
    options = {
        name: getattr(args, option)
        for option, name in PARAMETERS.items()
        if getattr(args, option) is not None and name in accepted
    }
    result = query(spark, args.folder, **options)
    if args.report:
        if args.query not in REPORTS:
            parser.error(f"{args.query} has no text report")
        print(REPORTS[args.query](result).first().report, end="")
    elif args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
