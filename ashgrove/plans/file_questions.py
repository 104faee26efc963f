"""The questions asked of yearly lists, answered from CSV files by path.

A list is one file, or several that belong together, such as the parts of a year.
Its records are read by :func:`list_records` with the column that the questions are
about, named as in the header or given by its place. All questions then take those
records, so two lists can differ in folder, encoding, field names and field order.

    python -m ashgrove.plans.file_questions top 2016/list.csv --key Nom_parc
    python -m ashgrove.plans.file_questions common 2016/list.csv 2015/list.csv \\
        --key Nom_parc --key 7 --encoding UTF-8 --encoding ISO-8859-1
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.functions.csv_dialect import csv_fields, field_tokens, unquote
from ashgrove.operators.aggregate import distinct_values, global_count, group_count
from ashgrove.operators.keyed import keyed
from ashgrove.operators.line_records import records_from_lines
from ashgrove.operators.ranking import top_k, with_position
from ashgrove.sources.delivered import delivered_lines
from ashgrove.sources.pending import file_headers

KEY = "key"


def list_records(spark: SparkSession, *paths: str, key: str | int, encoding: str = "UTF-8") -> DataFrame:
    """One row per record of the files at ``paths``: ``source_file``, ``line_no`` and
    ``key``, the value of the column ``key`` (a header name, or a place from 0), null
    where it is empty or missing. A file whose header lacks that name is an error."""
    lines = delivered_lines(spark, *paths, encoding=encoding)
    headers = file_headers(lines)
    if isinstance(key, str):
        place = F.array_position(csv_fields(F.col("header")), F.lit(key)).cast("int") - 1
        missing = F.raise_error(F.concat(F.lit(f"no column {key} in "), F.col("source_file"))).cast("int")
        place = F.when(place >= 0, place).otherwise(missing)
    else:
        place = F.lit(key)
    records = records_from_lines(lines, headers.select("source_file", place.alias("_place")))
    value = unquote(F.get(field_tokens(F.col("text")), F.col("_place")))
    return records.select("source_file", "line_no", F.nullif(value, F.lit("")).alias(KEY))


def count_records(records: DataFrame) -> DataFrame:
    """``n``: how many records there are."""
    return global_count(records)


def count_keyed(records: DataFrame) -> DataFrame:
    """``n``: how many records have a key."""
    return global_count(keyed(records, KEY))


def distinct_keys(records: DataFrame) -> DataFrame:
    """``key``, ``pos``: the different keys in order."""
    return with_position(distinct_values(keyed(records, KEY), KEY), KEY)


def key_counts(records: DataFrame) -> DataFrame:
    """``key``, ``n``, ``pos``: records of every key, in order of the keys."""
    return with_position(group_count(keyed(records, KEY), KEY), KEY)


def top_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """``key``, ``n``, ``pos``: the ``k`` keys with most records, ties to the smaller key."""
    return top_k(group_count(keyed(records, KEY), KEY), k, F.desc("n"), F.asc(KEY))


def common_keys(records: DataFrame, others: DataFrame) -> DataFrame:
    """``key``, ``pos``: the keys that both lists have, in order."""
    mine, theirs = (distinct_values(keyed(r, KEY), KEY) for r in (records, others))
    return with_position(mine.join(theirs, KEY), KEY)


QUESTIONS = {
    "records": count_records,
    "keyed": count_keyed,
    "keys": distinct_keys,
    "counts": key_counts,
    "top": top_keys,
    "common": common_keys,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Ask one question of list files, each given by its path.")
    parser.add_argument("question", choices=QUESTIONS)
    parser.add_argument("lists", nargs="+", help="a file, folder or pattern for each list; 'common' takes two, the others one")
    parser.add_argument("--key", action="append", help="column by header name or place from 0; once for all lists, or for each (default park)")
    parser.add_argument("--encoding", action="append", help="UTF-8 (default) or ISO-8859-1; once for all lists, or for each")
    parser.add_argument("--out", help="write the whole result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if len(args.lists) != (2 if args.question == "common" else 1):
        parser.error("'common' takes two lists, every other question one")
    keys, encodings = (
        given * len(args.lists) if len(given) == 1 else given for given in (args.key or ["park"], args.encoding or ["UTF-8"])
    )
    if not len(keys) == len(encodings) == len(args.lists):
        parser.error("give --key and --encoding once, or once for each list")
    spark = SparkSession.builder.appName(f"ashgrove {args.question}").getOrCreate()
    lists = [
        list_records(spark, path, key=int(key) if key.isdigit() else key, encoding=encoding)
        for path, key, encoding in zip(args.lists, keys, encodings)
    ]
    answer = QUESTIONS[args.question](*lists)
    if args.out:
        answer.write.parquet(args.out)
    else:
        if "pos" in answer.columns:
            answer = answer.orderBy("pos")
        answer.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
