"""Restart safety of the incremental counts and of the loader."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.sql import functions as F

from ashgrove.plans import pending_files, yearly
from ashgrove.sources.tables import injection_lines, injections, list_files
from ashgrove.streaming import park_counts

from tests.sql_check import assert_same_rows


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_survive_a_restart(spark, small, scratch):
    # Deliver the records as six files, oldest list years last, to show that
    # late records still count toward their own year.
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    records = injections(spark, small)
    records.withColumn("_batch", F.pmod(F.xxhash64("source_file", "line_no"), F.lit(6))).orderBy(
        F.desc("list_year")
    ).repartition(6, "_batch").drop("_batch").write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    table = os.path.join(scratch, "counts")
    checkpoint = os.path.join(scratch, "checkpoint")

    def run(files):
        for name in files:
            shutil.copy(os.path.join(staged, name), os.path.join(landing, name))
        stream = park_counts.arriving_records(spark, landing, max_files_per_trigger=1)
        park_counts.start_park_counts(stream, table, checkpoint).awaitTermination()

    run(parts[:2])
    first = park_counts.current_park_counts(spark, table)
    partial = spark.read.parquet(*[os.path.join(landing, p) for p in parts[:2]])
    assert _as_set(first) == _as_set(yearly.park_counts_by_year_of(partial))

    park_counts.compact_park_counts(spark, table)
    assert _as_set(park_counts.current_park_counts(spark, table)) == _as_set(first)
    run(parts[2:4])
    park_counts.compact_park_counts(spark, table)
    park_counts.compact_park_counts(spark, table)
    run(parts[4:])
    run([])
    final = park_counts.current_park_counts(spark, table)
    assert _as_set(final) == _as_set(yearly.park_counts_by_year_of(records))
    assert_same_rows(final, small, yearly.PARK_COUNTS_BY_YEAR_SQL)


def test_loader_adds_each_file_once(spark, small, scratch):
    table = os.path.join(scratch, "yearly")
    lines = injection_lines(spark, small)
    files = list_files(spark, small)
    names = [r.source_file for r in lines.select("source_file").distinct().collect()]
    first_file = lines.where(F.col("source_file") == names[0])
    pending_files.load_pending(spark, first_file, files, table, lines_per_chunk=1000)
    once = pending_files.load_pending(spark, lines, files, table, lines_per_chunk=1000)
    again = pending_files.load_pending(spark, lines, files, table, lines_per_chunk=1000)
    expected = pending_files.yearly_records_of(lines, files)
    assert _as_set(once) == _as_set(expected)
    assert _as_set(again) == _as_set(expected)
    years = {year for load in os.listdir(f"{table}/records") for year in os.listdir(f"{table}/records/{load}")}
    assert years >= {"list_year=2023", "list_year=2024"}


def test_a_load_that_stopped_part_way_adds_nothing(spark, small, scratch):
    table = os.path.join(scratch, "yearly")
    lines, files = injection_lines(spark, small), list_files(spark, small)
    # What a stopped load leaves: some record files and no ledger entry.
    part = pending_files.yearly_records_of(lines, files).limit(100)
    part.write.partitionBy("list_year").parquet(f"{table}/records/load_id=load-stopped")
    assert pending_files.yearly_table(spark, table).count() == 0
    loaded = pending_files.load_pending(spark, lines, files, table)
    assert loaded.count() == pending_files.yearly_records_of(lines, files).count()


def test_counts_include_files_older_than_a_week(spark, scratch):
    source = os.path.join(scratch, "landing")
    rows = [("A", 0), ("B", 30), ("C", 1)]
    for park, days in rows:
        before = set(os.listdir(source)) if os.path.isdir(source) else set()
        spark.createDataFrame([(2016, park)], "list_year int, park string").coalesce(1).write.mode("append").parquet(source)
        for name in set(os.listdir(source)) - before:
            then = time.time() - days * 86400
            os.utime(os.path.join(source, name), (then, then))
        query = park_counts.start_park_counts(
            park_counts.arriving_records(spark, source), f"{scratch}/counts", f"{scratch}/checkpoint"
        )
        query.awaitTermination()
    got = {r.park: r.n for r in park_counts.current_park_counts(spark, f"{scratch}/counts").collect()}
    assert got == {"A": 1, "B": 1, "C": 1}


def test_header_only_file_adds_nothing(spark, scratch):
    # A made-up delivery whose only line is its header.
    lines = spark.createDataFrame(
        [("made-up-empty.csv", 1, "borough,park")], "source_file string, line_no bigint, line string"
    )
    files = spark.createDataFrame([("made-up-empty.csv", 2016, None)], "file_name string, list_year int, received_at timestamp")
    out = pending_files.load_pending(spark, lines, files, os.path.join(scratch, "t"))
    assert out.count() == 0


def test_incremental_query_resumes_on_a_second_call(spark, tiny):
    first = _as_set(park_counts.park_counts_incremental(spark, tiny))
    second = _as_set(park_counts.park_counts_incremental(spark, tiny))
    assert first == second == _as_set(yearly.park_counts_by_year(spark, tiny))


def test_loader_query_returns_the_same_table_on_a_second_call(spark, tiny):
    first = _as_set(pending_files.yearly_list_ingest(spark, tiny))
    second = _as_set(pending_files.yearly_list_ingest(spark, tiny))
    expected = _as_set(pending_files.yearly_records_of(injection_lines(spark, tiny), list_files(spark, tiny)))
    assert first == second == expected


def test_landing_files_load_once(spark, small, scratch):
    from ashgrove.streaming.loading import start_loading

    lines = injection_lines(spark, small)
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    for name in names:
        rows = sorted((r.line_no, r.line) for r in lines.where(F.col("source_file") == name).collect())
        with open(os.path.join(staged, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(text + "\n" for _, text in rows))
    files = list_files(spark, small)
    table = os.path.join(scratch, "yearly")
    checkpoint = os.path.join(scratch, "checkpoint")

    def run(batch):
        for name in batch:
            shutil.copy(os.path.join(staged, name), os.path.join(landing, name))
        start_loading(spark, landing, files, table, checkpoint, max_files_per_trigger=1).awaitTermination()

    run(names[:1])
    run(names[1:])
    run([])
    loaded = pending_files.yearly_table(spark, table)
    expected = pending_files.yearly_records_of(lines, files)
    assert _as_set(loaded) == _as_set(expected)


def test_a_rewritten_source_is_counted_again(spark, scratch):
    """Made-up records; the second file replaces the first under the same name."""
    from ashgrove.plans.programme import tree_register
    from ashgrove.streaming.park_counts import park_counts_incremental

    columns = "list_year int, park string, tree_id bigint, loaded_at timestamp_ntz, source_file string, line_no bigint, borough string, species string, dbh_cm string"
    folder = f"{scratch}/injections.parquet"

    def write(name: str, *rows: tuple) -> None:
        spark.createDataFrame([(*r, None, "f", 1, None, None, None) for r in rows], columns).coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(p for p in os.listdir(f"{scratch}/{name}") if p.endswith(".parquet"))
        os.makedirs(folder, exist_ok=True)
        shutil.copyfile(f"{scratch}/{name}/{part}", f"{folder}/{name.split('-')[0]}.parquet")

    def state() -> tuple[set, set, set]:
        register = tree_register(spark, scratch)
        counts = {tuple(r) for r in park_counts_incremental(spark, scratch).collect()}
        return counts, {(r.tree_id, r.park) for r in register.collect()}, set(register.inputFiles())

    write("a-1", (2016, "A", 1), (2016, "A", 2))
    first = state()
    assert first[:2] == ({(2016, "A", 2)}, {(1, "A"), (2, "A")})
    assert state() == first, "without new files no new copy of the register is written"
    write("b-1", (2017, "B", 1))
    assert state()[:2] == ({(2016, "A", 2), (2017, "B", 1)}, {(1, "B"), (2, "A")})
    write("a-2", (2016, "C", 3))
    assert state()[:2] == ({(2016, "C", 1), (2017, "B", 1)}, {(1, "B"), (3, "C")})


def test_repeat_injections_match_sql_and_resume(spark, small):
    from ashgrove.streaming import repeat_injections as repeats
    from tests.sql_check import duckdb_rows, spark_rows

    plain = lambda rows: sorted([round(v, 6) if isinstance(v, float) else v for v in r] for r in rows)
    for _ in range(2):
        columns, got = spark_rows(repeats.repeat_injections(spark, small))
        want_columns, want = duckdb_rows(small, repeats.REPEAT_INJECTIONS_SQL)
        assert columns == want_columns and got and plain(got) == plain(want)
