"""Delivered files read from storage keep their exact physical lines."""

from __future__ import annotations

import os

from ashgrove.plans.pending_files import yearly_records_of
from ashgrove.sources.delivered import delivered_lines, read_csv
from ashgrove.sources.tables import injection_lines, list_files


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_lines_and_numbers_survive_splitting(spark, scratch):
    # Made-up files: one long file split across many tasks, one with a
    # byte-order mark, carriage returns, blank lines and a quoted line break.
    long_text = "".join(f"line {i},\"x, {i}\"\n" for i in range(1, 3001))
    _write(scratch, "long.csv", "h1,h2\n" + long_text)
    _write(scratch, "dirty.csv", "﻿a,b\r\n1,\"p\nq\"\r\n\r\n2,\"r\"\r\nlast")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.source_file, r.line_no): r.line for r in delivered_lines(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {}
    for name in ("long.csv", "dirty.csv"):
        with open(os.path.join(scratch, name), encoding="utf-8", newline="") as f:
            for i, line in enumerate(f.read().split("\n"), start=1):
                want[(name, i)] = line
    # A file that ends with a line feed has no empty line after it, and the
    # reader drops the byte-order mark at the start of a file.
    del want[("long.csv", 3002)]
    want[("dirty.csv", 1)] = want[("dirty.csv", 1)].lstrip("\ufeff")
    assert got == want


def test_delivered_files_parse_like_pending_lines(spark, small, scratch):
    lines = injection_lines(spark, small)
    for name in [r.source_file for r in lines.select("source_file").distinct().collect()]:
        rows = sorted((r.line_no, r.line) for r in lines.where(lines.source_file == name).collect())
        _write(scratch, name, "\n".join(text for _, text in rows) + "\n")
    from_disk = delivered_lines(spark, scratch)
    files = list_files(spark, small)
    assert sorted(map(tuple, yearly_records_of(from_disk, files).collect())) == sorted(
        map(tuple, yearly_records_of(lines, files).collect())
    )


def test_read_csv_uses_the_dialect(spark, scratch):
    # Made-up rows with a doubled quote, a comma and a backslash before a quote.
    path = _write(scratch, "one.csv", 'a,park\n1,"L ""B"", P"\n2,"A\\"\n3,\n')
    rows = read_csv(spark, path).orderBy("a").collect()
    assert [r.park for r in rows] == ['L "B", P', "A\\", None]


def test_read_csv_in_latin_1(spark, scratch):
    # A made-up file whose park name is the single byte 0xC9.
    path = os.path.join(scratch, "latin.csv")
    with open(path, "wb") as f:
        f.write(b"a,park\r\n1,\xc9\r\n")
    rows = read_csv(spark, path, encoding="ISO-8859-1").collect()
    assert [r.park for r in rows] == ["É"]
    assert read_csv(spark, path, encoding="ISO-8859-1").columns == ["a", "park"]


def test_records_from_files_match_reader(spark, scratch):
    from ashgrove.plans.pending_files import records_from_files

    # Made-up deliveries: the standard header order and a reordered one,
    # a quoted line break, a blank line and a short record.
    _write(scratch, "a.csv", "borough,park,tree_id\r\nX,\"P, Q\",12\r\n\r\nY,\"line\nbreak\",x\r\nZ\r\n")
    _write(scratch, "b.csv", "tree_id,park,borough\n7,,W\n8,R,V\n")
    files = spark.createDataFrame([("a.csv", 2016, None)], "file_name string, list_year int, received_at timestamp")
    got = sorted(
        (r.source_file, r.line_no, r.list_year, r.borough, r.park, r.tree_id)
        for r in records_from_files(spark, scratch, files=files).collect()
    )
    assert got == [
        ("a.csv", 2, 2016, "X", "P, Q", 12),
        ("a.csv", 4, 2016, "Y", "line\nbreak", None),
        ("a.csv", 6, 2016, "Z", None, None),
        ("b.csv", 2, None, "W", None, 7),
        ("b.csv", 3, None, "V", "R", 8),
    ]
    kept = {(r.source_file, r.line_no) for r in records_from_files(spark, scratch, well_formed_only=True).collect()}
    assert ("a.csv", 6) not in kept and len(kept) == 4
