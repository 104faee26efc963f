"""Records assembled from physical lines match a sequential csv reader.

The files here are made up for the test: small, with every kind of dirt the
parser must survive, and read with tiny chunk sizes so that records and open
quotes cross chunk boundaries.
"""

from __future__ import annotations

import csv
import os
import random

import pytest

from ashgrove.functions.csv_dialect import BOM
from ashgrove.operators.line_records import records_from_lines
from ashgrove.plans.pending_files import file_line_summary_of, malformed_records_of, well_formed_records_of
from ashgrove.sources.pending import parsed_records
from ashgrove.sources.tables import FIELD_NAMES, injection_lines, list_files

HEADER = ",".join(FIELD_NAMES)
REORDERED = "site_type,borough,civic_no,street,street_from,street_to,species,park,treated_on,dbh_cm,latitude,longitude,tree_id"


def _clean(line: str) -> str:
    if line.startswith(BOM):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def expected_records(files: dict[str, list[str]]) -> list[tuple]:
    """(file, first line, fields, text) for every record, by a sequential
    reader fed the clean lines after line 1; line numbers start at 1."""
    return expected_from_numbered({name: list(enumerate(lines, start=1)) for name, lines in files.items()})


def expected_from_numbered(files: dict[str, list[tuple[int, str]]]) -> list[tuple]:
    out = []
    for name, numbered in files.items():
        body = [(n, _clean(t)) for n, t in sorted(numbered)[1:]]
        reader = csv.reader(t + "\n" for _, t in body)
        consumed = 0
        for fields in reader:
            start, consumed = consumed, reader.line_num
            if fields:
                text = "\n".join(t for _, t in body[start:consumed])
                out.append((name, body[start][0], tuple(fields), text))
    return sorted(out)


def _lines_df(spark, files):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def _made_up_files(seed: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    pieces = ["a", "b", ",", '"', '""', "x y", "é", "\\"]

    def field():
        kind = rng.random()
        if kind < 0.5:
            return "".join(rng.choice("abc é") for _ in range(rng.randint(0, 4)))
        if kind < 0.85:
            return '"' + "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))).replace('"', '""') + '"'
        return '"' + "".join(rng.choice(["a", ",", "b"]) for _ in range(rng.randint(0, 3)))

    files = {}
    for k in range(4):
        lines = [(BOM if k == 1 else "") + (HEADER if k != 2 else REORDERED) + ("\r" if k == 3 else "")]
        for _ in range(rng.randint(0, 25)):
            roll = rng.random()
            if roll < 0.1:
                lines.append("")
            elif roll < 0.15:
                lines.append(lines[0].lstrip(BOM))
            else:
                n = rng.choice([13, 13, 13, 12, 14, 1])
                lines.append(",".join(field() for _ in range(n)) + ("\r" if k == 3 else ""))
        files[f"made-up-{seed}-{k}.csv"] = lines
    files[f"header-only-{seed}.csv"] = [HEADER]
    return files


@pytest.mark.parametrize(
    "lines_per_chunk,chunks_per_group", [(1, 1), (1, 2), (2, 3), (3, 2), (5, 1 << 16), (1 << 16, 1 << 16)]
)
def test_records_match_sequential_reader(spark, lines_per_chunk, chunks_per_group):
    files = {}
    for seed in range(3):
        files.update(_made_up_files(seed))
    lines = _lines_df(spark, files)
    recs = records_from_lines(lines, lines_per_chunk=lines_per_chunk, chunks_per_group=chunks_per_group)
    got = sorted((r.source_file, r.line_no, r.text) for r in recs.collect())
    want = [(f, ln, text) for f, ln, _, text in expected_records(files)]
    assert got == want


@pytest.mark.parametrize("lines_per_chunk", [1, 4, 1 << 16])
def test_parsed_fields_match_sequential_reader(spark, lines_per_chunk):
    files = {}
    for seed in range(3, 6):
        files.update(_made_up_files(seed))
    lines = _lines_df(spark, files)
    listed = spark.createDataFrame(
        [(name, 2016, None) for name in list(files)[:-2]], "file_name string, list_year int, received_at timestamp"
    )
    got = parsed_records(lines, listed, lines_per_chunk, chunks_per_group=2).collect()
    want = {(f, ln): fields for f, ln, fields, _ in expected_records(files)}
    assert len(got) == len(want)
    for row in got:
        fields = want[(row.source_file, row.line_no)]
        header = next(csv.reader([_clean(files[row.source_file][0])]))
        assert row.n_fields == len(fields)
        assert row.n_header == len(header)
        assert row.list_year == (2016 if row.source_file in list(files)[:-2] else None)
        for name in ("park", "borough", "street"):
            at = header.index(name)
            value = fields[at] if at < len(fields) else None
            assert getattr(row, name) == (value or None)
        raw = fields[header.index("tree_id")] if header.index("tree_id") < len(fields) else None
        assert row.tree_id == (int(raw) if raw and raw.isdigit() and raw.isascii() and int(raw) < 2**63 else None)


def test_well_formed_and_malformed_split_every_record(spark):
    files = _made_up_files(42)
    lines = _lines_df(spark, files)
    listed = spark.createDataFrame([], "file_name string, list_year int, received_at timestamp")
    good = {(r.source_file, r.line_no) for r in well_formed_records_of(lines, listed, 2).collect()}
    bad = malformed_records_of(lines, listed, 2).collect()
    want = {(f, ln): fields for f, ln, fields, _ in expected_records(files)}
    assert good.isdisjoint({(r.source_file, r.line_no) for r in bad})
    assert good | {(r.source_file, r.line_no) for r in bad} == set(want)
    for r in bad:
        assert r.n_fields != r.n_header == 13
        assert r.n_fields == len(want[(r.source_file, r.line_no)])


def test_file_line_summary_counts(spark):
    files = _made_up_files(9)
    lines = _lines_df(spark, files)
    got = {r.source_file: r for r in file_line_summary_of(lines, 3, chunks_per_group=2).collect()}
    records = expected_records(files)
    assert set(got) == set(files)
    for name, raw in files.items():
        clean = [_clean(t) for t in raw]
        row = got[name]
        assert row.physical_lines == len(raw)
        assert row.lines_less_header == len(raw) - 1
        assert row.blank_lines == sum(1 for t in clean if t == "")
        assert row.header_lines == sum(1 for t in clean if t == clean[0])
        assert row.records == sum(1 for r in records if r[0] == name)
        assert row.records + row.blank_lines <= row.lines_less_header


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_pending_lines_of_the_dataset_match_reader(spark, data_root, dataset):
    small = os.path.join(data_root, dataset)
    lines = injection_lines(spark, small)
    files: dict[str, list[tuple[int, str]]] = {}
    for r in lines.collect():
        files.setdefault(r.source_file, []).append((r.line_no, r.line))
    got = parsed_records(lines, list_files(spark, small)).select("source_file", "line_no", "n_fields", "record")
    rows = sorted((r.source_file, r.line_no, r.n_fields, r.record) for r in got.collect())
    want = [(f, ln, len(fields), text) for f, ln, fields, text in expected_from_numbered(files)]
    assert rows == want


def test_line_fields_of_the_dataset_match_reader(spark, small):
    from ashgrove.plans.pending_files import csv_line_fields_of

    lines = injection_lines(spark, small)
    want = {}
    for r in lines.collect():
        clean = _clean(r.line)
        if r.line_no > 1 and clean:
            want[(r.source_file, r.line_no)] = next(csv.reader([clean]))
    got = {(r.source_file, r.line_no): (list(r.fields), r.n_fields) for r in csv_line_fields_of(lines).collect()}
    assert got == {k: (v, len(v)) for k, v in want.items()}


def test_file_line_summary_of_the_dataset(spark, small):
    lines = injection_lines(spark, small)
    files: dict[str, list[tuple[int, str]]] = {}
    for r in lines.collect():
        files.setdefault(r.source_file, []).append((r.line_no, r.line))
    records = expected_from_numbered(files)
    got = {r.source_file: tuple(r)[1:] for r in file_line_summary_of(lines).collect()}
    want = {}
    for name, numbered in files.items():
        clean = [_clean(t) for _, t in sorted(numbered)]
        n = len(clean)
        want[name] = (
            n,
            n - 1,
            sum(1 for t in clean if t == ""),
            sum(1 for t in clean if t == clean[0]),
            sum(1 for r in records if r[0] == name),
        )
    assert got == want


@pytest.mark.parametrize("lines_per_chunk", [2, 1 << 16])
def test_records_match_when_nothing_is_broadcast(spark, monkeypatch, lines_per_chunk):
    from ashgrove.operators import per_file

    monkeypatch.setattr(per_file, "MAX_BROADCAST_ROWS", 0)
    files = {}
    for seed in range(20, 23):
        files.update(_made_up_files(seed))
    lines = _lines_df(spark, files)
    listed = spark.createDataFrame(
        [(name, 2017, None) for name in files], "file_name string, list_year int, received_at timestamp"
    )
    got = sorted((r.source_file, r.line_no, r.n_fields, r.list_year) for r in parsed_records(lines, listed, lines_per_chunk).collect())
    want = [(f, ln, len(fields), 2017) for f, ln, fields, _ in expected_records(files)]
    assert got == want


def test_single_line_records_are_not_moved(spark, small):
    """Only the lines of records that span several are shuffled, and no text is stored."""
    records = parsed_records(injection_lines(spark, small), list_files(spark, small))
    plan = records._jdf.queryExecution().executedPlan().toString()
    alone, spanning = plan.split("Union", 1)[1].split("ObjectHashAggregate", 1)
    assert "hashpartitioning" not in alone and "hashpartitioning" in spanning
