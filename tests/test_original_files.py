"""Files as delivered: encodings, park fields by name, and quotes left open.

All files here are made up for the test; some are broken on purpose.
"""

from __future__ import annotations

import pytest

from ashgrove.plans.original_files import file_checks, list_answers_of, unclosed_quotes_of
from ashgrove.plans.pending_files import drop_header_lines_of
from ashgrove.sources.pending import parsed_records

FILES = {
    "a-2015.csv": (2015, "UTF-8", "Nom_parc", "﻿Rue,Nom_parc\nx,Érable\ny,\nz,Jarry\n"),
    "b-2016.csv": (2016, "ISO-8859-1", "Park name", 'Park name,Street\r\nÉrable,"a\r\nb"\r\n\r\nJarry,c\r\nÉrable,d\r\nNeuf\r\n'),
    "no-park.csv": (2016, "UTF-8", "Nom_parc", "Rue\nx\n"),
    "open.csv": (2016, "UTF-8", "Nom_parc", 'Nom_parc\n"Jarry\nx\n'),
}


@pytest.fixture
def delivered(spark):
    rows = [
        (name, i + 1, bytearray(line.encode(encoding)))
        for name, (_, encoding, _, text) in FILES.items()
        for i, line in enumerate(text.removesuffix("\n").split("\n"))
    ]
    rows += [("stray.csv", 1, bytearray(b"Nom_parc")), ("latin.csv", 1, bytearray(b"Nom_parc")), ("latin.csv", 2, bytearray(b"\xc9rable"))]
    listed = [(name, year, encoding, field) for name, (year, encoding, field, _) in FILES.items()] + [("latin.csv", 2016, "UTF-8", "Nom_parc")]
    return (
        spark.createDataFrame(rows, "source_file string, line_no bigint, line binary"),
        spark.createDataFrame(listed, "file_name string, list_year int, encoding string, park_field string"),
    )


def test_answers_from_files_in_any_encoding_and_field_order(delivered):
    got = sorted(tuple(r) for r in list_answers_of(*delivered).collect())
    assert got == [
        (2015, "Jarry", 1, 1, False, 2, 3),
        (2015, "Érable", 1, 2, False, 2, 3),
        (2016, "Jarry", 1, 2, True, 4, 4),
        (2016, "Neuf", 1, 3, False, 4, 4),
        (2016, "Érable", 2, 1, True, 4, 4),
    ]


def test_unreadable_files_are_set_aside_with_a_reason(delivered):
    assert {r.source_file: r.reason for r in file_checks(*delivered).collect()} == {
        "a-2015.csv": None,
        "b-2016.csv": None,
        "no-park.csv": "no park field",
        "open.csv": "unclosed quote",
        "stray.csv": "not listed",
        "latin.csv": "not valid in its encoding",
    }


@pytest.mark.parametrize("lines_per_chunk", [1, 2, 1 << 16])
def test_unclosed_quotes_name_the_line_where_the_field_starts(spark, lines_per_chunk):
    files = {
        "closed": ["h", '"a', 'b"', "c"],
        "late": ["h", '"a', 'b","c', 'd ""e""', "f"],
        "header": ['﻿"h', "x"],
        "ordinary": ["h", 'a "b', "c"],
        "mark": ["h", '﻿"a', "b"],
    }
    closing = {f"{name} then closed": [*lines, '"'] for name, lines in files.items() if name in ("late", "header")}
    rows = [(name, i + 1, line) for name, lines in (files | closing).items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = sorted(tuple(r) for r in unclosed_quotes_of(lines, lines_per_chunk, 2).collect())
    assert got == [("header", 1, 2), ("late", 3, 3)]


def test_only_line_one_loses_a_byte_order_mark(spark):
    rows = [("f", 1, "﻿park,tree_id"), ("f", 2, "A,1"), ("f", 3, "﻿A,2")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    listed = spark.createDataFrame([], "file_name string, list_year int, received_at timestamp")
    got = sorted((r.tree_id, r.park, r.record) for r in parsed_records(lines, listed).collect())
    assert got == [(1, "A", "A,1"), (2, "﻿A", "A,2")]


def test_headers_reach_the_lines_without_a_shuffle(spark, capsys):
    lines = spark.createDataFrame([("f", 1, "h"), ("f", 2, "h"), ("f", 3, "x")], "source_file string, line_no bigint, line string")
    drop_header_lines_of(lines, lines_per_chunk=1).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
