"""The CSV dialect expressions agree with Python's csv module, line by line."""

from __future__ import annotations

import csv
import random

from pyspark.sql import functions as F

from ashgrove.functions.csv_dialect import (
    clean_line,
    csv_fields,
    ends_inside_quotes,
    ends_inside_quotes_when_continued,
)

ALPHABET = 'a,"\\ é'


def _inside_quotes_after(text: str, inside: bool) -> bool:
    """State machine of a csv reader: is it inside quotes after ``text``?"""
    state = "quoted" if inside else "start"
    for ch in text:
        if state == "start":
            state = "quoted" if ch == '"' else ("start" if ch == "," else "field")
        elif state == "field":
            state = "start" if ch == "," else "field"
        elif state == "quoted":
            state = "quote_seen" if ch == '"' else "quoted"
        else:
            state = "quoted" if ch == '"' else ("start" if ch == "," else "field")
    return state == "quoted"


def _random_lines(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 14))) for _ in range(n)]


def test_fields_match_python_csv(spark):
    lines = _random_lines(5000, seed=7) + [
        '"x,y",z',
        '"a""b",c',
        '"open, runs',
        '"a,',
        'x"y,z',
        '"abc"def"gh,q',
        ",",
        "a,b,",
        '"rue X\\",y',
        '""',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select("s", csv_fields(F.col("s")).alias("f")).collect()
    for row in got:
        assert list(row.f) == next(csv.reader([row.s])), row.s


def test_quote_state_matches_reader(spark):
    lines = _random_lines(5000, seed=11) + ["", ",", '"', '""', '"a"""', '"a""', 'a,"b\n']
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select(
        "s",
        ends_inside_quotes(F.col("s")).alias("out"),
        ends_inside_quotes_when_continued(F.col("s")).alias("cont"),
    ).collect()
    for row in got:
        assert row.out == _inside_quotes_after(row.s, False), row.s
        assert row.cont == _inside_quotes_after(row.s, True), row.s


def test_clean_line_drops_one_mark_and_one_return(spark):
    cases = [
        ("﻿a,b\r", "a,b"),
        ("a,b\r\r", "a,b\r"),
        ("a\rb", "a\rb"),
        ("x﻿", "x﻿"),
        ("\r", ""),
        ("", ""),
    ]
    df = spark.createDataFrame(cases, "line string, want string")
    for row in df.select(clean_line(F.col("line")).alias("got"), "want").collect():
        assert row.got == row.want
