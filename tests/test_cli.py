"""The command-line runner shows or writes a query's result."""

from __future__ import annotations

import os

from ashgrove.cli import QUERIES, main


def test_show_top_parks(spark, tiny, capsys):
    main(["top_parks", tiny, "--year", "2016", "-k", "3"])
    out = capsys.readouterr().out
    assert "park" in out and "pos" in out
    assert out.count("\n|") >= 4


def test_write_result(spark, tiny, scratch):
    target = os.path.join(scratch, "counts")
    main(["park_counts_by_year", tiny, "--out", target, "--format", "json"])
    assert spark.read.json(target).count() == QUERIES["park_counts_by_year"](spark, tiny).count()


def test_report_lines(spark, tiny, capsys):
    from ashgrove.plans import parks

    main(["top_parks", tiny, "--report"])
    out = capsys.readouterr().out
    rows = parks.top_parks(spark, tiny).orderBy("pos").collect()
    assert out == "".join(f"{r.park},{r.n}\n" for r in rows)
