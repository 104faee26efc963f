"""Questions asked of made-up list files by path."""

from __future__ import annotations

import os

import pytest

from ashgrove.plans import file_questions as ask
from ashgrove.plans.pending_files import records_from_files
from ashgrove.sources.delivered import common_folder, delivered_lines

NEW = 'Rue,Nom_parc\nx,Érable\ny,"Jarry, nord"\nz,\nx,Érable\n"a\nb",Neuf\n'
OLD = 'Park name,Rue\r\nÉrable,x\r\n"Jarry, nord",y\r\nVieux,z\r\n'


@pytest.fixture
def lists(scratch) -> tuple[str, str]:
    """Two files named list.csv, one of them in ISO-8859-1."""
    out = []
    for folder, text, encoding in (("liste 2016+", NEW, "UTF-8"), ("2015", OLD, "ISO-8859-1")):
        os.makedirs(os.path.join(scratch, folder))
        out.append(os.path.join(scratch, folder, "list.csv"))
        with open(out[-1], "wb") as f:
            f.write(text.encode(encoding))
    return out[0], out[1]


def test_questions(spark, lists):
    new = ask.list_records(spark, lists[0], key="Nom_parc")
    old = ask.list_records(spark, lists[1], key=0, encoding="ISO-8859-1")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(ask.count_records(new)) == [(5,)] and rows(ask.count_keyed(new)) == [(4,)]
    assert rows(ask.distinct_keys(new)) == [("Jarry, nord", 1), ("Neuf", 2), ("Érable", 3)]
    assert rows(ask.key_counts(new)) == [("Jarry, nord", 1, 1), ("Neuf", 1, 2), ("Érable", 2, 3)]
    assert rows(ask.top_keys(new, 2)) == [("Jarry, nord", 1, 2), ("Érable", 2, 1)]
    assert rows(ask.common_keys(new, old)) == [("Jarry, nord", 1), ("Érable", 2)]


def test_a_missing_column_is_an_error(spark, lists):
    with pytest.raises(Exception, match="no column park in"):
        ask.list_records(spark, lists[0], key="park").collect()


def test_files_of_one_name_stay_apart(spark, lists, scratch):
    files = spark.createDataFrame(
        [("2015/list.csv", 2015, "ISO-8859-1"), ("liste 2016+/list.csv", 2016, None)], "file_name string, list_year int, encoding string"
    )
    got = delivered_lines(spark, *lists, files=files).collect()
    assert {(r.source_file, r.line_no, r.line) for r in got} == {
        (name, i + 1, line)
        for name, text in (("liste 2016+/list.csv", NEW), ("2015/list.csv", OLD))
        for i, line in enumerate(text.removesuffix("\n").split("\n"))
    }
    years = records_from_files(spark, f"{scratch}/*/list.csv", files=files).groupBy("list_year").count().collect()
    assert {tuple(r) for r in years} == {(2015, 3), (2016, 5)}


def test_common_folder():
    assert common_folder("/d/2015", "/d/2016") == "/d"
    assert common_folder("hdfs://host:9/d/lists/") == "/d/lists"
    assert common_folder("/d/*/list.csv") == "/d"


def test_command_line(spark, lists, capsys):
    ask.main(["common", *lists, "--key", "Nom_parc", "--key", "Park name", "--encoding", "utf-8", "--encoding", "ISO-8859-1"])
    shown = capsys.readouterr().out
    assert "Érable" in shown and "Neuf" not in shown
