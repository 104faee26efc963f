"""Where stateful jobs keep their folders."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ashgrove import workspace
from ashgrove.llm import merkle_manifest, ngram_join, repeated_passages


def test_run_folders_are_new_and_stable_folders_repeat(spark, monkeypatch):
    base = workspace.shared_dir(spark)
    first, second = workspace.run_dir(spark, "job"), workspace.run_dir(spark, "job")
    assert first != second and first.startswith(base + "/ashgrove/job/run-")
    same = workspace.stable_dir(spark, "job", "/data/a")
    assert same == workspace.stable_dir(spark, "job", "/data/a")
    assert same != workspace.stable_dir(spark, "job", "/data/b")
    monkeypatch.setattr(workspace, "STATE_VERSION", "next")
    assert same != workspace.stable_dir(spark, "job", "/data/a")


def test_shuffled_files_go_once_their_result_is_stored(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[str]:
        return {f for d in folders for f in glob.glob(f"{d}/**/shuffle_*.data", recursive=True)}

    before = shuffled()
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    assert workspace.store(counts, workspace.run_dir(spark, "job")).count() == 100
    assert not {f for f in shuffled() - before if os.path.getsize(f) > 1000}


def test_stored_rows_go_through_python_in_small_batches(spark):
    def sizes(batches):
        for rows in batches:
            yield pd.DataFrame({"n": [len(rows)], "size": [rows["text"].str.len().sum()]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("tree"), 125_000).alias("text"))
    batches = workspace.store(texts.mapInPandas(sizes, "n bigint, size bigint"), workspace.run_dir(spark, "job")).collect()
    assert sum(b.n for b in batches) == 40
    assert max(b.size for b in batches) <= 5_000_000
    assert spark.conf.get(setting) == before


def test_a_run_drops_its_own_tables_only(spark):
    tables, others = workspace.RunTables(spark, "job"), workspace.RunTables(spark, "job")
    first, second, other = (t.keep(spark.range(3), name) for t, name in ((tables, "a"), (tables, "b"), (others, "a")))
    with pytest.raises(ValueError):
        tables.path("b")
    tables.drop_all_but("b")
    assert second.count() == other.count() == 3
    assert not any(os.path.exists(f.removeprefix("file://")) for f in first.inputFiles())
    assert tables.keep(spark.range(4), "a").count() == 4


@pytest.mark.parametrize(
    ("job", "run", "left"),
    [
        ("repeated_passages", repeated_passages.without_repeats, {"merged"}),
        ("ngram_join", ngram_join.near_duplicates, {"sets", "components", "links"}),
        ("merkle_manifest", lambda docs: merkle_manifest.prove(merkle_manifest.with_digests(docs, F.col("text"))), {"leaves", "tops", "climbed"}),
    ],
)
def test_operators_leave_only_what_their_result_reads(spark, job, run, left):
    words = " ".join(f"tree{i}" for i in range(60))
    rows = [(i, f"{words} {i % 4}", "en", "s", 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    runs = f"{workspace.shared_dir(spark)}/ashgrove/{job}/*"
    before = set(glob.glob(runs))
    result = run(docs)
    (own,) = set(glob.glob(runs)) - before
    assert set(os.listdir(own)) - {".crc"} <= left
    assert result.count() == 12
