"""Positions over many partitions, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

from pyspark.sql import functions as F

from ashgrove.operators.copies import without_copies
from ashgrove.operators.ranking import top_k, with_position
from ashgrove.plans import parks, programme, yearly
from ashgrove.sources.tables import injections


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_positions_follow_the_order_across_partitions(spark):
    rng = random.Random(5)
    keys = [f"k{rng.randrange(10**9):09d}" for _ in range(3000)]
    df = spark.createDataFrame([(k,) for k in set(keys)], "k string").repartition(7)
    got = with_position(df, "k").collect()
    assert sorted((r.pos, r.k) for r in got) == list(enumerate(sorted(set(keys)), start=1))


def test_top_k_breaks_ties_by_the_second_key(spark):
    df = spark.createDataFrame([(f"p{i % 13}", i % 3) for i in range(200)], "p string, n int").distinct()
    got = [(r.p, r.n) for r in top_k(df, 5, F.desc("n"), "p").orderBy("pos").collect()]
    want = sorted({(f"p{i % 13}", i % 3) for i in range(200)}, key=lambda t: (-t[1], t[0]))[:5]
    assert got == want


def test_year_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(parks.top_parks_of(injections(spark, small)))
    assert "PushedFilters: [IsNotNull(list_year), EqualTo(list_year,2016), IsNotNull(park), Not(EqualTo(park,))]" in plan
    assert "ReadSchema: struct<list_year:int,park:string>" in plan


def test_counts_aggregate_before_the_shuffle(spark, small):
    plan = _plan(yearly.park_counts_by_year(spark, small))
    assert plan.count("HashAggregate") >= 2
    assert "partial_count" in plan


def test_top_parks_take_ordered_without_a_global_sort(spark, small):
    plan = _plan(parks.top_parks(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_parks_by_year_limit_groups_before_the_shuffle(spark, small):
    plan = _plan(yearly.top_parks_by_year(spark, small))
    assert "WindowGroupLimit" in plan


def test_no_python_in_any_query_plan(spark, small):
    for df in (
        parks.park_counts(spark, small),
        parks.common_parks(spark, small),
        yearly.tree_totals_by_year(spark, small),
        parks.record_lines(spark, small),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_grid_join_gives_every_pair_once(spark):
    from ashgrove.operators.skew import grid_join

    # Made-up keys: "hot" dominates both sides, "warm" one side only.
    left = [("hot", i) for i in range(40)] + [("warm", i) for i in range(9)] + [("cold", 1), (None, 2), ("hot", 0)]
    right = [("hot", -i) for i in range(25)] + [("warm", -1)] + [("other", -2), (None, -3)]
    ldf = spark.createDataFrame(left, "k string, a int")
    rdf = spark.createDataFrame(right, "k string, b int")
    want = sorted((k, a, b) for k, a in left for k2, b in right if k is not None and k == k2)
    for per_task in (1, 3, 7, 1000):
        got = sorted(tuple(r) for r in grid_join(ldf, rdf, "k", per_task).collect())
        assert got == want


def test_pairs_of_one_hot_key_are_spread_over_tasks(spark):
    from ashgrove.operators.skew import grid_join

    left, right = (spark.range(9_000).select(F.lit("hot").alias("k"), F.col("id").alias(c)) for c in ("a", "b"))
    tasks = [r["count"] for r in grid_join(left, right, "k").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 9_000 * 9_000
    assert len(tasks) > 4 and max(tasks) < sum(tasks) / 2


def test_pair_join_meets_on_grid_cells(spark, small):
    plan = _plan(parks.park_record_join(spark, small))
    assert "_lcell" in plan and "_rcell" in plan


def test_repeated_rows_group_hashes_before_rows(spark, small):
    from ashgrove.plans.quality import repeated_records

    plan = _plan(repeated_records(spark, small))
    assert "xxhash64" in plan
    assert "LeftSemi" in plan


def test_rows_that_agree_in_a_few_columns_are_compared_in_full(spark):
    rows = [(1, "a", 0), (1, "a", 0), (1, "b", 0), (1, None, 0), (1, None, 0), (None, None, 0), (None, None, 0), (None, "a", 0), (2, "a", 0)]
    once = without_copies(spark.createDataFrame(rows, "id int, text string, n int"), "id")
    assert Counter(tuple(r) for r in once.collect()) == Counter(set(rows))
    assert "Aggregate" not in _plan(once), "copies are removed once, not again for every read"


def test_park_names_are_counted_in_one_scan_before_they_are_folded(spark, small):
    plan = _plan(programme.park_name_variants(spark, small))
    assert plan.count("FileScan") == 1
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate"), "Python sees names, not records"


def test_year_filter_prunes_the_loaded_table(spark, small, scratch):
    import os

    from ashgrove.plans.pending_files import load_pending
    from ashgrove.sources.tables import injection_lines, list_files

    table = load_pending(
        spark, injection_lines(spark, small), list_files(spark, small), os.path.join(scratch, "yearly")
    )
    plan = _plan(parks.top_parks_of(table, 2024))
    assert "PartitionFilters: [isnotnull(list_year" in plan and "(list_year" in plan
    assert parks.tree_count_of(table, 2024).first().n == table.where("list_year = 2024").count()
