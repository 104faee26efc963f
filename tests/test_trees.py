"""Trees across lists and doses, against plain SQL and brute force on made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
from decimal import Decimal

import pytest

from ashgrove.plans import parks, trees
from ashgrove.sources.tables import injections
from tests.sql_check import assert_same_rows, duckdb_rows, spark_rows

RECORD = "tree_id bigint, list_year int, loaded_at timestamp_ntz, source_file string, line_no bigint, longitude string, latitude string"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["dose_rates", "unmatched_treatments"])
def test_matches_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    columns, got = spark_rows(getattr(trees, name)(spark, folder))
    want_columns, want = duckdb_rows(folder, getattr(trees, f"{name.upper()}_SQL"))
    plain = lambda rows: sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in rows), key=str)
    assert columns == want_columns and got and plain(got) == plain(want)


def test_rates_of_trees_with_few_and_very_many_records(spark, capsys):
    doses = spark.sql("""SELECT * FROM VALUES (1, 1, 6.0D, '2016-01-04 09:00'), (1, 1, 6.0D, '2016-01-04 09:00'), (2, 2, 6.0D, '2016-01-04 00:00'),
      (3, 2, null, '2016-01-05 00:00'), (4, 3, 1.0D, '2016-01-05 00:00'), (5, null, 1.0D, '2016-01-05 00:00') AS d(dose_id, tree_id, dose_ml, injected_at)""")
    doses = doses.selectExpr("bigint(dose_id) dose_id", "bigint(tree_id) tree_id", "dose_ml", "cast(injected_at AS timestamp_ntz) injected_at")
    few = spark.sql("""SELECT bigint(tree_id) tree_id, list_year, cast(loaded_at AS timestamp_ntz) loaded_at, source_file, bigint(line_no) line_no, dbh_cm FROM VALUES
      (2, 2016, '2016-01-03 10:00', 'a', 2, '12'), (2, 2016, '2016-01-03 10:00', 'a', 2, '12'), (2, 2016, '2016-01-03 10:00', 'b', 1, '3'),
      (2, 2016, '2016-01-03 11:00', 'c', 1, null), (2, 2016, '2016-01-03 11:00', 'c', 2, '-4'), (2, 2016, '2016-01-04 00:00', 'a', 1, '2'),
      (2, 2015, '2016-01-04 10:00', 'a', 1, '1'), (3, 2016, '2016-01-01 00:00', 'a', 1, '0'), (null, 2016, '2016-01-01 00:00', 'a', 1, '5')
      AS r(tree_id, list_year, loaded_at, source_file, line_no, dbh_cm)""")
    # Tree 1 has 4,000 records in each of five loads, a day apart.
    many = spark.range(20_000).selectExpr(
        "1L tree_id", "2016 list_year", "TIMESTAMP_NTZ'2016-01-01 12:00' + make_dt_interval(int(id % 5)) loaded_at", "'a' source_file", "id line_no", "string(id % 5 + 1) dbh_cm"
    )
    got = {(r.tree_id, r.treated_date.day): tuple(r)[2:] for r in trees.dose_rates_of(doses, few.unionByName(many)).collect()}
    assert got == {
        (1, 4): (1, 6.0, 2016, 3.0, 2.0),
        (2, 4): (1, 6.0, 2016, 3.0, 2.0),
        (2, 5): (1, None, 2016, 2.0, None),
        (3, 5): (1, 1.0, None, None, None),
    }
    trees.dose_rates_of(doses, few).explain()
    assert capsys.readouterr().out.count("Exchange") == 3, "records are shuffled once, doses by dose, day and tree"


def _groups(spots: dict[int, tuple[int, int]], within: int) -> dict[int, tuple[int, int]]:
    main = {t: t for t in spots}
    close = [p for p in itertools.combinations(spots, 2) if all(abs(a - b) <= within for a, b in zip(*(spots[t] for t in p)))]
    for _ in spots:
        for a, b in close:
            main[a] = main[b] = min(main[a], main[b])
    sizes = {m: list(main.values()).count(m) for m in main.values()}
    return {t: (m, sizes[m]) for t, m in main.items() if sizes[m] > 1}


@pytest.mark.parametrize("spread", [30, 300])
def test_same_spot_groups_match_all_pairs(spark, spread):
    rng = random.Random(spread)
    spots = {i * 7 % 211: (rng.randrange(-spread, spread) * 1000, rng.randrange(-spread, spread) * 1000 + rng.randrange(2)) for i in range(200)}
    spots |= {1000 + i: (0, 0) for i in range(50)}
    rows = spark.createDataFrame([(t, *xy) for t, xy in spots.items()], "tree_id bigint, x bigint, y bigint")
    got = {r.tree_id: (r.main_tree_id, r.n_trees) for r in trees.same_spot_groups(rows, 0.00003).collect()}
    assert got == _groups(spots, 30000)


def test_spots_come_from_the_latest_usable_record(spark):
    rows = [
        (1, 2016, None, "a", 1, "-73.5", "45.123456789"),
        (1, 2017, None, "a", 1, "-73.6", "45.1234567891"),
        (2, 2016, None, "a", 1, "-73.5", "45"),
        (2, 2016, None, "b", 1, "7.000000001", "1"),
        (3, 2016, None, "a", 1, " 7", "1"),
        (None, 2016, None, "a", 1, "7", "1"),
    ]
    got = {tuple(r) for r in trees.tree_spots(spark.createDataFrame(rows, RECORD)).collect()}
    assert got == {(1, -73_500_000_000, 45_123_456_789), (2, 7_000_000_001, 1_000_000_000)}


def test_estimates_are_close_and_loads_can_repeat(spark, small, scratch):
    records = injections(spark, small)
    for part in (records.where("list_year > 2018"), records.where("list_year <= 2018"), records):
        summaries = trees.update_tree_summaries(part, scratch)
    got = {tuple(r)[:2] + (r.borough,): r.n_trees for r in trees.trees_in_every_span(summaries).collect()}
    _, exact = duckdb_rows(small, """
      WITH y AS (SELECT DISTINCT list_year FROM injections)
      SELECT a.list_year, b.list_year, CASE WHEN grouping(borough) = 0 THEN borough END, count(DISTINCT tree_id)
      FROM y a JOIN y b ON a.list_year <= b.list_year JOIN injections i ON i.list_year BETWEEN a.list_year AND b.list_year
      GROUP BY GROUPING SETS ((a.list_year, b.list_year, borough), (a.list_year, b.list_year))
      HAVING grouping(borough) = 1 OR (borough <> '' AND count(tree_id) > 0)""")
    want = {r[:3]: r[3] for r in exact}
    assert set(got) == set(want) and all(math.isclose(got[k], want[k], rel_tol=0.05) for k in want)
    first, last, borough = next(k for k in want if k[2])
    assert trees.trees_between(summaries, first, last, [borough]).first()[0] == got[first, last, borough]


def test_grouped_records_stand_for_all_pairs(spark, small):
    groups = parks.park_record_groups_of(injections(spark, small), rows_per_block=7).cache()
    assert_same_rows(parks.paired_records(groups), small, parks.PARK_RECORD_JOIN_SQL)
    pairs = {r.park: r.n_pairs for r in groups.select("park", "n_pairs").distinct().collect()}
    assert sum(pairs.values()) == Decimal(parks.park_record_join(spark, small).count())
    assert max(len(r.members) for r in groups.collect()) < 40
