"""Queries agree with plain-Python counting on random small lists.

The records are made up: a few years, parks drawn from a small pool that
includes the empty string, a space, a marker and null, and repeated rows.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ashgrove.plans import parks, yearly
from tests.test_edge_cases import records

PARKS = ["A", "B", "a", "É", "P, Q", " ", "", "NA", None]
YEARS = [2014, 2015, 2016]

rows = st.lists(st.tuples(st.sampled_from(YEARS), st.sampled_from(PARKS)), min_size=0, max_size=40)


def _keyed(park):
    return park is not None and park != ""


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_queries_match_brute_force(spark, sample):
    df = records(spark, *sample).repartition(3)
    cur = Counter(p for y, p in sample if y == 2016 and _keyed(p))

    counts = sorted((r.pos, r.park, r.n) for r in parks.park_counts_of(df).collect())
    assert counts == [(i, p, cur[p]) for i, p in enumerate(sorted(cur), start=1)]

    top = sorted((r.pos, r.park, r.n) for r in parks.top_parks_of(df, k=3).collect())
    best = sorted(cur.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert top == [(i, p, n) for i, (p, n) in enumerate(best, start=1)]

    prev = {p for y, p in sample if y == 2015 and _keyed(p)}
    common = sorted((r.pos, r.park) for r in parks.common_parks_of(df).collect())
    assert common == list(enumerate(sorted(set(cur) & prev), start=1))

    years_present = {y for y, _ in sample}
    everywhere = set.intersection(*[{p for y, p in sample if y == yr and _keyed(p)} for yr in years_present]) if years_present else set()
    assert sorted(r.park for r in yearly.parks_in_all_years_of(df).collect()) == sorted(everywhere)

    totals = {r.list_year: (r.n, r.n_keyed, r.n_parks) for r in yearly.tree_totals_by_year_of(df).collect()}
    for yr in years_present:
        in_year = [p for y, p in sample if y == yr]
        keyed_parks = [p for p in in_year if _keyed(p)]
        assert totals[yr] == (len(in_year), len(keyed_parks), len(set(keyed_parks)))

    assert parks.null_token_park_count_of(df).first().n == sum(
        1 for y, p in sample if y == 2016 and p is not None and p not in ("", "NA")
    )
    assert parks.park_record_join_of(df, rows_per_task=2).count() == sum(
        cur[p] * sum(1 for y, q in sample if y == 2015 and q == p) for p in cur
    )
