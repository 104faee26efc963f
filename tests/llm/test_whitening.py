"""Whitening against numpy's own covariance and exact sums in Python."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ashgrove.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, component string, x int"


def _vectors(n: int = 200, width: int = 6) -> list[list[float] | None]:
    """Made-up vectors with correlated dimensions, copies and unusable ones."""
    rng = np.random.default_rng(4)
    usable = (rng.normal(size=(n, 3)) @ rng.normal(size=(3, width)) + rng.normal(size=(n, width)) / 9 + 5).astype(np.float32)
    odd = [None, [], [None] * width, [math.nan] * width, [1.0] * (width - 1) + [math.inf], [1.0] * (width + 1)]
    return usable.tolist() + [usable[0].tolist()] * 50 + odd


def test_whitened_components(spark):
    vectors = _vectors()
    rows = spark.createDataFrame([(i, v, "own", "own", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    got = whitening.whiten(rows).toPandas().sort_values(["vec_id", "component"])
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors[:250]])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    assert got["vec_id"].tolist() == [i for i in range(250) for _ in range(4)] and set(got["n"]) == {n}
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, total)) for v in x]
    assert got["deviation"].tolist() == [e for e in exact for _ in range(4)]
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - total / n) @ vector[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    whitened = got["whitened"].to_numpy().reshape(250, 4)
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-8)
    assert np.allclose(got["explained"][:4], value[::-1][:4] / value.sum()) and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("scale", [3, 10**9])
def test_covariance_is_exact(spark, scale):
    """Also where squares need more than 64 bits."""
    rng = random.Random(1)
    x = [[rng.randrange(-scale, 2 * scale) for _ in range(3)] for _ in range(40)]
    rows = spark.createDataFrame([(v,) for v in x], "x array<bigint>")
    sums = whitening._added(rows, None)
    got = whitening.covariance(rows, len(x), sums)
    mean = [Fraction(sum(c), len(x)) for c in zip(*x)]
    for i in range(3):
        for j in range(3):
            assert got[i, j] == float(sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in x) / len(x))


def test_without_variance_or_rows_there_is_no_component(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", "", 0) for i in range(5)], SCHEMA)
    assert whitening.whiten(same).isEmpty()
    assert whitening.whiten(same.limit(0)).isEmpty()
    line = spark.createDataFrame([(i, [float(i), 2.0], "", "", 0) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    huge = spark.createDataFrame([(i, [1e15 * i, 2.0], "", "", 0) for i in range(5)], "vec_id bigint, embedding array<double>, n string, component string, x int")
    assert [r.deviation for r in whitening.whiten(huge).orderBy("vec_id").collect()] == [None, None, 0, None, None]
