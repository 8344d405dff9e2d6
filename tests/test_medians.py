"""Exact medians against sorted lists, with groups large enough to be narrowed."""

import math
import statistics

import numpy as np
import pytest

from panelspark.operators.medians import exact_medians


@pytest.mark.parametrize("limit", [1, 20, 100_000])
def test_medians_equal_those_of_sorted_lists(spark, limit):
    rng = np.random.default_rng(5)
    groups = {"even": rng.normal(0, 1, 300), "odd": rng.lognormal(0, 3, 301), "two": [1.0, 2.0] * 100, "same": [7.0] * 90,
              "halves": [1.0] * 50 + [9.0] * 50, "far": [-1e308, 1e308, 1.0, 2.0, 5e-324, 0.0], "endless": [-math.inf, 3.0, math.inf, 4.0, math.inf],
              "one": [5.0], None: [2.0, 4.0, 8.0, 1.0]}
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("one", None), ("one", math.nan), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "name string, x double"), ["name"], "x", limit).collect()
    assert {r.name: r.n_values for r in found} == {key: len(values) for key, values in groups.items()} and len(found) == len(groups)
    for r in found:
        assert r.median == pytest.approx(statistics.median(map(float, groups[r.name])), rel=1e-15, abs=0)
