"""Exact medians against Python's own."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from arealens.operators.medians import value_stats


def test_value_stats_match_python(spark):
    rng = np.random.default_rng(4)
    groups = {
        "even": [1, 2, 3, 10], "odd": [5, 1, 9], "one": [7], "ties": [4, 4, 4, 9, 9], "halves": [2, 2, 5, 5], "nulls": [None, None],
        "mixed": [None, -3, 8, None], "hot": [int(v) for v in rng.integers(0, 50, 4001)], None: [6, 8],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    found = {r.name: r for r in value_stats(spark.createDataFrame(rows, "name string, price long"), ["name"], "price").collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        known = [v for v in values if v is not None]
        assert (found[name].n, found[name].n_rows) == (len(known), len(values))
        assert found[name].median == (statistics.median(known) if known else None)
        assert found[name].mean == (pytest.approx(statistics.fmean(known)) if known else None)


def test_value_stats_keep_no_group_in_memory(spark):
    """The plan holds no aggregate that gathers values, such as the built-in median does."""
    plan = value_stats(spark.range(100).selectExpr("id % 3 as part", "id"), ["part"], "id")._jdf.queryExecution().toString()
    assert "ObjectHashAggregate" not in plan and "percentile" not in plan and "Window" in plan


def test_value_stats_of_nothing(spark):
    assert value_stats(spark.createDataFrame([], "part string, price double"), ["part"], "price").isEmpty()
