"""The clean activity log: each action once, told from its fullest copy."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from dailypulse import jobs
from dailypulse.operators import deliveries


def clean(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string, c int")
    return sorted(deliveries.without_redeliveries(df).collect(), key=str)


def test_the_fullest_copy_stays(spark):
    rows = [(1, "x", 1), (1, "x", 1), (1, None, 1), (None, None, 1), (None, "y", 1), (2, None, 1), (2, "", None)]
    assert clean(spark, rows) == sorted([(1, "x", 1), (None, "y", 1), (2, None, 1), (2, "", None)], key=str)


def test_a_chain_of_losses_leaves_one_row(spark):
    rows = [(None, None, None), (1, None, None), (1, "x", None), (1, "x", 3)]
    assert clean(spark, rows) == [(1, "x", 3)]


def test_rows_without_gaps_only_lose_repeats(spark):
    assert clean(spark, [(1, "x", 1), (1, "x ", 1), (1, "x", 1)]) == [(1, "x ", 1), (1, "x", 1)]
    assert clean(spark, []) == []


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_clean_log_equals_its_statement(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.clean_activity_log(spark, data), duck(data), deliveries.CLEAN_ACTIVITY_LOG_SQL)
