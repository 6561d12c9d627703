"""Run dates, the warehouse folder and shared intermediates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dailypulse import jobs
from dailypulse.sources.store import checkpoint_dir, materialize_together, warehouse_dir


def test_run_date_comes_from_caller_then_session_then_default(spark):
    assert jobs.run_date(spark, "2025-03-04") == dt.date(2025, 3, 4)
    assert jobs.run_date(spark, dt.datetime(2025, 3, 4, 23, 59)) == dt.date(2025, 3, 4)
    spark.conf.set(jobs.AS_OF_CONF, "2025-02-01")
    try:
        assert jobs.run_date(spark) == dt.date(2025, 2, 1)
    finally:
        spark.conf.unset(jobs.AS_OF_CONF)
    assert jobs.run_date(spark) == jobs.DEFAULT_AS_OF


def test_warehouse_and_checkpoint_folders_come_from_the_session(spark):
    assert warehouse_dir(spark) == spark.conf.get("spark.dailypulse.warehouse")
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_materialize_together_keeps_names_types_and_rows(spark):
    a = spark.range(5).select(F.col("id").alias("n"), (F.col("id") * 1.5).alias("x"))
    b = spark.range(3).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("date"),
                              F.lit(None).cast("string").alias("s"))
    empty = spark.range(0).select(F.col("id").alias("k"))
    out = materialize_together({"a": a, "b": b, "empty": empty})
    for name, frame in (("a", a), ("b", b), ("empty", empty)):
        got = [(f.name, f.dataType) for f in out[name].schema.fields]
        assert got == [(f.name, f.dataType) for f in frame.schema.fields]
    assert sorted(out["a"].collect()) == sorted(a.collect())
    assert sorted(out["b"].collect()) == sorted(b.collect())
    assert out["empty"].count() == 0
