"""How many tasks share the rows of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task may gather, so that its memory doesn't grow with the logs.
TASK_ROWS = 500_000


def tasks_for(*logs: DataFrame) -> int:
    """Partitions for all rows of ``logs``; of Parquet tables only the row counts are read."""
    rows = sum(log.count() for log in logs)
    return max(logs[0].sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
