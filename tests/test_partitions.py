"""Memory of a task: the logs' rows are dealt to more tasks as they grow."""

from __future__ import annotations

import pytest

from dailypulse.functions import partitions
from dailypulse.operators.audience import user_sessions
from dailypulse.operators.ranges import return_gaps
from dailypulse.sources.logs import read_feed, read_messages


@pytest.mark.parametrize("query", [user_sessions, return_gaps])
def test_more_rows_are_dealt_to_more_tasks(spark, sf0001, monkeypatch, capsys, query):
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    tasks = -(-(feed.count() + messages.count()) // 100)
    assert tasks > 8
    query(feed, messages).explain()
    plan = capsys.readouterr().out
    for keys in ("user_id#", "date#"):
        assert any(keys in line and f", {tasks}), REPARTITION_BY_NUM" in line for line in plan.splitlines())
