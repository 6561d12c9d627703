"""Return scores: held-out accuracy, no look ahead, and short logs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from fixtures import feed_df, message_df
from pyspark.sql import functions as F

from dailypulse.operators.returning import habits, user_return_scores
from dailypulse.sources.logs import read_feed, read_messages

AS_OF = "2025-05-20"


def test_scores_tell_returning_users(spark, sf001):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    scores = {r.user_id: r.score for r in user_return_scores(feed, messages, AS_OF).collect()}
    both = feed.select("user_id", "time").unionByName(messages.select("user_id", "time"))
    dated = both.where("user_id is not null").select("user_id", F.to_date("time").alias("date")).distinct()
    ahead = F.datediff("date", F.lit(AS_OF))
    recent = {r.user_id for r in dated.where(ahead.between(-90, -1)).collect()}
    back = {r.user_id for r in dated.where(ahead.between(0, 6)).collect()}
    assert scores.keys() == recent and all(0 <= s <= 1 for s in scores.values())
    score = np.array(list(scores.values()))
    came = np.array([user in back for user in scores])
    # The share of pairs of a returning and another user in which the first one scores higher.
    above = (score[came][:, None] > score[~came]) + (score[came][:, None] == score[~came]) / 2
    assert above.mean() > 0.93
    assert ((score - came) ** 2).mean() < 0.1

    until = F.col("time") < F.lit(AS_OF).cast("timestamp_ntz")
    again = user_return_scores(feed.where(until), messages.where(until), AS_OF).collect()
    assert {r.user_id: pytest.approx(r.score, abs=1e-6) for r in again} == scores


def test_habits_of_one_user(spark):
    days = ["2024-04-01", "2024-04-08", "2024-04-10"]
    active = spark.createDataFrame([(1, dt.date.fromisoformat(d)) for d in days], "user_id long, date date")
    cutoffs = [dt.date(2024, 4, d) for d in (1, 9, 11)]
    got = {r.cutoff.day: r for r in habits(active, cutoffs).collect()}
    assert sorted(got) == [9, 11]  # nothing is known of the user before the first cutoff
    assert (got[9].returned, got[11].returned) == (1, 0)
    assert got[9].idle == 0 and got[9].known == pytest.approx(np.log(8))
    assert got[11].active_3 == pytest.approx(np.log(3)) and got[11].active_28 == pytest.approx(np.log(4))


def test_without_a_past_week_everyone_scores_the_same(spark):
    feed = feed_df(spark, [(1, 1, "view", "2024-04-09 10:00:00"), (None, 1, "view", "2024-04-09 10:00:00")])
    none = message_df(spark, [])
    assert [tuple(r) for r in user_return_scores(feed, none, "2024-04-10").collect()] == [(1, 0.5)]
    assert user_return_scores(feed.limit(0), none, "2024-04-10").count() == 0
