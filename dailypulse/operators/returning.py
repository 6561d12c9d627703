"""Each recent user's chance of being active in the coming week, learned from weeks that have passed.

A user's habits on a day are a few counts of active days before it. The same counts are taken for four
earlier days whose following week is already known; a logistic regression learns from them which users
came back, and scores today's counts. No row dated on or after the run date is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import as_date
from dailypulse.operators.daily import LOOKBACK_DAYS, user_dates
from dailypulse.sources.logs import rows_in_days
from dailypulse.sources.store import materialize

#: Days ahead in which a user may return, and the past weeks to learn from.
HORIZON_DAYS = 7
PAST_WEEKS = 4

#: Trailing days over which active days are counted.
SPANS = (3, 7, 14, 28, LOOKBACK_DAYS)

FEATURES = ["idle", "known", "usual_gap", "overdue", *[f"active_{days}" for days in SPANS]]


def habits(active: DataFrame, cutoffs: list[dt.date], lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """``user_id, cutoff``, the ``FEATURES`` and ``returned`` of users active before each cutoff.

    ``active`` has each user's distinct active days (user_id, date). Every active day serves all
    cutoffs it bears on, so they take one aggregation together.
    """
    ago = F.datediff("cutoff", "date")
    before = ago.between(1, lookback_days)
    seen = (
        active.select("user_id", "date", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
        .where(ago.between(1 - HORIZON_DAYS, lookback_days))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(F.when(before, ago)).alias("last"),
            F.max(F.when(before, ago)).alias("first"),
            *[F.count(F.when(ago.between(1, days), 1)).alias(f"active_{days}") for days in SPANS],
            F.bool_or(ago <= 0).cast("double").alias("returned"),
        )
        .where(F.col("last").isNotNull())
    )
    # Days between visits, taken as if one more visit had come just before the first.
    gap = (F.col("first") - F.col("last") + 1) / F.col(f"active_{LOOKBACK_DAYS}")
    return seen.select(
        "user_id",
        "cutoff",
        F.log("last").alias("idle"),
        F.log("first").alias("known"),
        F.log1p(gap).alias("usual_gap"),
        F.log1p(F.col("last") / gap).alias("overdue"),
        *[F.log1p(f"active_{days}").alias(f"active_{days}") for days in SPANS],
        "returned",
    )


def user_return_scores(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """``user_id, score`` for every user active in the 90 days before ``as_of``.

    ``score`` is the estimated probability of a row in either log from ``as_of`` to six days later.
    Before there is a past week to learn from, everyone scores 0.5.
    """
    run = as_date(as_of)
    past = [run - dt.timedelta(days=HORIZON_DAYS * week) for week in range(1, PAST_WEEKS + 1)]
    first, last = past[-1] - dt.timedelta(days=LOOKBACK_DAYS), run - dt.timedelta(days=1)
    days = (
        user_dates(rows_in_days(feed, first, last))
        .unionByName(user_dates(rows_in_days(messages, first, last)))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        habits(days, [run, *past])
    )
    users = materialize(vectors.select("user_id", "cutoff", "features", "returned"))
    now, examples = users.where(F.col("cutoff") == F.lit(run)), users.where(F.col("cutoff") < F.lit(run))
    if examples.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("score"))
    model = LogisticRegression(labelCol="returned", regParam=1e-4).fit(examples)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("score"))
