"""What each requested report run could know when it ran, against what the complete logs say now.

Late rows change a report date's KPIs after its report went out. Recomputing every request on the rows
received before it would scan the logs once per request. Instead, every count is taken as steps over
arrival time, for all requests at once:

* a view, a like or a message adds one at its own arrival;
* a distinct user or post of a date adds one at the first arrival of any of its rows;
* a new user adds one at the first arrival on that date, and takes it back when an earlier active day
  of the lookback becomes known.

Steps are gathered by the next request of their date that can see them, and a running sum over the
requests of each date then holds all values any of them could report. After the distinct user-days and
post-days, everything is bounded by the number of requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.columns import LIKE, VIEW, count_action, event_date, ratio, relative_change
from dailypulse.operators import daily as D
from dailypulse.sources.logs import rows_in_days
from dailypulse.sources.store import materialize

COUNTS = (
    "feed_rows",
    "message_rows",
    "users",
    "new_users",
    "users_feed",
    "posts",
    "views",
    "likes",
    "users_message",
    "messages",
)


def user_day_arrivals(feed: DataFrame, messages: DataFrame, lookback_days: int) -> DataFrame:
    """``date, feed_at, message_at, at, known_before`` of each user's active days.

    The first arrivals in each log and in either, and the first arrival of any row of the user dated
    in the ``lookback_days - 1`` days before (null if there is none).
    """
    never = F.lit(None).cast(feed.schema["received_at"].dataType)
    arrived = F.col("received_at")
    both = (
        feed.select("user_id", event_date().alias("date"), arrived.alias("feed_at"), never.alias("message_at"))
        .unionByName(
            messages.select("user_id", event_date().alias("date"), never.alias("feed_at"), arrived.alias("message_at"))
        )
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.min("feed_at").alias("feed_at"), F.min("message_at").alias("message_at"))
        .withColumn("at", F.least("feed_at", "message_at"))
    )
    before = (
        Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(1 - lookback_days, -1)
    )
    return both.withColumn("known_before", F.min("at").over(before))


def _user_steps(days: DataFrame) -> DataFrame:
    """``date, at, count, step`` for all counts of distinct users."""
    forgotten = F.col("known_before") > F.col("at")
    new = F.col("known_before").isNull() | forgotten
    steps = [
        ("users", F.col("at"), 1),
        ("users_feed", F.col("feed_at"), 1),
        ("users_message", F.col("message_at"), 1),
        ("new_users", F.when(new, F.col("at")), 1),
        ("new_users", F.when(forgotten, F.col("known_before")), -1),
    ]
    structs = [
        F.struct(at.alias("at"), F.lit(name).alias("count"), F.lit(step).cast("long").alias("step"))
        for name, at, step in steps
    ]
    return days.select("date", F.inline(F.array(*structs))).where(F.col("at").isNotNull())


def _seen_from(at: Column) -> Column:
    """The number of the first request of the date made after ``at``."""
    return F.size(F.filter("moments", lambda moment: moment <= at)).alias("slot")


def known_counts(
    feed: DataFrame, messages: DataFrame, requests: DataFrame, lookback_days: int = D.LOOKBACK_DAYS
) -> DataFrame:
    """All ``COUNTS`` of each date at each moment in ``requests`` (date, requested_at).

    A moment sees the rows received before it. A last row of each date, with a null
    ``requested_at``, has the counts of the complete logs.
    """
    # One row per requested date, with as many moments as it has requests.
    moments = requests.groupBy("date").agg(F.array_sort(F.collect_set("requested_at")).alias("moments"))
    users = (
        _user_steps(user_day_arrivals(feed, messages, lookback_days))
        .join(moments, "date")
        .groupBy("date", _seen_from(F.col("at")), "count")
        .agg(F.sum("step").alias("step"))
    )
    dated_feed = feed.withColumn("date", event_date())
    posts = (
        dated_feed.where(F.col("post_id").isNotNull())
        .groupBy("date", "post_id")
        .agg(F.min("received_at").alias("at"))
        .join(moments, "date")
        .groupBy("date", _seen_from(F.col("at")))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    slot = _seen_from(F.col("received_at"))
    actions = dated_feed.join(moments, "date").groupBy("date", slot).agg(
        F.count(F.lit(1)).alias("feed_rows"), count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")
    )
    sent = messages.withColumn("date", event_date()).join(moments, "date").groupBy("date", slot).agg(
        F.count(F.lit(1)).alias("message_rows"), F.count("user_id").alias("messages")
    )
    steps = users
    for counted in (posts, actions, sent):
        names = [name for name in counted.columns if name not in ("date", "slot")]
        steps = steps.unionByName(counted.unpivot(["date", "slot"], names, "count", "step"))
    # One row per request, and one per date for what came after its last request.
    seen = (
        moments.select("date", F.posexplode(F.concat("moments", F.array(F.lit(None)))))
        .withColumnsRenamed({"pos": "slot", "col": "requested_at"})
        .join(steps, ["date", "slot"], "left")
        .groupBy("date", "slot", "requested_at")
        .agg(*[F.sum(F.when(F.col("count") == name, F.col("step"))).alias(name) for name in COUNTS])
    )
    so_far = Window.partitionBy("date").orderBy("slot")
    return seen.select(
        "date",
        "requested_at",
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in COUNTS],
    )


def _values(counts: str) -> dict[str, dict[str, Column]]:
    """Each report's metrics from the counts in the struct ``counts``, null as in the daily series."""
    c = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    in_feed, in_messages = c["feed_rows"] > 0, c["message_rows"] > 0
    app = {
        "users": F.when(in_feed | in_messages, c["users"]),
        "new_users": F.when(c["new_users"] > 0, c["new_users"]),
        **{name: F.when(in_feed, c[name]) for name in ("users_feed", "posts", "views", "likes")},
        "ctr": ratio(100 * c["likes"], c["views"]),
        "lpu": ratio(c["likes"], c["users_feed"]),
        "users_message": F.when(in_messages, c["users_message"]),
        "messages": F.when(in_messages, c["messages"]),
        "mpu": ratio(c["messages"], c["users_message"]),
    }
    feed = {
        "users": app["users_feed"],
        "views": app["views"],
        "likes": app["likes"],
        "ctr": ratio(c["likes"], c["views"]) * 100,
    }
    return {"feed": feed, "app": app}


def report_run_audit(feed: DataFrame, messages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per requested run and metric of its report: what it could report, and what holds now.

    ``reported`` is the KPI of the report date from the rows received before ``requested_at``,
    ``current`` that of the complete logs, ``drift`` the relative change from one to the other, and
    ``outdated`` tells whether they differ. Repeated requests each have their rows; a report of
    another name has none. The logs need ``received_at`` in every row.
    """
    runs = runs.select("run_id", "report", F.date_sub("as_of", 1).alias("date"), "requested_at")
    span = runs.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span.first is not None:
        first = span.first - dt.timedelta(days=D.LOOKBACK_DAYS - 1)
        feed, messages = (rows_in_days(log, first, span.last) for log in (feed, messages))
    known = materialize(known_counts(feed, messages, runs))
    counts = F.struct(*COUNTS)
    then = known.select("date", "requested_at", counts.alias("then"))
    now = known.where(F.col("requested_at").isNull()).select("date", counts.alias("now"))
    reported, current = _values("then"), _values("now")
    lines = {
        report: F.array(
            *[
                F.struct(
                    F.lit(metric).alias("metric"),
                    value.cast("double").alias("reported"),
                    current[report][metric].cast("double").alias("current"),
                )
                for metric, value in metrics.items()
            ]
        )
        for report, metrics in reported.items()
    }
    chosen = F.when(F.col("report") == "feed", lines["feed"]).when(F.col("report") == "app", lines["app"])
    return (
        runs.join(then, ["date", "requested_at"])
        .join(now, "date")
        .select("run_id", "report", "date", F.inline(chosen))
        .withColumn("drift", relative_change(F.col("current"), F.col("reported")))
        .withColumn("outdated", ~F.col("current").eqNullSafe(F.col("reported")))
        .orderBy("run_id", "metric")
    )


# --- the same result as a DuckDB SQL statement --------------------------------
# Every request's own computation, once on the rows it could see and once on all.

REPORT_RUN_AUDIT_SQL = """
WITH v AS (
  SELECT run_id, report, CAST(as_of - 1 AS DATE) AS date, requested_at AS cutoff, 'reported' AS kind
  FROM report_runs
  UNION ALL
  SELECT run_id, report, CAST(as_of - 1 AS DATE), TIMESTAMP '9999-01-01', 'current' FROM report_runs
),
logs AS (
  SELECT 'feed' AS log, user_id, post_id, action, CAST(time AS DATE) AS date, received_at
  FROM feed_actions WHERE time IS NOT NULL
  UNION ALL
  SELECT 'message', user_id, NULL, NULL, CAST(time AS DATE), received_at
  FROM message_actions WHERE time IS NOT NULL
),
day AS (
  SELECT v.run_id, v.kind,
         count(*) AS n,
         count(*) FILTER (WHERE log = 'feed') AS n_feed,
         count(*) FILTER (WHERE log = 'message') AS n_message,
         count(DISTINCT user_id) AS users,
         count(DISTINCT user_id) FILTER (WHERE log = 'feed') AS users_feed,
         count(DISTINCT post_id) AS posts,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) FILTER (WHERE log = 'message') AS users_message,
         count(user_id) FILTER (WHERE log = 'message') AS messages
  FROM v JOIN logs ON logs.date = v.date AND logs.received_at < v.cutoff
  GROUP BY v.run_id, v.kind
),
fresh AS (
  SELECT run_id, kind, count(*) AS new_users FROM (
    SELECT v.run_id, v.kind, v.date, logs.user_id
    FROM v JOIN logs ON logs.date BETWEEN v.date - 89 AND v.date AND logs.received_at < v.cutoff
    WHERE v.report = 'app' AND logs.user_id IS NOT NULL
    GROUP BY v.run_id, v.kind, v.date, logs.user_id
    HAVING min(logs.date) = v.date
  ) AS u GROUP BY run_id, kind
),
long AS (
  SELECT d.run_id, d.kind, unnest([
    {'report': 'feed', 'metric': 'users', 'value': CASE WHEN n_feed > 0 THEN users_feed::DOUBLE END},
    {'report': 'feed', 'metric': 'views', 'value': CASE WHEN n_feed > 0 THEN views::DOUBLE END},
    {'report': 'feed', 'metric': 'likes', 'value': CASE WHEN n_feed > 0 THEN likes::DOUBLE END},
    {'report': 'feed', 'metric': 'ctr', 'value': likes / nullif(views, 0) * 100},
    {'report': 'app', 'metric': 'users', 'value': users::DOUBLE},
    {'report': 'app', 'metric': 'new_users', 'value': new_users::DOUBLE},
    {'report': 'app', 'metric': 'users_feed', 'value': CASE WHEN n_feed > 0 THEN users_feed::DOUBLE END},
    {'report': 'app', 'metric': 'posts', 'value': CASE WHEN n_feed > 0 THEN posts::DOUBLE END},
    {'report': 'app', 'metric': 'views', 'value': CASE WHEN n_feed > 0 THEN views::DOUBLE END},
    {'report': 'app', 'metric': 'likes', 'value': CASE WHEN n_feed > 0 THEN likes::DOUBLE END},
    {'report': 'app', 'metric': 'ctr', 'value': 100 * likes / nullif(views, 0)},
    {'report': 'app', 'metric': 'lpu', 'value': likes / nullif(users_feed, 0)},
    {'report': 'app', 'metric': 'users_message', 'value': CASE WHEN n_message > 0 THEN users_message::DOUBLE END},
    {'report': 'app', 'metric': 'messages', 'value': CASE WHEN n_message > 0 THEN messages::DOUBLE END},
    {'report': 'app', 'metric': 'mpu', 'value': messages / nullif(users_message, 0)}
  ], recursive := true)
  FROM day AS d LEFT JOIN fresh AS f ON f.run_id = d.run_id AND f.kind = d.kind
),
m AS (
  SELECT unnest(['users', 'views', 'likes', 'ctr']) AS metric, 'feed' AS report
  UNION ALL
  SELECT unnest(['users', 'new_users', 'users_feed', 'posts', 'views', 'likes', 'ctr', 'lpu',
                 'users_message', 'messages', 'mpu']), 'app'
)
SELECT r.run_id, r.report, CAST(r.as_of - 1 AS DATE) AS date, m.metric, a.value AS reported, b.value AS current,
       (b.value - a.value) / nullif(a.value, 0) AS drift,
       a.value IS DISTINCT FROM b.value AS outdated
FROM report_runs AS r JOIN m ON m.report = r.report
LEFT JOIN long AS a ON a.run_id = r.run_id AND a.report = r.report AND a.metric = m.metric AND a.kind = 'reported'
LEFT JOIN long AS b ON b.run_id = r.run_id AND b.report = r.report AND b.metric = m.metric AND b.kind = 'current'
ORDER BY r.run_id, m.metric
"""
