"""Data-quality profiles of the activity logs and their ingest into clean, dated logs.

The logs arrive at least once, so rows repeat; some fields are null; devices
send rows hours or weeks late or with clocks ahead. The profiles count these
per event date so that a reader of a report knows how much to trust it.

Repeated rows are counted in one pass: rows are grouped by every column (nulls
compare equal in a grouping), each group's size says how many copies it has,
and a second, per-date aggregation sums the groups. Spark combines groups
map-side before the shuffle, so exact copies collapse early, and the shuffle
is keyed by the full row, which spreads even the busiest account's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import LIKE, VIEW, event_date, next_day_report_time
from dailypulse.sources.logs import FEED_COLUMNS, MESSAGE_COLUMNS, require_columns, time_type_name
from dailypulse.sources.store import write_partitions


def _profile(log: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Per-date rows, repeats, late and skewed arrivals, plus ``extra`` per-row counts."""
    ttype = time_type_name(log, "received_at")
    copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    date = event_date()
    late = F.col("received_at") >= next_day_report_time(date, ttype)
    skewed = F.col("time") > F.col("received_at")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long")

    return copies.groupBy(date.alias("date")).agg(
        F.sum("copies").cast("long").alias("rows"),
        *[weighted(cond).alias(name) for name, cond in extra.items()],
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        weighted(late).alias("late_rows"),
        weighted(skewed).alias("skewed_rows"),
    )


def feed_log_quality_daily(feed: DataFrame) -> DataFrame:
    """Per event date of the feed log: nulls, unknown actions, repeats, late and skewed rows.

    Rows with a NULL time form their own row with a NULL date.
    """
    require_columns(feed, dict(FEED_COLUMNS), "feed_actions")
    action = F.col("action")
    return _profile(
        feed,
        {
            "null_user_id": F.col("user_id").isNull(),
            "null_post_id": F.col("post_id").isNull(),
            "null_action": action.isNull(),
            "other_action": action.isNotNull() & ~action.isin(VIEW, LIKE),
        },
    ).orderBy("date")


def message_log_quality_daily(messages: DataFrame) -> DataFrame:
    """Per event date of the message log: nulls, repeats, late and skewed rows."""
    require_columns(messages, dict(MESSAGE_COLUMNS), "message_actions")
    return _profile(
        messages,
        {
            "null_user_id": F.col("user_id").isNull(),
            "null_receiver_id": F.col("receiver_id").isNull(),
        },
    ).orderBy("date")


# --- ingest -----------------------------------------------------------------

KEPT = "kept"


def ingest_outcome() -> Column:
    """Why a row is set aside, or ``kept``: a metric needs a time and a user."""
    return (
        F.when(F.col("time").isNull(), F.lit("null_time"))
        .when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .otherwise(F.lit(KEPT))
    )


def ingest_log(log: DataFrame, required: dict, table: str, out_dir: str) -> DataFrame:
    """Check a raw log, write it split by outcome and event date, and count the outcomes.

    One scan and one write: every row goes to ``<out_dir>/outcome=<outcome>/event_date=<date>``.
    ``outcome=kept`` is the clean log, readable on its own with ``event_date``
    as a partition column, so date filters prune whole folders. Quarantined
    rows keep their reason as the ``outcome`` folder. Rows are written as they
    came: nothing is trimmed, fixed or deduplicated. A rerun replaces the whole
    output, so the log must hold all rows wanted, not only new arrivals.
    """
    require_columns(log, required, table)
    split = log.withColumn("outcome", ingest_outcome()).withColumn("event_date", event_date())
    write_partitions(split, out_dir, ("outcome", "event_date"), bounded=False, replace_all=True)
    stored = log.sparkSession.read.parquet(out_dir)
    return stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).orderBy("outcome")


def feed_actions_ingest(feed: DataFrame, out_dir: str) -> DataFrame:
    return ingest_log(feed, FEED_COLUMNS, "feed_actions", out_dir)


def message_actions_ingest(messages: DataFrame, out_dir: str) -> DataFrame:
    return ingest_log(messages, MESSAGE_COLUMNS, "message_actions", out_dir)


def clean_log(spark, out_dir: str) -> DataFrame:
    """The kept rows of an ingested log, partitioned by ``event_date``."""
    return spark.read.parquet(f"{out_dir}/outcome={KEPT}")


def dated_log(spark, out_dir: str) -> DataFrame:
    """All rows of an ingested log that have a time, for daily reports: posts count without a user."""
    return spark.read.parquet(out_dir).where(F.col("outcome") != "null_time").drop("outcome")


# --- the same results as DuckDB SQL statements -------------------------------

FEED_LOG_QUALITY_DAILY_SQL = """
WITH g AS (
  SELECT user_id, post_id, action, time, received_at, gender, age, country, city, os, source, exp_group,
         count(*) AS copies
  FROM feed_actions
  GROUP BY ALL
)
SELECT CAST(time AS DATE) AS date,
       sum(copies)::BIGINT AS rows,
       coalesce(sum(copies) FILTER (WHERE user_id IS NULL), 0)::BIGINT AS null_user_id,
       coalesce(sum(copies) FILTER (WHERE post_id IS NULL), 0)::BIGINT AS null_post_id,
       coalesce(sum(copies) FILTER (WHERE action IS NULL), 0)::BIGINT AS null_action,
       coalesce(sum(copies) FILTER (WHERE action IS NOT NULL AND action NOT IN ('view', 'like')), 0)::BIGINT AS other_action,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (WHERE received_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR), 0)::BIGINT AS late_rows,
       coalesce(sum(copies) FILTER (WHERE time > received_at), 0)::BIGINT AS skewed_rows
FROM g
GROUP BY 1
ORDER BY 1
"""

MESSAGE_LOG_QUALITY_DAILY_SQL = """
WITH g AS (
  SELECT user_id, receiver_id, time, received_at, gender, age, country, city, os, source, exp_group,
         count(*) AS copies
  FROM message_actions
  GROUP BY ALL
)
SELECT CAST(time AS DATE) AS date,
       sum(copies)::BIGINT AS rows,
       coalesce(sum(copies) FILTER (WHERE user_id IS NULL), 0)::BIGINT AS null_user_id,
       coalesce(sum(copies) FILTER (WHERE receiver_id IS NULL), 0)::BIGINT AS null_receiver_id,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (WHERE received_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR), 0)::BIGINT AS late_rows,
       coalesce(sum(copies) FILTER (WHERE time > received_at), 0)::BIGINT AS skewed_rows
FROM g
GROUP BY 1
ORDER BY 1
"""

FEED_ACTIONS_INGEST_SQL = """
SELECT CASE WHEN time IS NULL THEN 'null_time' WHEN user_id IS NULL THEN 'null_user_id' ELSE 'kept' END AS outcome,
       count(*) AS rows
FROM feed_actions
GROUP BY 1
ORDER BY 1
"""

MESSAGE_ACTIONS_INGEST_SQL = FEED_ACTIONS_INGEST_SQL.replace("feed_actions", "message_actions")
