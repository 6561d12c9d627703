"""One activity log of both logs, with each action once however often it was delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVITY_COLUMNS = [
    "user_id",
    "post_id",
    "receiver_id",
    "action",
    "time",
    "received_at",
    "gender",
    "age",
    "country",
    "city",
    "os",
    "source",
    "exp_group",
]


def without_redeliveries(rows: DataFrame) -> DataFrame:
    """The distinct rows that no other row states more fully.

    A row goes if another one equals it wherever it has a value, and has values where it has none.
    Rows that each have a value the other lacks both stay. Row order plays no part.

    The log tells which sets of fields ever get lost together, a handful. Every row that could be
    the origin of an incomplete one is written as it would look after each such loss, and incomplete
    rows found among these go. So rows are only ever matched by equality and no group is gathered,
    even if a third of all rows have one user, second or post. Complete rows take no part in that
    but for the origins: those that equal an incomplete row in all columns that are never empty.
    """
    columns = rows.columns
    lost = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.when(F.col(name).isNull(), 1 << i).otherwise(0) for i, name in enumerate(columns)],
    )
    marked = rows.withColumn("lost", lost)
    # At most one number for each set of columns, whatever the number of rows.
    losses = [row.lost for row in marked.where("lost > 0").select("lost").distinct().collect()]
    complete = rows.where(lost == 0).distinct()
    if not losses:
        return complete
    incomplete = marked.where("lost > 0")
    filled = [name for i, name in enumerate(columns) if not any(loss >> i & 1 for loss in losses)]
    origins = marked
    if filled:
        origins = marked.join(incomplete.select(*filled).distinct(), filled, "left_semi")
    more = F.filter(
        F.array(*[F.lit(loss) for loss in losses]),
        lambda loss: (loss.bitwiseAND(F.col("lost")) == F.col("lost")) & (loss != F.col("lost")),
    )
    faded = origins.withColumn("loss", F.explode(more)).select(
        *[
            F.when(F.col("loss").bitwiseAND(F.lit(1 << i)) == 0, F.col(name)).alias(name)
            for i, name in enumerate(columns)
        ]
    )
    return complete.unionByName(incomplete.select(*columns).subtract(faded.distinct()))


def clean_activity_log(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of both logs (``log`` tells which) without repeated deliveries.

    Columns that a log doesn't have are null.
    """
    parts = []
    for name, rows in (("feed", feed), ("message", messages)):
        own = [column for column in ACTIVITY_COLUMNS if column in rows.columns]
        clean = without_redeliveries(rows.select(*own))
        missing = {"post_id": "long", "receiver_id": "long", "action": "string"}
        parts.append(
            clean.select(
                F.lit(name).alias("log"),
                *[
                    F.col(column) if column in own else F.lit(None).cast(missing[column]).alias(column)
                    for column in ACTIVITY_COLUMNS
                ],
            )
        )
    return parts[0].unionByName(parts[1])


# --- the same result as a DuckDB SQL statement --------------------------------

# Compares every row with all others received in the same second; `received_at` is never null.
CLEAN_ACTIVITY_LOG_SQL = f"""
WITH a AS (
  SELECT DISTINCT *, {" + ".join(f"({name} IS NULL)::INT" for name in ACTIVITY_COLUMNS)} AS gaps
  FROM (
    SELECT 'feed' AS log, user_id, post_id, NULL::BIGINT AS receiver_id, action,
           {", ".join(ACTIVITY_COLUMNS[4:])} FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, NULL, receiver_id, NULL, {", ".join(ACTIVITY_COLUMNS[4:])}
    FROM message_actions
  ) AS both_logs
)
SELECT log, {", ".join(ACTIVITY_COLUMNS)} FROM a
WHERE NOT EXISTS (
  SELECT 1 FROM a AS b
  WHERE b.log = a.log AND b.received_at = a.received_at AND b.gaps < a.gaps
    AND {" AND ".join(f"(a.{n} IS NULL OR a.{n} = b.{n})" for n in ACTIVITY_COLUMNS if n != "received_at")}
)
"""
