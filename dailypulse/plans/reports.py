"""What the daily feed and app reports say: KPI changes, report text and chart data.

Report content is declared once, as data: which metric each line or chart
panel shows, its label and how its value prints. The same declarations drive a
single run and a backfill over many run dates, so both print identical text.

Text is assembled with ``concat_ws`` and ``format_string`` on the JVM; charts
are returned as long ``chart, panel, metric, date, value`` series for any
plotting tool to draw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import (
    as_date,
    fmt_count,
    fmt_fixed2,
    fmt_signed_percent,
)
from dailypulse.operators import daily as D
from dailypulse.operators.changes import CHANGE_COLUMNS, period_changes, single_date

# --- report content -------------------------------------------------------

FEED_REPORT_METRICS = D.FEED_REPORT_METRICS
APP_REPORT_METRICS = D.APP_REPORT_METRICS
APP_FEED_METRICS = D.APP_FEED_METRICS

# How a value prints: "count" as an integer, "percent" with two decimals and a
# % sign, "ratio" with two decimals.
FEED_TEXT = {
    "title": "Feed report",
    "sections": [
        (None, [("DAU", "users", "count", True), ("Views", "views", "count", True),
                ("Likes", "likes", "count", True), ("CTR", "ctr", "percent", True)]),
    ],
}
APP_TEXT = {
    "title": "App report",
    "sections": [
        ("App", [("Events", "events_app", "count", False), ("DAU", "users", "count", True),
                 ("New users", "new_users", "count", True)]),
        ("Feed", [("DAU", "users_feed", "count", True), ("Posts", "posts", "count", True),
                  ("Views", "views", "count", True), ("Likes", "likes", "count", True),
                  ("CTR", "ctr", "percent", True), ("Likes per user", "lpu", "ratio", True)]),
        ("Message", [("DAU", "users_message", "count", True), ("Messages", "messages", "count", True),
                     ("Messages per user", "mpu", "ratio", True)]),
    ],
}

# Chart panels as (chart, panel title, metric).
FEED_PANELS = [
    ("feed", "DAU", "users"),
    ("feed", "Views", "views"),
    ("feed", "Likes", "likes"),
    ("feed", "CTR", "ctr"),
]
APP_PANELS = [
    ("app", "Events", "events_app"),
    ("app", "DAU", "users"),
    ("app", "New users", "new_users"),
    ("feed", "DAU", "users_feed"),
    ("feed", "Views", "views"),
    ("feed", "Likes", "likes"),
    ("feed", "CTR", "ctr"),
    ("message", "DAU", "users_message"),
    ("message", "Messages", "messages"),
    ("message", "Messages per user", "mpu"),
]
CHART_COLUMNS = ["chart", "panel", "metric", "date", "value"]


def report_date_of(as_of) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


# --- changes --------------------------------------------------------------


def feed_changes_from_summary(summary: DataFrame, as_of) -> DataFrame:
    return period_changes(D.to_long(summary, FEED_REPORT_METRICS), FEED_REPORT_METRICS, report_date_of(as_of))


def feed_kpi_changes(feed: DataFrame, as_of) -> DataFrame:
    """Report-date value, day-ago and week-ago change of the four feed-report metrics."""
    return feed_changes_from_summary(D.feed_daily_summary(feed, as_of), as_of)


def app_changes_from_series(users_s, new_users_s, feed_s, message_s, as_of) -> DataFrame:
    return period_changes(
        D.app_series_long(users_s, new_users_s, feed_s, message_s), APP_REPORT_METRICS, report_date_of(as_of)
    )


def app_kpi_changes(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Report-date value, day-ago and week-ago change of the eleven app-report metrics."""
    return app_changes_from_series(*app_series(feed, messages, as_of), as_of)


def app_series(feed: DataFrame, messages: DataFrame, as_of):
    """The four daily series of the app report: users, new users, feed and messages."""
    first, last = D.report_window(as_of, D.WINDOW_DAYS)
    return (
        D.active_users_series(feed, messages, as_of),
        D.new_users_series(feed, messages, as_of),
        D.feed_metrics(D.rows_in_days(feed, first, last)),
        D.message_metrics(D.rows_in_days(messages, first, last)),
    )


# --- text -----------------------------------------------------------------


def _layout_table(spark, layout: dict) -> DataFrame:
    """One row per report line: metric, position, label, number format and section header.

    A section's header (after a blank line) is carried as a prefix of its first
    line, so the lines alone rebuild the report.
    """
    entries = []
    number = 0
    for section, lines in layout["sections"]:
        for i, (label, metric, kind, with_changes) in enumerate(lines):
            prefix = f"\n{section}:\n" if section and i == 0 else ""
            entries.append(
                F.struct(
                    F.lit(metric).alias("metric"),
                    F.lit(number).alias("line_no"),
                    F.lit(prefix + label + ": ").alias("lead"),
                    F.lit(kind).alias("kind"),
                    F.lit(with_changes).alias("with_changes"),
                )
            )
            number += 1
    return spark.range(1).select(F.inline(F.array(*entries)))


def _formatted_value() -> Column:
    kind, value = F.col("kind"), F.col("value")
    return (
        F.when(kind == "count", fmt_count(value))
        .when(kind == "percent", fmt_fixed2(value, "%"))
        .otherwise(fmt_fixed2(value))
    )


def text_from_changes(changes: DataFrame, layout: dict, keys: tuple[str, ...] = ()) -> DataFrame:
    """One text row per ``(keys, date)`` from long change rows.

    Each change row becomes its report line through one formatting
    expression, chosen per row by the line's declared format; the lines of a
    report (a fixed, small number) are then gathered in report order.
    """
    spec = _layout_table(changes.sparkSession, layout)
    changes_part = F.concat(
        F.lit(" ("),
        fmt_signed_percent(F.col("day_change")),
        F.lit(") by day ago, ("),
        fmt_signed_percent(F.col("week_change")),
        F.lit(") by week ago"),
    )
    lines = changes.join(F.broadcast(spec), "metric").select(
        *keys,
        "date",
        "line_no",
        F.concat(
            F.col("lead"),
            _formatted_value(),
            F.when(F.col("with_changes"), changes_part).otherwise(F.lit("")),
        ).alias("line"),
    )
    gathered = lines.groupBy(*keys, "date").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")
    )
    text = F.concat(
        F.lit(layout["title"] + " "),
        F.date_format("date", "yyyy-MM-dd"),
        F.lit("\n"),
        F.array_join(F.col("lines.line"), "\n"),
    )
    return gathered.select(*keys, "date", text.alias("text"))


def feed_text_from_changes(changes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return text_from_changes(changes, FEED_TEXT, keys)


def app_text_from_changes(changes: DataFrame, events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """App text from the eleven change rows plus ``events_app`` of the report date (value only)."""
    events_rows = events.select(
        *keys,
        "date",
        F.lit("events_app").alias("metric"),
        F.col("value").cast("double").alias("value"),
        F.lit(None).cast("double").alias("day_change"),
        F.lit(None).cast("double").alias("week_change"),
    )
    rows = changes.select(*keys, *CHANGE_COLUMNS).unionByName(events_rows)
    return text_from_changes(rows, APP_TEXT, keys)


def feed_report_text(feed: DataFrame, as_of) -> DataFrame:
    """The daily feed report as one row of ``date, text``."""
    return feed_text_from_changes(feed_kpi_changes(feed, as_of))


def events_on(report_date, events_series: DataFrame) -> DataFrame:
    """``date, value`` of ``events_app`` on the report date; NULL when the day has no row."""
    dates = single_date(events_series.sparkSession, report_date)
    return dates.join(
        events_series.select("date", F.col("events_app").alias("value")), "date", "left"
    )


def app_text_from_series(users_s, new_users_s, feed_s, message_s, as_of) -> DataFrame:
    changes = app_changes_from_series(users_s, new_users_s, feed_s, message_s, as_of)
    events = events_on(report_date_of(as_of), D.events_from_series(feed_s, message_s))
    return app_text_from_changes(changes, events)


def app_report_text(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """The daily app report as one row of ``date, text``."""
    return app_text_from_series(*app_series(feed, messages, as_of), as_of)


# --- charts ---------------------------------------------------------------


def chart_series(wide: DataFrame, panels: list[tuple[str, str, str]], keys: tuple[str, ...] = ()) -> DataFrame:
    """One ``chart, panel, metric, date, value`` row per panel and row of a wide daily series."""
    points = F.array(
        *[
            F.struct(
                F.lit(chart).alias("chart"),
                F.lit(panel).alias("panel"),
                F.lit(metric).alias("metric"),
                F.col(metric).cast("double").alias("value"),
            )
            for chart, panel, metric in panels
        ]
    )
    return wide.select(*keys, "date", F.inline(points)).select(*keys, *CHART_COLUMNS)


def feed_chart_series(feed: DataFrame, as_of) -> DataFrame:
    """Chart data of the feed report: DAU, views, likes and CTR per day of the window."""
    return chart_series(D.feed_daily_summary(feed, as_of), FEED_PANELS)


def app_chart_from_overview(overview: DataFrame) -> DataFrame:
    return chart_series(overview, APP_PANELS)


def app_chart_series(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Chart data of the app report: ten panels in three charts, days of the merged overview only."""
    return app_chart_from_overview(D.app_daily_overview(feed, messages, as_of))


__all__ = [
    "APP_PANELS",
    "APP_REPORT_METRICS",
    "FEED_PANELS",
    "FEED_REPORT_METRICS",
    "app_chart_series",
    "app_kpi_changes",
    "app_report_text",
    "feed_chart_series",
    "feed_kpi_changes",
    "feed_report_text",
]


# --- the same results as DuckDB SQL statements -------------------------------
#
# Built from the same content declarations as the Spark code; ``:as_of`` stands
# for the run date.


def _long_sql(source: str, metrics: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{m}' AS metric, date, CAST({m} AS DOUBLE) AS value FROM {source}" for m in metrics
    )


def _changes_sql(series_ctes: str, long_sql: str, metrics: list[str]) -> str:
    order = ", ".join(f"('{m}', {i})" for i, m in enumerate(metrics))
    return f"""
WITH {series_ctes},
l AS ({long_sql}),
m(metric, ord) AS (VALUES {order})
SELECT CAST(:as_of - 1 AS DATE) AS date, m.metric, c.value,
       (c.value - d.value) / nullif(d.value, 0) AS day_change,
       (c.value - w.value) / nullif(w.value, 0) AS week_change
FROM m
LEFT JOIN l c ON c.metric = m.metric AND c.date = :as_of - 1
LEFT JOIN l d ON d.metric = m.metric AND d.date = :as_of - 2
LEFT JOIN l w ON w.metric = m.metric AND w.date = :as_of - 8
ORDER BY m.ord
"""


def _unordered(sql: str) -> str:
    return sql.replace("ORDER BY date", "")


FEED_KPI_CHANGES_SQL = _changes_sql(
    f"s AS ({_unordered(D.FEED_DAILY_SUMMARY_SQL)})",
    _long_sql("s", FEED_REPORT_METRICS),
    FEED_REPORT_METRICS,
)

_APP_SERIES_CTES = (
    f"u AS ({_unordered(D.APP_DAILY_ACTIVE_USERS_SQL)}),\n"
    f"n AS ({_unordered(D.APP_DAILY_NEW_USERS_SQL)}),\n"
    f"f AS ({_unordered(D.FEED_DAILY_METRICS_SQL)}),\n"
    f"g AS ({_unordered(D.MESSAGE_DAILY_METRICS_SQL)})"
)

APP_KPI_CHANGES_SQL = _changes_sql(
    _APP_SERIES_CTES,
    "\nUNION ALL ".join(
        [
            _long_sql("u", ["users"]),
            _long_sql("n", ["new_users"]),
            _long_sql("f", APP_FEED_METRICS),
            _long_sql("g", D.MESSAGE_METRICS),
        ]
    ),
    APP_REPORT_METRICS,
)


def _chart_sql(source_sql: str, panels) -> str:
    body = "\nUNION ALL ".join(
        f"SELECT '{c}' AS chart, '{p}' AS panel, '{m}' AS metric, date, CAST({m} AS DOUBLE) AS value FROM s"
        for c, p, m in panels
    )
    return f"WITH s AS ({_unordered(source_sql)})\n{body}\nORDER BY chart, metric, date"


FEED_CHART_SERIES_SQL = _chart_sql(D.FEED_DAILY_SUMMARY_SQL, FEED_PANELS)
APP_CHART_SERIES_SQL = _chart_sql(D.APP_DAILY_OVERVIEW_SQL, APP_PANELS)


def _sql_two_decimals(x: str, sign: str) -> str:
    h = f"CAST(floor(abs({x}) * 100 + 0.5) AS BIGINT)"
    return f"printf('%s%d.%02d', {sign}, {h} // 100, {h} % 100)"


def _sql_fmt(kind: str, x: str) -> str:
    if kind == "count":
        return f"coalesce(printf('%d', CAST({x} AS BIGINT)), 'n/a')"
    suffix = "%" if kind == "percent" else ""
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE {_sql_two_decimals(x, sign)} || '{suffix}' END"


def _sql_change(x: str) -> str:
    pct = f"({x} * 100)"
    sign = f"CASE WHEN {pct} < 0 THEN '-' ELSE '+' END"
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE {_sql_two_decimals(pct, sign)} || '%' END"


def _text_sql(changes_sql: str, layout: dict, extra_rows: str = "") -> str:
    metrics = [m for _, lines in layout["sections"] for _, m, _, _ in lines]
    picks = ",\n  ".join(
        f"max(value) FILTER (WHERE metric = '{m}') AS {m}__value, "
        f"max(day_change) FILTER (WHERE metric = '{m}') AS {m}__day, "
        f"max(week_change) FILTER (WHERE metric = '{m}') AS {m}__week"
        for m in metrics
    )
    parts = [f"'{layout['title']} ' || strftime(CAST(:as_of - 1 AS DATE), '%Y-%m-%d')"]
    for section, lines in layout["sections"]:
        if section:
            parts += ["''", f"'{section}:'"]
        for label, metric, kind, with_changes in lines:
            line = f"'{label}: ' || {_sql_fmt(kind, metric + '__value')}"
            if with_changes:
                line += (
                    f" || ' (' || {_sql_change(metric + '__day')} || ') by day ago, ('"
                    f" || {_sql_change(metric + '__week')} || ') by week ago'"
                )
            parts.append(line)
    joined = ",\n  ".join(parts)
    return f"""
WITH c AS ({changes_sql.replace('ORDER BY m.ord', '')}{extra_rows}),
p AS (SELECT
  {picks}
FROM c)
SELECT CAST(:as_of - 1 AS DATE) AS date, concat_ws(chr(10),
  {joined}) AS text
FROM p
"""


FEED_REPORT_TEXT_SQL = _text_sql(FEED_KPI_CHANGES_SQL, FEED_TEXT)

APP_REPORT_TEXT_SQL = _text_sql(
    APP_KPI_CHANGES_SQL,
    APP_TEXT,
    extra_rows=f"""
UNION ALL
SELECT CAST(:as_of - 1 AS DATE), 'events_app',
       (SELECT CAST(events_app AS DOUBLE) FROM ({_unordered(D.APP_DAILY_EVENTS_SQL).replace('ORDER BY f.date', '')}) AS e
        WHERE e.date = :as_of - 1),
       NULL, NULL""",
)
