"""Column expressions shared by every report.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so the
expressions stay inside whole-stage code generation and never call back into
Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two feed actions that count as events; the match is exact, so case,
# spacing and look-alike variants are other actions.
VIEW = "view"
LIKE = "like"

# Hour of the day at which the daily reports run; rows received later are late.
REPORT_HOUR = 11


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def midnight(day: dt.date, type_name: str = "timestamp_ntz") -> Column:
    """Literal start of ``day`` in the type of the event-time column."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast(type_name)


def at_hour(day: dt.date, hour: int, type_name: str = "timestamp_ntz") -> Column:
    return F.lit(f"{day.isoformat()} {hour:02d}:00:00").cast(type_name)


def event_date(col: str = "time") -> Column:
    """Calendar date of an event time."""
    return F.to_date(F.col(col))


def time_between_days(col: str, first: dt.date, last: dt.date, type_name: str) -> Column:
    """``first <= date(col) <= last`` written as a plain range on ``col``.

    A range on the raw column reaches the Parquet reader as pushed filters and
    row-group statistics, which ``to_date(col) BETWEEN ...`` would not.
    """
    return (F.col(col) >= midnight(first, type_name)) & (
        F.col(col) < midnight(first + dt.timedelta(days=(last - first).days + 1), type_name)
    )


def count_action(action: str, user_col: str = "user_id", action_col: str = "action") -> Column:
    """Rows whose action is exactly ``action`` and whose user is known."""
    return F.count(F.when(F.col(action_col) == F.lit(action), F.col(user_col)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """True division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(numerator, denominator)


def relative_change(value: Column, base: Column) -> Column:
    """``(value - base) / base`` as a fraction; NULL if either side is missing or the base is 0."""
    return F.try_divide(value - base, base)


def next_day_report_time(date_col: Column, type_name: str = "timestamp_ntz") -> Column:
    """The moment the report covering ``date_col`` runs: the next day at the report hour."""
    return F.date_add(date_col, 1).cast(type_name) + F.make_dt_interval(
        F.lit(0), F.lit(REPORT_HOUR), F.lit(0), F.lit(0)
    )


# --- text formatting -------------------------------------------------------
#
# Numbers are printed from integer hundredths computed as floor(|x| * 100 + 0.5),
# which rounds halves away from zero on the double value itself. Formatting a
# rounded double instead would depend on how each engine rounds decimal ties.

NOT_AVAILABLE = "n/a"


def _hundredths(x: Column) -> Column:
    return F.floor(F.abs(x) * 100 + 0.5).cast("long")


def _two_decimals(x: Column, sign: Column) -> Column:
    h = _hundredths(x)
    return F.format_string("%s%d.%02d", sign, F.floor(h / 100).cast("long"), h % 100)


def fmt_count(x: Column) -> Column:
    """A count as an integer, or n/a."""
    return F.when(x.isNull(), F.lit(NOT_AVAILABLE)).otherwise(F.format_string("%d", x.cast("long")))


def fmt_fixed2(x: Column, suffix: str = "") -> Column:
    """A ratio with two decimals (halves away from zero), or n/a."""
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat(_two_decimals(x, sign), F.lit(suffix))
    )


def fmt_signed_percent(fraction: Column) -> Column:
    """A relative change as a signed percent with two decimals: 0.125 -> +12.50%."""
    pct = fraction * 100
    sign = F.when(pct < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(fraction.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat(_two_decimals(pct, sign), F.lit("%"))
    )
