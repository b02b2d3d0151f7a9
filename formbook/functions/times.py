"""Truncate timestamps to UTC periods. ``date_trunc`` is avoided because it uses the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def epoch_period_index(instant: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_hour_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        epoch_period_index(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def _to_utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        epoch_period_index(instant, SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(instant: ColumnOrName) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(_to_utc_date(instant), "week")


def utc_month_start(instant: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(_to_utc_date(instant), "month")
