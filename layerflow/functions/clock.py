"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts values or
moves them across daylight-saving gaps. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    unix_micros,
    weekday,
)

from layerflow.functions.basic import ColumnOrName, as_column, integer_divide

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, converting timezone-aware datetimes to UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return integer_divide(as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(_EPOCH) + unix_micros(timestamp) * expr(_MICROSECOND)


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + hours_interval(hour(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(to_date(timestamp), "week")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(timestamp)) + 1
