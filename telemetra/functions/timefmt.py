"""Time expressions that do not depend on the session time zone.

Jobs may run in sessions with any ``spark.sql.session.timeZone``; window bounds,
hour buckets and rendered text here are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"          # database bound format
MILLI_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"       # record time format on the wire
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts, step_micros: int) -> Column:
    """``ts`` truncated to a multiple of ``step_micros`` since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_text(ts, fmt: str = SECOND_TEXT) -> Column:
    """``ts`` rendered as UTC wall-clock text (any fraction beyond ``fmt`` dropped)."""
    local = _col(ts).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local), fmt)


def parse_utc_text(text, fmt: str = SECOND_TEXT) -> Column:
    """UTC wall-clock text to an instant; NULL when it does not parse."""
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(fmt + "X")),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(fmt + ".SSSX")),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(fmt + ".SSSSSSX")),
    )
