"""Event time from epoch numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticks a second; timestamps hold microseconds in 64 bits.
_TICKS = {"s": 1, "ms": 1000, "us": 1_000_000}
_UNITS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}


def hour_bucket(time: Column | str, zone: str = "UTC") -> Column:
    """Hour of a timestamp on the clock of ``zone``, as ``yyyy-MM-dd--HH``.

    Worked out from the clock's own date and hour, so the session's time zone doesn't matter.
    """
    shifted = F.unix_seconds(F.from_utc_timestamp(time, zone))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(shifted / 86400).cast("int"))
    return F.concat(day.cast("string"), F.lit("--"), F.lpad(F.floor(F.pmod(shifted, F.lit(86400)) / 3600).cast("string"), 2, "0"))


def event_time(epoch: Column | str, unit: str = "s") -> Column:
    """UTC timestamp from epoch seconds ('s'), milliseconds ('ms') or microseconds ('us').

    NULL for times beyond what a timestamp can hold.
    """
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}, not {unit!r}")
    ticks, last = F.col(epoch) if isinstance(epoch, str) else epoch, ((1 << 63) - 1) // 1_000_000 * _TICKS[unit]
    return F.when(ticks.between(-last, last), _UNITS[unit](ticks))
