"""Event-time helpers: epoch conversions and window bounds as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC ``timestamp``."""
    return F.timestamp_millis(_col(ms))


def as_utc(ts: Column | str) -> Column:
    """A local wall-time ``timestamp_ntz`` read as UTC, giving ``timestamp``.

    Watermarks and time windows on streams need ``timestamp``. The zone is
    spelled out, since a plain cast would take the session's, with its gaps
    and repeated hours.
    """
    return F.concat(_col(ts).cast("string"), F.lit("Z")).cast("timestamp")


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a ``timestamp``, as ``bigint``."""
    return F.unix_micros(_col(ts))


def duration_us(text: str) -> int:
    """Parse ``"10 seconds"``, ``"2 minutes"``, ``"1 hour"``, ``"500 ms"`` and
    similar into microseconds (plain integers count as seconds)."""
    units = {
        "us": 1, "microsecond": 1, "microseconds": 1,
        "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
        "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
        "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
        "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
        "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
    }
    parts = str(text).strip().split()
    if len(parts) == 1:
        return int(float(parts[0]) * 1_000_000)
    amount, unit = parts
    return int(float(amount) * units[unit.lower()])
