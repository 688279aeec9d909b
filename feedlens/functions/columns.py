"""Scalar column helpers.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# xxhash64 in Spark chains its inputs: each column is hashed with the previous
# hash as its seed, starting from 42.  This constant hashes to 0 under seed 42,
# so xxhash64(lit(SEED_ZERO_PREFIX), x) is the seed-0 xxHash64 of x.
SEED_ZERO_PREFIX = -365884300664092260


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(ts: str | Column = "time") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def monday(day: str | Column) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.trunc(col(day), "week")


def is_view(action: str | Column = "action") -> Column:
    """Exact spelling only: 'View' or 'view ' is not a view."""
    return col(action) == F.lit("view")


def is_like(action: str | Column = "action") -> Column:
    return col(action) == F.lit("like")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100, NULL when previous is 0 or NULL."""
    c, p = col(current).cast("double"), col(previous).cast("double")
    return F.try_divide(c - p, p) * F.lit(100.0)


def unsigned_xxhash64_mod(value: str | Column, modulus: int) -> Column:
    """Seed-0 xxHash64 of a bigint's 8-byte little-endian encoding, read as an
    unsigned 64-bit integer, modulo ``modulus``."""
    h = F.xxhash64(F.lit(SEED_ZERO_PREFIX), col(value).cast("bigint"))
    wrap = (2**64) % modulus  # what the unsigned reading adds to a negative hash
    base = F.pmod(h, F.lit(modulus).cast("bigint"))
    return F.pmod(
        base + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(modulus)
    ).cast("int")


def seconds_of_day(ts: str | Column = "time") -> Column:
    """Seconds since midnight of a wall-clock timestamp, independent of time zones."""
    t = col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t).cast("int")


def epoch_seconds(ts: str | Column = "time") -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp read as UTC."""
    t = col(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + seconds_of_day(t)


def as_instant(ts: str | Column = "time") -> Column:
    """The wall-clock timestamp as a TIMESTAMP instant, reading it as UTC.

    Watermarks need TIMESTAMP; this keeps them independent of the session zone."""
    return F.timestamp_seconds(epoch_seconds(ts))


def window_start(ts: str | Column, width_seconds: int) -> Column:
    """Start of the tumbling window of ``width_seconds`` holding ``ts``, aligned to midnight."""
    t = col(ts)
    offset = F.floor(seconds_of_day(t) / F.lit(width_seconds)) * F.lit(width_seconds)
    return F.timestamp_add("SECOND", offset, F.to_date(t).cast("timestamp_ntz"))
