"""Column expressions for zone-less time: parsing, epoch arithmetic, grids.

Everything here is a plain ``Column`` built from Spark SQL functions, so it runs
inside whole-stage code generation. Callers run with the session time zone set
to UTC (see :func:`tidecast.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000

# Accepted observation-time texts, after trimming outer white space:
# yyyy-MM-dd, yyyyMMdd, or yyyy-MM-dd then a space or T then HH:mm:ss with an
# optional fraction of one to six digits.
DATE_COMPACT = r"^\d{8}$"
DATE_MAYBE_TIME = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?$"
# The same date-time followed by a zone designator: Z or +hh:mm / -hh:mm.
DATE_TIME_ZONED = (r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
                   r"(?:Z|[+-]\d{2}:\d{2})$")


def epoch() -> Column:
    """1970-01-01 00:00 as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch(), ts if isinstance(ts, Column) else F.col(ts))


def from_micros(us: Column) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, epoch())


def days_since_epoch(ts: Column | str) -> Column:
    """Fractional days since 1970-01-01 00:00, as the Fourier terms use."""
    return to_micros(ts).cast("double") / float(US_PER_DAY)


def trimmed(text: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.btrim(text if isinstance(text, Column) else F.col(text), F.lit(" \t\n\r\f\x0b"))


def parse_ds_text(text: Column | str) -> Column:
    """Parse an observation-time text into ``timestamp_ntz``.

    Null when the text is null, blank, carries a zone, is not one of the
    accepted forms, or names no real calendar time (such as 30 February or
    second 60). Eight digits are a compact date, never an epoch. The shape is
    checked with a regular expression; the cast then rejects impossible dates
    and times.
    """
    t = trimmed(text)
    dashed = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(t.rlike(DATE_MAYBE_TIME), t).when(t.rlike(DATE_COMPACT), dashed).try_cast("timestamp_ntz")


def is_zoned_text(text: Column | str) -> Column:
    """True when the text is an accepted date-time followed by a zone designator."""
    t = trimmed(text)
    return t.rlike(DATE_TIME_ZONED)


def finite_or_null(x: Column | str) -> Column:
    """The value, or null when it is null, NaN, +inf or -inf."""
    c = x if isinstance(x, Column) else F.col(x)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
