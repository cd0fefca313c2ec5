"""Regular time grids given by a frequency code held in a column.

Supported codes: fixed steps ``<n>min``, ``<n>H`` and ``<n>D`` (``n`` optional,
counted from 1970-01-01 00:00), ``W`` (Sundays), ``MS`` (month starts), ``M``
(month ends) and ``Q`` (quarter ends). Calendar points sit at midnight and are
computed from an anchor by month arithmetic, never by repeated addition, so
month ends keep falling on the last day of the month.

Reading a code takes longer than placing a time on its grid. Where many rows share
few codes, work out `step_micros` once per series and pass it as ``step``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.functions.timecols import from_micros, to_micros

FIXED_PATTERN = r"^([0-9]*)(min|T|H|h|D)$"
CALENDAR_CODES = ("W", "MS", "M", "Q")


def _c(x: Column | str) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def step_micros(freq: Column | str) -> Column:
    """Step length in microseconds of a fixed-step code; null for calendar codes."""
    f = _c(freq)
    mult = F.coalesce(F.nullif(F.regexp_extract(f, FIXED_PATTERN, 1), F.lit("")).cast("long"), F.lit(1))
    unit = F.regexp_extract(f, FIXED_PATTERN, 2)
    per = (F.when(unit.isin("min", "T"), F.lit(60_000_000))
           .when(unit.isin("H", "h"), F.lit(3_600_000_000))
           .when(unit == "D", F.lit(86_400_000_000)))
    return F.when(f.rlike(FIXED_PATTERN), mult * per.cast("long"))


def is_supported(freq: Column | str) -> Column:
    """True for the codes this module can place on a grid."""
    f = _c(freq)
    return F.coalesce(f.rlike(FIXED_PATTERN) | f.isin(*CALENDAR_CODES), F.lit(False))


def _midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def floor_to_grid(ds: Column | str, freq: Column | str, step: Column | None = None) -> Column:
    """The grid point of the period that contains ``ds``."""
    t, f = _c(ds), _c(freq)
    step = step_micros(f) if step is None else step
    day = F.to_date(t)
    return (F.when(step.isNotNull(), from_micros(F.floor(to_micros(t) / step).cast("long") * step))
            .when(f == "W", _midnight(F.date_sub(day, F.dayofweek(day) - 1)))
            .when(f == "MS", _midnight(F.trunc(day, "month")))
            .when(f == "M", _midnight(F.last_day(day)))
            .when(f == "Q", _midnight(F.last_day(F.add_months(F.trunc(day, "quarter"), 2)))))


def is_on_grid(ds: Column | str, freq: Column | str) -> Column:
    """True when ``ds`` is itself a point of the grid."""
    return F.coalesce(floor_to_grid(ds, freq) == _c(ds), F.lit(False))


def grid_point(anchor: Column | str, k: Column, freq: Column | str, step: Column | None = None) -> Column:
    """The ``k``-th grid point after ``anchor`` (which must be on the grid)."""
    a, f = _c(anchor), _c(freq)
    step = step_micros(f) if step is None else step
    day = F.to_date(a)
    return (F.when(step.isNotNull(), from_micros(to_micros(a) + k.cast("long") * step))
            .when(f == "W", _midnight(F.date_add(day, (k * 7).cast("int"))))
            .when(f == "MS", _midnight(F.add_months(day, k.cast("int"))))
            .when(f == "M", _midnight(F.last_day(F.add_months(day, k.cast("int")))))
            .when(f == "Q", _midnight(F.last_day(F.add_months(day, (k * 3).cast("int"))))))


def steps_between(first: Column | str, last: Column | str, freq: Column | str, step: Column | None = None) -> Column:
    """Number of grid steps from ``first`` to ``last`` (both on the grid)."""
    a, b, f = _c(first), _c(last), _c(freq)
    step = step_micros(f) if step is None else step
    months = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    return (F.when(step.isNotNull(), F.floor((to_micros(b) - to_micros(a)) / step).cast("long"))
            .when(f == "W", F.floor(F.datediff(F.to_date(b), F.to_date(a)) / 7).cast("long"))
            .when(f.isin("MS", "M"), months.cast("long"))
            .when(f == "Q", F.floor(months / 3).cast("long")))
