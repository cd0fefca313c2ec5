"""Public holiday calendars, expanded from a table of rules for any years.

A rule names a holiday of a country by a fixed date, the n-th weekday of a month, the distance
from Western Easter, a date of the tabular Islamic calendar, or a listed date. Calendars are
column arithmetic on rules joined to years, so new countries and holidays are new rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.operators import features as feat


def _easter(year: Column) -> Column:
    """Western Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ll = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ll) / 451)
    month = F.floor((h + ll - 7 * m + 114) / 31)
    day = ((h + ll - 7 * m + 114) % 31) + 1
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def _islamic_to_date(year: Column, month: Column, day: Column) -> Column:
    """Gregorian date of a tabular Islamic date."""
    unix_day = day + F.ceil(29.5 * (month - 1)) + 354 * (year - 1) + F.floor((3 + 11 * year) / 30) - 492149
    return F.date_add(F.lit("1970-01-01").cast("date"), unix_day.cast("int"))


def _islamic_dates(year: Column, month: Column, day: Column) -> Column:
    """All dates in the Gregorian ``year`` of a day of the Islamic calendar: none, one or two."""
    near = F.floor((year - 622) * 33 / 32).cast("int")
    dates = F.transform(F.sequence(near - 1, near + 2), lambda y: F.when(
        _islamic_to_date(y, month, day) < F.when(month < 12, _islamic_to_date(y, month + 1, F.lit(1))).otherwise(
            _islamic_to_date(y + 1, F.lit(1), F.lit(1))), _islamic_to_date(y, month, day)))
    return F.filter(dates, lambda d: F.year(d) == year)


def _fixed_date(first: Column, day: Column) -> Column:
    """The ``day`` of the month that starts at ``first``; null if the month lacks it."""
    return F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1))


def _nth_weekday(first: Column, weekday: Column, nth: Column) -> Column:
    """The ``nth`` ``weekday`` (1 is Monday) of the month that starts at ``first``, -1 for the last; null if there is none."""
    day = F.pmod(weekday - 1 - F.weekday(first), F.lit(7)) + 1 + 7 * (nth - 1)
    last = F.last_day(first)
    return F.when(nth > 0, _fixed_date(first, day)).otherwise(
        F.date_sub(last, F.pmod(F.weekday(last) - (weekday - 1), F.lit(7))))


def holiday_calendar(country_years: DataFrame, rules: DataFrame) -> DataFrame:
    """``country, ds, holiday`` for every ``(country, year)`` pair given.

    A rule's first and last year bound the year of its date before the ``shift``.
    """
    wanted = country_years.select("country", F.col("year").cast("int").alias("wanted")).distinct()
    # A shift can carry a date over the turn of the year.
    dated = rules.join(wanted, "country").withColumn("year", F.explode(F.sequence(F.col("wanted") - 1, F.col("wanted") + 1)))
    year, kind, first = F.col("year"), F.col("kind"), F.make_date("year", "month", F.lit(1))
    dates = (F.when(kind == "fixed", F.array(_fixed_date(first, F.col("day"))))
             .when(kind == "weekday", F.array(_nth_weekday(first, F.col("weekday"), F.col("nth"))))
             .when(kind == "easter", F.array(_easter(year)))
             .when(kind == "islamic", _islamic_dates(year, F.col("month"), F.col("day")))
             .when((kind == "listed") & (F.year("on_date") == year), F.array("on_date")))
    holds = (year >= F.coalesce("first_year", year)) & (year <= F.coalesce("last_year", year))
    return (dated.where(holds).select("country", "holiday", "wanted", "shift", F.explode(dates).alias("d"))
            .withColumn("d", F.date_add("d", F.coalesce("shift", F.lit(0)))).where(F.year("d") == F.col("wanted"))
            .select("country", F.col("d").cast("timestamp_ntz").alias("ds"), "holiday").distinct())


def series_country_years(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct ``(series_id, country, year)`` of the rows of series with a country."""
    return (rows.select("series_id", F.year("ds").alias("year")).distinct()
            .join(registry.where(F.col("country").isNotNull()).select("series_id", "country"), "series_id"))


def holiday_vocabulary(rows: DataFrame, registry: DataFrame, rules: DataFrame) -> DataFrame:
    """``series_id, country, holiday``: names in its country's calendar over the years of its rows."""
    years = series_country_years(rows, registry)
    calendar = holiday_calendar(years, rules).withColumn("year", F.year("ds"))
    return years.join(calendar, ["country", "year"]).select("series_id", "country", "holiday").distinct()


def attach_holidays(rows: DataFrame, registry: DataFrame, rules: DataFrame, lower_window: int = 0, upper_window: int = 0) -> DataFrame:
    """``series_id, ds, feature, offset, value``: holiday flags of each row, spread over neighbouring rows.

    A holiday fires on rows at midnight of its date (as the model's holiday
    features do); offsets count rows, not days.
    """
    calendar = holiday_calendar(series_country_years(rows, registry), rules).withColumn("_hit", F.lit(1.0))
    flags = (rows.select("series_id", "ds").join(holiday_vocabulary(rows, registry, rules), "series_id")
             .join(calendar, ["country", "ds", "holiday"], "left")
             .select("series_id", "ds", F.col("holiday").alias("event"), F.coalesce("_hit", F.lit(0.0)).alias("flag")))
    return feat.event_windows(flags, lower_window, upper_window)
