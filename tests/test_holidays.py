import datetime as dt

from tidecast.operators import holidays as hol
from tidecast.sources.tables import HOLIDAY_RULES


def _dates(spark, years, **rule):
    """Dates of one made-up rule in the given years."""
    names = [c.split()[0] for c in HOLIDAY_RULES.split(", ")]
    row = {"rule_id": 1, "country": "XX", "holiday": "Test Day", **rule}
    rules = spark.createDataFrame([tuple(row.get(n) for n in names)], HOLIDAY_RULES)
    wanted = spark.createDataFrame([("XX", y) for y in years] + [("YY", 2024)], "country string, year int")
    return sorted(r.ds.date().isoformat() for r in hol.holiday_calendar(wanted, rules).collect())


def test_fixed_dates(spark):
    assert _dates(spark, range(2019, 2025), kind="fixed", month=2, day=29) == ["2020-02-29", "2024-02-29"]
    assert _dates(spark, range(2019, 2025), kind="fixed", month=5, day=1, first_year=2021, last_year=2022) == ["2021-05-01", "2022-05-01"]
    # The shifted date belongs to the next year.
    assert _dates(spark, [2023], kind="fixed", month=12, day=31, shift=1) == ["2023-01-01"]


def test_weekdays(spark):
    assert _dates(spark, [2024], kind="weekday", month=11, weekday=4, nth=4) == ["2024-11-28"]
    assert _dates(spark, [2024], kind="weekday", month=5, weekday=1, nth=-1, shift=1) == ["2024-05-28"]
    assert _dates(spark, [2023, 2024], kind="weekday", month=2, weekday=4, nth=5) == ["2024-02-29"]


def test_easter_and_listed_dates(spark):
    assert _dates(spark, [2019, 2024, 2038], kind="easter", shift=-2) == ["2019-04-19", "2024-03-29", "2038-04-23"]
    assert _dates(spark, [2023, 2024], kind="listed", on_date=dt.date(2024, 11, 1)) == ["2024-11-01"]
    assert _dates(spark, [2023], kind="listed", on_date=dt.date(2024, 11, 1)) == []


def test_islamic_dates_follow_the_months_one_by_one(spark):
    # Odd months have 30 days, even ones 29, the last has 30 in 11 of 30 years.
    starts, day = {}, dt.date(622, 7, 19)
    for year in range(1, 1460):
        for month in range(1, 13):
            length = 30 if month % 2 or month == 12 and (11 * year + 14) % 30 < 11 else 29
            starts[year, month] = day, length
            day += dt.timedelta(length)
    for month, nth in ((1, 1), (9, 30), (10, 1), (12, 30), (2, 30)):
        expected = [first + dt.timedelta(nth - 1) for (_, m), (first, length) in starts.items() if m == month and nth <= length]
        expected = sorted(d.isoformat() for d in expected if 2000 <= d.year <= 2030)
        assert _dates(spark, range(2000, 2031), kind="islamic", month=month, day=nth) == expected


def test_every_country_with_series_has_holidays(spark, small_dir):
    from tidecast import jobs
    from tidecast.sources.tables import Tables
    countries = {r.country for r in Tables(spark, small_dir).series_registry.where("country is not null").select("country").distinct().collect()}
    assert {r.country for r in jobs.holiday_calendar(spark, small_dir).select("country").distinct().collect()} == countries
