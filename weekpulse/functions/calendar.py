"""UTC calendar columns for event times.

Every function here works on whole seconds since the epoch, so the results are
the same whatever ``spark.sql.session.timeZone`` the session runs with. Weeks run
Monday 00:00:00 to Sunday 23:59:59 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date holding ``ts``."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(unix_day(ts).cast("int"))


def week_monday(ts: Column | str) -> Column:
    """Monday (a DATE) of the Monday-to-Sunday UTC week holding ``ts``.

    1970-01-01 was a Thursday, so ``(day + 3) mod 7`` is the number of days
    since the last Monday.
    """
    d = unix_day(ts)
    return F.date_from_unix_date((d - F.pmod(d + 3, F.lit(7))).cast("int"))


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of the UTC date: 1 is Monday, 7 is Sunday."""
    return (F.pmod(unix_day(ts) + 3, F.lit(7)) + 1).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of the UTC date (not the ISO week-year)."""
    return F.year(utc_date(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53, of the UTC date."""
    return F.weekofyear(utc_date(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month holding ``ts``."""
    return F.trunc(utc_date(ts), "month")


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, as BIGINT."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def weeks_between(later_monday: Column | str, earlier_monday: Column | str) -> Column:
    """Whole weeks between two week Mondays, as INT."""
    return (F.datediff(_col(later_monday), _col(earlier_monday)) / 7).cast("int")
