"""Reading the event log's timestamp text.

Collectors write event times as year-**day-month** text with milliseconds and a
literal ``Z``, in the pattern below. ``2020-02-11T06:21:14.000Z`` is
2 November 2020, 06:21:14 UTC. Other logs can name their own pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log's time pattern, in Spark datetime-pattern notation.
LOG_TIME_PATTERN = "yyyy-dd-MM'T'HH:mm:ss.SSS'Z'"

# What each pattern field may look like. With hh, the hour 12 is read as 00.
_HOUR = "(?:[01][0-9]|2[0-3])"
_FIELDS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": _HOUR,
    "hh": _HOUR,
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
}
_TOKEN = re.compile(r"(?P<field>([A-Za-z])\2*)|'(?P<quoted>[^']+)'|(?P<mark>[^A-Za-z'])")


def _layout(pattern: str) -> tuple[str, dict[str, int]]:
    """The exact text shape of a pattern, and the 1-based position of each field."""
    shape, places, at, read = "", {}, 1, 0
    for token in _TOKEN.finditer(pattern):
        name = token["field"]
        if token.start() != read or (name and (name not in _FIELDS or name in places)):
            break
        if name:
            places[name] = at
        text = name or token["quoted"] or token["mark"]
        shape += _FIELDS[name] if name else re.escape(text)
        at, read = at + len(text), token.end()
    hours = ("HH" in places) + ("hh" in places)
    if read != len(pattern) or hours != 1 or not {"yyyy", "MM", "dd", "mm", "ss"} <= set(places):
        raise ValueError(f"cannot read times by {pattern!r}; it needs each of yyyy, MM, dd, HH or hh, mm and ss once")
    return rf"^{shape}\z", places


def parse_time(text: Column | str, pattern: str = LOG_TIME_PATTERN) -> Column:
    """UTC timestamp, in whole seconds, of text in the given pattern.

    A pattern has ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, perhaps
    ``SSS``, and other characters, letters among them in single quotes. Text that
    is not exactly of this shape, or names an impossible date, gives NULL; so do
    NULL and non-text values, which callers pass in as their JSON text.
    Milliseconds are dropped, not rounded.

    ``hh`` in place of ``HH`` reads a 12-hour clock without AM/PM: the hour 12
    becomes 00 of the same day. Other hours, and every date, are unchanged.
    """
    t = F.col(text) if isinstance(text, str) else text
    shape, places = _layout(pattern)

    def digits(name: str) -> Column:
        return F.substring(t, places[name], len(name))

    def part(name: str) -> Column:
        return digits(name).cast("int")

    hour = part("HH") if "HH" in places else F.when(part("hh") == 12, F.lit(0)).otherwise(part("hh"))
    # Whole days and seconds, since making a timestamp from its parts computes seconds as decimals.
    day = F.unix_date(F.concat_ws("-", digits("yyyy"), digits("MM"), digits("dd")).try_cast("date")).cast("long")
    return F.when(t.rlike(shape), F.timestamp_seconds(day * 86_400 + hour * 3600 + part("mm") * 60 + part("ss")))


def parse_log_time(text: Column | str, noon_as_midnight: bool = False) -> Column:
    """``parse_time`` by the log's own pattern; with ``noon_as_midnight``, on a 12-hour clock."""
    return parse_time(text, LOG_TIME_PATTERN.replace("HH", "hh") if noon_as_midnight else LOG_TIME_PATTERN)


def log_time_is_valid(text: Column | str) -> Column:
    """True when ``text`` reads as a log time under ``parse_log_time``."""
    return parse_log_time(text).isNotNull()
