"""Rules for single log lines: validity, fields and event times."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame, utc_text
from weekpulse.functions.logtime import parse_log_time, parse_time
from weekpulse.sources import eventlog as L

# Made-up log lines, one of each shape.
KINDS = [
    ('{"event":"app_loaded","initiator_id":1}', "object"),
    (' {"event":"app_loaded"}\t', "object"),
    ("{}", "object"),
    ("", "blank"),
    (" \t ", "blank"),
    ("11", "malformed"),
    ("null", "malformed"),
    ('"text"', "malformed"),
    ("[1, 2]", "malformed"),
    ('{"event":"app_loaded"}}', "malformed"),
    ('{"event":"app_loaded"}]', "malformed"),
    ('{"event":"app_loaded"} tail', "malformed"),
    ('{"a":1}{"b":2}', "malformed"),
    ('{"a":1},{"b":2}', "malformed"),
    ('{"event":"app_loaded","timestamp":"2024-0', "malformed"),
    ('{"event":app_loaded","initiator_id":1}', "malformed"),
    ("<html><body>502 Bad Gateway</body></html>", "malformed"),
    ("{'event':'app_loaded'}", "malformed"),
    ('{"a":NaN}', "malformed"),
    ('{"a":01}', "malformed"),
    ('{"a":1,}', "malformed"),
    ("\r", "malformed"),
]


def test_line_kinds(spark):
    df = lines_frame(spark, [t for t, _ in KINDS])
    got = [r[0] for r in L.classified_lines(df).orderBy("line_id").select(L.KIND).collect()]
    assert got == [k for _, k in KINDS]


def test_numbers_keep_their_text_whatever_follows_them(spark):
    # Made-up lines: numbers that a JSON reader would rewrite, before each character that can end one.
    values = ["1.50,", "-0,", "1e3 ,", "2.10\t,", "-0.0\r,", " 7E+2,", '"at 12:00, 1.50",']
    lines = lines_frame(spark, [f'{{"event":"login","locale":{v}"channel":1.20}}' for v in values])
    got = [tuple(r) for r in L.scan_events(lines).orderBy("line_id").select("locale", "channel").collect()]
    texts = ["1.50", "-0", "1e3", "2.10", "-0.0", "7E+2", "at 12:00, 1.50"]
    assert got == [(t, "1.20") for t in texts]


def test_scan_fields(spark):
    texts = [
        '{"event":"registered","timestamp":1704184636285,"initiator_id":"12","device_type":null}',
        '{"event":5,"initiator_id":12345678901234567890,"client":"web","locale":"de-DE"}',
        '{"Event":"registered","initiator_id":1.0,"client":{"os":"ios"}}',
        '{"event":" Registered ","initiator_id":-3,"channel":"web","client":{"app_version":"1.2","os":"x"}}',
    ]
    rows = L.scan_events(lines_frame(spark, texts)).orderBy("line_id").collect()
    assert [r.event for r in rows] == ["registered", "5", None, " Registered "]
    assert [r.timestamp for r in rows] == ["1704184636285", None, None, None]
    assert [r.initiator_id for r in rows] == [None, None, None, -3]
    assert [r.client for r in rows][1:3] == [None, (None, "ios")]
    assert rows[3].client.app_version == "1.2" and rows[1].locale == "de-DE" and rows[3].channel == "web"


# (text, normalised UTC time, time with hour 12 read as 00)
TIMES = [
    ("2020-02-11T06:21:14.000Z", "2020-11-02 06:21:14", "2020-11-02 06:21:14"),
    ("2023-05-03T08:10:20.987Z", "2023-03-05 08:10:20", "2023-03-05 08:10:20"),
    ("2023-05-03T00:10:20.000Z", "2023-03-05 00:10:20", "2023-03-05 00:10:20"),
    ("2023-05-03T12:10:20.000Z", "2023-03-05 12:10:20", "2023-03-05 00:10:20"),
    ("2023-05-03T15:10:20.000Z", "2023-03-05 15:10:20", "2023-03-05 15:10:20"),
    ("2023-03-17T08:10:20.000Z", None, None),
    ("2023-05-03T08:10:20.000Zx", None, None),
    ("2023-05-03T08:10:20Z", None, None),
    ("2023-05-03T08:10:20.000Z+02:00", None, None),
    ("2023-31-02T08:10:20.000Z", None, None),
    ("2024-29-02T23:59:59.999Z", "2024-02-29 23:59:59", "2024-02-29 23:59:59"),
    ("2023-05-03T24:10:20.000Z", None, None),
    ("2023-05-03T08:60:20.000Z", None, None),
    ("2023-05-03T08:10:60.000Z", None, None),
    ("2023-05-03T08:10:20.000Z\n", None, None),
    ("1704184636285", None, None),
    ("junk", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("noon", [False, True])
def test_log_time(spark, noon):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TIMES)], "i INT, t STRING")
    out = df.select("i", parse_log_time("t", noon_as_midnight=noon).alias("ts")).orderBy("i")
    got = [r[0] for r in out.select(F.when(F.col("ts").isNotNull(), utc_text("ts"))).collect()]
    assert got == [(c if noon else b) for _, b, c in TIMES]


def test_parse_keeps_rows_with_bad_values(spark):
    texts = [
        '{"event":"registered","timestamp":"2020-02-11T06:21:14.000Z","initiator_id":1,"device_type":"mobile"}',
        '{"event":"registered","timestamp":"2020-02-11T06:21:14.000Z","initiator_id":2,"channel":"web","device_type":"x"}',
        '{"event":"app_loaded","timestamp":null,"initiator_id":"guest-1","device_type":"desktop","channel":"c"}',
        '{"event":"app_loaded","initiator_id":3}',
        '{"event":"Registered","timestamp":"2020-02-11T06:21:14.000Z","initiator_id":4}',
        '{"event":"login","timestamp":"2020-02-11T06:21:14.000Z","initiator_id":5}',
        '{"event":"app_loaded","timestamp":"2020-02-11T06:21:14.000Z","initiator_id":6}}',
    ]
    rows = L.parse_events(lines_frame(spark, texts), keep=("line_id",)).orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [1, 2, 3, 4]
    assert [r.target for r in rows] == ["registered", "registered", "app_loaded", "app_loaded"]
    assert [r.channel for r in rows] == ["mobile", "web", None, None]
    assert [r.device_type for r in rows] == [None, None, "desktop", None]
    assert [r.initiator_id for r in rows] == [1, 2, None, 3]
    assert rows[2].time is None and rows[3].time is None


def test_times_in_other_patterns(spark):
    texts = ["2031-08-17 12:45:09", "2031-17-08 12:45:09", "2031-08-17 12:45:09.5", "2031-08-17T12:45:09", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    pattern = "yyyy-MM-dd HH:mm:ss"
    hours = (pattern, pattern.replace("HH", "hh"))
    rows = df.select(*[F.unix_seconds(parse_time("t", p)) for p in hours]).collect()
    expected = int(datetime(2031, 8, 17, 12, 45, 9, tzinfo=timezone.utc).timestamp())
    assert [tuple(r) for r in rows] == [(expected, expected - 12 * 3600)] + [(None, None)] * 4


@pytest.mark.parametrize("pattern", ["yyyy-MM-dd", "yy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:hh:mm:ss", "yyyy-MM-dd HH:mm:ss'Z"])
def test_unusable_time_patterns_are_refused(pattern):
    with pytest.raises(ValueError, match="cannot read times"):
        parse_time("t", pattern)


def test_event_times_equal_the_parse_and_read_no_further_fields(spark):
    # Made-up lines: plain, escaped names, ids that are no JSON integers, odd numbers, and lines that are no event.
    stamp = '"timestamp":"2020-02-11T06:21:14.000Z"'
    texts = [
        f'{{"event":"registered",{stamp},"initiator_id":1,"device_type":"web"}}',
        f' \t{{"event":"app\\u005floaded",{stamp},"initiator_id":2}}',
        f'{{"\\u0065vent":"\\u0072egistered",{stamp},"initiator_id":3}}',
        *[f'{{"event":"app_loaded",{stamp},"initiator_id":{n}}}' for n in ("-0", " -0", "\t-0", "0", "-7", "1.0", "1e3", '"4"', "null", "9" * 30)],
        f'{{"event":"app_loaded",{stamp},"initiator_id":5,"x":0.{"1" * 1200}}}',
        '{"event":"app_loaded","timestamp":1.50,"initiator_id":6}',
        f'{{"event":"login",{stamp},"initiator_id":7,"note":"app_loaded"}}',
        f'{{"event":"app_loaded",{stamp},"initiator_id":8}}}}',
        "app_loaded",
        "",
    ]
    lines = lines_frame(spark, texts)
    times = L.event_times(lines)
    found = sorted(map(tuple, times.collect()), key=str)
    assert found == sorted(map(tuple, L.parse_events(lines).select(*times.columns).collect()), key=str)
    assert len(found) == 15
    assert sorted(r[1] for r in found if r[1] is not None) == [-7, 0, 1, 2, 3, 5, 6]
    assert "device_type" not in times._jdf.queryExecution().executedPlan().toString()
