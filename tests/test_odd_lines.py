"""Log reports on lines with repeated keys, keys that differ by case, and numbers where text is usual."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from weekpulse.functions import jsonline as J
from weekpulse.operators import loglines as LL
from weekpulse.sources import eventlog as L

# Made-up lines, each with the event, timestamp and device type that a scan should give.
LINES = [
    ('{"event":1.50,"timestamp":1e3,"device_type":-0}', ("1.50", "1e3", "-0")),
    ('{"event":"a \\":1.50, \\"b\\":2.0","timestamp":":1.5","device_type": -12.340E+5 }', ('a ":1.50, "b":2.0', ":1.5", "-12.340E+5")),
    ('{"event":"5","event":"app_loaded","timestamp":5,"timestamp":6}', ("app_loaded", "6", None)),
    ('{"event":"5","timestamp":"2.50","x":[1.0,{"y":0.10}],"device_type":123456789012345678901234567890}', ("5", "2.50", "123456789012345678901234567890")),
    ('{"Event":"registered","event":"registered","timestamp":null}', ("registered", None, None)),
    ('{"event":"registered","timestamp":"soon","timestamp":"5"}', ("registered", "5", None)),
    ('{"event":"app_loaded","event":"app_loaded","props":{"timestamp":1}}', ("app_loaded", None, None)),
    ('{"event":"registered","timestamp":true}', ("registered", "true", None)),
]
# Made-up lines that are no JSON, and must not become any by the handling of numbers.
BROKEN = ['{1.5:2}', '{"a":01.5}', '{"a":1.}', '{"a":1.5.2}', '{"a":1.5b}', '{"a":\x01x\x01,"b":1.5}', '{"a":-}', '{"a":.5}', '{"a":1.5"b":2}', '{"a":+1.5}']


@pytest.fixture(scope="module")
def lines(spark):
    return lines_frame(spark, [text for text, _ in LINES] + BROKEN)


def test_text_and_numbers_are_kept_as_sent(lines):
    rows = L.scan_events(lines).orderBy("line_id").collect()
    assert [(r.event, r.timestamp, r.device_type) for r in rows] == [want for _, want in LINES]


def test_very_long_text_beside_a_number(spark):
    note = 'a \\" b \\n' * 30_000
    row = L.scan_events(lines_frame(spark, [f'{{"note":"{note}","event":1.0}}'])).first()
    assert row.event == "1.0"


def test_fields_are_counted_once_a_line(lines):
    counts: dict[str, list[int]] = {}
    for text, _ in LINES:
        for key, value in json.loads(text).items():
            found = counts.setdefault(key, [0, 0])
            found[0] += 1
            found[1] += value is None
    got = {r.field: [r.lines, r.null_lines] for r in LL.extra_field_inventory(lines).collect()}
    assert got == counts


def test_reasons_for_unreadable_times(lines):
    got = {r.reason: r.lines for r in LL.timestamp_parse_failures(lines).collect()}
    assert got == {"not_text": 2, "null": 1, "bad_text": 1, "absent": 1}


def test_events_that_are_no_text_are_set_aside(lines):
    reasons = {r.line: r.reason for r in LL.quarantine_reasons(lines).collect()}
    assert reasons == {LINES[0][0]: "no_event"} | dict.fromkeys(BROKEN, "malformed")


def test_string_values(spark):
    texts = ['{"k":"5"}', '{"k":5}', '{"k":5,"k":"6"}', '{"k":"{}"}', '{"k":{}}', '{"k":"true"}', '{"k":true}', '{"k":null}', "{}", '{"k":"s\\u00e9"}']
    value = F.from_json("line", "k STRING")["k"]
    got = lines_frame(spark, texts).select("line_id", J.string_value("line", "k", value).alias("v")).orderBy("line_id").collect()
    assert [r.v for r in got] == ["5", None, "6", "{}", None, "true", None, None, None, "sé"]
