"""Next-week rate: a scenario from log to metric, week rules, edge cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import event_line, events_frame, lines_frame
from weekpulse.functions.labels import truncated_pct
from weekpulse.functions.logtime import LOG_TIME_PATTERN
from weekpulse.operators import retention as R
from weekpulse.sources import eventlog as L
from weekpulse.sources.status_csv import read_status_csv, write_status_csv

# Made-up users: (user, registrations, loads), UTC times. 1 March 2023 is a Wednesday.
SCENARIO = [
    (701, ["2023-03-01 09:15:40"], ["2023-03-07 18:02:11"]),  # the Tuesday after: 1
    (702, ["2023-03-04 12:30:05"], ["2023-03-05 08:45:59"]),  # Saturday to Sunday, one week: 0
    (703, ["2023-03-05 23:50:00"], ["2023-03-06 00:10:00"]),  # twenty minutes, but past Monday midnight: 1
    (704, ["2023-06-14 14:00:21"], []),  # never loads: 0
    (705, ["2023-06-14 16:20:00"], ["2023-06-13 10:00:00", "2023-06-20 10:00:00"]),  # first load is before registering: 0
    (706, ["2022-12-28 07:33:12"], ["2023-01-08 21:09:47"]),  # over the turn of the year: 1
    (707, ["2023-05-10 11:11:11", "2023-04-12 11:11:11"], ["2023-04-23 22:59:00"]),  # the earlier registration counts: 1
]


def scenario_lines(spark):
    texts = []
    for uid, regs, loads in SCENARIO:
        texts += [event_line("registered", t, uid) for t in regs]
        texts += [event_line("app_loaded", t, uid, device_type="desktop") for t in loads]
    texts[3:3] = [""]
    texts[10:10] = ["   "]
    return lines_frame(spark, texts)


def _rate(spark, regs, loads, rule=R.ADJACENT):
    r = R.next_week_rate(events_frame(spark, regs), events_frame(spark, loads), rule).first()
    return r.registered_users, r.next_week_users, r.next_week_pct


# (registration, first load, adjacent, year_week)
WEEK_CASES = [
    ("2030-05-14 12:00:00", "2030-05-24 12:00:00", 1, 1),
    ("2030-05-14 12:00:00", "2030-05-19 23:00:00", 0, 0),
    ("2030-05-14 12:00:00", "2030-05-27 12:00:00", 0, 0),
    ("2024-12-29 12:00:00", "2025-01-01 12:00:00", 1, 1),
    ("2019-12-30 12:00:00", "2020-01-06 12:00:00", 1, 0),
    ("2020-12-21 12:00:00", "2021-01-01 12:00:00", 1, 0),
    ("2021-01-01 12:00:00", "2021-01-04 12:00:00", 1, 0),
    ("2020-12-21 12:00:00", "2021-01-04 12:00:00", 0, 1),
    ("2020-12-31 12:00:00", "2021-01-11 12:00:00", 0, 1),
    ("2018-12-24 12:00:00", "2021-01-04 12:00:00", 0, 1),
    ("2019-12-30 12:00:00", "2019-01-07 12:00:00", 0, 1),
    ("2024-01-07 23:59:59", "2024-01-08 00:00:00", 1, 1),
]


@pytest.mark.parametrize("reg,load,adjacent,year_week", WEEK_CASES)
def test_week_rules(spark, reg, load, adjacent, year_week):
    assert _rate(spark, [(1, reg)], [(1, load)])[1] == adjacent
    assert _rate(spark, [(1, reg)], [(1, load)], R.YEAR_WEEK)[1] == year_week


def test_edge_cases(spark):
    regs = [(1, "2024-01-01 10:00:00"), (2, "2024-01-01 10:00:00"), (3, "2024-01-02 10:00:00"),
            (4, "2024-01-03 10:00:00"), (None, "2024-01-01 10:00:00"), (5, None)]
    loads = [
        (2, "2024-01-02 10:00:00"), (2, "2024-01-09 10:00:00"),  # same week first: 0
        (3, "2023-12-20 10:00:00"), (3, "2024-01-09 10:00:00"),  # load before registration first: 0
        (4, "2024-01-10 10:00:00"),  # next week: 1
        (9, "2024-01-08 10:00:00"),  # no registration: ignored
        (None, "2024-01-08 10:00:00"), (1, None),
    ]
    assert _rate(spark, regs, loads) == (4, 1, 25)
    assert _rate(spark, [], loads) == (0, 0, None)


def test_laws(spark):
    regs = [(i, f"2024-01-0{1 + i % 7} 0{i % 10}:00:00") for i in range(40)]
    loads = [(i, f"2024-01-{8 + i % 9:02d} 10:00:00") for i in range(0, 40, 3)] + [(i, "2024-01-02 00:00:00") for i in range(0, 40, 5)]
    base = _rate(spark, regs, loads)
    assert _rate(spark, list(reversed(regs)), loads[::-1]) == base
    assert _rate(spark, regs * 3, loads * 2) == base
    assert _rate(spark, regs, loads + [(1000 + i, "2024-01-09 00:00:00") for i in range(50)]) == base
    r = R.next_week_rate(events_frame(spark, regs).repartition(7), events_frame(spark, loads).repartition(3)).first()
    assert (r.registered_users, r.next_week_users, r.next_week_pct) == base


def test_truncated_percentage(spark):
    df = spark.createDataFrame([(3, 8), (29, 100), (2, 3), (0, 0), (0, 5), (7, 7)], "p BIGINT, w BIGINT")
    assert [r[0] for r in df.select(truncated_pct("p", "w")).collect()] == [37, 29, 66, None, 0, 100]


def test_first_label_picks_earliest_then_smallest(spark):
    regs = spark.createDataFrame(
        [(1, "2024-01-02 00:00:00", "Web"), (1, "2024-01-01 00:00:00", " Mobile"), (1, "2024-01-01 00:00:00", None),
         (1, "2024-01-01 00:00:00", "desktop"), (2, "2024-01-01 00:00:00", ""), (2, "2024-01-01 00:00:00", None)],
        "initiator_id BIGINT, time STRING, channel STRING",
    ).withColumn("time", F.to_timestamp(F.concat("time", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX"))
    loads = events_frame(spark, [(1, "2024-01-05 00:00:00")]).withColumn("device_type", F.lit(" TABLET"))
    users = {r.initiator_id: r for r in R.first_events(regs, loads, with_labels=True).collect()}
    assert users[1].first_channel == "desktop" and users[1].first_device == "tablet"
    assert users[2].first_channel is None and users[2].first_device is None


def test_status_flags_scenario(spark, workdir):
    # Made-up flags: quoted event and time, integer status.
    flags = spark.createDataFrame(
        [("'app_loaded'", "'2023-02-09 17:40:03'", 0), ("registered", "'2023-04-30 00:00:00'", 1),
         (None, "'2023-01-19 05:12:58'", 1), ("'registered'", None, None), ("'app_loaded'", "'2022-07-07 07:07:07'", 1)],
        "event STRING, time STRING, app_loaded_status INT",
    )
    path = workdir("csv")
    write_status_csv(flags, path)
    back = read_status_csv(spark, path)
    assert dict(back.dtypes) == {"event": "string", "time": "string", "app_loaded_status": "int"}
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, flags.collect()), key=str)
    pct = truncated_pct

    counts = back.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("app_loaded_status") == 1).alias("f"))
    assert counts.select("t", "f", pct("f", "t")).first() == (5, 3, 60)


def test_noon_reading_keeps_the_rate(spark):
    texts = [l for l in scenario_lines(spark).select("line").toPandas()["line"]]
    texts += [event_line("registered", "2024-03-04 12:30:00", 77), event_line("app_loaded", "2024-03-11 12:10:00", 77)]
    lines = lines_frame(spark, texts)
    rates = []
    for noon in (False, True):
        parsed = L.parse_events(lines, time_format=LOG_TIME_PATTERN.replace("HH", "hh") if noon else LOG_TIME_PATTERN)
        regs = parsed.filter(F.col("target") == "registered")
        loads = parsed.filter(F.col("target") == "app_loaded")
        rates.append(tuple(R.next_week_rate(regs, loads).first()))
    assert rates[0] == rates[1] == (8, 5, 62)


def test_sessions_across_day_cuts(spark):
    from weekpulse.operators.activity import load_sessions

    loads = events_frame(
        spark,
        [(1, "2024-01-01 23:50:00"), (1, "2024-01-02 00:10:00"), (1, "2024-01-02 00:40:00"),  # one session over midnight
         (1, "2024-01-02 01:11:00"),  # 31 minutes later: new session
         (1, "2024-01-02 23:59:00"), (1, "2024-01-03 00:29:00"), (1, "2024-01-03 00:29:00"),  # midnight, exactly 30 min
         (1, "2024-01-05 10:00:00"),
         (2, "2024-01-02 00:00:00"), (2, "2024-01-02 00:00:00"), (2, None), (None, "2024-01-02 00:00:00")],
    )
    got = sorted((r.initiator_id, r.loads) for r in load_sessions(loads).collect())
    assert got == [(1, 1), (1, 1), (1, 3), (1, 3), (2, 2)]
    # the same sessions whatever the cut width
    hourly = sorted((r.initiator_id, r.loads) for r in load_sessions(loads, split_seconds=3600).collect())
    assert hourly == got
