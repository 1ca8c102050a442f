"""Events in sequence against plain Python, and the plan that keeps one busy account from filling a task."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from weekpulse.operators.sequence import first_at_or_after, ordered_steps

START = datetime(2031, 3, 1, tzinfo=timezone.utc)


def made_up_events(rnd: random.Random) -> list[tuple]:
    """Made-up events of 40 users, crowded in a few days so that steps share days and seconds; user 0 has most."""
    names = ["a", "b", "c", "d", "x"]
    rows = []
    for _ in range(3_000):
        user = rnd.choice([0, 0, 0, None, *range(40)])
        time = START + timedelta(hours=rnd.randrange(0, 120, rnd.choice([1, 5])), seconds=rnd.choice([0, 1, 1800]))
        rows.append((user, rnd.choice(names[: 2 + (user or 0) % 4]), None if rnd.random() < 0.02 else time))
    return rows + rows[:100]


def test_steps_in_order(spark):
    rows, steps = made_up_events(random.Random(8)), ["b", "a", "c", "d"]
    events = spark.createDataFrame(rows, "initiator_id long, event string, time timestamp")
    want = {}
    for user in {u for u, e, t in rows if u is not None and e == "b" and t}:
        reached, since = [], START
        for step in steps:
            times = [t for u, e, t in rows if u == user and e == step and t and since and t >= since]
            since = min(times, default=None)
            reached.append(since and int(since.timestamp()))
        want[user] = tuple(reached)
    got = ordered_steps(events, steps).select("initiator_id", *[F.unix_seconds(s) for s in steps]).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(w[2] is None for w in want.values()) and any(w[3] for w in want.values())


def test_no_task_gets_all_events_of_a_user(spark, small):
    events = spark.read.parquet(f"{small}/app_loads.parquet")
    marks = spark.read.parquet(f"{small}/registrations.parquet").groupBy("initiator_id").agg(F.min("time").alias("since"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        plan = first_at_or_after(marks, events)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Rows are dealt by user alone only after an aggregation by user and day, or of the registrations.
    lines = plan.split("\n")
    dealt = [k for k, line in enumerate(lines) if re.search(r"\+- Exchange hashpartitioning\(initiator_id#\d+L?, \d+\)", line)]
    below = [next(line for line in lines[k + 1 :] if not re.search(r"\) (Filter|Project) ", line)) for k in dealt]
    assert below and all(re.search(r"HashAggregate\(keys=\[initiator_id#\d+L?", line) for line in below)
