"""Events in sequence: what a user does at or after a given time.

One account can make a tenth of all events. So nothing here brings all events of a
user together: they are first reduced to one row per user and day, and single events
are compared only within a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.calendar import unix_day
from weekpulse.operators.retention import usable
from weekpulse.workspace import written


def first_at_or_after(marks: DataFrame, events: DataFrame) -> DataFrame:
    """initiator_id and ``time``, the user's earliest event at or after ``since``; users without one are missing.

    ``marks`` has one row per user: initiator_id and since. The earliest day whose last
    event is not before ``since`` holds the event looked for. It is the first one of that day,
    unless ``since`` falls between that day's events.
    """
    times = usable(events).select("initiator_id", "time", unix_day("time").alias("day"))
    days = times.groupBy("initiator_id", "day").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    reached = days.join(marks, "initiator_id").filter("last >= since")
    found = reached.groupBy("initiator_id", "since").agg(F.min("first").alias("time"))
    split = found.filter("time < since").select("initiator_id", "since", unix_day("since").alias("day"))
    within = times.join(split, ["initiator_id", "day"]).filter("time >= since").groupBy("initiator_id").agg(F.min("time").alias("time"))
    return found.filter("time >= since").select("initiator_id", "time").union(within)


def ordered_steps(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """When each user reached each step, as a column per step, named like it.

    ``events`` has initiator_id, event and time. A user reaches the first step at its
    earliest event of that name, and each further one at the earliest event of its name
    at or after the step before. Steps not reached, and all after them, are NULL. Repeated
    events and their order change nothing; events without an id or a time do not count.
    """
    users = usable(events.filter(F.col("event") == steps[0])).groupBy("initiator_id").agg(F.min("time").alias(steps[0]))
    users = written(users, "steps")
    for before, step in zip(steps, steps[1:]):
        marks = users.filter(F.col(before).isNotNull()).select("initiator_id", F.col(before).alias("since"))
        reached = first_at_or_after(marks, events.filter(F.col("event") == step)).withColumnRenamed("time", step)
        users = written(users.join(reached, "initiator_id", "left"), "steps")
    return users
