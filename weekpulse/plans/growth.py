"""Growth reports over history and the log: weekly user movements, and the next-week rate by locale and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse import catalog
from weekpulse.functions import jsonline as J
from weekpulse.functions.calendar import week_monday
from weekpulse.functions.labels import clean_label
from weekpulse.functions.logtime import parse_log_time
from weekpulse.operators import retention as R
from weekpulse.operators.sequence import ordered_steps
from weekpulse.plans.activity import all_loads
from weekpulse.plans.logreports import LOG_OBJECTS_SQL
from weekpulse.plans.retention import with_parsed_log
from weekpulse.schema import REGISTERED
from weekpulse.sources import eventlog as L
from weekpulse.workspace import new_work_dir, written


def growth_accounting(app_loads: DataFrame) -> DataFrame:
    """Per UTC week from the first to the last with a load: active, new, retained, returning and lapsed users.

    A user is one row per active week before any window runs, so very active
    users cost no more than others. The windows over all weeks see one row per week.
    """
    user_weeks = R.usable(app_loads).select("initiator_id", week_monday("time").alias("week")).distinct()
    before = F.lag("week").over(Window.partitionBy("initiator_id").orderBy("week"))
    in_row = F.datediff("week", "before") == 7
    active = (
        user_weeks.withColumn("before", before)
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("before").isNull()).alias("new_users"),
            F.count_if(in_row).alias("retained_users"),
            F.count_if(~in_row).alias("returning_users"),
        )
    )
    # Each week also stands for the empty weeks up to the next one.
    last_empty = F.date_sub(F.lead("week").over(Window.orderBy("week")), 7)
    weeks = active.withColumn("last_empty", F.coalesce(last_empty, "week")).withColumn(
        "week_start", F.explode(F.expr("sequence(week, last_empty, interval 7 days)"))
    )
    names = ("active_users", "new_users", "retained_users", "returning_users")
    counts = weeks.select(
        "week_start", *[F.when(F.col("week_start") == F.col("week"), F.col(n)).otherwise(F.lit(0)).alias(n) for n in names]
    )
    week_before = F.lag("active_users", 1, 0).over(Window.orderBy("week_start"))
    return counts.withColumn("lapsed_users", week_before - F.col("retained_users"))


def weekly_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Why the number of active users changed from week to week, over stored and logged loads."""
    return growth_accounting(all_loads(spark, root))


def weekly_next_week_rate_trend(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Per registration week over history and log: the next-week rate, and its mean over the trailing weeks.

    Each of the ``weeks`` calendar weeks counts the same in the mean; weeks
    without new users do not count. The window sees one row per week.
    """
    events = with_parsed_log(catalog.registrations(spark, root), catalog.app_loads(spark, root), catalog.log_lines(spark, root))
    rates = R.next_week_rate_by(R.statuses_of(R.firsts_of(events)), F.col("registered_week"), "cohort_week")
    trailing = Window.orderBy(F.unix_date("cohort_week")).rangeBetween(-7 * (weeks - 1), 0)
    exact = F.col("next_week_users") * 100.0 / F.col("registered_users")
    return rates.withColumn("trailing_avg_pct", F.avg(exact).over(trailing))


def next_week_rate_by_locale(spark: SparkSession, root: str) -> DataFrame:
    """The next-week rate over history and log, per locale of the user's first registration line in the log.

    Users registered only in the stored history have no locale. Where lines at
    that first time differ, the smallest locale counts. The log is parsed once,
    into a narrow work table that both sides of the join read.
    """
    text = J.string_value("line", "locale", F.col(f"{L.FIELDS}.locale")).alias("locale_text")
    lines = L.parse_events(catalog.log_lines(spark, root), keep=(text,))
    is_reg = F.col("target") == REGISTERED
    path = new_work_dir(spark, "locales")
    R.usable(lines).select(
        "initiator_id", "time", is_reg.alias("is_reg"), F.when(is_reg, clean_label("locale_text")).alias("locale")
    ).write.parquet(path)
    logged = spark.read.parquet(path)

    stored = R.tagged_events(catalog.registrations(spark, root), catalog.app_loads(spark, root))
    statuses = R.statuses_of(R.firsts_of(stored.unionByName(logged.drop("locale"))))
    first = F.min(F.struct("time", F.col("locale").isNull().alias("missing"), "locale"))
    locales = logged.filter("is_reg").groupBy("initiator_id").agg(first.getField("locale").alias("locale"))
    return R.next_week_rate_by(statuses.join(locales, "initiator_id", "left"), F.col("locale"), "locale")


# What a new user does first, in this order.
ACTIVATION_STEPS = ("registered", "app_loaded", "board_opened", "board_shared")


def activation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per registration week, how many new users registered, then loaded the app, opened a board and shared one.

    New users registered in the log and are not in the stored history. A step counts
    for the week of registration, however much later it came.
    """
    scan = L.scan_events(catalog.log_lines(spark, root), keep=()).filter(F.col("event").isin(*ACTIVATION_STEPS))
    logged = written(R.usable(scan.select("initiator_id", "event", parse_log_time("timestamp").alias("time"))), "actions")
    known = catalog.registrations(spark, root).select("initiator_id").distinct()
    users = ordered_steps(logged, ACTIVATION_STEPS).join(known, "initiator_id", "left_anti")
    names = ("registered_users", "loaded_users", "opened_users", "shared_users")
    return users.groupBy(week_monday("registered").alias("cohort_week")).agg(*(F.count(s).alias(n) for s, n in zip(ACTIVATION_STEPS, names)))


ACTIVATION_FUNNEL_SQL = f"""
WITH {LOG_OBJECTS_SQL}, e AS (
    SELECT initiator_id AS id, event, time FROM timed WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), a AS (
    SELECT id, min(time) AS t FROM e
    WHERE event = 'registered' AND id NOT IN (SELECT initiator_id FROM registrations WHERE initiator_id IS NOT NULL) GROUP BY id
), b AS (
    SELECT a.id, min(time) AS t FROM a JOIN e ON e.id = a.id AND event = 'app_loaded' AND time >= t GROUP BY a.id
), c AS (
    SELECT b.id, min(time) AS t FROM b JOIN e ON e.id = b.id AND event = 'board_opened' AND time >= t GROUP BY b.id
), d AS (
    SELECT DISTINCT c.id FROM c JOIN e ON e.id = c.id AND event = 'board_shared' AND time >= t
)
SELECT CAST(date_trunc('week', a.t) AS DATE) AS cohort_week, count(*) AS registered_users, count(b.id) AS loaded_users,
       count(c.id) AS opened_users, count(d.id) AS shared_users
FROM a LEFT JOIN b USING (id) LEFT JOIN c USING (id) LEFT JOIN d USING (id) GROUP BY ALL
"""

WEEKLY_GROWTH_ACCOUNTING_SQL = f"""
WITH {LOG_OBJECTS_SQL}, l AS (
    SELECT initiator_id, time AT TIME ZONE 'UTC' AS time FROM app_loads
    UNION ALL SELECT initiator_id, time FROM parsed WHERE target = 'app_loaded'
), w AS (
    SELECT DISTINCT initiator_id, CAST(date_trunc('week', time) AS DATE) AS week FROM l
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), firsts AS (
    SELECT initiator_id, min(week) AS first_week FROM w GROUP BY ALL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w
), active AS (
    SELECT w.week, count(*) AS active, count(*) FILTER (w.week = first_week) AS fresh, count(p.week) AS retained
    FROM w JOIN firsts USING (initiator_id)
    LEFT JOIN w p ON p.initiator_id = w.initiator_id AND p.week = w.week - 7 GROUP BY ALL
), lapsed AS (
    SELECT w.week + 7 AS week, count(*) AS lapsed FROM w
    WHERE NOT EXISTS (SELECT 1 FROM w n WHERE n.initiator_id = w.initiator_id AND n.week = w.week + 7) GROUP BY ALL
)
SELECT week_start, coalesce(active, 0)::BIGINT AS active_users, coalesce(fresh, 0)::BIGINT AS new_users,
       coalesce(retained, 0)::BIGINT AS retained_users, coalesce(active - fresh - retained, 0)::BIGINT AS returning_users,
       coalesce(lapsed, 0)::BIGINT AS lapsed_users
FROM calendar LEFT JOIN active ON active.week = week_start LEFT JOIN lapsed ON lapsed.week = week_start
"""

# Per registered user of history and log: the registration week and whether the first load came in the week after it.
_STATUSES_SQL = f"""
{LOG_OBJECTS_SQL}, ev AS (
    SELECT initiator_id, time AT TIME ZONE 'UTC' AS time, TRUE AS is_reg FROM registrations
    UNION ALL SELECT initiator_id, time AT TIME ZONE 'UTC', FALSE FROM app_loads
    UNION ALL SELECT initiator_id, time, target = 'registered' FROM parsed
), users AS (
    SELECT initiator_id, min(time) FILTER (is_reg) AS r, min(time) FILTER (NOT is_reg) AS l
    FROM ev WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL HAVING r IS NOT NULL
), statuses AS (
    SELECT initiator_id, CAST(date_trunc('week', r) AS DATE) AS cohort_week,
           coalesce(CAST(date_trunc('week', l) AS DATE) - CAST(date_trunc('week', r) AS DATE) = 7, FALSE)::INTEGER AS s
    FROM users
)
"""

WEEKLY_NEXT_WEEK_RATE_TREND_SQL = f"""
WITH {_STATUSES_SQL}, c AS (
    SELECT cohort_week, count(*)::BIGINT AS registered_users, sum(s)::BIGINT AS next_week_users FROM statuses GROUP BY ALL
)
SELECT *, (next_week_users * 100 // registered_users)::BIGINT AS next_week_pct,
       (SELECT avg(b.next_week_users * 100.0::DOUBLE / b.registered_users) FROM c b
        WHERE b.cohort_week BETWEEN c.cohort_week - 21 AND c.cohort_week) AS trailing_avg_pct
FROM c
"""

NEXT_WEEK_RATE_BY_LOCALE_SQL = f"""
WITH {_STATUSES_SQL}, lines AS (
    SELECT initiator_id, time,
           CASE WHEN json_type(line, '$.locale') = 'VARCHAR' THEN nullif(lower(trim(locale, ' ' || chr(9))), '') END AS locale
    FROM parsed WHERE target = 'registered' AND initiator_id IS NOT NULL AND time IS NOT NULL
), locales AS (
    SELECT initiator_id, min(locale) AS locale FROM lines
    WHERE time = (SELECT min(time) FROM lines o WHERE o.initiator_id = lines.initiator_id) GROUP BY ALL
)
SELECT locale, count(*)::BIGINT AS registered_users, sum(s)::BIGINT AS next_week_users,
       (sum(s) * 100 // count(*))::BIGINT AS next_week_pct
FROM statuses LEFT JOIN locales USING (initiator_id) GROUP BY locale
"""
