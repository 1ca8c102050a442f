"""Retention reports over a table folder (see ``weekpulse.catalog``).

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse import catalog
from weekpulse.functions.calendar import iso_week, utc_year, weeks_between, whole_seconds_between
from weekpulse.functions.labels import truncated_pct
from weekpulse.operators import retention as R
from weekpulse.plans.logreports import LOG_OBJECTS_SQL
from weekpulse.schema import REGISTERED
from weekpulse.sources import eventlog as L

NEXT_WEEK_RATE_SQL = """
WITH ev AS (
    SELECT initiator_id, time, TRUE AS is_reg FROM registrations
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
    UNION ALL
    SELECT initiator_id, time, FALSE FROM app_loads
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), users AS (
    SELECT initiator_id,
           min(CASE WHEN is_reg THEN time END) AS r,
           min(CASE WHEN NOT is_reg THEN time END) AS l
    FROM ev GROUP BY initiator_id
    HAVING min(CASE WHEN is_reg THEN time END) IS NOT NULL
), flagged AS (
    SELECT CASE WHEN date_diff('day',
                    CAST(date_trunc('week', l AT TIME ZONE 'UTC') AS DATE),
                    CAST(date_trunc('week', r AT TIME ZONE 'UTC') AS DATE)) = -7
                THEN 1 ELSE 0 END AS s
    FROM users
)
SELECT CAST(count(*) AS BIGINT) AS registered_users,
       CAST(coalesce(sum(s), 0) AS BIGINT) AS next_week_users,
       CAST(CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(s), 0) * 100 // count(*) END AS BIGINT)
           AS next_week_pct
FROM flagged
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return catalog.registrations(spark, root), catalog.app_loads(spark, root)


def with_parsed_log(registrations: DataFrame, app_loads: DataFrame, lines: DataFrame) -> DataFrame:
    """History tables and the events parsed from ``lines``, as one tagged event frame.

    Only ``initiator_id``, ``time`` and the side are kept, which is all the
    rate needs; Catalyst prunes the other fields out of the parse. The log
    enters the plan once, so each line is parsed once for both sides.
    """
    parsed = L.parse_events(lines).select(
        "initiator_id", "time", (F.col("target") == REGISTERED).alias("is_reg")
    )
    return R.tagged_events(registrations, app_loads).unionByName(parsed)


def next_week_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of registered users whose first load is in the week after their first registration."""
    return R.next_week_rate(*_tables(spark, root))


def next_week_rate_year_week(spark: SparkSession, root: str) -> DataFrame:
    """The next-week rate under the legacy calendar-year and ISO-week comparison."""
    return R.next_week_rate(*_tables(spark, root), rule=R.YEAR_WEEK)


def first_pair_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Registered users with their earliest registration and earliest load."""
    return R.first_pair_per_user(*_tables(spark, root))


def user_next_week_status(spark: SparkSession, root: str) -> DataFrame:
    """Per registered user: week Mondays of first registration and load, and the status flag."""
    return R.user_next_week_status(*_tables(spark, root))


def next_week_rate_by_cohort_week(spark: SparkSession, root: str) -> DataFrame:
    """The rate per registration week."""
    statuses = R.user_next_week_status(*_tables(spark, root))
    return R.next_week_rate_by(statuses, F.col("registered_week"), "cohort_week")


def next_week_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """The rate per cleaned channel of the first registration."""
    statuses = R.user_next_week_status(*_tables(spark, root), with_labels=True)
    return R.next_week_rate_by(statuses, F.col("first_channel"), "channel")


def next_week_rate_by_first_device(spark: SparkSession, root: str) -> DataFrame:
    """The rate per cleaned device type of the first load."""
    statuses = R.user_next_week_status(*_tables(spark, root), with_labels=True)
    return R.next_week_rate_by(statuses, F.col("first_device"), "first_device")


def first_load_week_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Registered users by how many weeks after registration their first load came (NULL: never)."""
    statuses = R.user_next_week_status(*_tables(spark, root))
    offset = weeks_between(F.col("first_load_week"), F.col("registered_week")).alias("week_offset")
    return statuses.groupBy(offset).agg(F.count(F.lit(1)).alias("users"))


def users_without_load(spark: SparkSession, root: str) -> DataFrame:
    """Registered users with no usable load at all."""
    users = R.first_events(*_tables(spark, root))
    return users.filter(F.col("first_registered").isNotNull() & F.col("first_loaded").isNull()).select(
        "initiator_id", "first_registered"
    )


def loads_before_registration(spark: SparkSession, root: str) -> DataFrame:
    """Registered users whose first load came strictly before their first registration."""
    users = R.first_pair_per_user(*_tables(spark, root))
    return users.filter(F.col("first_loaded") < F.col("first_registered")).select(
        "initiator_id",
        "first_registered",
        "first_loaded",
        whole_seconds_between("first_registered", "first_loaded").alias("lead_seconds"),
    )


def event_year(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year (UTC) of every app load."""
    return catalog.app_loads(spark, root).select("initiator_id", "time", utc_year("time").alias("year"))


def event_iso_week(spark: SparkSession, root: str) -> DataFrame:
    """ISO-8601 week number (UTC) of every app load."""
    return catalog.app_loads(spark, root).select("initiator_id", "time", iso_week("time").alias("iso_week"))


def join_side_projection(spark: SparkSession, root: str) -> DataFrame:
    """Registrations prepared for joining: suffixed columns plus calendar year and ISO week."""
    regs = catalog.registrations(spark, root)
    return regs.select(
        F.col("event").alias("event_registered"),
        F.col("initiator_id").alias("initiator_id_registered"),
        F.col("time").alias("time_registered"),
        utc_year("time").alias("year_registered"),
        iso_week("time").alias("week_registered"),
    )


def next_week_rate_all_history(spark: SparkSession, root: str) -> DataFrame:
    """The next-week rate over the history tables together with the parsed log."""
    return R.next_week_rate_of(with_parsed_log(*_tables(spark, root), catalog.log_lines(spark, root)))


def next_week_rate_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The rate as it stood at ``as_of``: history plus only the log lines landed by then.

    ``as_of`` defaults to the last landing time, which gives the rate over all
    history and the whole log.
    """
    lines = catalog.log_lines(spark, root)
    cutoff = F.lit(as_of).cast("timestamp") if as_of is not None else lines.agg(F.max("landed_at")).scalar()
    landed = lines.filter(F.col("landed_at") <= cutoff)
    return R.next_week_rate_of(with_parsed_log(*_tables(spark, root), landed)).select(cutoff.alias("as_of"), "*")


NEXT_WEEK_RATE_YEAR_WEEK_SQL = """
WITH ev AS (
    SELECT initiator_id, time, TRUE AS is_reg FROM registrations
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
    UNION ALL
    SELECT initiator_id, time, FALSE FROM app_loads
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), users AS (
    SELECT min(CASE WHEN is_reg THEN time END) AT TIME ZONE 'UTC' AS r,
           min(CASE WHEN NOT is_reg THEN time END) AT TIME ZONE 'UTC' AS l
    FROM ev GROUP BY initiator_id HAVING min(CASE WHEN is_reg THEN time END) IS NOT NULL
), d AS (
    SELECT year(l) - year(r) AS dy, weekofyear(l) - weekofyear(r) AS dw FROM users
)
SELECT count(*)::BIGINT AS registered_users,
       count(*) FILTER (WHERE (dy = 0 AND dw = 1) OR (dy = 1 AND dw = -52) OR dw = -51)::BIGINT AS next_week_users,
       CASE WHEN count(*) = 0 THEN NULL ELSE
           count(*) FILTER (WHERE (dy = 0 AND dw = 1) OR (dy = 1 AND dw = -52) OR dw = -51) * 100 // count(*)
       END::BIGINT AS next_week_pct
FROM d
"""

# DuckDB: per registered user, first registration and first load and their week Mondays.
USER_NEXT_WEEK_STATUS_SQL = """
WITH ev AS (
    SELECT initiator_id, time, TRUE AS is_reg FROM registrations
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
    UNION ALL
    SELECT initiator_id, time, FALSE FROM app_loads
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), users AS (
    SELECT initiator_id, min(CASE WHEN is_reg THEN time END) AS first_registered,
           min(CASE WHEN NOT is_reg THEN time END) AS first_loaded
    FROM ev GROUP BY initiator_id HAVING min(CASE WHEN is_reg THEN time END) IS NOT NULL
), weeks AS (
    SELECT *, CAST(date_trunc('week', first_registered AT TIME ZONE 'UTC') AS DATE) AS registered_week,
              CAST(date_trunc('week', first_loaded AT TIME ZONE 'UTC') AS DATE) AS first_load_week
    FROM users
)
SELECT initiator_id, first_registered, first_loaded, registered_week, first_load_week,
       CASE WHEN date_diff('day', registered_week, first_load_week) = 7 THEN 1 ELSE 0 END::INTEGER AS app_loaded_status
FROM weeks
"""

FIRST_PAIR_PER_USER_SQL = f"""
SELECT initiator_id, first_registered, first_loaded FROM ({USER_NEXT_WEEK_STATUS_SQL})
"""

NEXT_WEEK_RATE_BY_COHORT_WEEK_SQL = f"""
SELECT registered_week AS cohort_week, count(*)::BIGINT AS registered_users,
       sum(app_loaded_status)::BIGINT AS next_week_users,
       (sum(app_loaded_status) * 100 // count(*))::BIGINT AS next_week_pct
FROM ({USER_NEXT_WEEK_STATUS_SQL}) GROUP BY registered_week
"""

FIRST_LOAD_WEEK_OFFSETS_SQL = f"""
SELECT (date_diff('day', registered_week, first_load_week) // 7)::INTEGER AS week_offset, count(*)::BIGINT AS users
FROM ({USER_NEXT_WEEK_STATUS_SQL}) GROUP BY ALL
"""

USERS_WITHOUT_LOAD_SQL = f"""
SELECT initiator_id, first_registered FROM ({USER_NEXT_WEEK_STATUS_SQL}) WHERE first_loaded IS NULL
"""

LOADS_BEFORE_REGISTRATION_SQL = f"""
SELECT initiator_id, first_registered, first_loaded,
       (epoch(first_registered) - epoch(first_loaded))::BIGINT AS lead_seconds
FROM ({USER_NEXT_WEEK_STATUS_SQL}) WHERE first_loaded < first_registered
"""

# DuckDB: cleaned label of the rows at a user's first time on one side.
_FIRST_LABEL_SQL = """
WITH rows AS (
    SELECT initiator_id, time, nullif(lower(trim({label}, ' ' || chr(9))), '') AS label FROM {table}
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), firsts AS (SELECT initiator_id, min(time) AS t FROM rows GROUP BY ALL)
SELECT f.initiator_id, min(r.label) AS label FROM firsts f
JOIN rows r ON r.initiator_id = f.initiator_id AND r.time = f.t GROUP BY ALL
"""

NEXT_WEEK_RATE_BY_CHANNEL_SQL = f"""
WITH s AS ({USER_NEXT_WEEK_STATUS_SQL}), c AS ({_FIRST_LABEL_SQL.format(label="channel", table="registrations")})
SELECT c.label AS channel, count(*)::BIGINT AS registered_users, sum(s.app_loaded_status)::BIGINT AS next_week_users,
       (sum(s.app_loaded_status) * 100 // count(*))::BIGINT AS next_week_pct
FROM s JOIN c USING (initiator_id) GROUP BY c.label
"""

NEXT_WEEK_RATE_BY_FIRST_DEVICE_SQL = f"""
WITH s AS ({USER_NEXT_WEEK_STATUS_SQL}), d AS ({_FIRST_LABEL_SQL.format(label="device_type", table="app_loads")})
SELECT d.label AS first_device, count(*)::BIGINT AS registered_users,
       sum(s.app_loaded_status)::BIGINT AS next_week_users,
       (sum(s.app_loaded_status) * 100 // count(*))::BIGINT AS next_week_pct
FROM s LEFT JOIN d USING (initiator_id) GROUP BY d.label
"""

EVENT_YEAR_SQL = """
SELECT initiator_id, time, year(time AT TIME ZONE 'UTC')::INTEGER AS year FROM app_loads
"""

EVENT_ISO_WEEK_SQL = """
SELECT initiator_id, time, weekofyear(time AT TIME ZONE 'UTC')::INTEGER AS iso_week FROM app_loads
"""

JOIN_SIDE_PROJECTION_SQL = """
SELECT event AS event_registered, initiator_id AS initiator_id_registered, time AS time_registered,
       year(time AT TIME ZONE 'UTC')::INTEGER AS year_registered,
       weekofyear(time AT TIME ZONE 'UTC')::INTEGER AS week_registered
FROM registrations
"""

NEXT_WEEK_RATE_ALL_HISTORY_SQL_TEMPLATE = """
WITH {objects}, ev AS (
    SELECT initiator_id, time, TRUE AS is_reg FROM registrations
    UNION ALL SELECT initiator_id, time, FALSE FROM app_loads
    UNION ALL SELECT initiator_id, time AT TIME ZONE 'UTC', target = 'registered' FROM parsed {where}
), users AS (
    SELECT min(CASE WHEN is_reg THEN time END) AS r, min(CASE WHEN NOT is_reg THEN time END) AS l
    FROM ev WHERE initiator_id IS NOT NULL AND time IS NOT NULL
    GROUP BY initiator_id HAVING min(CASE WHEN is_reg THEN time END) IS NOT NULL
), flagged AS (
    SELECT CASE WHEN date_diff('day', CAST(date_trunc('week', r AT TIME ZONE 'UTC') AS DATE),
                                      CAST(date_trunc('week', l AT TIME ZONE 'UTC') AS DATE)) = 7
                THEN 1 ELSE 0 END AS s
    FROM users
)
SELECT {as_of}count(*)::BIGINT AS registered_users, coalesce(sum(s), 0)::BIGINT AS next_week_users,
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(s), 0) * 100 // count(*) END::BIGINT AS next_week_pct
FROM flagged
"""

NEXT_WEEK_RATE_ALL_HISTORY_SQL = NEXT_WEEK_RATE_ALL_HISTORY_SQL_TEMPLATE.format(
    objects=LOG_OBJECTS_SQL, where="", as_of=""
)

NEXT_WEEK_RATE_AS_OF_SQL = NEXT_WEEK_RATE_ALL_HISTORY_SQL_TEMPLATE.format(
    objects=LOG_OBJECTS_SQL,
    where="WHERE landed_at <= (SELECT max(landed_at) FROM log_lines)",
    as_of="(SELECT max(landed_at) FROM log_lines) AS as_of, ",
)


def next_week_rate_trend(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Per registration week: its rate and the rate over it and the ``weeks - 1`` cohort weeks before.

    The trailing window runs over one row per cohort week, a number bounded by
    the calendar span rather than by the data, so it needs no partitioning.
    """
    cohorts = next_week_rate_by_cohort_week(spark, root)
    day = F.datediff(F.col("cohort_week"), F.lit("1970-01-05"))
    with_day = cohorts.withColumn("_day", day)
    trailing = Window.orderBy("_day").rangeBetween(-(weeks - 1) * 7, 0)
    return (
        with_day.withColumn("trailing_registered_users", F.sum("registered_users").over(trailing))
        .withColumn("trailing_next_week_users", F.sum("next_week_users").over(trailing))
        .withColumn("trailing_next_week_pct", truncated_pct("trailing_next_week_users", "trailing_registered_users"))
        .drop("_day")
    )


NEXT_WEEK_RATE_TREND_SQL = f"""
WITH c AS ({NEXT_WEEK_RATE_BY_COHORT_WEEK_SQL}),
t AS (
    SELECT *, sum(registered_users) OVER w AS trailing_registered_users,
              sum(next_week_users) OVER w AS trailing_next_week_users
    FROM c WINDOW w AS (ORDER BY cohort_week RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW)
)
SELECT cohort_week, registered_users, next_week_users, next_week_pct,
       trailing_registered_users::BIGINT AS trailing_registered_users,
       trailing_next_week_users::BIGINT AS trailing_next_week_users,
       (trailing_next_week_users * 100 // trailing_registered_users)::BIGINT AS trailing_next_week_pct
FROM t
"""
