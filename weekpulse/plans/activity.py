"""Activity, pair and data-quality reports over a table folder.

Reports that span history and the log combine the stored ``registrations`` and
``app_loads`` with the rows the parse job yields from ``log_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import catalog
from weekpulse.functions.labels import truncated_pct
from weekpulse.operators import activity as A
from weekpulse.operators import history as H
from weekpulse.operators import pairs as P
from weekpulse.operators.retention import YEAR_WEEK
from weekpulse.plans.logreports import LOG_OBJECTS_SQL
from weekpulse.schema import APP_LOADED, REGISTERED
from weekpulse.sources import eventlog as L

# DuckDB: the Monday (DATE) of the UTC week of a TIMESTAMPTZ column.
_MONDAY = "CAST(date_trunc('week', {c} AT TIME ZONE 'UTC') AS DATE)"


def _monday(c: str) -> str:
    return _MONDAY.format(c=c)


USABLE_EVENTS_SQL = """
regs AS (SELECT initiator_id, time FROM registrations WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
loads AS (SELECT initiator_id, time FROM app_loads WHERE initiator_id IS NOT NULL AND time IS NOT NULL)
"""

REGISTRATION_LOAD_JOIN_SQL = f"""
WITH {USABLE_EVENTS_SQL},
r AS (SELECT DISTINCT initiator_id, time AS time_registered FROM regs),
l AS (SELECT DISTINCT initiator_id, time AS time_app_loaded FROM loads)
SELECT r.initiator_id, r.time_registered, l.time_app_loaded FROM r LEFT JOIN l USING (initiator_id)
"""

NEXT_WEEK_FLAG_SQL = f"""
WITH {USABLE_EVENTS_SQL},
r AS (SELECT DISTINCT initiator_id, time AS time_registered FROM regs),
l AS (SELECT DISTINCT initiator_id, time AS time_app_loaded FROM loads)
SELECT r.initiator_id, r.time_registered, l.time_app_loaded,
       CASE WHEN date_diff('day', {_monday('r.time_registered')}, {_monday('l.time_app_loaded')}) = 7
            THEN 1 ELSE 0 END::INTEGER AS app_loaded_status
FROM r JOIN l USING (initiator_id)
"""

NEXT_WEEK_FLAG_YEAR_WEEK_SQL = f"""
WITH {USABLE_EVENTS_SQL},
r AS (SELECT DISTINCT initiator_id, time AS time_registered FROM regs),
l AS (SELECT DISTINCT initiator_id, time AS time_app_loaded FROM loads),
p AS (
    SELECT r.initiator_id, r.time_registered, l.time_app_loaded,
           year(l.time_app_loaded AT TIME ZONE 'UTC') - year(r.time_registered AT TIME ZONE 'UTC') AS dy,
           weekofyear(l.time_app_loaded AT TIME ZONE 'UTC') - weekofyear(r.time_registered AT TIME ZONE 'UTC') AS dw
    FROM r JOIN l USING (initiator_id)
)
SELECT initiator_id, time_registered, time_app_loaded,
       CASE WHEN (dy = 0 AND dw = 1) OR (dy = 1 AND dw = -52) OR dw = -51 THEN 1 ELSE 0 END::INTEGER
           AS app_loaded_status
FROM p
"""

PAIRS_CHRONOLOGICAL_SQL = f"""
WITH j AS ({REGISTRATION_LOAD_JOIN_SQL})
SELECT row_number() OVER (ORDER BY time_registered, time_app_loaded NULLS FIRST, initiator_id)::BIGINT AS rank,
       initiator_id, time_registered, time_app_loaded
FROM j ORDER BY rank LIMIT 1000
"""

DAILY_EVENT_COUNTS_SQL_TEMPLATE = """
WITH {objects}, ev AS (
    SELECT 'registered' AS target, initiator_id, time FROM registrations
    UNION ALL SELECT 'app_loaded', initiator_id, time FROM app_loads
    UNION ALL SELECT target, initiator_id, time AT TIME ZONE 'UTC' FROM parsed
)
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, target, count(*)::BIGINT AS events,
       count(DISTINCT initiator_id)::BIGINT AS users
FROM ev WHERE time IS NOT NULL GROUP BY ALL
"""

WEEKLY_ACTIVE_USERS_SQL_TEMPLATE = """
WITH {objects}, l AS (
    SELECT initiator_id, time FROM app_loads
    UNION ALL SELECT initiator_id, time AT TIME ZONE 'UTC' FROM parsed WHERE target = 'app_loaded'
)
SELECT CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(DISTINCT initiator_id)::BIGINT AS active_users, count(*)::BIGINT AS loads
FROM l WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""

TOP_USERS_BY_LOADS_SQL_TEMPLATE = """
WITH {objects}, l AS (
    SELECT initiator_id FROM app_loads
    UNION ALL SELECT initiator_id FROM parsed WHERE target = 'app_loaded'
), c AS (SELECT initiator_id, count(*)::BIGINT AS loads FROM l WHERE initiator_id IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY loads DESC, initiator_id)::BIGINT AS rank, initiator_id, loads
FROM c ORDER BY rank LIMIT 100
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {USABLE_EVENTS_SQL},
c AS (SELECT initiator_id, {_monday('min(time)')} AS cohort_week FROM regs GROUP BY initiator_id),
lw AS (SELECT DISTINCT initiator_id, {_monday('time')} AS load_week FROM loads),
a AS (
    SELECT c.cohort_week, (date_diff('day', c.cohort_week, lw.load_week) // 7)::INTEGER AS weeks_since,
           count(*)::BIGINT AS active_users
    FROM lw JOIN c USING (initiator_id) WHERE lw.load_week >= c.cohort_week GROUP BY ALL
), s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_users FROM c GROUP BY ALL)
SELECT a.cohort_week, a.weeks_since, s.cohort_users, a.active_users FROM a JOIN s USING (cohort_week)
"""

TIME_TO_FIRST_LOAD_BY_MONTH_SQL = f"""
WITH {USABLE_EVENTS_SQL},
u AS (SELECT initiator_id, min(time) AS r FROM regs GROUP BY ALL),
f AS (SELECT u.initiator_id, min(l.time) AS f FROM u JOIN loads l USING (initiator_id) WHERE l.time >= u.r GROUP BY ALL),
d AS (SELECT u.r, (epoch(f.f) - epoch(u.r))::BIGINT AS d FROM u LEFT JOIN f USING (initiator_id))
SELECT CAST(date_trunc('month', r AT TIME ZONE 'UTC') AS DATE) AS cohort_month, count(*)::BIGINT AS registered_users,
       count(d)::BIGINT AS loaded_users, avg(d)::DOUBLE AS avg_seconds, min(d) AS min_seconds, max(d) AS max_seconds
FROM d GROUP BY ALL
"""

DEVICE_MIX_BY_WEEK_SQL = f"""
SELECT {_monday('time')} AS week_start,
       nullif(lower(trim(device_type, ' ' || chr(9))), '') AS device,
       count(*)::BIGINT AS loads, count(DISTINCT initiator_id)::BIGINT AS users
FROM app_loads WHERE time IS NOT NULL GROUP BY ALL
"""

REGISTRATIONS_BY_CHANNEL_WEEK_SQL = f"""
WITH {USABLE_EVENTS_SQL},
rc AS (
    SELECT initiator_id, time, nullif(lower(trim(channel, ' ' || chr(9))), '') AS c FROM registrations
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), u AS (
    SELECT initiator_id, min(time) AS r FROM rc GROUP BY ALL
), uc AS (
    SELECT u.initiator_id, u.r, min(rc.c) AS channel FROM u JOIN rc ON rc.initiator_id = u.initiator_id AND rc.time = u.r
    GROUP BY ALL
)
SELECT {_monday('r')} AS week_start, channel, count(*)::BIGINT AS users FROM uc GROUP BY ALL
"""

HOURLY_LOAD_PROFILE_SQL = """
SELECT isodow(time AT TIME ZONE 'UTC')::INTEGER AS weekday, hour(time AT TIME ZONE 'UTC')::INTEGER AS hour,
       count(*)::BIGINT AS loads, count(DISTINCT initiator_id)::BIGINT AS users
FROM app_loads WHERE time IS NOT NULL GROUP BY ALL
"""

APP_VERSION_ADOPTION_SQL = f"""
WITH v AS (
    SELECT {_monday('time')} AS week_start, client.app_version AS app_version, initiator_id FROM app_loads
    WHERE time IS NOT NULL AND client IS NOT NULL AND client.app_version IS NOT NULL
), w AS (SELECT week_start, count(DISTINCT initiator_id) AS wu FROM v GROUP BY ALL)
SELECT week_start, app_version, count(*)::BIGINT AS loads, count(DISTINCT initiator_id)::BIGINT AS users,
       (count(DISTINCT initiator_id) / nullif(any_value(wu), 0))::DOUBLE AS share
FROM v JOIN w USING (week_start) GROUP BY week_start, app_version
"""

LOAD_SESSIONS_SQL = f"""
WITH {USABLE_EVENTS_SQL},
g AS (
    SELECT initiator_id, time,
           CASE WHEN lag(time) OVER w IS NULL OR epoch_us(time) - epoch_us(lag(time) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS s
    FROM loads WINDOW w AS (PARTITION BY initiator_id ORDER BY time)
), n AS (
    SELECT *, sum(s) OVER (PARTITION BY initiator_id ORDER BY time, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM g
)
SELECT initiator_id, min(time) AS session_start, max(time) AS session_end, count(*)::BIGINT AS loads
FROM n GROUP BY initiator_id, k
"""

ANY_LOAD_NEXT_WEEK_RATE_SQL = f"""
WITH {USABLE_EVENTS_SQL},
u AS (SELECT initiator_id, {_monday('min(time)')} + 7 AS target_week FROM regs GROUP BY ALL),
lw AS (SELECT DISTINCT initiator_id, {_monday('time')} AS w FROM loads),
m AS (SELECT u.initiator_id, lw.w FROM u LEFT JOIN lw ON lw.initiator_id = u.initiator_id AND lw.w = u.target_week)
SELECT count(*)::BIGINT AS registered_users, count(w)::BIGINT AS retained_users,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(w) * 100 // count(*) END::BIGINT AS retained_pct
FROM m
"""

LOADS_WITHOUT_REGISTRATION_SQL = """
SELECT initiator_id, count(*)::BIGINT AS loads, min(time) AS first_loaded, max(time) AS last_loaded
FROM app_loads
WHERE initiator_id IS NOT NULL
  AND initiator_id NOT IN (SELECT initiator_id FROM registrations WHERE initiator_id IS NOT NULL)
GROUP BY initiator_id
"""

REPEAT_REGISTRATIONS_SQL = f"""
WITH {USABLE_EVENTS_SQL}
SELECT initiator_id, count(DISTINCT time)::BIGINT AS registrations, min(time) AS first_registered,
       max(time) AS last_registered
FROM regs GROUP BY ALL HAVING count(DISTINCT time) >= 2
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT 'registered' AS target, channel AS tag, client, initiator_id, time, count(*)::BIGINT AS copies
FROM registrations GROUP BY channel, client, event, initiator_id, time HAVING count(*) >= 2
UNION ALL
SELECT 'app_loaded', device_type, client, initiator_id, time, count(*)::BIGINT
FROM app_loads GROUP BY device_type, client, event, initiator_id, time HAVING count(*) >= 2
"""

STATUS_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE app_loaded_status = 1)::BIGINT AS flagged_rows
FROM status_flags
"""

TRUNCATED_PERCENTAGE_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE app_loaded_status = 1)::BIGINT AS flagged_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE app_loaded_status = 1) * 100 // count(*) END::BIGINT AS pct
FROM status_flags
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return catalog.registrations(spark, root), catalog.app_loads(spark, root)


def parsed_log(spark: SparkSession, root: str) -> DataFrame:
    """The parse job's rows of the folder's ``log_lines``."""
    return L.parse_events(catalog.log_lines(spark, root))


def all_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stored loads plus the loads parsed from the log: ``initiator_id``, ``time``, ``device_type``, ``client``."""
    cols = ["initiator_id", "time", "device_type", "client"]
    parsed = parsed_log(spark, root).filter(F.col("target") == APP_LOADED).select(*cols)
    return catalog.app_loads(spark, root).select(*cols).unionByName(parsed)


def all_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Stored registrations plus the registrations parsed from the log."""
    cols = ["initiator_id", "time", "channel", "client"]
    parsed = parsed_log(spark, root).filter(F.col("target") == REGISTERED).select(*cols)
    return catalog.registrations(spark, root).select(*cols).unionByName(parsed)


def registration_load_join(spark: SparkSession, root: str) -> DataFrame:
    return P.registration_load_join(*_tables(spark, root))


def next_week_flag(spark: SparkSession, root: str) -> DataFrame:
    return P.next_week_flag(*_tables(spark, root))


def next_week_flag_year_week(spark: SparkSession, root: str) -> DataFrame:
    return P.next_week_flag(*_tables(spark, root), rule=YEAR_WEEK)


def pairs_chronological(spark: SparkSession, root: str) -> DataFrame:
    return P.pairs_chronological(*_tables(spark, root))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per UTC day and target, over history and the parsed log."""
    cols = ["target", "initiator_id", "time"]
    regs, loads = _tables(spark, root)
    events = (
        regs.select(F.lit(REGISTERED).alias("target"), "initiator_id", "time")
        .unionByName(loads.select(F.lit(APP_LOADED).alias("target"), "initiator_id", "time"))
        .unionByName(parsed_log(spark, root).select(*cols))
    )
    return A.daily_event_counts(events)


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_active_users(all_loads(spark, root))


def cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.cohort_retention_matrix(*_tables(spark, root))


def time_to_first_load_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.time_to_first_load_by_month(*_tables(spark, root))


def device_mix_by_week(spark: SparkSession, root: str) -> DataFrame:
    return A.device_mix_by_week(catalog.app_loads(spark, root))


def top_users_by_loads(spark: SparkSession, root: str) -> DataFrame:
    return A.top_users_by_loads(all_loads(spark, root))


def registrations_by_channel_week(spark: SparkSession, root: str) -> DataFrame:
    return A.registrations_by_channel_week(catalog.registrations(spark, root))


def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_load_profile(catalog.app_loads(spark, root))


def app_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    return A.app_version_adoption(catalog.app_loads(spark, root))


def load_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.load_sessions(catalog.app_loads(spark, root))


def any_load_next_week_rate(spark: SparkSession, root: str) -> DataFrame:
    return A.any_load_next_week_rate(*_tables(spark, root))


def loads_without_registration(spark: SparkSession, root: str) -> DataFrame:
    return H.loads_without_registration(*_tables(spark, root))


def repeat_registrations(spark: SparkSession, root: str) -> DataFrame:
    return H.repeat_registrations(catalog.registrations(spark, root))


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return H.duplicate_event_rows(*_tables(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """All status rows, and those flagged as next-week users."""
    flags = catalog.status_flags(spark, root)
    return flags.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("app_loaded_status") == 1).cast("bigint").alias("flagged_rows"),
    )


def truncated_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Status counts with the flagged share as a truncated whole-number percentage."""
    return status_counts(spark, root).withColumn("pct", truncated_pct("flagged_rows", "total_rows"))


def _with_log(template: str) -> str:
    return template.format(objects=LOG_OBJECTS_SQL)


DAILY_EVENT_COUNTS_SQL = _with_log(DAILY_EVENT_COUNTS_SQL_TEMPLATE)
WEEKLY_ACTIVE_USERS_SQL = _with_log(WEEKLY_ACTIVE_USERS_SQL_TEMPLATE)
TOP_USERS_BY_LOADS_SQL = _with_log(TOP_USERS_BY_LOADS_SQL_TEMPLATE)
