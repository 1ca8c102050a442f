"""Reports over the landed log lines of a table folder.

The ``*_SQL`` constants state each result independently in DuckDB SQL over
tables named as in ``weekpulse.catalog``; the test suite compares the Spark
result with them. They share ``LOG_OBJECTS_SQL``, which reads each line's JSON
object the same way as ``weekpulse.sources.eventlog``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weekpulse import catalog
from weekpulse.operators import loglines as LL
from weekpulse.sources.event_tables import write_event_table
from weekpulse.sources.eventlog import dirty_lines, scan_events
from weekpulse.workspace import new_work_dir

# Lines that are exactly one JSON object, with their typed fields.
LOG_OBJECTS_SQL = r"""
src AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line, '[ \t]*')
                        AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', FALSE)
                   THEN line END AS j
    FROM log_lines
), objs AS (
    SELECT line_id, file_name, line_no, landed_at, line,
           json_extract_string(j, '$.event') AS event,
           json_type(j, '$.event') AS event_type,
           json_extract_string(j, '$.timestamp') AS timestamp,
           json_type(j, '$.timestamp') AS timestamp_type,
           CASE WHEN json_type(j, '$.initiator_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.initiator_id') AS BIGINT) END AS initiator_id,
           json_extract_string(j, '$.device_type') AS device_type,
           json_extract_string(j, '$.channel') AS channel,
           json_extract_string(j, '$.locale') AS locale,
           CASE WHEN json_type(j, '$.client') = 'OBJECT' THEN
                struct_pack(app_version := json_extract_string(j, '$.client.app_version'),
                            os := json_extract_string(j, '$.client.os')) END AS client
    FROM src
    WHERE j IS NOT NULL
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}Z')
                THEN try_strptime(substr(timestamp, 1, 19), '%Y-%d-%mT%H:%M:%S') END AS time
    FROM objs
), parsed AS (
    SELECT *, event AS target FROM timed WHERE event IN ('registered', 'app_loaded')
)
"""

PARSED_LOG_ROWS_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT target,
       CASE WHEN target = 'registered' THEN coalesce(channel, device_type) END AS channel,
       client,
       CASE WHEN target = 'app_loaded' THEN device_type END AS device_type,
       event, initiator_id, time
FROM parsed
"""

JSON_EVENT_SCAN_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, event, timestamp, initiator_id, device_type, channel, client, locale FROM objs
"""

JSON_DIRTY_LINES_SQL = r"""
SELECT line_id, file_name, line_no, line FROM log_lines
WHERE NOT regexp_full_match(line, '[ \t]*') AND NOT (coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', FALSE))
"""

NORMALIZE_EVENT_TIME_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, timestamp, time FROM timed
"""

NORMALIZE_EVENT_TIME_NOON_AS_MIDNIGHT_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, timestamp,
       CASE WHEN substr(timestamp, 12, 2) = '12' THEN time - INTERVAL 12 HOUR ELSE time END AS time
FROM timed
"""

FILTER_REGISTERED_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, initiator_id, time FROM timed WHERE event = 'registered'
"""

FILTER_APP_LOADED_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, initiator_id, device_type, time FROM timed WHERE event = 'app_loaded'
"""

REGISTRATION_CHANNEL_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, coalesce(channel, device_type) AS channel FROM objs WHERE event = 'registered'
"""

CHANNEL_DEVICE_CONFLICTS_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, initiator_id, channel AS channel_kept, device_type FROM objs
WHERE event = 'registered' AND channel IS NOT NULL AND device_type IS NOT NULL AND channel <> device_type
"""

EVENT_NAME_VARIANTS_SQL = f"""
WITH {LOG_OBJECTS_SQL}, v AS (
    SELECT event, lower(trim(event, ' ' || chr(9))) AS canonical, initiator_id FROM objs
)
SELECT event, canonical, count(*)::BIGINT AS lines, count(DISTINCT initiator_id)::BIGINT AS users FROM v
WHERE canonical IN ('registered', 'app_loaded') AND event NOT IN ('registered', 'app_loaded')
GROUP BY event, canonical
"""

EVENT_TYPE_COUNTS_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT event, count(*)::BIGINT AS lines, count(DISTINCT initiator_id)::BIGINT AS users FROM objs GROUP BY event
"""

EXTRA_FIELD_INVENTORY_SQL = f"""
WITH {LOG_OBJECTS_SQL}, k AS (
    SELECT j, unnest(json_keys(j)) AS field FROM src WHERE j IS NOT NULL
)
SELECT field, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE json_type(j, '$."' || field || '"') = 'NULL')::BIGINT AS null_lines,
       field IN ('event', 'timestamp', 'initiator_id', 'device_type') AS known
FROM k GROUP BY field
"""

TIMESTAMP_PARSE_FAILURES_SQL = f"""
WITH {LOG_OBJECTS_SQL}, f AS (
    SELECT CASE WHEN timestamp_type IS NULL THEN 'absent'
                WHEN timestamp_type = 'NULL' THEN 'null'
                WHEN timestamp_type <> 'VARCHAR' THEN 'not_text'
                ELSE 'bad_text' END AS reason,
           initiator_id
    FROM parsed WHERE time IS NULL
)
SELECT reason, count(*)::BIGINT AS lines, count(DISTINCT initiator_id)::BIGINT AS users FROM f GROUP BY reason
"""

EVENT_TABLE_COUNTS_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT t.target, (SELECT count(*) FROM parsed p WHERE p.target = t.target)::BIGINT AS rows
FROM (VALUES ('registered'), ('app_loaded')) AS t(target)
"""

LOG_FILE_INVENTORY_SQL = r"""
WITH k AS (
    SELECT file_name, landed_at,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', FALSE) THEN 'object'
                ELSE 'malformed' END AS kind,
           CASE WHEN coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', FALSE)
                THEN json_extract_string(line, '$.event') END AS event
    FROM log_lines
)
SELECT file_name, min(landed_at) AS landed_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines,
       count(*) FILTER (WHERE kind = 'object' AND event = 'registered')::BIGINT AS registered_lines,
       count(*) FILTER (WHERE kind = 'object' AND event = 'app_loaded')::BIGINT AS app_loaded_lines,
       count(*) FILTER (WHERE kind = 'object' AND (event IS NULL OR event NOT IN ('registered', 'app_loaded')))::BIGINT
           AS other_lines
FROM k GROUP BY file_name
"""

QUARANTINE_BAD_LINES_SQL = r"""
WITH k AS (
    SELECT line_id, file_name, line_no, line,
           regexp_full_match(line, '[ \t]*') AS blank,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', FALSE) AS obj
    FROM log_lines
), r AS (
    SELECT line_id, file_name, line_no, line,
           CASE WHEN blank THEN 'blank'
                WHEN NOT obj THEN 'malformed'
                WHEN coalesce(json_type(line, '$.event'), '') <> 'VARCHAR' THEN 'no_event'
                WHEN json_extract_string(line, '$.event') NOT IN ('registered', 'app_loaded')
                     AND lower(trim(json_extract_string(line, '$.event'), ' ' || chr(9))) IN ('registered', 'app_loaded')
                     THEN 'event_variant' END AS reason
    FROM k
)
SELECT line_id, file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""

LATE_ARRIVING_LINES_SQL = f"""
WITH {LOG_OBJECTS_SQL}
SELECT line_id, file_name, target, initiator_id, time, landed_at,
       (epoch(landed_at) - epoch(time))::BIGINT AS lateness_seconds
FROM parsed
WHERE time IS NOT NULL AND epoch_us(landed_at) - epoch_us(time) > 48::BIGINT * 3600 * 1000000
"""

REDELIVERED_LINES_SQL = r"""
SELECT line, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files, min(line_id) AS first_line_id
FROM log_lines WHERE NOT regexp_full_match(line, '[ \t]*')
GROUP BY line HAVING count(*) >= 2
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return catalog.log_lines(spark, root)


def json_event_scan(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per line that is exactly one JSON object."""
    return scan_events(_lines(spark, root), keep=("line_id",))


def json_dirty_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not blank and not exactly one JSON object, to inspect rather than lose."""
    return dirty_lines(_lines(spark, root))


def normalize_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each object line's timestamp text and its UTC time in whole seconds."""
    return LL.normalize_event_time(_lines(spark, root))


def normalize_event_time_noon_as_midnight(spark: SparkSession, root: str) -> DataFrame:
    """As ``normalize_event_time``, reading the hour 12 as 00 like a 12-hour clock without AM/PM."""
    return LL.normalize_event_time(_lines(spark, root), noon_as_midnight=True)


def filter_registered(spark: SparkSession, root: str) -> DataFrame:
    return LL.filter_registered(_lines(spark, root))


def filter_app_loaded(spark: SparkSession, root: str) -> DataFrame:
    return LL.filter_app_loaded(_lines(spark, root))


def registration_channel(spark: SparkSession, root: str) -> DataFrame:
    return LL.registration_channel(_lines(spark, root))


def channel_device_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return LL.channel_device_conflicts(_lines(spark, root))


def event_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return LL.event_name_variants(_lines(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return LL.event_type_counts(_lines(spark, root))


def extra_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return LL.extra_field_inventory(_lines(spark, root))


def timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return LL.timestamp_parse_failures(_lines(spark, root))


def event_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return LL.event_table_counts(_lines(spark, root))


def log_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return LL.log_file_inventory(_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Lines set aside with a reason (blank, malformed, no_event, event_variant).

    They are written as a table of their own (a fresh folder under the
    checkpoint folder unless ``path`` is given) and read back from it.
    """
    target = path or new_work_dir(spark, "quarantine")
    write_event_table(LL.quarantine_reasons(_lines(spark, root)), target)
    return spark.read.parquet(target)


def late_arriving_lines(spark: SparkSession, root: str, max_delay: timedelta = timedelta(hours=48)) -> DataFrame:
    return LL.late_arriving_lines(_lines(spark, root), max_delay)


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return LL.redelivered_lines(_lines(spark, root))


def collector_health(spark: SparkSession, root: str) -> DataFrame:
    """Per collector and landing day: files, lines, malformed lines and unusable event lines."""
    return LL.collector_health(_lines(spark, root))


COLLECTOR_HEALTH_SQL = f"""
WITH {LOG_OBJECTS_SQL}, k AS (
    SELECT s.file_name,
           regexp_extract(s.file_name, '(collector-[^/]+)/', 1) AS collector,
           CAST(nullif(regexp_extract(s.file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE) AS landing_day,
           regexp_full_match(s.line, '[ \t]*') AS blank, s.j IS NOT NULL AS obj,
           t.target IS NOT NULL AND (t.time IS NULL OR t.initiator_id IS NULL) AS unusable
    FROM src s LEFT JOIN parsed t ON t.line_id = s.line_id
)
SELECT collector, landing_day, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE NOT blank AND NOT obj)::BIGINT AS malformed_lines,
       count(*) FILTER (WHERE unusable)::BIGINT AS unusable_lines
FROM k GROUP BY ALL
"""
