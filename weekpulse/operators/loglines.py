"""Reports over landed log lines: selections, time normalisation and data quality.

All inputs are DataFrames of log lines (``line_id``, ``file_name``, ``line_no``,
``landed_at``, ``line``). Parsing is per line and needs no shuffle; each report
adds at most one aggregation, whose partial form runs map-side.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import jsonline as J
from weekpulse.functions.calendar import whole_seconds_between
from weekpulse.functions.labels import ascii_lower, strip_blanks
from weekpulse.functions.logtime import parse_log_time
from weekpulse.operators.common import counts_and_users
from weekpulse.schema import APP_LOADED, EVENT_NAMES, KNOWN_LOG_FIELDS, REGISTERED
from weekpulse.sources import eventlog as L

LOCATION = ("line_id", "file_name", "line_no")


def normalize_event_time(lines: DataFrame, noon_as_midnight: bool = False) -> DataFrame:
    """``line_id``, the raw ``timestamp`` text and its normalised UTC ``time`` (NULL if unreadable)."""
    scan = L.scan_events(lines, keep=("line_id",))
    return scan.select("line_id", "timestamp", parse_log_time("timestamp", noon_as_midnight).alias("time"))


def filter_registered(lines: DataFrame) -> DataFrame:
    """Lines whose event is exactly ``registered``, with id and normalised time; NULLs kept."""
    scan = L.scan_events(lines, keep=("line_id",))
    return scan.filter(F.col("event") == REGISTERED).select(
        "line_id", "initiator_id", parse_log_time("timestamp").alias("time")
    )


def filter_app_loaded(lines: DataFrame) -> DataFrame:
    """Lines whose event is exactly ``app_loaded``, with id, device type and normalised time."""
    scan = L.scan_events(lines, keep=("line_id",))
    return scan.filter(F.col("event") == APP_LOADED).select(
        "line_id", "initiator_id", "device_type", parse_log_time("timestamp").alias("time")
    )


def registration_channel(lines: DataFrame) -> DataFrame:
    """Each registration line's channel: the explicit channel, else its device type, exactly as sent."""
    scan = L.scan_events(lines, keep=("line_id",))
    return scan.filter(F.col("event") == REGISTERED).select(
        "line_id", F.coalesce("channel", "device_type").alias("channel")
    )


def channel_device_conflicts(lines: DataFrame) -> DataFrame:
    """Registration lines whose channel and device type are both present and differ as exact text."""
    scan = L.scan_events(lines, keep=("line_id",))
    return scan.filter(
        (F.col("event") == REGISTERED)
        & F.col("channel").isNotNull()
        & F.col("device_type").isNotNull()
        & (F.col("channel") != F.col("device_type"))
    ).select("line_id", "initiator_id", F.col("channel").alias("channel_kept"), "device_type")


def _canonical_event(event: Column) -> Column:
    """The known event name that ``event`` matches after trimming blanks and ignoring ASCII case."""
    folded = ascii_lower(strip_blanks(event))
    return F.when(folded.isin(*EVENT_NAMES) & ~event.isin(*EVENT_NAMES), folded)


def event_name_variants(lines: DataFrame) -> DataFrame:
    """Event texts that miss a known name only by case or surrounding blanks, with counts."""
    scan = L.scan_events(lines, keep=())
    variants = scan.select("event", _canonical_event(F.col("event")).alias("canonical"), "initiator_id").filter(
        F.col("canonical").isNotNull()
    )
    return counts_and_users(variants, ["event", "canonical"], "lines")


def event_type_counts(lines: DataFrame) -> DataFrame:
    """Lines and distinct users per exact event text; absent or null events form one NULL group."""
    scan = L.scan_events(lines, keep=())
    return counts_and_users(scan, ["event"], "lines")


def extra_field_inventory(lines: DataFrame) -> DataFrame:
    """Per top-level JSON key: lines carrying it, lines where it is JSON null, and whether it is expected."""
    keys = L.object_lines(lines).select(F.inline(J.key_values("line")))
    return keys.groupBy(F.col("key").alias("field")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_null").cast("bigint").alias("null_lines"),
    ).withColumn("known", F.col("field").isin(*KNOWN_LOG_FIELDS))


def timestamp_parse_failures(lines: DataFrame) -> DataFrame:
    """Parsed registration and load rows whose time is unreadable, counted by cause.

    ``absent``: no timestamp key; ``null``: JSON null; ``not_text``: a number or
    other non-string; ``bad_text``: a string of the wrong shape or an impossible
    date.
    """
    objects = L.object_lines(lines).filter(F.col(f"{L.FIELDS}.event").isin(*EVENT_NAMES))
    text = F.col(f"{L.FIELDS}.timestamp")
    failed = objects.filter(parse_log_time(text).isNull())
    reason = (
        F.when(~J.has_key("line", "timestamp"), F.lit("absent"))
        .when(text.isNull(), F.lit("null"))
        .when(J.string_value("line", "timestamp", text).isNull(), F.lit("not_text"))
        .otherwise(F.lit("bad_text"))
    )
    users = F.col(f"{L.FIELDS}.initiator_id").alias("initiator_id")
    return counts_and_users(failed.select(reason.alias("reason"), users), ["reason"], "lines")


def event_table_counts(lines: DataFrame) -> DataFrame:
    """Rows the parse job yields per target table; both targets appear, even with zero rows."""
    parsed = L.parse_events(lines)
    counts = parsed.agg(
        F.count_if(F.col("target") == REGISTERED).cast("bigint").alias("registered"),
        F.count_if(F.col("target") == APP_LOADED).cast("bigint").alias("app_loaded"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(REGISTERED).alias("target"), F.col("registered").alias("rows")),
                F.struct(F.lit(APP_LOADED).alias("target"), F.col("app_loaded").alias("rows")),
            )
        )
    )


def log_file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: its landing time and how its lines split into blank, malformed and event kinds."""
    typed = L.classified_lines(lines).select(
        "file_name", "landed_at", F.col(L.KIND).alias("kind"), F.col(f"{L.FIELDS}.event").alias("event")
    )
    kind, event = F.col("kind"), F.col("event")
    is_obj = kind == J.OBJECT

    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    return typed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        n(kind == J.BLANK).alias("blank_lines"),
        n(kind == J.MALFORMED).alias("malformed_lines"),
        n(is_obj & (event == REGISTERED)).alias("registered_lines"),
        n(is_obj & (event == APP_LOADED)).alias("app_loaded_lines"),
        n(is_obj & (~event.isin(*EVENT_NAMES) | event.isNull())).alias("other_lines"),
    )


def quarantine_reasons(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines set aside, with the first reason that applies and the further columns in ``keep``.

    ``blank``; ``malformed`` (not exactly one JSON object); ``no_event`` (the
    event key absent or not a string); ``event_variant`` (not a known name, but
    one after trimming spaces and tabs and ignoring ASCII case). Lines the parse
    job keeps, and lines of other event names, are not quarantined.
    """
    typed = L.classified_lines(lines)
    kind = F.col(L.KIND)
    event = F.col(f"{L.FIELDS}.event")
    reason = (
        F.when(kind == J.BLANK, F.lit("blank"))
        .when(kind == J.MALFORMED, F.lit("malformed"))
        .when(J.string_value("line", "event", event).isNull(), F.lit("no_event"))
        .when(_canonical_event(event).isNotNull(), F.lit("event_variant"))
    )
    out = typed.select(*LOCATION, *keep, reason.alias("reason"), "line")
    return out.filter(F.col("reason").isNotNull())


def late_arriving_lines(lines: DataFrame, max_delay: timedelta = timedelta(hours=48)) -> DataFrame:
    """Parsed registration and load lines that landed more than ``max_delay`` after their event time."""
    parsed = L.parse_events(lines, keep=("line_id", "file_name", "landed_at"))
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("time")
    late = parsed.filter(F.col("time").isNotNull() & (delay_micros > max_delay // timedelta(microseconds=1)))
    return late.select(
        "line_id",
        "file_name",
        "target",
        "initiator_id",
        "time",
        "landed_at",
        whole_seconds_between("landed_at", "time").alias("lateness_seconds"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts delivered more than once: copies, distinct files and the first line id.

    One shuffle keyed by the text: the distinct-file count is planned as a
    single-distinct aggregate, so its partial form on (text, file) runs
    map-side and no second exchange is needed.
    """
    nonblank = lines.filter(~J.is_blank("line"))
    grouped = nonblank.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min("line_id").alias("first_line_id"),
    )
    return grouped.filter(F.col("copies") >= 2)


# The collector folder of a landed file path, e.g. ``collector-03``.
COLLECTOR_IN_PATH = r"(collector-[^/]+)/"


def collector_health(lines: DataFrame) -> DataFrame:
    """Per collector and landing day: files, lines, and the shares that are malformed or unusable.

    ``unusable_lines`` are registration and load lines whose time or id cannot
    be read. A collector whose malformed share jumps is the first place to
    look when the rate moves.
    """
    typed = L.classified_lines(lines).select(
        F.regexp_extract("file_name", COLLECTOR_IN_PATH, 1).alias("collector"),
        F.try_to_date(F.regexp_extract("file_name", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd").alias("landing_day"),
        "file_name",
        F.col(L.KIND).alias("kind"),
        F.col(f"{L.FIELDS}.event").isin(*EVENT_NAMES).alias("is_event"),
        (parse_log_time(F.col(f"{L.FIELDS}.timestamp")).isNull() | F.col(f"{L.FIELDS}.initiator_id").isNull()).alias(
            "bad_value"
        ),
    )
    return typed.groupBy("collector", "landing_day").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == J.MALFORMED).cast("bigint").alias("malformed_lines"),
        F.count_if(F.col("is_event") & F.col("bad_value")).cast("bigint").alias("unusable_lines"),
    )
