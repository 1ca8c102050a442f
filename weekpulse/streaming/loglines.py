"""Structured Streaming jobs over landed log lines.

Source: a folder that collectors (or an upstream copy job) append Parquet
files of log-line rows to (``weekpulse.schema.LOG_LINE_SCHEMA``). Spark's file
source picks new files up in modification-time order, ``files_per_trigger`` at
a time, so the stream follows landing order, and records what it has read in
the checkpoint.

Sinks: every job writes through ``foreachBatch`` into a ``batch=<id>``
sub-folder per micro-batch, with overwrite. A micro-batch replayed after a
failure has the same id and the same input, so it rewrites its own folder
instead of adding copies: with the checkpoint this gives exactly-once output
across stops and restarts. Jobs that carry something from one micro-batch to
the next keep it in Spark's state store or in tables, and merge only the keys
that a micro-batch changed into a table with one current row per key
(``weekpulse.sources.change_table``).

No job drops a line for lateness: what is known per user, per hour or per
text is kept for as long as the job runs, which is what an exact result over
late data needs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekpulse.functions import calendar as C
from weekpulse.functions import jsonline as J
from weekpulse.operators import retention as R
from weekpulse.operators.loglines import quarantine_reasons
from weekpulse.plans.jobs import read_parsed_tables, write_parsed_tables
from weekpulse.schema import APP_LOADED, LOG_LINE_SCHEMA, REGISTERED
from weekpulse.sources import eventlog as L
from weekpulse.sources.change_table import Folds, merge_changes, read_current


def landed_lines_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame of log-line rows from the Parquet files landing in ``feed_dir``."""
    return (
        spark.readStream.schema(LOG_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )


def batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/batch={batch_id:012d}"


def _start(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    available_now: bool,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append_changes(table_path: str) -> Callable[[DataFrame, int], None]:
    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(batch_folder(table_path, batch_id))

    return write


def _merge_changes(table_path: str, keys: tuple[str, ...], folds: Folds) -> Callable[[DataFrame, int], None]:
    def write(changes: DataFrame, batch_id: int) -> None:
        merge_changes(changes, table_path, batch_id, keys, folds)

    return write


def _usable_parsed(lines: DataFrame) -> DataFrame:
    return R.usable(L.event_times(lines))


# Event split ------------------------------------------------------------------


def start_event_split(
    lines: DataFrame,
    registered_path: str,
    app_loaded_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse each micro-batch of lines and append its rows to the two event tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parsed_tables(
            L.parse_events(batch),
            batch_folder(registered_path, batch_id),
            batch_folder(app_loaded_path, batch_id),
            mode="overwrite",
        )

    return _start(lines, write, checkpoint, "append", available_now)


def read_event_split(spark: SparkSession, registered_path: str, app_loaded_path: str) -> DataFrame:
    """All rows the split has written, as parsed event rows."""
    return read_parsed_tables(spark, registered_path, app_loaded_path)


# Quarantined lines ---------------------------------------------------------------


def start_quarantine_lines(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append the lines that the parse sets aside, with reason and landing time, as files land.

    A line's reason depends on the line alone, so the job keeps no state, and the
    table holds each line once however the feed is cut into micro-batches.
    """
    return _start(quarantine_reasons(lines, keep=("landed_at",)), _append_changes(table_path), checkpoint, "append", available_now)


def read_quarantine_lines(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("line_id", "file_name", "line_no", "landed_at", "reason", "line")


# Per-user first events -----------------------------------------------------------

USER_KEYS = ("initiator_id",)
FIRST_SEEN_FOLDS = {"first_registered": F.min, "first_loaded": F.min}


def _first_times() -> list[Column]:
    return [
        F.min(F.when(F.col("target") == REGISTERED, F.col("time"))).alias("first_registered"),
        F.min(F.when(F.col("target") == APP_LOADED, F.col("time"))).alias("first_loaded"),
    ]


def start_first_seen_state(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    """Keep per-user first registration and first load as streaming state; upsert changes."""
    state = _usable_parsed(lines).groupBy("initiator_id").agg(*_first_times())
    return _start(state, _merge_changes(table_path, USER_KEYS, FIRST_SEEN_FOLDS), checkpoint, "update", available_now)


def read_first_seen_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The per-user table: one row per id with its earliest registration and load."""
    return read_current(spark, table_path, USER_KEYS, FIRST_SEEN_FOLDS)


def current_next_week_rate(spark: SparkSession, table_path: str) -> DataFrame:
    """The next-week rate of the per-user state as it stands."""
    users = read_first_seen_state(spark, table_path).filter(F.col("first_registered").isNotNull())
    statuses = users.select(R.next_week_status(F.col("first_registered"), F.col("first_loaded")).alias("app_loaded_status"))
    return R.summarize_rate(statuses)


# Hourly counts -------------------------------------------------------------------

HOURLY_KEYS = ("window_start", "target")
# Running totals only grow, so the largest is the latest.
HOURLY_FOLDS = {"events": F.max}


def start_hourly_event_counts(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    """Running counts of parsed rows per UTC hour of event time and target."""
    events = L.event_times(lines).select("target", "time").filter(F.col("time").isNotNull())
    counts = events.groupBy(F.window("time", "1 hour").start.alias("window_start"), "target").agg(
        F.count(F.lit(1)).alias("events")
    )
    return _start(counts, _merge_changes(table_path, HOURLY_KEYS, HOURLY_FOLDS), checkpoint, "update", available_now)


def read_hourly_event_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current counts, one row per hour and target."""
    return read_current(spark, table_path, HOURLY_KEYS, HOURLY_FOLDS)


# Re-delivered lines ----------------------------------------------------------------


def start_dedup_lines(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    """Pass the first occurrence, in landing order, of every distinct non-blank text.

    A micro-batch writes the first occurrence of each of its texts, unless the
    table already has that text from the same or an earlier place. So later
    copies add nothing to the table, before or after a restart. Only if a feed
    delivers an earlier occurrence after a later one, the earlier one is written
    too, and ``read_dedup_lines`` prefers it.

    The table itself is the job's memory: beside each text it has a SHA-256
    digest, and a micro-batch reads the digests and places, not the texts. What
    a worker must hold does not grow with the log.
    """
    place = ("landed_at", "file_name", "line_no", "line_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy("line").agg(F.min(F.struct(*place)).alias("first"))
        firsts = firsts.select("first.*", "line", F.unhex(F.sha2("line", 256)).alias("digest"))
        earlier = [batch_folder(table_path, n) for n in range(batch_id)]
        if earlier:
            seen = spark.read.parquet(*earlier).select("digest", F.struct(*place).alias("seen"))
            is_known = (firsts["digest"] == seen["digest"]) & (seen["seen"] <= F.struct(*(firsts[c] for c in place)))
            firsts = firsts.join(seen, is_known, "left_anti")
        firsts.write.mode("overwrite").parquet(batch_folder(table_path, batch_id))

    return _start(lines.filter(~J.is_blank("line")), write, checkpoint, "append", available_now)


def read_dedup_lines(spark: SparkSession, table_path: str) -> DataFrame:
    occurrence = F.struct("landed_at", "file_name", "line_no", "line_id")
    firsts = spark.read.parquet(table_path).groupBy("line").agg(F.min(occurrence).alias("first"))
    return firsts.select("first.line_id", "first.file_name", "first.line_no", "line")


# Final statuses ----------------------------------------------------------------------

# What is known of each user, and when the log last had an event of theirs.
PROGRESS_FOLDS = {**FIRST_SEEN_FOLDS, "landed_at": F.max}


def _final_as_of(landed_us: int, allowed_lateness: timedelta) -> Column:
    """Whether the week after a user's registration week, plus the lateness, was over at an epoch time."""
    week_after_ends = (F.unix_date(C.week_monday("first_registered")) + 14).cast("long") * F.lit(86_400_000_000)
    return week_after_ends <= F.lit(landed_us - allowed_lateness // timedelta(microseconds=1))


def start_status_updates(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    allowed_lateness: timedelta = timedelta(days=28),
    available_now: bool = False,
) -> StreamingQuery:
    """Emit each registered user's next-week status once it is final, and correct it if a line comes later still.

    A status is final once the log has landed up to the end of the week after
    the user's registration week plus ``allowed_lateness``. A line about older
    events that lands after that still counts: the user's row is emitted again.
    Progress is measured on ``landed_at``, not on event time: event times are
    written by clients and a misread one can lie far in the future, which would
    rush an event-time watermark.

    Each micro-batch is reduced to one row per user and merged into a table of
    first events beside the checkpoint's own files. Users whose status is final
    there, and not yet emitted as it stands, are emitted.
    """
    users_path = f"{checkpoint.rstrip('/')}/users"
    events = R.usable(L.parse_events(lines, keep=("landed_at",)).select("landed_at", "target", "initiator_id", "time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.groupBy("initiator_id").agg(*_first_times(), F.max("landed_at").alias("landed_at"))
        merge_changes(changes, users_path, batch_id, USER_KEYS, PROGRESS_FOLDS)
        users = read_current(spark, users_path, USER_KEYS, PROGRESS_FOLDS, as_of=batch_id)
        landed_us = users.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        final = users.filter(F.lit(False) if landed_us is None else _final_as_of(landed_us, allowed_lateness))
        final = final.select(*USER_KEYS, *FIRST_SEEN_FOLDS)
        if batch_id > 0:
            # Only what earlier micro-batches emitted, so that a replay emits the same rows.
            final = final.subtract(read_current(spark, table_path, USER_KEYS, FIRST_SEEN_FOLDS, as_of=batch_id - 1))
        merge_changes(final, table_path, batch_id, USER_KEYS, FIRST_SEEN_FOLDS)

    return _start(events, write, checkpoint, "append", available_now)


def read_status_updates(spark: SparkSession, table_path: str) -> DataFrame:
    """Final statuses emitted so far, with corrections: one row per registered user whose status is decided."""
    reg, load = F.col("first_registered"), F.col("first_loaded")
    return read_current(spark, table_path, USER_KEYS, FIRST_SEEN_FOLDS).select(
        "initiator_id",
        reg,
        load,
        C.week_monday(reg).alias("registered_week"),
        C.week_monday(load).alias("first_load_week"),
        R.next_week_status(reg, load).alias("app_loaded_status"),
    )


def main(argv: list[str] | None = None) -> int:
    """Run one streaming job until stopped (or, with ``--available-now``, until the feed is used up)."""
    import argparse

    parser = argparse.ArgumentParser(prog="weekpulse.streaming.loglines", description=main.__doc__)
    parser.add_argument("job", choices=["split", "first-seen", "hourly", "dedup", "quarantine", "status"])
    parser.add_argument("feed", help="folder receiving Parquet files of landed log-line rows")
    parser.add_argument("checkpoint", help="checkpoint folder on shared storage")
    parser.add_argument("outputs", nargs="+", help="output table folder(s); split takes registered and app_loaded")
    parser.add_argument("--files-per-trigger", type=int, default=100)
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"weekpulse-stream-{args.job}").getOrCreate()
    lines = landed_lines_stream(spark, args.feed, args.files_per_trigger)
    if args.job == "split":
        if len(args.outputs) != 2:
            parser.error("split needs two outputs: registered and app_loaded")
        query = start_event_split(lines, *args.outputs, args.checkpoint, args.available_now)
    else:
        start = {
            "first-seen": start_first_seen_state,
            "hourly": start_hourly_event_counts,
            "dedup": start_dedup_lines,
            "quarantine": start_quarantine_lines,
        }.get(args.job)
        if start is None:
            query = start_status_updates(lines, args.outputs[0], args.checkpoint, available_now=args.available_now)
        else:
            query = start(lines, args.outputs[0], args.checkpoint, args.available_now)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
