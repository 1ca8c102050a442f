"""Streaming jobs: restarts over a growing feed end where one batch run over all lines ends."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from weekpulse import catalog
from weekpulse.operators.loglines import quarantine_reasons, redelivered_lines
from weekpulse.operators.retention import next_week_rate, user_next_week_status
from weekpulse.schema import LOG_LINE_SCHEMA
from weekpulse.sources import eventlog as L
from weekpulse.streaming import loglines as S


def _feed_in_two_parts(spark, root, feed):
    lines = catalog.log_lines(spark, root)
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    first = lines.filter(F.col("line_id") <= cut)
    second = lines.filter(F.col("line_id") > cut)
    first.write.mode("append").parquet(feed)
    return lines, second


def test_split_and_state_survive_a_restart(spark, tiny, workdir):
    feed, ck1, ck2 = workdir("feed"), workdir("ck"), workdir("ck")
    reg, app, state = workdir("reg"), workdir("app"), workdir("state")
    lines, rest = _feed_in_two_parts(spark, tiny, feed)
    for _ in range(2):
        S.start_event_split(S.landed_lines_stream(spark, feed), reg, app, ck1, available_now=True).awaitTermination()
        S.start_first_seen_state(S.landed_lines_stream(spark, feed), state, ck2, available_now=True).awaitTermination()
        if rest is not None:
            rest.write.mode("append").parquet(feed)
            rest = None
    # a third run finds nothing new and changes nothing
    S.start_event_split(S.landed_lines_stream(spark, feed), reg, app, ck1, available_now=True).awaitTermination()
    split = S.read_event_split(spark, reg, app)
    assert sorted(spark_rows(split), key=str) == sorted(spark_rows(L.parse_events(lines)), key=str)
    rate = S.current_next_week_rate(spark, state).first()
    parsed = L.parse_events(lines)
    regs, loads = parsed.filter("target = 'registered'"), parsed.filter("target = 'app_loaded'")
    assert tuple(rate) == tuple(next_week_rate(regs, loads).first())


def test_counts_and_dedup_match_batch(spark, tiny, workdir):
    feed, ck1, ck2 = workdir("feed"), workdir("ck"), workdir("ck")
    hourly, dedup = workdir("hourly"), workdir("dedup")
    lines, rest = _feed_in_two_parts(spark, tiny, feed)
    for _ in range(2):
        S.start_hourly_event_counts(S.landed_lines_stream(spark, feed), hourly, ck1, available_now=True).awaitTermination()
        S.start_dedup_lines(S.landed_lines_stream(spark, feed), dedup, ck2, available_now=True).awaitTermination()
        if rest is not None:
            rest.write.mode("append").parquet(feed)
            rest = None
    parsed = L.parse_events(lines).filter(F.col("time").isNotNull())
    batch = parsed.groupBy(F.window("time", "1 hour").start.alias("window_start"), "target").count()
    assert sorted(spark_rows(S.read_hourly_event_counts(spark, hourly)), key=str) == sorted(spark_rows(batch), key=str)
    firsts = S.read_dedup_lines(spark, dedup)
    nonblank_texts = lines.filter(~F.col("line").rlike(r"^[ \t]*\z")).select("line").distinct().count()
    assert firsts.count() == nonblank_texts
    repeated = {r.line: r.first_line_id for r in redelivered_lines(lines).collect()}
    kept = {r.line: r.line_id for r in firsts.collect()}
    assert all(kept[t] == i for t, i in repeated.items())


def test_state_streams_read_only_event_fields(spark, tiny, workdir):
    feed = workdir("feed")
    catalog.log_lines(spark, tiny).write.parquet(feed)
    for start in (S.start_first_seen_state, S.start_hourly_event_counts):
        query = start(S.landed_lines_stream(spark, feed), workdir("table"), workdir("ck"), available_now=True)
        query.awaitTermination()
        plan = query._jsq.streamingQuery().lastExecution().toString()
        assert "initiator_id" in plan and "device_type" not in plan


def test_quarantine_table_has_each_line_once_after_restarts(spark, odd, workdir):
    feed, checkpoint, table = workdir("feed"), workdir("ck"), workdir("quarantine")
    lines, rest = _feed_in_two_parts(spark, odd, feed)
    for more in (rest, None, None):
        S.start_quarantine_lines(S.landed_lines_stream(spark, feed), table, checkpoint, available_now=True).awaitTermination()
        if more is not None:
            more.write.mode("append").parquet(feed)
    got = S.read_quarantine_lines(spark, table)
    assert got.columns == ["line_id", "file_name", "line_no", "landed_at", "reason", "line"]
    batch = quarantine_reasons(lines, keep=("landed_at",))
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(batch), key=str) != []


def test_each_text_is_written_once_across_restarts(spark, odd, workdir):
    feed, checkpoint, table = workdir("feed"), workdir("ck"), workdir("dedup")
    lines = catalog.log_lines(spark, odd)
    cut = lines.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    for part in (lines.filter(F.col("landed_at") <= F.lit(cut)), lines.filter(F.col("landed_at") > F.lit(cut)), lines):
        part.coalesce(1).write.mode("append").parquet(feed)
        S.start_dedup_lines(S.landed_lines_stream(spark, feed), table, checkpoint, available_now=True).awaitTermination()
    written = spark.read.parquet(table).select("line_id", "file_name", "line_no", "line")
    texts = lines.filter(~F.col("line").rlike(r"^[ \t]*\z")).select("line").distinct().count()
    assert written.count() == texts > 0
    assert sorted(spark_rows(written), key=str) == sorted(spark_rows(S.read_dedup_lines(spark, table)), key=str)


def test_dedup_holds_no_text_between_batches(spark, workdir):
    # Made-up lines; the second file has a copy, a new text and an earlier occurrence of a known text.
    feed, checkpoint, table = workdir("feed"), workdir("ck"), workdir("dedup")
    day = [datetime.fromisoformat(f"2024-01-0{d}T12:00:00+00:00") for d in (1, 2, 3)]
    batches = [
        [(1, "b", 1, day[1], "x"), (2, "b", 2, day[1], "x"), (3, "b", 3, day[1], "y"), (4, "b", 4, day[1], " ")],
        [(5, "c", 1, day[2], "x"), (6, "c", 2, day[2], "z"), (7, "a", 1, day[0], "y"), (8, "c", 3, day[2], None)],
    ]
    for batch in batches:
        spark.createDataFrame(batch, LOG_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        query = S.start_dedup_lines(S.landed_lines_stream(spark, feed), table, checkpoint, available_now=True)
        query.awaitTermination()
        assert all(not p.stateOperators for p in query.recentProgress)
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 3, 6, 7]
    assert sorted((r.line, r.line_id) for r in S.read_dedup_lines(spark, table).collect()) == [("x", 1), ("y", 7), ("z", 6)]


def _log_line(n, day, event, user, event_day):
    text = f'{{"event":"{event}","timestamp":"2024-{event_day}T09:30:00.000Z","initiator_id":{user}}}'
    return (n, f"made-up/{day}.jsonl", n, datetime.fromisoformat(f"2024-{day}T12:00:00+00:00"), text)


def test_late_line_corrects_a_final_status(spark, workdir):
    # Made-up lines; their timestamps are written year-day-month.
    feed, checkpoint, table = workdir("feed"), workdir("ck"), workdir("status")
    batches = [
        [_log_line(1, "01-09", "registered", 7, "09-01"), _log_line(2, "01-09", "registered", 8, "09-01")],
        [_log_line(3, "04-20", "app_loaded", 9, "20-04")],
        [_log_line(4, "04-21", "app_loaded", 7, "16-01"), _log_line(5, "04-21", "registered", 9, "20-04")],
    ]
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, LOG_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        S.start_status_updates(S.landed_lines_stream(spark, feed), table, checkpoint, available_now=True).awaitTermination()
        seen.append({r.initiator_id: r.app_loaded_status for r in S.read_status_updates(spark, table).collect()})
    assert seen == [{}, {7: 0, 8: 0}, {7: 1, 8: 0}]


def test_statuses_need_no_python_per_user(spark, workdir):
    # Made-up users, too many to visit one by one in this time.
    feed, table, users = workdir("feed"), workdir("status"), 150_000
    stamp = F.when(F.col("id") < users, "2024-09-01T09:30:00.000Z").otherwise("2024-16-01T09:30:00.000Z")
    event = F.when(F.col("id") < users, "registered").otherwise("app_loaded")
    text = F.format_string('{"event":"%s","timestamp":"%s","initiator_id":%d}', event, stamp, F.col("id") % users)
    landed = F.when(F.col("id") < users, F.lit("2024-01-10")).otherwise(F.lit("2024-04-20")).cast("timestamp")
    lines = spark.range(2 * users).select(
        F.col("id").alias("line_id"), F.lit("made-up/1.jsonl").alias("file_name"), F.col("id").cast("int").alias("line_no"),
        landed.alias("landed_at"), text.alias("line"),
    )
    lines.coalesce(4).write.parquet(feed)
    started = time.monotonic()
    S.start_status_updates(S.landed_lines_stream(spark, feed, 4), table, workdir("ck"), available_now=True).awaitTermination()
    assert time.monotonic() - started < 60
    counts = S.read_status_updates(spark, table).groupBy("app_loaded_status").count().collect()
    assert [tuple(r) for r in counts] == [(1, users)]


def test_final_statuses_are_emitted_once(spark, workdir):
    # Made-up lines; their timestamps are written year-day-month.
    feed, checkpoint, table = workdir("feed"), workdir("ck"), workdir("status")
    for n, (day, event, user) in enumerate([("01-09", "registered", 7), ("04-20", "registered", 8), ("04-21", "app_loaded", 9)]):
        line = _log_line(n, day, event, user, f"{day[3:]}-{day[:2]}")
        spark.createDataFrame([line], LOG_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        S.start_status_updates(S.landed_lines_stream(spark, feed), table, checkpoint, available_now=True).awaitTermination()
    assert [r.initiator_id for r in spark.read.parquet(table).collect()] == [7]


def test_status_updates_equal_batch_statuses(spark, small, workdir):
    feed = workdir("feed")
    lines = catalog.log_lines(spark, small)
    for m in [r[0] for r in lines.select(F.date_trunc("month", "landed_at").alias("m")).distinct().orderBy("m").collect()]:
        lines.filter(F.date_trunc("month", "landed_at") == F.lit(m)).write.mode("append").parquet(feed)
    table = workdir("status")
    S.start_status_updates(S.landed_lines_stream(spark, feed), table, workdir("ck"), available_now=True).awaitTermination()
    emitted = S.read_status_updates(spark, table)
    parsed = L.parse_events(lines)
    batch = user_next_week_status(parsed.filter("target = 'registered'"), parsed.filter("target = 'app_loaded'"))
    expected = {r.initiator_id: r.app_loaded_status for r in batch.collect()}
    got = [(r.initiator_id, r.app_loaded_status) for r in emitted.collect()]
    assert len(got) == len(dict(got)) > 0
    assert all(expected[user] == status for user, status in got)


def test_command_line_runs_a_stream_to_the_end(spark, tiny, workdir):
    feed, ck, table = workdir("feed"), workdir("ck"), workdir("firsts")
    lines = catalog.log_lines(spark, tiny)
    lines.write.parquet(feed)
    assert S.main(["first-seen", feed, ck, table, "--available-now"]) == 0
    parsed = L.parse_events(lines)
    batch = next_week_rate(parsed.filter("target = 'registered'"), parsed.filter("target = 'app_loaded'")).first()
    assert tuple(S.current_next_week_rate(spark, table).first()) == tuple(batch)
