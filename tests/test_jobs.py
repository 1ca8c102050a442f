"""The parse and statistics jobs: save modes, the command line, incremental ingest and upsert."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from tests.oracle import spark_rows
from weekpulse import catalog
from weekpulse.plans import ingest, upsert
from weekpulse.sources import eventlog as L


def _write_log(spark, path, texts):
    lines_frame(spark, texts).select("line").write.text(path)


def test_ingest_windows_add_up_and_rerun_appends_nothing(spark, small, workdir):
    lines = catalog.log_lines(spark, small)
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    mid = first + (last - first) / 2
    start = datetime(2000, 1, 1)
    reg, app, ledger = workdir("reg"), workdir("app"), workdir("ledger")
    a = ingest.ingest_window(spark, lines, start, mid, reg, app, ledger)
    b = ingest.ingest_window(spark, lines, mid, last, reg, app, ledger)
    again = ingest.ingest_window(spark, lines, start, last, reg, app, ledger)
    assert again.count() == 0
    whole = L.parse_events(lines)
    assert sorted(spark_rows(a.unionByName(b)), key=str) == sorted(spark_rows(whole), key=str)
    committed = ingest.read_committed(spark, reg, ledger).count() + ingest.read_committed(spark, app, ledger).count()
    assert committed == whole.count()
    # a window's files are taken whole: files landed after it contribute nothing
    early = lines.filter(F.col("landed_at") <= F.lit(mid)).select("file_name").distinct().count()
    assert ingest.ingested_files(spark, ledger).count() == lines.select("file_name").distinct().count()
    assert early < lines.select("file_name").distinct().count()


def test_upsert_order_and_repeats_do_not_matter(spark, small, workdir):
    events = upsert.history_events(spark, small)
    parsed = L.parse_events(catalog.log_lines(spark, small)).select("target", "initiator_id", "time")
    one = workdir("one")
    upsert.merge_user_firsts(spark, one, events.unionByName(parsed))
    two = workdir("two")
    upsert.merge_user_firsts(spark, two, parsed)
    upsert.merge_user_firsts(spark, two, events)
    upsert.merge_user_firsts(spark, two, parsed)
    a = sorted(spark_rows(upsert.read_user_firsts(spark, one)), key=str)
    b = sorted(spark_rows(upsert.read_user_firsts(spark, two)), key=str)
    assert a == b and upsert.current_version(spark, two) == 2
