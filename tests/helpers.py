"""Small builders for made-up test input."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, landed_at TIMESTAMP, line STRING"
EVENT_SCHEMA = "initiator_id BIGINT, time TIMESTAMP"


def log_time(ts: str) -> str:
    """Log text (year-day-month, milliseconds, Z) of a 'YYYY-MM-DD HH:MM:SS' UTC time."""
    d = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    return f"{d:%Y-%d-%m}T{d:%H:%M:%S}.000Z"


def event_line(event: str, ts: str, uid: int, **extra) -> str:
    return json.dumps({"event": event, "timestamp": log_time(ts), "initiator_id": uid, **extra})


def lines_frame(spark: SparkSession, texts: list[str], landed_at: str = "2024-06-01 00:00:00") -> DataFrame:
    rows = [(i + 1, "landing/f.jsonl", i + 1, landed_at, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, landed_at STRING, line STRING")
    return df.withColumn("landed_at", F.to_timestamp(F.concat(F.col("landed_at"), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX"))


def events_frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """(initiator_id, 'YYYY-MM-DD HH:MM:SS' UTC or None) rows as an event table."""
    df = spark.createDataFrame(rows, "initiator_id BIGINT, time STRING")
    return df.withColumn("time", F.to_timestamp(F.concat(F.col("time"), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX"))


def utc_text(col: str):
    """A timestamp column as 'YYYY-MM-DD HH:MM:SS' in UTC, whatever the session zone."""
    s = F.unix_seconds(F.col(col))
    return F.concat_ws(
        " ",
        F.date_from_unix_date(F.floor(s / 86400).cast("int")).cast("string"),
        F.format_string("%02d:%02d:%02d", F.floor(F.pmod(s, 86400) / 3600), F.floor(F.pmod(s, 3600) / 60), F.pmod(s, 60)),
    )
