"""Names and shapes of the product event data.

The raw log is JSON lines; the parse job splits it into a ``registered`` table
and an ``app_loaded`` table. Event names are matched exactly (case and white
space matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The two event names the statistics use.
REGISTERED = "registered"
APP_LOADED = "app_loaded"
EVENT_NAMES = (REGISTERED, APP_LOADED)

# Top-level log fields that every collector is expected to send.
KNOWN_LOG_FIELDS = ("event", "timestamp", "initiator_id", "device_type")

CLIENT_TYPE = T.StructType(
    [
        T.StructField("app_version", T.StringType()),
        T.StructField("os", T.StringType()),
    ]
)

# One row per line of a landed log file.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of the stored tables, in their stored order.
REGISTERED_COLUMNS = ("channel", "client", "event", "initiator_id", "time")
APP_LOADED_COLUMNS = ("client", "device_type", "event", "initiator_id", "time")

# Columns of parsed event rows, as the parse job yields them.
PARSED_COLUMNS = ("target", "channel", "client", "device_type", "event", "initiator_id", "time")

# Columns of the typed JSON scan of the log.
SCANNED_COLUMNS = ("event", "timestamp", "initiator_id", "device_type", "channel", "client", "locale")

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("client", CLIENT_TYPE),
        T.StructField("device_type", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("initiator_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)
