"""The JSON-lines event log: landed lines in, typed event rows out.

Every function takes a DataFrame of log lines with at least a ``line`` text
column; other columns (``line_id``, ``file_name``, ``landed_at``, ...) ride
along when asked for. Lines come either from the stored ``log_lines`` table or
straight from the landed files with ``read_landed_files``.

Parsing stays in the JVM and inside whole-stage code generation: a strict
validity check per line, then ``from_json`` with the declared fields, pruned by
Catalyst to those a query reads. There is no shuffle, so parsing scales with
the number of input splits.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpulse.functions import jsonline as J
from weekpulse.functions.logtime import LOG_TIME_PATTERN, parse_time
from weekpulse.schema import APP_LOADED, APP_LOADED_COLUMNS, EVENT_NAMES, PARSED_COLUMNS, REGISTERED, REGISTERED_COLUMNS, SCANNED_COLUMNS

# Internal columns added while parsing.
FIELDS = "_f"
FURTHER = "_further"
KIND = "line_kind"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, recursively, as (file_name, landed_at, line).

    ``file_name`` is the file's full path and ``landed_at`` its modification
    time. Text files are split by Spark across tasks, so large files parse in
    parallel.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        # JSON allows a lone carriage return between values; only a line feed ends a line.
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("line"),
        )
    )


def _with_fields(lines: DataFrame, event_only: bool = False) -> DataFrame:
    """Every line with the declared fields as struct ``_f``, NULL unless the line is exactly one JSON object.

    Each line is parsed exactly once. The parse is a column of its own, and
    the fields come out of a one-element ``explode``: Catalyst pushes filters
    through projections by inlining them, which would parse a line again for
    every filter, but a generator's output cannot be inlined.
    """
    cols = lines.columns
    parsed = lines.select(*cols, J.parse_checked("line", event_only).alias("_parsed"))
    fields = J.checked_fields("line", F.col("_parsed"))
    return parsed.select(*cols, F.explode(F.array(fields)).alias(FIELDS))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``line_kind`` and, for object lines, the declared fields as struct ``_f``."""
    kind = (
        F.when(J.is_blank("line"), F.lit(J.BLANK))
        .when(F.col(FIELDS).isNotNull(), F.lit(J.OBJECT))
        .otherwise(F.lit(J.MALFORMED))
    )
    return _with_fields(lines).withColumn(KIND, kind)


def object_lines(lines: DataFrame) -> DataFrame:
    """Lines whose text is exactly one JSON object, with the declared fields as struct ``_f``."""
    return classified_lines(lines).filter(F.col(KIND) == J.OBJECT)


def _event_lines(lines: DataFrame, event_only: bool = False) -> DataFrame:
    """The object lines whose event is ``registered`` or ``app_loaded``.

    Such a line has the name in its text, or a backslash if characters of the name are
    escaped. Other lines need no parse.
    """
    may_name = F.col("line").contains("\\")
    for name in EVENT_NAMES:
        may_name |= F.col("line").contains(name)
    return _with_fields(lines.filter(may_name), event_only).filter(_f("event").isin(*EVENT_NAMES))


def event_times(lines: DataFrame) -> DataFrame:
    """``target``, ``initiator_id`` and ``time`` of the rows of ``parse_events``, without reading further fields."""
    # The log's time pattern has letters, so no number can be a time, however it is written.
    return _event_lines(lines, event_only=True).select(
        _f("event").alias("target"), _f("initiator_id").alias("initiator_id"), parse_time(_f("timestamp")).alias("time")
    )


def _f(name: str) -> Column:
    return F.col(f"{FIELDS}.{name}")


def scan_events(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed scan of the log with a declared set of fields.

    One row per line that is exactly one JSON object; blank and malformed lines
    give nothing. ``event``, ``timestamp``, ``device_type``, ``channel`` and
    ``locale`` are text (numbers as their JSON text), ``initiator_id`` a BIGINT
    when the value is a JSON integer, ``client`` a struct of ``app_version`` and
    ``os``. Absent keys and JSON nulls give NULL. ``keep`` names line columns to
    carry in front.
    """
    return object_lines(lines).select(*keep, *[_f(c).alias(c) for c in SCANNED_COLUMNS])


def dirty_lines(lines: DataFrame, keep: Sequence[str] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object, with their exact text."""
    return classified_lines(lines).filter(F.col(KIND) == J.MALFORMED).select(*keep, "line")


def _parsed_projection(time_format: str = LOG_TIME_PATTERN) -> list[Column]:
    event = _f("event")
    is_reg = event == REGISTERED
    device = _f("device_type")
    return [
        event.alias("target"),
        F.when(is_reg, F.coalesce(_f("channel"), device)).alias("channel"),
        _f("client").alias("client"),
        F.when(~is_reg, device).alias("device_type"),
        event.alias("event"),
        _f("initiator_id").alias("initiator_id"),
        parse_time(_f("timestamp"), time_format).alias("time"),
    ]


def parse_events(
    lines: DataFrame,
    keep: Sequence[str | Column] = (),
    time_format: str = LOG_TIME_PATTERN,
    further: tuple[T.StructType, T.StructType] | None = None,
) -> DataFrame:
    """The parse job's event rows: one per line whose event is exactly ``registered`` or ``app_loaded``.

    ``target`` names the event. Registrations take ``channel`` from the line's
    channel, or else its device type; loads keep ``device_type`` as sent.
    ``time`` is the event time read by ``time_format`` (NULL where unreadable) and
    ``initiator_id`` NULL unless a JSON integer; such rows are kept. Repeated
    lines give repeated rows. ``keep`` names line columns to carry in front.
    ``further``, from ``further_fields``, adds a column for each other field of the log.
    """
    objs = _event_lines(lines)
    if further is None:
        return objs.select(*keep, *_parsed_projection(time_format))
    read, named = further
    text = J.exact_numbers("line") if _all_text(read) else F.col("line")
    fields = F.from_json(text, read, J.STRICT_JSON).cast(named)
    rows = objs.select(*keep, *_parsed_projection(time_format), F.explode(F.array(fields)).alias(FURTHER))
    return rows.select(*rows.columns[:-1], *[F.col(FURTHER).getField(n).alias(n) for n in named.names])


def _all_text(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return all(_all_text(f.dataType) for f in kind.fields)
    return _all_text(kind.elementType) if isinstance(kind, T.ArrayType) else isinstance(kind, T.StringType)


def _without_repeats(kind: T.DataType) -> T.DataType:
    """The type with each field once; a key repeated within an object shows up several times."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_without_repeats(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    fields: dict[str, T.DataType] = {}
    for f in kind.fields:
        found = _without_repeats(f.dataType)
        fields[f.name] = found if fields.get(f.name, found) == found else T.StringType()
    return T.StructType([T.StructField(name, found) for name, found in fields.items()])


def _distinct_names(kind: T.DataType, taken: Sequence[str] = ()) -> T.DataType:
    """The same type with names that differ by more than case, from each other and from those taken."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_distinct_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    used, wanted, names = set(taken), {n.lower() for n in kind.names}, {}
    for name in sorted(kind.names, key=lambda n: (n != n.lower(), n)):
        new, k = name, 2
        while new.lower() in used or (new != name and new.lower() in wanted):
            new, k = f"{name}_{k}", k + 1
        used.add(new.lower())
        names[name] = new
    return T.StructType([T.StructField(names[f.name], _distinct_names(f.dataType)) for f in kind.fields])


def further_fields(lines: DataFrame, typed: bool = False) -> tuple[T.StructType, T.StructType]:
    """The fields that the JSON objects of a log have beyond those the parse job defines.

    Spark infers them from all lines: objects as structs and lists as arrays, also
    nested ones. Other values are text, numbers exactly as written; with ``typed``,
    numbers and booleans get their own types. A field whose values disagree is text,
    and so is one that is always null.

    Returns the type to read by and the same type with the names of the table
    columns. Keys that differ only by case, or clash with a column of the parse job,
    get a number at the end; the one in lower case keeps its name.
    """
    # Python's reader takes files only, and refuses keys that repeat; the JVM's reader also takes a table of lines.
    spark = lines.sparkSession
    texts = getattr(object_lines(lines).select("line")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.options(**J.STRICT_JSON, primitivesAsString=str(not typed).lower())
    found = _without_repeats(T.StructType.fromJson(json.loads(reader._jreader.json(texts).schema().json())))
    defined = {"timestamp", "channel", "client", "device_type", "event", "initiator_id"}
    read = T.StructType([f for f in found.fields if f.name not in defined])
    return read, _distinct_names(read, PARSED_COLUMNS)


def _further_columns(parsed: DataFrame) -> list[str]:
    return [_quoted(c) for c in parsed.columns if c not in PARSED_COLUMNS]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def registered_rows(parsed: DataFrame) -> DataFrame:
    """The ``registered`` table's columns of parsed registration rows."""
    return parsed.filter(F.col("target") == REGISTERED).select(*REGISTERED_COLUMNS, *_further_columns(parsed))


def app_loaded_rows(parsed: DataFrame) -> DataFrame:
    """The ``app_loaded`` table's columns of parsed load rows."""
    return parsed.filter(F.col("target") == APP_LOADED).select(*APP_LOADED_COLUMNS, *_further_columns(parsed))
