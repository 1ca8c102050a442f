"""Chat records with tool calls: link calls to results, order, validate and serialise them.

Calls and results meet in a join on the call's identifier. Chats may use an identifier
again in later turns, so calls of one identifier are numbered, and a result or a mention
of the identifier means its latest call up to then. An argument may use an
earlier result as ``{"$result": "<call id>"}``; such calls come after the ones they
need. Arguments are checked against the tool's JSON schema. Each message and each
call becomes one line of canonical JSON: sorted keys, no spaces, whole numbers
without a fraction.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.llm.stages import written

_NEEDS = r'"\$result"\s*:\s*"([^"]*)"'
_ID = ["conv_id", "call_id"]
_CALL = [*_ID, "nth"]
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_KINDS: dict[str, tuple[type, ...]] = {
    "object": (dict,), "array": (list,), "string": (str,), "boolean": (bool,), "null": (type(None),),
    "number": (int, float), "integer": (int, float),
}


def _finite(text: str) -> float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"number out of range: {text}")
    return value


def read_json(text: str) -> Any:
    """Parse JSON; raises ValueError for anything else, such as NaN, and for numbers too large for a double."""
    return json.loads(text, parse_float=_finite, parse_constant=_finite)


def _is_kind(value: Any, kind: str) -> bool:
    if kind in ("number", "integer") and isinstance(value, bool):
        return False
    return isinstance(value, _KINDS[kind]) and (kind != "integer" or value == int(value))


def canonical(value: Any) -> str:
    """One spelling for equal JSON values; halves of surrogate pairs stay escaped, since UTF-8 has none."""

    def plain(x: Any) -> Any:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    text = json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _LONE_SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def schema_errors(value: Any, schema: dict | bool, path: str = "$") -> list[str]:
    """What breaks the schema; knows type, enum, minimum, maximum, required, properties, additionalProperties and items.

    A reference to another call's result fits every schema. A type may be a list of
    types; ``true`` allows every value and ``false`` none.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    kind = schema.get("type", [])
    kinds = [kind] if isinstance(kind, str) else kind
    if kinds and not any(_is_kind(value, k) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for k, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{path}[{k}]")]
    return errors


def number_calls(calls: DataFrame) -> DataFrame:
    """The distinct calls that have an identifier; ``nth`` counts those of one identifier in order of turn."""
    by_turn = Window.partitionBy(*_ID).orderBy("turn")
    distinct = calls.filter("call_id is not null").select(*_ID, "turn", "tool", "arguments").distinct()
    return distinct.withColumn("nth", F.row_number().over(Window.partitionBy(*_ID).orderBy("turn", "tool", "arguments"))).withColumn(
        "first", F.rank().over(by_turn)
    )


def latest_calls(mentions: DataFrame, calls: DataFrame) -> DataFrame:
    """Add to mentions of a call_id the numbers ``first`` to ``last`` of its calls in the latest turn that has any.

    Turns after the mention's do not count, nor does its own turn if ``before`` is
    true. Both numbers are NULL if no turn is left.
    """
    marks = calls.select(*_ID, "turn", F.lit(1).alias("_order"), F.struct("first", F.col("nth").alias("last")).alias("_calls"))
    placed = mentions.withColumn("_order", F.when(F.col("before"), 0).otherwise(2))
    so_far = Window.partitionBy(*_ID).orderBy("turn", "_order", "_calls").rowsBetween(Window.unboundedPreceding, 0)
    seen = placed.unionByName(marks, allowMissingColumns=True).withColumn("_seen", F.last("_calls", ignorenulls=True).over(so_far))
    return seen.filter("_order != 1").select(*mentions.columns, "_seen.first", "_seen.last")


def number_results(results: DataFrame, calls: DataFrame) -> DataFrame:
    """The distinct results, with the number ``nth`` of the call that each answers; NULL if no call is left for it.

    Results answer the calls of the latest turn up to theirs, one each in order.
    Those without such a turn are dealt to the calls of their identifier from the first on.
    """
    results = results if "turn" in results.columns else results.withColumn("turn", F.lit(None).cast("long"))
    distinct = results.select(*_ID, "turn", "result").distinct().withColumn("before", F.lit(False))
    in_order = Window.partitionBy(*_ID, "first").orderBy("turn", "result")
    # A result with a turn goes before one without, if both would answer the same call.
    rivals = Window.partitionBy(*_CALL).orderBy(F.col("last").isNull(), "turn", "result")
    return (
        latest_calls(distinct, calls)
        .withColumn("nth", F.coalesce("first", F.lit(1)) + F.row_number().over(in_order) - 1)
        .withColumn("nth", F.when(F.col("last").isNull() | (F.col("nth") <= F.col("last")), F.col("nth")))
        .withColumn("nth", F.when(F.row_number().over(rivals) == 1, F.col("nth")))
        .select(*_CALL, F.col("turn").alias("result_turn"), "result", F.lit(True).alias("answered"))
    )


def call_depths(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """conv_id, call_id, nth and depth: 0 for a call that needs no other, else one more than the deepest it needs.

    ``calls`` are numbered. A reference means the latest call of its identifier up
    to then, or the first one if all come later. References to calls that do not
    exist are ignored. Calls in a circle, or behind one, get no row.
    """
    key, need = _CALL, ["conv_id", "needed", "needed_nth"]
    ids = calls.select(*key)
    named = calls.select(*key, "turn", F.explode(F.regexp_extract_all("arguments", F.lit(_NEEDS), 1)).alias("needed")).distinct()
    mentions = named.select(
        "conv_id", F.col("needed").alias("call_id"), "turn", (F.col("needed") == F.col("call_id")).alias("before"),
        F.col("call_id").alias("caller"), F.col("nth").alias("caller_nth"),
    )
    needs = latest_calls(mentions, calls).select(
        "conv_id", F.col("caller").alias("call_id"), F.col("caller_nth").alias("nth"),
        F.col("call_id").alias("needed"), F.coalesce("last", F.lit(1)).alias("needed_nth"),
    )
    needs = written(spark, needs.join(ids.toDF(*need), need, "left_semi"), "needs")
    settled = written(spark, ids.join(needs, key, "left_anti").withColumn("depth", F.lit(0)), "depths")
    parts, depth = [settled], 0
    while not needs.isEmpty():
        # Needs met in the last round fall away; a call whose needs are all met has the next depth.
        last = parts[-1].select(*key).toDF(*need)
        left = written(spark, needs.join(last, need, "left_anti"), "needs")
        depth += 1
        ready = written(spark, needs.select(*key).distinct().join(left, key, "left_anti").withColumn("depth", F.lit(depth)), "depths")
        if ready.isEmpty():
            break
        parts.append(ready)
        needs = left
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def format_chats(spark: SparkSession, messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message and per call: conv_id, turn, depth, call_id, status and json.

    ``messages`` has conv_id, turn, role, text; ``calls`` conv_id, turn, call_id,
    tool, arguments (JSON); ``results`` conv_id, call_id, result and, where chats use
    identifiers again, turn; ``tools`` tool and schema (JSON). Rows in order of turn,
    depth (a message has -1) and call_id form the conversation. Status of a call is
    ``ok``, ``no_result``, ``bad_json`` (also nested too deeply, or with numbers beyond a
    double), ``unknown_tool``, ``bad_schema`` (the tool's), ``invalid`` or ``circular``;
    of a message ``ok``. A result that no call is left for has a row of its own with
    status ``no_call``. Equal rows of calls with an identifier, and of results, count
    once. NULL texts and ids are written as null; calls without an identifier have no
    result. Other columns are not used.
    """
    numbered = written(spark, number_calls(calls), "calls")
    single = numbered.join(call_depths(spark, numbered), _CALL, "left").withColumn("kind", F.lit("call"))
    linked = single.join(number_results(results, numbered), _CALL, "full_outer")
    stray = F.col("kind").isNull()
    linked = linked.select(
        *_ID, F.when(stray, F.col("result_turn")).otherwise(F.col("turn")).alias("turn"), F.when(stray, 0).otherwise(F.col("depth")).alias("depth"),
        F.coalesce("kind", F.lit("result")).alias("kind"), "tool", "arguments", "answered", "result",
    )
    nameless = calls.filter("call_id is null").select(*_ID, "turn", "tool", "arguments", F.lit(0).alias("depth"), F.lit("call").alias("kind"))
    schemas = tools.groupBy("tool").agg(F.min("schema").alias("schema"))
    called = linked.unionByName(nameless, allowMissingColumns=True).join(schemas, "tool", "left")
    said = messages.select("conv_id", "turn", F.lit(-1).alias("depth"), F.lit("message").alias("kind"), "role", "text")
    rows = called.unionByName(said, allowMissingColumns=True)
    columns = ["conv_id", "turn", "depth", "call_id", "kind", "role", "text", "tool", "arguments", "answered", "result", "schema"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_serialised(row) for row in batch.to_pylist()]
            added = [pa.array([d[k] for d in done], pa.string()) for k in (0, 1)]
            kept = ["conv_id", "turn", "depth", "call_id"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "status", "json"])

    return rows.select(*columns).mapInArrow(run, "conv_id long, turn long, depth int, call_id string, status string, json string")


def _serialised(row: dict) -> tuple[str, str]:
    """Status and canonical JSON of a message, a call or a result without a call."""
    if row["kind"] == "message":
        return "ok", canonical({"role": row["role"], "content": row["text"]})
    if row["kind"] == "result":
        return "no_call", canonical({"role": "tool", "tool_call": {"id": row["call_id"]}, "result": row["result"]})
    record = {"role": "assistant", "tool_call": {"id": row["call_id"], "name": row["tool"]}, "result": row["result"]}
    try:
        arguments = read_json(row["arguments"] or "")
        canonical([[[arguments]]])
    except (ValueError, RecursionError):
        return "bad_json", canonical(record | {"raw_arguments": row["arguments"]})
    record["tool_call"]["arguments"] = arguments
    try:
        errors = schema_errors(arguments, read_json(row["schema"])) if row["schema"] else []
    except (ValueError, TypeError, KeyError, AttributeError, RecursionError):
        return "bad_schema", canonical(record)
    if errors:
        record["errors"] = errors
    status = (
        "unknown_tool" if not row["schema"] else "invalid" if errors else "circular" if row["depth"] is None
        else "ok" if row["answered"] else "no_result"
    )
    return status, canonical(record)
