"""Column functions for one JSON-lines log line.

A line is *blank* when it is empty or made only of spaces and tabs. Otherwise it
is usable only when its whole text is exactly one JSON object. Spark's JSON
readers stop after the first complete value and ignore what follows, so
``{"a":1}}`` would pass them. ``checked_fields`` closes that gap in the same
single parse that reads the fields: it parses ``[<line>,{"h":<hash of line>}]``
with ``from_json``. The array only closes with our hash object as its second
element when the line is one complete value, since a line cannot contain its
own 64-bit hash. Single quotes and NaN are switched off, and Jackson's defaults
already refuse comments, leading zeros, trailing commas and unquoted names, so
what passes is standard JSON; a repeated key keeps its last value.

Fields are declared, matched exactly (case matters) and pruned by Catalyst to
those a query reads: strings come as they are, other values as their JSON
text, ``initiator_id`` only when it is a JSON integer. ``from_json`` would rewrite
numbers such as ``1.50`` or ``1e3``, so the few lines that have any get them as
strings first. Reports that need to know whether a value was a string ask
``string_value``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank: empty, or only spaces and tabs.
BLANK_LINE = r"^[ \t]*\z"
# JSON allows spaces, tabs, CR and LF before a value.
STARTS_WITH_OBJECT = r"^[ \t\r\n]*\{"

# A whole JSON string, and a number that a reader would write differently: one with a fraction or an exponent, or -0.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_CHANGED_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)|-0(?![0-9.eE])"
# A quick look for lines that may have one. Most have none, and a pattern that begins with one character is searched faster.
_MAY_CHANGE = r"[:\[,]\s*+(?:-?[0-9]++[.eE][0-9.eE+-]*+|-0)(?:[\s,}\]]|\z)"
# Valid JSON has no such character, neither in strings nor between them.
_MARK = "\u0001"
# Text that a number, boolean, object or list could also have given.
_LITERAL_TEXT = r"^(?:-?[0-9]|true\z|false\z|[\[{])"

# The log fields every reader declares.
LOG_FIELDS_DDL = (
    "event STRING, timestamp STRING, initiator_id BIGINT, device_type STRING, "
    "channel STRING, client STRUCT<app_version: STRING, os: STRING>, locale STRING"
)
# The fields that say who did what, and when.
EVENT_FIELDS_DDL = "event STRING, timestamp STRING, initiator_id BIGINT"

# Reader options that make from_json accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
# Field of the trailing check object; it never reaches callers.
_CHECK = "__line_hash"

# Line kinds.
BLANK = "blank"
MALFORMED = "malformed"
OBJECT = "object"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of spaces and tabs."""
    return _col(line).rlike(BLANK_LINE)


def exact_numbers(line: Column | str) -> Column:
    """The line with every number that a JSON reader would rewrite turned into a string of the same text.

    Only text outside of strings is changed, and no invalid line becomes valid.
    """
    text = _col(line)
    marked = F.regexp_replace(text, f"({_STRING})|({_CHANGED_NUMBER})(?!\\s*+:)", f"$1{_MARK}$2{_MARK}")
    quoted = F.translate(F.replace(marked, F.lit(_MARK * 2), F.lit("")), _MARK, '"')
    return F.when(text.rlike(_MAY_CHANGE) & ~text.contains(_MARK), quoted).otherwise(text)


def _exact_ids(text: Column) -> Column:
    """The line with exact numbers if it has any that an integer field would misread or the reader refuse.

    These are -0, which is no id, and numbers of more than 1,000 digits.
    """
    odd = F.octet_length(text) > 1000
    for before in ": \t\r\n":
        odd |= text.contains(f"{before}-0")
    return F.when(odd, exact_numbers(text)).otherwise(text)


def parse_checked(line: Column | str, event_only: bool = False) -> Column:
    """``[fields, check]`` parsed from the wrapped line; feed it to ``checked_fields``.

    ``event_only`` reads just the fields of ``EVENT_FIELDS_DDL``, in less than half the
    time. Numbers given as ``event`` or ``timestamp`` may then be written differently.
    """
    text = _col(line)
    tag = F.xxhash64(text).cast("string")
    fields, exact = (EVENT_FIELDS_DDL, _exact_ids(text)) if event_only else (LOG_FIELDS_DDL, exact_numbers(text))
    wrapped = F.concat(F.lit("["), exact, F.lit(f',{{"{_CHECK}":'), tag, F.lit("}]"))
    return F.from_json(wrapped, f"ARRAY<STRUCT<{fields}, {_CHECK}: BIGINT>>", STRICT_JSON)


def checked_fields(line: Column | str, parsed: Column | None = None) -> Column:
    """STRUCT of the declared fields when the line is exactly one JSON object; NULL otherwise.

    ``parsed`` is ``parse_checked(line)``, passed in when it is already a
    column, so that the parse runs once.
    """
    text = _col(line)
    arr = parse_checked(text) if parsed is None else parsed
    whole = (F.size(arr) == 2) & (arr.getItem(1).getField(_CHECK) == F.xxhash64(text)) & arr.getItem(0).isNotNull()
    # Most lines begin with the brace itself, which is found faster than the pattern.
    return F.when(whole & (text.startswith("{") | text.rlike(STARTS_WITH_OBJECT)), arr.getItem(0).dropFields(_CHECK))


def is_json_object(line: Column | str) -> Column:
    """True when the line's whole text is exactly one JSON object; False otherwise, also for NULL."""
    return F.coalesce(checked_fields(line).isNotNull(), F.lit(False))


def string_value(line: Column | str, key: str, text: Column) -> Column:
    """The top-level value under ``key`` if it is a JSON string, else NULL; the last one if the key is repeated.

    ``text`` is the value as the declared fields have it. Only where another kind of
    value could have given that text, the line is parsed again, with an s in front of
    every string.
    """
    marked = F.regexp_replace(_col(line), f'"({_STRING[1:-1]})"', '"s$1"')
    value = F.from_json(marked, f"s{key} STRING", STRICT_JSON).getField(f"s{key}")
    return F.when(~text.rlike(_LITERAL_TEXT), text).when(value.startswith("s"), F.substr(value, F.lit(2)))


def has_key(line: Column | str, key: str) -> Column:
    """Whether the line's object has a top-level key, whatever its value."""
    return F.array_contains(F.json_object_keys(_col(line)), key)


def key_values(line: Column | str) -> Column:
    """An array of each distinct top-level key and whether its value, the last one if repeated, is JSON null."""
    entries = F.reverse(F.map_entries(F.from_json(_col(line), "map<string,string>", STRICT_JSON)))
    keys = F.transform(entries, lambda e: e["key"])
    return F.transform(
        F.array_distinct(keys), lambda k: F.struct(k.alias("key"), F.get(entries, F.array_position(keys, k).cast("int") - 1)["value"].isNull().alias("is_null"))
    )
