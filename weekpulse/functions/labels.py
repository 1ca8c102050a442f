"""Small column helpers shared by the reports: label clean-up and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (no other white space)."""
    return F.btrim(_col(c), F.lit(" \t"))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case the ASCII letters A-Z only; other characters stay as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def clean_label(c: Column | str) -> Column:
    """Trimmed of spaces and tabs, lower-cased, and NULL when empty."""
    v = F.lower(strip_blanks(c))
    return F.when(v != "", v)


def truncated_pct(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` in integer arithmetic for non-negative counts; NULL when ``whole`` is 0.

    The remainder is taken off before dividing, so the quotient is exact and
    truncated toward zero, as integer division is: 3 of 8 gives 37.
    """
    scaled = _col(part).cast("bigint") * 100
    w = _col(whole).cast("bigint")
    return F.when(w != 0, ((scaled - F.pmod(scaled, w)) / w).cast("bigint"))
