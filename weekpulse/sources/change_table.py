"""Tables with one current row per key, kept as appended changes.

Each merge writes only its own batch, as a folder ``span=<n>-<n>``. After every
``FAN_IN`` merges their folders are folded into one, after every ``FAN_IN``
of those into a wider one, and so on. A row is therefore rewritten only a
logarithmic number of times, and a reader folds a few folders instead of every
batch since the start.

Columns are folded by functions such as ``min`` and ``max``, for which neither
order nor repeats matter. So a merge that is replayed after a failure, with the
number it had, changes nothing. A folder counts once its write is finished;
until then the narrower folders it replaces stand in for it. Replaced folders
stay in place, which keeps past versions readable; a storage rule may expire them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from weekpulse.workspace import finished_folders

FAN_IN = 8

Folds = Mapping[str, Callable[[str], Column]]
Span = tuple[int, int]


def _folder(table_path: str, span: Span) -> str:
    return f"{table_path.rstrip('/')}/span={span[0]:012d}-{span[1]:012d}"


def _spans(spark: SparkSession, table_path: str) -> list[Span]:
    names = (name.partition("=") for name in finished_folders(spark, table_path))
    bounds = (rest.split("-") for label, _, rest in names if label == "span")
    return [(int(first), int(last)) for first, last in bounds]


def _widest(spans: Sequence[Span]) -> list[Span]:
    """The fewest spans that hold every merge: of nested ones, the outermost."""
    chosen: list[Span] = []
    for span in sorted(spans, key=lambda s: (-s[1], s[0])):
        if not chosen or span[1] < chosen[-1][0]:
            chosen.append(span)
    return chosen


def _folded(spark: SparkSession, table_path: str, spans: Sequence[Span], keys: Sequence[str], folds: Folds) -> DataFrame:
    rows = spark.read.parquet(*(_folder(table_path, span) for span in spans))
    return rows.groupBy(*keys).agg(*(fold(name).alias(name) for name, fold in folds.items()))


def last_merge(spark: SparkSession, table_path: str) -> int:
    """The number of the latest finished merge, or -1 for a table not yet written."""
    return max((last for _, last in _spans(spark, table_path)), default=-1)


def merge_changes(changes: DataFrame, table_path: str, number: int, keys: Sequence[str], folds: Folds) -> None:
    """Write merge ``number`` (from 0, without gaps), then fold the folders it completes."""
    spark = changes.sparkSession
    changes.select(*keys, *folds).write.mode("overwrite").parquet(_folder(table_path, (number, number)))
    width = FAN_IN
    while (number + 1) % width == 0:
        first = number + 1 - width
        parts = [s for s in _spans(spark, table_path) if first <= s[0] and s[1] <= number and s != (first, number)]
        folded = _folded(spark, table_path, _widest(parts), keys, folds)
        folded.write.mode("overwrite").parquet(_folder(table_path, (first, number)))
        width *= FAN_IN


def read_current(
    spark: SparkSession, table_path: str, keys: Sequence[str], folds: Folds, as_of: int | None = None
) -> DataFrame:
    """One row per key, as of merge ``as_of`` or the latest; the table needs one finished merge."""
    spans = [s for s in _spans(spark, table_path) if as_of is None or s[1] <= as_of]
    return _folded(spark, table_path, _widest(spans), keys, folds)
