"""Tables kept as appended changes: one row per key, whatever is replayed or left unfinished."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weekpulse.sources import change_table as T

KEYS, FOLDS = ("id",), {"low": F.min, "high": F.max}


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "low", "high").collect())


def test_merges_fold_replay_and_stay_readable(spark, workdir, monkeypatch):
    monkeypatch.setattr(T, "FAN_IN", 2)
    table = workdir("table")
    batches = [[(1, 5, 5), (2, 3, None)], [(1, 7, 7)], [(3, None, None)], [(1, 2, 2), (2, None, 4)], [(2, 1, 1)]]
    frames = [spark.createDataFrame(b, "id INT, low INT, high INT") for b in batches]
    assert T.last_merge(spark, table) == -1
    for number, frame in enumerate(frames):
        T.merge_changes(frame, table, number, KEYS, FOLDS)
        T.merge_changes(frame, table, number, KEYS, FOLDS)
    assert T.last_merge(spark, table) == 4
    assert _rows(T.read_current(spark, table, KEYS, FOLDS))[:2] == [(1, 2, 7), (2, 1, 4)]
    assert _rows(T.read_current(spark, table, KEYS, FOLDS, as_of=1)) == [(1, 5, 7), (2, 3, None)]

    # The first four merges now lie in one folder with one row per key.
    whole = os.path.join(table.removeprefix("file:"), "span=000000000000-000000000003")
    assert _rows(spark.read.parquet(whole)) == [(1, 2, 7), (2, 3, 4), (3, None, None)]
    # An unfinished write of that folder is passed over in favour of the narrower ones.
    os.remove(os.path.join(whole, "_SUCCESS"))
    assert (1, 2, 7) in _rows(T.read_current(spark, table, KEYS, FOLDS))
    T.merge_changes(frames[3], table, 3, KEYS, FOLDS)
    assert T._widest(T._spans(spark, table)) == [(4, 4), (0, 3)]
