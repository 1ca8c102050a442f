"""Line validity and time parsing against plain-Python versions, on seeded random mutations."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.helpers import lines_frame
from weekpulse.functions.logtime import parse_log_time
from weekpulse.sources import eventlog as L

# Made-up seed lines in the shapes the collectors send.
SEEDS = [
    '{"event":"app_loaded","timestamp":"2024-05-03T08:10:20.123Z","initiator_id":3458764513820540927,"device_type":"desktop"}',
    '{"initiator_id":12, "event":"registered", "timestamp":"2024-31-12T23:59:59.999Z", "client":{"app_version":"1.2","os":"ios 17"}}',
    '{"event":"login","props":{"note":"a \\"quoted\\" note","tags":["x","y"]},"locale":"de-DE"}',
    '{"event":"app_loaded","timestamp":null,"initiator_id":"guest-1"}',
    "[]",
    "42",
]
# Characters the corruptions insert, including a zero-width space.
JUNK = list('{}[]",:0123456789 \t-.eE+tfnulxa\\') + [" ", "\u200b", "NaN", "'"]


def _mutate(rng: random.Random, text: str) -> str:
    """Deliberately corrupt a made-up line: delete, insert or cut characters at random."""
    chars = list(text)
    for _ in range(rng.randint(1, 3)):
        op = rng.random()
        pos = rng.randrange(len(chars) + 1)
        if op < 0.4 and chars:
            del chars[min(pos, len(chars) - 1)]
        elif op < 0.8:
            chars.insert(pos, rng.choice(JUNK))
        else:
            chars = chars[:pos]
    return "".join(chars)


def _reject_constant(name):
    raise ValueError(name)


def python_is_object(text: str) -> bool:
    if text.strip(" \t\r\n") == "" or not re.match(r"[ \t\r\n]*\{", text):
        return False
    try:
        return isinstance(json.loads(text, parse_constant=_reject_constant), dict)
    except ValueError:
        return False


def test_line_validity_matches_python_json(spark):
    rng = random.Random(7)
    texts = SEEDS + [_mutate(rng, rng.choice(SEEDS)) for _ in range(3000)]
    df = lines_frame(spark, texts)
    kinds = {r.line_id: r[L.KIND] for r in L.classified_lines(df).select("line_id", L.KIND).collect()}
    for i, text in enumerate(texts, start=1):
        blank = re.fullmatch(r"[ \t]*", text) is not None
        want = "blank" if blank else ("object" if python_is_object(text) else "malformed")
        assert kinds[i] == want, (text, kinds[i], want)


def python_log_time(text: str | None):
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}Z"
    if text is None or re.fullmatch(shape, text) is None:
        return None
    try:
        d = datetime(int(text[0:4]), int(text[8:10]), int(text[5:7]), int(text[11:13]), int(text[14:16]), int(text[17:19]), tzinfo=timezone.utc)
    except ValueError:
        return None
    return int(d.timestamp())


def test_log_time_matches_python(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(4000):
        y, d, m = rng.randint(1, 9999), rng.randint(0, 39), rng.randint(0, 19)
        h, mi, s, ms = rng.randint(0, 29), rng.randint(0, 69), rng.randint(0, 69), rng.randint(0, 999)
        t = f"{y:04d}-{d:02d}-{m:02d}T{h:02d}:{mi:02d}:{s:02d}.{ms:03d}Z"
        if rng.random() < 0.2:
            t = _mutate(rng, t)
        texts.append(t)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.s for r in df.select("i", F.unix_seconds(parse_log_time("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_log_time(t), t
