"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and tab to carriage return (0x20,
0x09-0x0D); A-Z count as a-z. These bytes never occur inside a multi-byte UTF-8
character, so text is split without decoding it. A word's hash is a polynomial
of its bytes modulo 2^64, read off a running sum, so the cost per character does
not depend on the number of words. Two different words share a hash with a
chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SUFFIX_BYTES = 4

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    v = values ^ (values >> np.uint64(33))
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_CODES = _byte_codes()
_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(_INVERSE, CHUNK_BYTES + 1)


@dataclass
class Words:
    """The words of some rows: ``hashes`` in text order, and where each row's words begin."""

    hashes: np.ndarray
    suffixes: np.ndarray | None
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``max_bytes`` of text, or one longer row."""
    bounds = text_buffers(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def polynomial_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``codes``, whatever its place in the array."""
    up, down = (_UP, _DOWN) if len(codes) < len(_UP) else (_powers(b, len(codes) + 1) for b in (_BASE, _INVERSE))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _hash_long_word(data: np.ndarray, suffix: bool):
    """The same hash for a word longer than a chunk, summed piece by piece."""
    total, scale = 0, 1
    for at in range(0, len(data), CHUNK_BYTES):
        piece = data[at : at + CHUNK_BYTES]
        total += scale * int(np.sum(_CODES[piece] * _UP[: len(piece)], dtype=np.uint64))
        scale = scale * int(_UP[CHUNK_BYTES]) % (1 << 64)
    whole = mix(np.array([total % (1 << 64)], np.uint64))
    if not suffix:
        return whole, None
    tail = data[-SUFFIX_BYTES:]
    return whole, mix(np.array([np.sum(_CODES[tail] * _UP[: len(tail)], dtype=np.uint64)]))


def words(column: pa.Array, suffix: bool = False) -> Words:
    """Hash every word of a text column, and on request its last four bytes."""
    data, rows = text_buffers(column)
    if not len(data):
        none = np.zeros(0, np.uint64)
        return Words(none, none if suffix else None, np.zeros(len(rows), np.int64))
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = rows[:-1][rows[:-1] < len(data)]
    first[heads] |= inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = rows[1:][rows[1:] > 0] - 1
    last[tails] |= inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, suffixes = [], []
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = int(np.searchsorted(ends, begin + CHUNK_BYTES, "right"))
        if to > at:
            part = data[begin : ends[to - 1]]
            here, there = starts[at:to] - begin, ends[at:to] - begin
            codes = _CODES[part]
            whole = polynomial_hashes(codes, here, there)
            tail = polynomial_hashes(codes, np.maximum(here, there - SUFFIX_BYTES), there) if suffix else None
        else:
            to = at + 1
            whole, tail = _hash_long_word(data[begin : ends[at]], suffix)
        hashes.append(whole)
        suffixes.append(tail)
        at = to
    none = np.zeros(0, np.uint64)
    return Words(
        np.concatenate(hashes) if hashes else none,
        (np.concatenate(suffixes) if suffixes else none) if suffix else None,
        np.searchsorted(starts, rows).astype(np.int64),
    )
