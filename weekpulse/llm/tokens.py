"""Tokens of whole Arrow text columns, kept as exact strings.

White space is 0x20 and 0x09 to 0x0D. A table of 256 bytes may map other ASCII
bytes to spaces or letters first. Such bytes never occur inside a multi-byte UTF-8
character, so texts need no decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekpulse.llm.words import text_buffers


def split_tokens(texts: pa.Array, table: np.ndarray | None = None) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All tokens in order, and where each text's begin; NULL texts have none."""
    data, rows = text_buffers(texts)
    if table is not None:
        data = table[data]
    columns = [None, pa.py_buffer(rows), pa.py_buffer(np.ascontiguousarray(data))]
    parts = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(rows) - 1, columns))
    flat = parts.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
    return flat.filter(filled), before[ends].astype(np.int64)
