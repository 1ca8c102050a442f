"""Byte-level BPE of whole texts by tree reduction, and decoding, from a file of token ranks.

A text is cut into pieces by the usual pattern for words, numbers, symbols and
white space; merges never cross pieces. A piece's halves are encoded on their own
and then joined. Encodings have a property that makes joins local: a sequence of
tokens is the encoding of its text exactly if each two neighbours are the encoding
of theirs. So a join encodes a window around the border anew, and widens it until
the tokens at both edges fit their neighbours. No token outside can change then.
Joining is associative, with the empty sequence as neutral element.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpulse.catalog import read_table
from weekpulse.llm.words import row_slices, text_buffers

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SLICE_BYTES = 4 << 20
MAX_KNOWN_PIECES = 300_000
MAX_KNOWN_BYTES = 64
SHORT_BYTES = 12


@dataclass(frozen=True)
class Ranks:
    """The tokens of a rank file, a few megabytes at most, so every task gets a copy."""

    tokens: dict[bytes, int]

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> Ranks:
        pairs = (line.split() for line in lines if line.strip())
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        if any(bytes([b]) not in tokens for b in range(256)):
            raise ValueError("unsupported rank file: every single byte needs a rank")
        return cls(tokens)

    @cached_property
    def content(self) -> pa.Array:
        """The bytes of each token id."""
        content: list[bytes | None] = [None] * (1 + max(self.tokens.values()))
        for token, i in self.tokens.items():
            content[i] = token
        return pa.array(content, pa.binary())


class PieceEncoder:
    """Encodes single pieces; remembers short parts of them, which recur in many words."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks.tokens
        self.content = ranks.content.to_pylist()
        self._short = lru_cache(MAX_KNOWN_PIECES)(self._halves)
        self._window = lru_cache(MAX_KNOWN_PIECES)(self.merge)
        self._fit = lru_cache(MAX_KNOWN_PIECES)(lambda a, b: self.merge(self.content[a] + self.content[b]) == [a, b])

    def encode(self, piece: bytes) -> list[int]:
        """A piece that is a token as a whole is that token, however it could be merged."""
        whole = self.ranks.get(piece)
        return self.reduce(piece) if whole is None else [whole]

    def reduce(self, piece: bytes) -> list[int]:
        return self._short(piece) if len(piece) <= SHORT_BYTES else self._halves(piece)

    def _halves(self, piece: bytes) -> list[int]:
        if len(piece) < 2:
            return [self.ranks[piece]] if piece else []
        half = len(piece) // 2
        return self.join(self.reduce(piece[:half]), self.reduce(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded texts in a row."""
        if not left or not right or self._fit(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            start, end = max(len(left) - width, 0), min(width, len(right))
            text = b"".join([self.content[t] for t in left[start:] + right[:end]])
            window = self._window(text) if len(text) <= SHORT_BYTES else self.merge(text)
            before = start == 0 or self._fit(left[start - 1], window[0])
            if before and (end == len(right) or self._fit(window[-1], right[end])):
                return left[:start] + window + right[end:]
            width *= 2

    def merge(self, window: bytes) -> list[int]:
        """Merge neighbours directly: always the pair of lowest rank, the first one of equals."""
        n = len(window)
        ends = list(range(1, n + 1))
        before = list(range(-1, n))
        rank_of = self.ranks.get
        queue = [(r, k) for k in range(n - 1) if (r := rank_of(window[k : k + 2])) is not None]
        heapq.heapify(queue)
        pair = dict((k, r) for r, k in queue)
        while queue:
            rank, at = heapq.heappop(queue)
            if pair.get(at) != rank:
                continue
            gone = ends[at]
            pair.pop(gone, None)
            end = ends[at] = ends[gone]
            ends[gone] = -1
            before[end] = at
            for first, last in ((at, ends[end] if end < n else -1), (before[at], end)):
                new = rank_of(window[first:last]) if first >= 0 and last > 0 else None
                if new is not None:
                    pair[first] = new
                    heapq.heappush(queue, (new, first))
                else:
                    pair.pop(first, None)
        tokens, at = [], 0
        while at < n:
            tokens.append(self.ranks[window[at : ends[at]]])
            at = ends[at]
        return tokens


SPACE, LETTER, NUMBER, SYMBOL, ROW_END = range(5)
_MARK = 0xD800  # lone surrogates never occur in UTF-8 text, so one can stand for a text's end


@cache
def _kinds() -> np.ndarray:
    """The kind of each code point, by the character tables that the tokenizer library itself has."""
    every = "".join(map(chr, [*range(_MARK), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, SYMBOL, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        found = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kinds[np.frombuffer(bytes(found.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    kinds[_MARK] = ROW_END
    return kinds


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, which together are the whole texts, and where each text's begin.

    A piece is a run of letters, of numbers or of other symbols, with one space
    before it if there is one; an English contraction such as 's; or white space.
    """
    data, rows = text_buffers(texts)
    joined = "".join(f"{t or ''}{chr(_MARK)}" for t in texts.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds()[points]
    cut = np.ones(len(points), bool)
    cut[1:] = kind[1:] != kind[:-1]
    cut[1:] |= kind[:-1] == ROW_END
    # The last white space before a word stands alone, or belongs to the word if it is a space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != ROW_END))
    cut[last] = True
    cut[last[points[last] == ord(" ")] + 1] = False
    marks = np.flatnonzero((points[:-1] == ord("'")) & cut[:-1] & (kind[1:] == LETTER))
    near = np.append(points, [0, 0])
    one, two = near[marks + 1], near[marks + 2]
    single = np.isin(one, [ord(c) for c in "stmd"])
    double = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        double |= (one == ord(a)) & (two == ord(b))
    short = marks[single | double]
    cut[short + 1] = False
    cut[short + 1 + np.where(single | ~double, 1, 2)[single | double]] = True

    widths = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    widths[points == _MARK] = 0
    place = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    starts = np.flatnonzero(cut & (kind != ROW_END))
    offsets = np.append(place[starts], len(data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(offsets[:-1], rows).astype(np.int64)


class Encoder:
    """Encodes batches of texts; each distinct piece once while it is remembered."""

    def __init__(self, ranks: Ranks) -> None:
        self.pieces = PieceEncoder(ranks)
        self.known: dict[bytes, list[int]] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and where each text's begin."""
        pieces, rows = split_pieces(texts)
        coded = pieces.dictionary_encode()
        lists = [self._piece(p) for p in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        at = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], sizes[codes])
        return flat[at], ends[rows]

    def _piece(self, piece: bytes) -> list[int]:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.pieces.encode(piece)
            if len(self.known) >= MAX_KNOWN_PIECES:
                self.known.clear()
            if len(piece) <= MAX_KNOWN_BYTES:
                self.known[piece] = ids
        return ids


def concatenate(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join the parts of each row, neighbour by neighbour, until each row has one; rows without parts are empty."""
    while len(parts) and (sizes := np.diff(bounds)).max() > 1:
        within = np.arange(len(parts)) - np.repeat(bounds[:-1], sizes)
        left = np.flatnonzero(within % 2 == 0)
        alone = within[left] + 1 == np.repeat(sizes, sizes)[left]
        right = parts.take(pa.array(np.where(alone, 0, left + 1), mask=alone))
        parts = pc.binary_join_element_wise(parts.take(pa.array(left)), right, pa.scalar(b"", parts.type), null_handling="skip")
        bounds = np.concatenate([[0], np.cumsum((sizes + 1) // 2)])
    empty = np.diff(bounds) == 0
    return pc.fill_null(parts.take(pa.array(np.where(empty, 0, bounds[:-1]), mask=empty)), b"")


def load_ranks(spark: SparkSession, path: str) -> Ranks:
    """Read a rank file from any file system Spark can read."""
    return Ranks.from_lines(row.value for row in spark.read.text(path).toLocalIterator())


def encode(docs: DataFrame, ranks: Ranks, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of the ``text`` column, an integer array; a column already called ``output`` is replaced.

    A NULL or empty text gives an empty array. Special tokens have no meaning in a
    text. Other columns, repeated rows and empty tables are kept as they are.
    """
    kept = [f for f in docs.schema.fields if f.name != output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for part in row_slices(batch, text, SLICE_BYTES):
                ids, bounds = encoder.encode(part.column(text))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, output])

    schema = T.StructType([*kept, T.StructField(output, T.ArrayType(T.IntegerType()))])
    return docs.drop(output).mapInArrow(run, schema)


def decode(docs: DataFrame, ranks: Ranks, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; none for a NULL or empty array.

    Any ids can be decoded, also if their bytes are no valid text. A column already
    called ``output`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
            joined = concatenate(ranks.content.take(column.flatten()), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], [*batch.schema.names, output])

    return docs.drop(output).mapInArrow(run, T.StructType([*kept, T.StructField(output, T.BinaryType())]))


def _digests(parts: memoryview, bounds: list[int]) -> list[str]:
    return [hashlib.sha256(parts[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]


def token_digests(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Per document: the number of tokens, and the SHA-256 of its ids as little-endian 32-bit integers and of its decoded bytes.

    Encodes and decodes in one pass, so that neither ids nor texts leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                coded = _digests(memoryview(ids.astype("<u4").tobytes()), (bounds * 4).tolist())
                data, ends = text_buffers(concatenate(ranks.content.take(pa.array(ids)), bounds))
                decoded = _digests(memoryview(data), ends.tolist())
                columns = [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.col("text")).mapInArrow(run, schema)


def ranks_path(folder: str) -> str:
    """The rank file in a folder; a folder without a scheme is on the local disk."""
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{RANKS_FILE}"


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the folder of the rank file defaults to TOKENIZER_DIR."""
    ranks = load_ranks(spark, ranks_path(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    return token_digests(read_table(spark, root, "documents"), ranks)
