"""Byte-pair encoding of whole texts and decoding, from a tokenizer's JSON file.

The file holds a vocabulary, ranked merges and added tokens. Its text rules must
be the ones implemented here: NFC, lower case, a split into contractions, letter
runs, single digits and symbol runs with white space dropped, bytes as printable
characters, and a mark at each word's end. Other files are refused.

Words do not influence each other, so a task encodes each distinct word once.
For the new words of a batch it maps every adjacent pair of symbols to all its
positions and applies the merges found there in rank order, updating only the
pairs next to a merge. Splitting and merging are numpy operations over all words.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpulse.catalog import read_table
from weekpulse.llm.words import mix, polynomial_hashes, row_slices

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_KNOWN_WORDS = 300_000
MAX_PIECE = 500_000
NO_RANK = np.iinfo(np.int64).max

_TEXT_RULES = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _printable_bytes() -> list[str]:
    """A printable character for each byte: its own where it has one, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Tokenizer:
    """The parsed tables of a tokenizer file; small, so every task gets a copy."""

    tokens: tuple[str, ...]
    merges: tuple[tuple[int, int, int], ...]
    added: tuple[tuple[str, int], ...]
    word_end: str

    @classmethod
    def from_json(cls, text: str) -> Tokenizer:
        spec = json.loads(text)
        rules = [r["type"] for r in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        if spec["model"]["type"] != "BPE" or rules != _TEXT_RULES or split != _SPLIT or spec["decoder"]:
            raise ValueError("unsupported tokenizer file: its text rules differ from those implemented here")
        vocab = spec["model"]["vocab"]
        added = tuple((t["content"], t["id"]) for t in spec["added_tokens"])
        tokens = [""] * (1 + max([*vocab.values(), *(i for _, i in added)]))
        for token, i in [*vocab.items(), *added]:
            tokens[i] = token
        merges = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges.append((vocab[left], vocab[right], vocab[left + right]))
        made = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        late = any(made.get(part, -1) >= rank for rank, pair in enumerate(merges) for part in pair[:2])
        if late or len(made) < len(merges):
            raise ValueError("unsupported tokenizer file: a merge comes before the one that makes its parts")
        return cls(tuple(tokens), tuple(merges), added, spec["model"]["end_of_word_suffix"] or "")

    @cached_property
    def ids(self) -> dict[str, int]:
        return {token: i for i, token in enumerate(self.tokens)}

    @cached_property
    def byte_ids(self) -> tuple[list[int], list[int]]:
        """The id of each byte inside a word, and at its end."""
        chars = _printable_bytes()
        return [self.ids[c] for c in chars], [self.ids[c + self.word_end] for c in chars]

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merges by pair, for binary search: pair keys in order, their ranks, and the merged id by rank."""
        table = np.array(self.merges, np.int64)
        keys = (table[:, 0] << 32) | table[:, 1]
        order = np.argsort(keys)
        return keys[order], order, table[:, 2].astype(np.int32)


def pair_ranks(tokenizer: Tokenizer, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The merge rank of each pair of symbols, or NO_RANK."""
    keys, ranks, _ = tokenizer.pairs
    wanted = (left.astype(np.int64) << 32) | right
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, ranks[at], NO_RANK)


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct, non-empty words together: all ids in order, and the number of ids of each word.

    ``occurs`` is the index from a pair's rank to the positions of the pair. A
    merge never creates a pair of lower rank, which the file loader has checked,
    so one ascending sweep over the ranks gives every word its own merge order.
    """
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    encoded = [w.encode() for w in words]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    inner, final = (np.array(ids, np.int32) for ids in tokenizer.byte_ids)
    n = len(data)
    lasts = np.cumsum(lengths) - 1
    # Position n stands for "no neighbour" and pairs with nothing.
    symbols = np.append(inner[data], np.int32(-1))
    symbols[lasts] = final[data[lasts]]
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[lasts], before[lasts - lengths + 1] = n, n
    after[n] = before[n] = n
    rank_at = pair_ranks(tokenizer, symbols, symbols[after])

    places = np.flatnonzero(rank_at != NO_RANK)
    places = places[np.argsort(rank_at[places], kind="stable")]
    ranks, firsts = np.unique(rank_at[places], return_index=True)
    occurs = {r: [p] for r, p in zip(ranks.tolist(), np.split(places, firsts[1:])) if len(p)}
    active = list(occurs)
    merged_ids = tokenizer.pairs[2]
    while active:
        rank = heapq.heappop(active)
        lists = occurs.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[rank_at[at] == rank]
        if not len(at):
            continue
        left, right, _ = tokenizer.merges[rank]
        if left == right:
            at = _first_of_overlaps(np.unique(at), after)
        gone = after[at]
        beyond = after[gone]
        symbols[at], symbols[gone] = merged_ids[rank], -1
        rank_at[gone] = NO_RANK
        after[at], before[beyond] = beyond, at
        before[n] = n
        touched = np.concatenate([at, before[at]])
        new = pair_ranks(tokenizer, symbols[touched], symbols[after[touched]])
        rank_at[touched] = new
        found = new != NO_RANK
        touched, new = touched[found], new[found]
        if len(new) > 1:
            order = np.argsort(new, kind="stable")
            touched, new = touched[order], new[order]
        cuts = np.flatnonzero(new[1:] != new[:-1]) + 1
        starts = [0, *cuts.tolist()] if len(new) else []
        for start, end in zip(starts, [*starts[1:], len(new)]):
            key = int(new[start])
            if key in occurs:
                occurs[key].append(touched[start:end])
            else:
                occurs[key] = [touched[start:end]]
                heapq.heappush(active, key)
    kept = symbols[:n] >= 0
    return symbols[:n][kept], np.add.reduceat(kept, lasts - lengths + 1, dtype=np.int64)


def _first_of_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of a run like ``aaa``, keep the pairs that a left-to-right pass merges."""
    kept, taken = [], -1
    for here, follow in zip(at.tolist(), after[at].tolist()):
        if here != taken:
            kept.append(here)
            taken = follow
    return np.array(kept, np.int64)


SPACE, LETTER, DIGIT, SYMBOL, ADDED = range(5)
_ROW_END = 0xD800  # lone surrogates never occur in UTF-8 text, so they can mark places in it


def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, SYMBOL, np.uint8)
    for find, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", SPACE)):
        every = "".join(map(chr, [*range(_ROW_END), *range(0xE000, 0x110000)]))
        kinds[[ord(c) for c in regex.findall(find, every)]] = kind
    kinds[_ROW_END:0xE000] = ADDED
    kinds[_ROW_END] = SPACE
    return kinds


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its kind, and a random-looking 64-bit number."""
    return _character_kinds(), mix(np.arange(1, 0x110001, dtype=np.uint64))


def split_words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-case code points."""
    kind = _characters()[0][points]
    cut = np.ones(len(points), bool)
    cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT) | (kind[1:] == ADDED)
    edges = np.flatnonzero(cut)
    ends = np.append(edges[1:], len(points))
    words = kind[edges] != SPACE
    starts, ends = edges[words], ends[words]
    # An apostrophe on its own takes a following s, t, m, d, re, ve or ll from the letters.
    marks = np.flatnonzero((points[starts] == ord("'")) & (ends - starts == 1) & (ends < len(points)))
    emptied = []
    for k in marks.tolist():
        at = starts[k] + 1
        near = "".join(map(chr, points[at : at + 2].tolist()))
        size = 1 if near[:1] in ("s", "t", "m", "d") else 2 if near in ("re", "ve", "ll") else 0
        if size:
            ends[k] = starts[k + 1] = at + size
            if starts[k + 1] == ends[k + 1]:
                emptied.append(k + 1)
    return np.delete(starts, emptied), np.delete(ends, emptied)


class Encoder:
    """Encodes batches of texts; remembers the ids of words seen before, up to a bound."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        contents = [c for c, _ in tokenizer.added]
        self.added = re.compile("|".join(map(re.escape, sorted(contents, key=len, reverse=True)))) if contents else None
        self.marks = {c: chr(_ROW_END + 1 + k) for k, c in enumerate(contents)}
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.codes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def _pieces(self, texts: list[str | None]) -> Iterator[str]:
        """Texts joined up to a piece's size, each with a mark at its end; long ones are cut before a space."""
        held, size = [], 0
        for text in texts:
            text = text or ""
            if self.added is not None and self.added.search(text):
                text = self.added.sub(lambda m: self.marks[m[0]], text)
            while len(text) > MAX_PIECE:
                space = max(text.rfind(" ", 1, MAX_PIECE), text.rfind("\n", 1, MAX_PIECE))
                if space < 0:
                    break
                yield "".join([*held, text[:space]])
                held, size, text = [], 0, text[space:]
            held += [text, chr(_ROW_END)]
            size += len(text)
            if size >= MAX_PIECE:
                yield "".join(held)
                held, size = [], 0
        if held:
            yield "".join(held)

    def _piece_codes(self, piece: str, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The code of each word, and how many words lie before each row's end."""
        # Letters are lowered one by one: a capital sigma at a word's end is no special case.
        text = unicodedata.normalize("NFC", piece).replace("\u03a3", "\u03c3").lower()
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, ends = split_words(points)
        ends_of_rows = np.searchsorted(starts, np.flatnonzero(points == _ROW_END))
        if not len(starts):
            return np.zeros(0, np.int64), ends_of_rows
        hashes = polynomial_hashes(_characters()[1][points], starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        unknown = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        codes = self.codes[at] if len(self.known) else np.zeros(len(distinct), np.int64)
        fresh = np.flatnonzero(unknown)
        codes[fresh] = len(self.known) + np.arange(len(fresh))
        places = np.searchsorted(self.known, distinct[fresh])
        self.known = np.insert(self.known, places, distinct[fresh])
        self.codes = np.insert(self.codes, places, codes[fresh])
        new.extend(text[start:end] for start, end in zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist()))
        return codes[inverse], ends_of_rows

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text; none for a NULL or empty text."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        new: list[str] = []
        codes, row_ends, before = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
        for piece in self._pieces(texts):
            found, ends = self._piece_codes(piece, new)
            codes.append(found)
            row_ends.append(ends + before)
            before += len(found)
        self._learn(new)
        words = np.concatenate(codes)
        sizes = np.diff(self.bounds)[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[words] - ends[:-1], sizes)]
        return pa.ListArray.from_arrays(pa.array(ends[np.concatenate(row_ends)], pa.int32()), pa.array(flat, pa.int32()))

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words, which are numbered in this order."""
        marks = {mark: content for content, mark in self.marks.items()}
        ordinary = [w for w in words if w not in marks]
        ids, counts = encode_words(self.tokenizer, ordinary)
        if len(ordinary) < len(words):
            added = dict(self.tokenizer.added)
            parts, sizes, at = [], [], iter(zip(np.split(ids, np.cumsum(counts)[:-1]), counts)) if ordinary else iter(())
            for word in words:
                part, size = (np.array([added[marks[word]]]), 1) if word in marks else next(at)
                parts.append(part)
                sizes.append(size)
            ids, counts = np.concatenate(parts), np.array(sizes)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts, dtype=np.int64)])


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Read a tokenizer file from any file system Spark can read."""
    return Tokenizer.from_json(spark.read.text(path, wholetext=True).head()[0])


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema.fields if f.name != name), T.StructField(name, kind)])


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Replace the ``text`` column by its token ids, an integer array.

    The ids are those of the whole text without surrounding special tokens.
    Added tokens spelled out in a text get their own ids. A NULL or empty text
    gives an empty array. Other columns, repeated rows and row order within a
    partition are kept; a column already called ``output`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, output)]
    schema = _with_column(docs.drop(text), output, T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for part in row_slices(batch, text, max_bytes=6 << 20):
                ids = encoder.encode(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), ids], [*others, output])

    return docs.select(*map(_quoted, others), _quoted(text)).mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text of an array of token ids: their tokens, added ones too, joined by single spaces.

    NULL or empty arrays give an empty text.
    """
    schema = _with_column(docs, output, T.StringType())
    others = [c for c in docs.columns if c != output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(tokenizer.tokens)
        for batch in batches:
            column = batch.column(ids)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))]), pa.int32()),
                tokens.take(column.flatten()),
            )
            text = pc.binary_join(lists, " ")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), text], [*others, output])

    return docs.select(*map(_quoted, others)).mapInArrow(run, schema)


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per document: the number of tokens and the SHA-256 of its ids and of its decoded text."""
    coded = decode(encode(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_path(folder: str) -> str:
    """The tokenizer file in a folder; a folder without a scheme is on the local disk."""
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{TOKENIZER_FILE}"


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer = load_tokenizer(spark, tokenizer_path(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    return token_digests(read_table(spark, root, "documents"), tokenizer)
