"""Byte-level BPE encoding and decoding that encodes text shared by documents once.

Texts are cut where a rolling hash of their last bytes says so.  Such cuts depend on the
content alone, so a passage that many documents share falls into the same chunks in each.
A Python worker remembers the ids of recent chunks and encodes only those it hasn't
met.  Nothing is shuffled, and a lost executor costs its own tasks.

The ids of a whole text differ from those of its chunks around the joins.  A byte-level
splitter never puts a character and white space after it into one word, so the ids on
both sides of such a spot don't depend on each other.  Around each join, the text from the last
spot before it to the first one after it is encoded anew; a join within a longer run without such a
spot takes in the chunks beside it, up to the whole text.  From there on both encodings agree, and
the result is that of the whole text.

A null or empty text has no ids.  A special token's name in a text counts as that token, as the
tokenizer does by default.  Other columns stay; `token_ids` is replaced where it exists.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridstats.llm.batches import text_slices

WINDOW = 16
MEAN_CHUNK = 1024
REMEMBERED = 4 << 20
ENCODED_AT_ONCE = 1 << 18


@cache
def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes of each id of a tokenizer file: printable Latin-1 characters stand for themselves, U+0100 and on for the rest."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    parsed = json.loads(vocabulary)
    tokens = {i: bytes(map(byte.__getitem__, token)) for token, i in parsed["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"].encode() for token in parsed["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def cuts(data: np.ndarray) -> np.ndarray:
    """Where the hash of the last bytes ends a chunk; never within a character."""
    if len(data) <= WINDOW:
        return np.empty(0, np.int64)
    rolling = np.zeros(len(data) - WINDOW, np.uint32)
    for i in range(WINDOW):
        rolling = rolling * np.uint32(0x01000193) + data[i : i - WINDOW]
    rolling ^= rolling >> np.uint32(15)
    starts = data[WINDOW:] & 0xC0 != 0x80
    return np.flatnonzero((rolling * np.uint32(0x9E3779B1) < 2**32 // MEAN_CHUNK) & starts) + WINDOW


def word_ends(data: np.ndarray) -> np.ndarray:
    """Spots between a character that is surely no white space (ASCII, or two bytes from U+00C0 on) and a space or line break."""
    shown = (data > 32) & (data < 127)
    shown[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return np.flatnonzero(shown[:-1] & ((data[1:] == 32) | (data[1:] == 10))) + 1


def together(size: int, *places: np.ndarray) -> np.ndarray:
    """All places from 0 to `size` that occur, in order."""
    marked = np.zeros(size + 1, bool)
    for some in places:
        marked[some] = True
    return np.flatnonzero(marked)


class ChunkEncoder:
    """Encodes texts with a tokenizer file and remembers the ids of recent chunks."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths = np.array([len(token) for token in token_bytes(vocabulary)])
        self.recent, self.older, self.size = {}, {}, 0

    def ids_of(self, chunks: Iterable[bytes]) -> dict[bytes, np.ndarray]:
        """The ids of each chunk by itself."""
        found, new = {}, []
        for chunk in dict.fromkeys(chunks):
            ids = self.recent.get(chunk)
            if ids is None:
                ids = self.older.get(chunk)
            if ids is None:
                new.append(chunk)
            else:
                found[chunk] = ids
        part = np.cumsum([len(chunk) for chunk in new]) // ENCODED_AT_ONCE
        for own in np.split(np.arange(len(new)), np.flatnonzero(np.diff(part)) + 1):
            texts = [new[i].decode() for i in own]
            for i, encoding in zip(own, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[new[i]] = np.array(encoding.ids, np.uint32)
                self.remember(new[i], found[new[i]])
        return found

    def remember(self, chunk: bytes, ids: np.ndarray) -> None:
        """Keep the latest chunks, between one and two times REMEMBERED bytes of them; never longer ones."""
        if len(chunk) < REMEMBERED // 16:
            self.recent[chunk] = ids
            self.size += len(chunk)
        if self.size > REMEMBERED:
            self.recent, self.older, self.size = {}, self.recent, 0

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text."""
        raw = [text.encode() if text else b"" for text in texts]
        joined = b"".join(raw)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([0, *map(len, raw)])
        chunks = together(len(data), cuts(data), ends)
        spots = together(len(data), word_ends(data), ends)
        # The part of each chunk that keeps its ids: from the first spot in it to the last.
        first = spots[np.searchsorted(spots, chunks[:-1])]
        last = spots[np.searchsorted(spots, chunks[1:], "right") - 1]
        kept = np.flatnonzero(first < last)
        whole = {int(first[i]): (joined[chunks[i] : chunks[i + 1]], int(first[i] - chunks[i]), int(last[i] - chunks[i])) for i in kept}
        bounds = together(len(data), first[kept], last[kept], ends).tolist()
        parts = [whole.get(a) or (joined[a:b], 0, b - a) for a, b in zip(bounds, bounds[1:])]
        known = self.ids_of(chunk for chunk, *_ in parts)
        ids = [known[chunk] if b - a == len(chunk) else self.between(known[chunk], a, b) for chunk, a, b in parts]
        at = np.searchsorted(bounds, ends).tolist()
        return [np.concatenate(ids[a:b]) if b > a else np.empty(0, np.uint32) for a, b in zip(at, at[1:])]

    def between(self, ids: np.ndarray, start: int, end: int) -> np.ndarray:
        """The ids of a chunk's bytes from `start` to `end`."""
        a, b = np.searchsorted(np.cumsum(self.lengths[ids]), [start, end], "right")
        return ids[a:b]


@cache
def _encoder(vocabulary: str) -> ChunkEncoder:
    """One encoder for each Python worker, so that its tasks share what it remembers."""
    return ChunkEncoder(vocabulary)


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    others = [column for column in batch.schema.names if column != name]
    return pa.RecordBatch.from_arrays([*(batch.column(column) for column in others), values], [*others, name])


def _schema(docs: DataFrame, name: str, kind: str):
    return docs.drop(name).selectExpr("*", f"CAST(NULL AS {kind}) AS {name}").schema


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with token_ids, the ids of `text` as little-endian unsigned 32-bit numbers; `vocabulary` is a tokenizer file's content."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            ids = _encoder(vocabulary).encode(part.column("text").to_pylist())
            yield _replaced(part, "token_ids", pa.array([own.astype("<u4").tobytes() for own in ids], pa.binary()))

    return docs.mapInArrow(encode, _schema(docs, "token_ids", "binary"))


def decode_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with `text` read back from token_ids; null ids give an empty text, and bytes that are no UTF-8 give U+FFFD."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "token_ids", 1 << 20):
            tokens = token_bytes(vocabulary)
            ids = (np.frombuffer(own or b"", "<u4").tolist() for own in part.column("token_ids").to_pylist())
            yield _replaced(part, "text", pa.array([b"".join(map(tokens.__getitem__, own)).decode(errors="replace") for own in ids], pa.string()))

    return docs.mapInArrow(decode, _schema(docs, "text", "string"))
