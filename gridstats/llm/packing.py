"""Packing tokenized documents into training sequences of fixed length.

Documents are tokenized whole and end with a separator id.  Each is cut into full
sequences and a rest, and a rest longer than half a sequence once more, so that
first-fit decreasing finds a gap for nearly every piece.  Pieces are dealt by hash to
groups of bounded size; each group is packed by itself, longest piece first into the
first sequence with room, which a tournament tree of free capacities finds in
logarithmic time.  At most about one sequence of each group stays partly empty.

A null text is empty: its document is the separator alone.  Repeated rows are packed like others.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.batches import text_slices

# How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
GROUP_STRIDE = 1 << 32


# White space that the splitter would give up on; the last of it may belong to the next word.
LONG_SPACE = re.compile(r"\s{10000,}(?=\s\S|\Z)")


@cache
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoder from the content of a rank file: a base64 token and its id a line; the next free id ends texts."""
    table = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_ids(text: str, ranks: bytes) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit numbers; END_OF_TEXT in it is the id of that name.

    Very long white space is a word of its own, and is encoded apart from the text around it.
    """
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        ids += _encoding(ranks).encode(text[at : space.start()], allowed_special="all")
        ids += _encoding(ranks, r"\s+").encode_ordinary(space.group())
        at = space.end()
    rest = text[at:]
    ids += _encoding(ranks).encode(rest, allowed_special="all") if END_OF_TEXT in rest else _encoding(ranks).encode_ordinary(rest)
    return struct.pack(f"<{len(ids)}I", *ids)


def cut(n: int, capacity: int) -> list[int]:
    """Piece lengths of a document of n tokens: full sequences, then a rest in parts of at most half a sequence."""
    full, rest = divmod(n, capacity)
    half = capacity // 2
    return [capacity] * full + ([half, rest - half] if rest > half else [rest] if rest else [])


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, separator: int = 1) -> DataFrame:
    """Each document's pieces: doc_id, start, length, doc_tokens, and ids as little-endian unsigned 32-bit numbers."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = struct.pack("<I", separator)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            row, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                own = (token_ids(text, ranks) if text else b"") + end
                at = 0
                for size in cut(len(own) // 4, capacity):
                    row.append(i), start.append(at), length.append(size), total.append(len(own) // 4)
                    ids.append(own[4 * at : 4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(total, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length, none above the capacity.

    `free` is a tournament tree: a node holds the most room of any bin below it, so walking
    down to the left whenever the left side has room finds the first bin that fits.
    """
    size = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * size)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < size:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - size, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def group_count(docs: DataFrame, capacity: int = 2048, pieces: int = 8192) -> int:
    """Groups for `pack_pieces` that hold about `pieces` pieces at most, as no text has more tokens than bytes."""
    most = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / capacity + 2)).first()[0] or 0
    return max(1, int(most // pieces) + 1)


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """`pieces` with sequence_id and offset; the pieces of a sequence lie side by side from offset 0.

    Other columns of `pieces`, such as the ids or a digest of them, come along unchanged.
    """
    rows = pieces.drop("sequence_id", "offset")
    dealt = rows.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["pack_group"] * GROUP_STRIDE + bins, offset=offsets).drop(columns="pack_group")

    schema = rows.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)
