"""Removing passages that an earlier document has too, found with suffix automata.

A window is a run of `size` words.  Each word of a document that lies in a window which also
starts in a document with a smaller id goes; every window is judged on the input.

Testing every document against automata of the whole corpus would take work that grows with
its square.  So the corpus is first cut into shards of passages that can match at all: the
windows that have the same smallest anchor (a hash of a few consecutive words) form a passage, and
only passages whose anchor another document has stay.  Equal windows have equal anchors, hence meet
in one shard.  There a suffix automaton of the shard's distinct passages gives, for each place of
each passage, the longest match and the first document that has it.

Null and blank texts have no words and keep none.  Repeated passages within one document stay.
Shards are cut at anchors, and a passage that very many documents share is in its shard once.  An
anchor whose distinct passages alone exceed a shard, such as a common phrase in ever new contexts, gets
no automaton: its windows are compared one by one, dealt out by the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Hashable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.batches import hashed_words, split_words, text_slices, whole_windows, window_hashes
from gridstats.llm.components import settled, shared_keys

ANCHOR_WORDS = 6
SHARD_BYTES = 1_200_000  # of the distinct passages in one automaton


class SuffixAutomaton:
    """All parts of a set of sequences, each with the smallest document that holds it."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [1 << 62]

    def _state(self, length: int, link: int, edges: dict[Hashable, int]) -> int:
        self.next.append(edges), self.link.append(link), self.length.append(length), self.first.append(1 << 62)
        return len(self.next) - 1

    def _split(self, at: int, symbol: Hashable, to: int) -> int:
        """The state for what `symbol` gives after `at`, parted from the longer texts of state `to`."""
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(self.length[at] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while at >= 0 and self.next[at].get(symbol) == to:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy

    def add(self, sequence: list[Hashable], document: int) -> None:
        after, link, length, first = self.next, self.link, self.length, self.first
        last = 0
        for symbol in sequence:
            to = after[last].get(symbol)
            if to is None:
                at, to = last, self._state(length[last] + 1, 0, {})
                while at >= 0 and symbol not in after[at]:
                    after[at][symbol] = to
                    at = link[at]
                if at >= 0:
                    link[to] = self._split(at, symbol, after[at][symbol])
            elif length[to] != length[last] + 1:
                to = self._split(last, symbol, to)
            last = to
            if document < first[last]:
                first[last] = document

    def finish(self) -> None:
        """Passes each state's first document on to the shorter texts that end the same way."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            self.first[up] = min(self.first[up], self.first[state])

    def first_documents(self, sequence: list[Hashable], size: int) -> list[int]:
        """For each run of `size` symbols, the smallest document that has it; 2**62 for none."""
        after, link, length, first = self.next, self.link, self.length, self.first
        state, matched, out = 0, 0, []
        for symbol in sequence:
            to = after[state].get(symbol)
            while to is None and state:
                state = link[state]
                matched, to = length[state], after[state].get(symbol)
            if to is not None:
                state, matched = to, matched + 1
            while state and length[link[state]] >= size:  # longer matches say no more about this run
                state = link[state]
                matched = length[state]
            out.append(first[state] if matched >= size else 1 << 62)
        return out[size - 1 :]


def anchored_passages(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: its hash, the first window's place, the number of windows, and the row."""
    at, row = whole_windows(counts, size)
    if not len(at):
        return np.empty(0, np.uint64), at, at, row
    grams = window_hashes(hashes, ANCHOR_WORDS)
    anchor = at + np.lib.stride_tricks.sliding_window_view(grams, size - ANCHOR_WORDS + 1)[at].argmin(1)
    starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    return grams[anchor[starts]], at[starts], np.diff(np.r_[starts, len(at)]), row[starts]


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            key, _, _, row = anchored_passages(*hashed_words([split_words(t) for t in part.column("text").to_pylist()]), size)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column("doc_id").take(pa.array(row))], ["key", "doc_id"])

    return docs.mapInArrow(find, "key bigint, doc_id bigint")


LONG_WORD = 40  # bytes; longer words are compared by a digest, so that they take no more room than others


def comparable_words(words: list[bytes]) -> list[bytes]:
    """The words, with a 128-bit digest in place of each long one.  No word can look like a digest: it starts with a byte that UTF-8 lacks."""
    if max(map(len, words), default=0) > LONG_WORD:
        words = [w if len(w) <= LONG_WORD else b"\xff" + hashlib.md5(w).hexdigest().encode() for w in words]
    return words


PASSAGE = "id bigint, doc_id bigint, start int, key bigint, words binary"


def _shared_passages(docs: DataFrame, size: int) -> DataFrame:
    """PASSAGE rows of documents (doc_id, text, keys): the passages whose anchor is among the document's `keys`."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            split = [split_words(t) for t in part.column("text").to_pylist()]
            hashes, counts = hashed_words(split)
            key, start, windows, row = anchored_passages(hashes, counts, size)
            shared = np.zeros(len(key), bool)
            ends = np.searchsorted(row, np.arange(part.num_rows), "right").tolist()
            for own, a, b in zip(part.column("keys"), [0, *ends], ends):
                if own.is_valid:
                    shared[a:b] = np.isin(key[a:b].view(np.int64), own.values.to_numpy())
            key, start, windows, row = key[shared], start[shared], windows[shared], row[shared]
            start = start - (np.cumsum(counts) - counts)[row]
            words, of, last = [], [], -1
            for i, a, n in zip(row.tolist(), start.tolist(), windows.tolist()):
                if i != last:
                    of, last = comparable_words(split[i]), i
                words.append(b" ".join(of[a : a + n + size - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(key), pa.int64()), part.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)),
                 pa.array(key.view(np.int64)), pa.array(words, pa.binary())], ["id", "doc_id", "start", "key", "words"])

    return docs.select("doc_id", "text", "keys").mapInArrow(find, PASSAGE).withColumn("id", F.xxhash64("key", "words"))


def _first_documents(passages: DataFrame, size: int, shard_bytes: int) -> DataFrame:
    """id, `at` and `firsts`, the first document of each window from the at-th on, of distinct passages (id, key, words, first)."""

    def solve(shard: list[tuple[int, list[bytes], int]]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        for _, words, first in shard:
            automaton.add(words, first)
        automaton.finish()
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _, _ in shard], pa.int64()),
             pa.array([automaton.first_documents(words, size) for _, words, _ in shard], pa.list_(pa.int64()))], ["id", "firsts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, last = [], 0, None
        for batch in batches:
            for i, key, words, first in zip(*(c.to_pylist() for c in batch.select(["id", "key", "words", "first"]).columns)):
                if held >= shard_bytes and key != last:
                    yield solve(shard)
                    shard, held = [], 0
                last = key
                shard.append((i, words.split(b" "), first))
                held += len(words)
        if shard:
            yield solve(shard)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices([batch], "words", 1 << 20)):
            split = [words.split(b" ") for words in part.column("words").to_pylist()]
            counts = np.array([len(words) - size + 1 for words in split])
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            windows = [hashlib.md5(b" ".join(words[a : a + size])).digest() for words, n in zip(split, counts.tolist()) for a in range(n)]
            of = pa.array(np.repeat(np.arange(len(split)), counts))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(of), pa.array(at, pa.int32()), part.column("first").take(of), pa.array(windows, pa.binary())],
                ["id", "at", "first", "window"])

    sizes = passages.groupBy("key").agg(F.sum(F.length("words")).alias("bytes"))
    large = settled(sizes.where(F.col("bytes") > shard_bytes).select("key"))
    sharded = (passages.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key")
               .mapInArrow(run, "id bigint, firsts array<bigint>").select("id", F.lit(0).alias("at"), "firsts"))
    windows = (passages.join(large, "key", "left_semi").select("id", "words", "first")
               .mapInArrow(cut, "id bigint, at int, first bigint, window binary"))
    least = windows.groupBy("window").agg(F.min("first").alias("least"))
    return sharded.union(windows.join(least, "window").select("id", "at", F.array("least").alias("firsts")))


def _without(text: str, covered: np.ndarray) -> str:
    """The text without its covered words and the white space within runs of them; all else stays as it is."""
    data, out, end = text.encode(), [], 0
    letters = np.frombuffer(data, np.uint8)
    in_word = (letters != 32) & ((letters < 9) | (letters > 13))
    spans = np.flatnonzero(np.diff(np.r_[False, in_word, False])).reshape(-1, 2)
    edges = np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8))).reshape(-1, 2)
    for a, b in zip(spans[edges[:, 0], 0].tolist(), spans[edges[:, 1] - 1, 1].tolist()):
        out.append(data[end:a])
        # Of the spaces on both sides, one is enough.
        end = b + (data[b : b + 1] == b" " and (a == 0 or data[a - 1 : a].isspace()))
    return b"".join([*out, data[end:]]).decode()


def remove_repeated_passages(docs: DataFrame, size: int = 13, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """`docs` with n_words, n_removed, kept_text and cut_text; doc_id is a whole number.

    kept_text has the words that stay, with one space between; cut_text is the text as it was, with only the others cut out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = settled(shared_keys(_anchors(texts, size)).groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
    # A left join, as at the end, so that Spark shuffles the texts once and reads them twice.
    found = _shared_passages(texts.join(keys, "doc_id", "left"), size)
    distinct = settled(found.groupBy("id", "key", "words").agg(F.min("doc_id").alias("first")))
    firsts = _first_documents(distinct, size, shard_bytes)
    earlier = F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + F.col("at") + i))
    repeated = (found.select("id", "doc_id", "start").join(firsts, "id")
                .select("doc_id", F.array_compact(earlier).alias("starts")).where(F.size("starts") > 0)
                .groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("repeated_windows")))
    rest = docs.drop("n_words", "n_removed", "kept_text", "cut_text", "repeated_windows")
    columns = rest.columns
    long = F.lit(0).cast("long")
    schema = rest.select("*", long.alias("n_words"), long.alias("n_removed"), F.lit("").alias("kept_text"), F.lit(None).cast("string").alias("cut_text")).schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            total, removed, kept, cut_texts = [], [], [], []
            for text, starts in zip(part.column("text").to_pylist(), part.column("repeated_windows")):
                words = split_words(text)
                total.append(len(words))
                cut_texts.append(text)
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    covered = np.cumsum(edges)[:-1] > 0
                    words = list(compress(words, (~covered).tolist()))
                    cut_texts[-1] = _without(text, covered)
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*part.select(columns).columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 pa.array(cut_texts, pa.string())], [*columns, "n_words", "n_removed", "kept_text", "cut_text"])

    return rest.join(repeated, "doc_id", "left").select(*columns, "repeated_windows").mapInArrow(cut, schema)
