"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Pieces of a merge-type (BPE) model are built as usual: an agenda hands out the
best-scored merge of two neighbours first.  With dropout, a keyed hash of the
document, the word's place in it and the merge skips some of them, so one text has
many segmentations, all of which decode to it, and so has a word within a text.  A
seed gives the same segmentation on every run and machine, and another seed (for
another epoch) changes them all.  Rate 0 gives the model's usual pieces.

Merges never cross from a letter to a following space, so words are encoded
one by one.  Their usual pieces, which the model's own library finds, are remembered with the merges
that lead to them.  Where the hash skips some of these, the pieces without them are looked up, and found only
once for each word and set of skipped merges.  Characters without a piece become bytes.
A null text has null pieces; an empty one has none.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.batches import mix, text_slices

SPACE = "▁"  # how pieces write a space
NONE = np.int64(1 << 40)  # the rank of what does not merge
SHORT = 48  # characters of the words that are encoded together
WORDS_KEPT = 250_000
_LOW = np.int64((1 << 32) - 1)


@dataclass
class PieceModel:
    """A merge-type SentencePiece model.  A character without a piece has the id `len(texts)` plus its code point."""

    ids: dict[str, int]
    ranks: np.ndarray  # by id: 0 merges first
    byte_ids: np.ndarray
    texts: list[bytes]
    library: sentencepiece.SentencePieceProcessor

    @classmethod
    def load(cls, path: str) -> PieceModel:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        ids, byte_ids, texts = {}, np.zeros(256, np.int64), [b""] * n
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)], texts[i] = i, bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                ids[piece], texts[i] = i, piece.replace(SPACE, " ").encode()
        scores = np.array([model.get_score(i) for i in range(n)])
        return cls(ids, np.unique(-scores, return_inverse=True)[1].astype(np.int64), byte_ids, texts, model)

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ids that merge, as sorted numbers, and the id of what they give."""
        pairs = sorted((self.ids[p[:k]] << 32 | self.ids[p[k:]], i) for p, i in self.ids.items()
                       for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    @cached_property
    def tables(self) -> tuple[dict[int, int], list[int]]:
        """The merges and the ranks, for lookups one by one."""
        return dict(zip(*(x.tolist() for x in self.merges))), self.ranks.tolist()

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids that pairs merge to and their ranks; NONE where they don't."""
        pairs, results = self.merges
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        found = pairs[at] == wanted
        return results[at], np.where(found, self.ranks[results[at]], NONE)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of pieces; the space that encoding puts before a text is taken off."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode()


class MergeEncoder(dict):
    """Usual piece ids, as little-endian 32-bit numbers, by word.

    A word begins with a space or a line break, or is the rest of a text that has neither; see `split_text`.
    Missing words are encoded together: a row for each, which merges one pair a step.
    What decides on merges is a key for each word or, as a row for each word, the merges to skip.
    """

    def __init__(self, model: PieceModel, rate: float, key: int) -> None:
        super().__init__()
        self.model, self.least = model, np.uint64(int(rate * (1 << 24)))
        self.paths: dict[str, bytes] = {}  # by word: rank and place of each merge without dropout, as 64-bit numbers
        self.variants: dict[tuple[str, bytes], tuple[bytes, bytes]] = {}  # pieces and merges by word and skipped merges
        self.key = np.uint64(key)
        # No merge reaches past a usual piece, so each piece has the same merges in all words.
        pieces, merges = [p for p in model.ids if len(p) > 1], []
        found = self._encoded([p.replace(SPACE, " ") for p in pieces], np.full((len(pieces), 1), -1), merges)
        self.merges, self.sizes = [np.empty(0, np.int64)] * len(model.texts), np.zeros(len(model.texts), np.int64)
        for piece, i in model.ids.items():
            self.sizes[i] = len(piece) == 1
        for piece, ids, own in zip(pieces, found, merges):
            if len(ids) == 4:
                self.merges[model.ids[piece]], self.sizes[model.ids[piece]] = own, len(piece)
        self.ends = np.cumsum([0, *map(len, self.merges)])
        self.merges = np.concatenate(self.merges)

    def learn(self, words: set[str]) -> None:
        """Remembers the usual pieces of words, and the merges that lead to them."""
        missing = [w for w in words if w not in self]
        if len(self) + len(missing) > WORDS_KEPT:
            self.clear(), self.paths.clear()
            missing = list(words)
        plain = [w for w in missing if w[0] == " " and len(w) > 1 and SPACE not in w]
        if plain:
            found = self.model.library.encode([w[1:] for w in plain])  # which puts a space before each
            counts = np.array(list(map(len, found)))
            ids, word = np.array(list(chain.from_iterable(found)), np.int64), np.repeat(np.arange(len(plain)), counts)
            sizes, ends = self.sizes[ids], np.cumsum(counts)
            total = np.r_[0, np.cumsum(sizes)]
            whole = total[ends] - total[ends - counts] == np.array(list(map(len, plain)))
            whole &= np.bincount(word[sizes == 0], minlength=len(plain)) == 0
            place = total[:-1] - total[ends - counts][word]
            steps = self.ends[ids + 1] - self.ends[ids]
            at = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps - self.ends[ids], steps)
            merges, pieces = (self.merges[at] + np.repeat(place, steps)).tobytes(), ids.astype("<i4").tobytes()
            bounds = 8 * np.r_[0, np.cumsum(steps)][np.r_[0, ends]]
            for w, ok, a, b, c, d in zip(plain, whole.tolist(), *(x.tolist() for x in (4 * (ends - counts), 4 * ends, bounds[:-1], bounds[1:]))):
                if ok:
                    self[w], self.paths[w] = pieces[a:b], merges[c:d]
        missing, merges = [w for w in missing if w not in self], []
        for word, ids in zip(missing, self._encoded(missing, np.full((len(missing), 1), -1), merges)):
            self[word] = ids
        self.paths.update(zip(missing, (path.tobytes() for path in merges)))

    def _learn_variants(self, variants: set[tuple[str, bytes]]) -> None:
        missing = [v for v in variants if v not in self.variants]
        if len(self.variants) + len(missing) > WORDS_KEPT:
            self.variants.clear()
            missing = list(variants)
        counts = np.array([len(skipped) // 8 for _, skipped in missing], np.int64)
        skipped, merges = np.full((len(missing), counts.max(initial=0)), -1), []
        skipped[np.arange(skipped.shape[1]) < counts[:, None]] = np.frombuffer(b"".join(s for _, s in missing), np.int64)
        for variant, ids, path in zip(missing, self._encoded([w for w, _ in missing], skipped, merges), merges):
            self.variants[variant] = ids, path.tobytes()

    def encode(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The pieces of words, each with the choices of its own key."""
        self.learn(set(words))
        keys = keys ^ self.key
        out = list(map(self.__getitem__, words))
        left, before, paths = np.arange(len(words)), [b""] * len(words), list(map(self.paths.__getitem__, words))
        while self.least and len(left):
            row = np.repeat(np.arange(len(left)), np.array(list(map(len, paths))) // 8)
            merges = np.frombuffer(b"".join(paths), np.int64)
            skipped = self._skipped(keys[left][row], merges >> 32, merges & _LOW)
            again, starts = np.unique(row[skipped], return_index=True)
            first = merges[skipped][starts].tobytes()  # those after it may not come up without it
            variants, rows = [], []
            for n, (i, at) in enumerate(zip(again.tolist(), left[again].tolist())):
                if len(words[at]) > SHORT:
                    out[at] = self._alone([words[at]], keys[at : at + 1])[0]
                else:
                    variants.append((words[at], before[i] + first[8 * n : 8 * n + 8])), rows.append(at)
            self._learn_variants(set(variants))
            found = list(map(self.variants.__getitem__, variants))
            for at, (ids, _) in zip(rows, found):
                out[at] = ids
            left, before, paths = np.array(rows, np.int64), [s for _, s in variants], [path for _, path in found]
        return out

    def _encoded(self, words: list[str], keys: np.ndarray, merges: list | None = None) -> list[bytes]:
        """The pieces of words; `merges` gets the merges of each."""
        out, by_length = [b""] * len(words), {}
        if merges is not None:
            merges.extend([np.empty(0, np.int64)] * len(words))
        for i, word in enumerate(words):
            by_length.setdefault(min(-(-len(word) // 8), SHORT // 8 + 1), []).append(i)
        for size, all_ in by_length.items():
            encode = self._together if size <= SHORT // 8 else self._alone
            for at in range(0, len(all_), 50_000):
                some, done = all_[at : at + 50_000], None if merges is None else []
                for i, ids in zip(some, encode([words[i] for i in some], keys[some], done)):
                    out[i] = ids
                if done:
                    row, merge = (np.concatenate(x) for x in zip(*done))
                    order = np.argsort(row, kind="stable")
                    for i, path in zip(some, np.split(merge[order], np.cumsum(np.bincount(row, minlength=len(some)))[:-1])):
                        merges[i] = path.copy()
        return out

    def _skipped(self, keys: np.ndarray, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether the keyed hash, or the row of merges to skip, drops a merge of this rank whose left part begins at this place of the word."""
        if keys.ndim == 2:
            return (keys == (ranks << 32 | places)[:, None]).any(1)
        return mix(keys + ranks.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + places.astype(np.uint64)) >> np.uint64(40) < self.least

    def _characters(self, word: str) -> list[int]:
        # A U+2581 of the text itself must not become a space, so it counts as a character without a piece.
        ids, n = self.model.ids, len(self.model.texts)
        return [ids[SPACE] if c == " " else n + ord(c) if c == SPACE or c not in ids else ids[c] for c in word]

    def _pieces(self, parts: np.ndarray) -> bytes:
        n = len(self.model.texts)
        if (parts >= n).any():
            parts = np.concatenate([[p] if p < n else self.model.byte_ids[list(chr(p - n).encode())] for p in parts.tolist()])
        return parts.astype("<i4").tobytes()

    def _together(self, words: list[str], keys: np.ndarray, merges: list | None = None) -> list[bytes]:
        wide = max(map(len, words))
        none = len(self.model.texts) + 0x110000  # fills up short rows; merges with nothing
        parts = np.full((len(words), wide + 1), none, np.int64)
        for i, word in enumerate(words):
            parts[i, : len(word)] = self._characters(word)
        parts |= np.arange(wide + 1) << 32  # the place where a part begins goes along with its id
        agenda = self.model.merged(parts[:, :-1] & _LOW, parts[:, 1:] & _LOW)[1]
        columns, rows = np.arange(wide + 1), np.arange(len(words))
        while len(rows):
            at = agenda[rows].argmin(1)
            rank = agenda[rows, at]
            rows, at, rank = rows[rank < NONE], at[rank < NONE], rank[rank < NONE]
            skip = self._skipped(keys[rows], rank, parts[rows, at] >> 32)
            agenda[rows[skip], at[skip]] = NONE
            own, i = rows[~skip], at[~skip]
            if merges is not None:
                merges.append((own, rank[~skip] << 32 | parts[own, i] >> 32))
            joined = self.model.merged(parts[own, i] & _LOW, parts[own, i + 1] & _LOW)[0]
            parts[own, i] = parts[own, i] >> 32 << 32 | joined
            closed = np.minimum(columns + (columns > i[:, None]), wide)
            parts[own] = np.take_along_axis(parts[own], closed, 1)
            parts[own, wide] = none
            agenda[own] = np.take_along_axis(agenda[own], np.minimum(closed[:, :-1], wide - 1), 1)
            agenda[own, wide - 1] = NONE
            agenda[own, i] = self.model.merged(parts[own, i] & _LOW, parts[own, i + 1] & _LOW)[1]
            own, i = own[i > 0], i[i > 0]
            agenda[own, i - 1] = self.model.merged(parts[own, i - 1] & _LOW, parts[own, i] & _LOW)[1]
        parts &= _LOW
        used, n = parts != none, len(self.model.texts)
        ends = 4 * np.cumsum(used.sum(1))
        flat = parts[used].astype("<i4").tobytes()
        out = [flat[a:b] for a, b in pairwise([0, *ends.tolist()])]
        for i in np.flatnonzero(((parts >= n) & used).any(1)):
            out[i] = self._pieces(parts[i][used[i]])
        return out

    def _alone(self, words: list[str], keys: np.ndarray, merges: list | None = None) -> list[bytes]:
        """The same for words of any length, with a heap as agenda."""
        out = []
        for i, (word, key) in enumerate(zip(words, keys)):
            path: list[int] = []
            out.append(self._pieces(np.array(self._merge_long(self._characters(word), key, path), np.int64)))
            if merges is not None:
                merges.append((np.full(len(path), i), np.array(path, np.int64)))
        return out

    def _merge_long(self, parts: list[int], key: np.uint64, path: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        joins, ranks = self.model.tables
        entry = lambda a, b: (ranks[joins[parts[a] << 32 | parts[b]]], a, b, parts[a], parts[b])
        agenda = [entry(i, i + 1) for i, (a, b) in enumerate(pairwise(parts)) if a << 32 | b in joins]
        heapq.heapify(agenda)
        while agenda:
            rank, left, right, a, b = heapq.heappop(agenda)
            if after[left] != right or parts[left] != a or parts[right] != b:
                continue
            if self._skipped(np.array([key]), np.array([rank]), np.array([left]))[0]:
                continue
            path.append(rank << 32 | left)
            parts[left], parts[right] = joins[a << 32 | b], -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            for x, y in ((before[left], left), (left, after[left])):
                if x >= 0 and y < n and parts[x] << 32 | parts[y] in joins:
                    heapq.heappush(agenda, entry(x, y))
        return [p for p in parts if p >= 0]


_WORDS = re.compile(r" +[^ \n]*|\n[^ \n]*")


def split_text(text: str) -> list[str]:
    """The words of a text, each with the spaces or the line break before it; a space is put before the text.

    No piece reaches past a space from the left, or holds a line break.
    """
    return _WORDS.findall(f" {text}")


def encode_texts(docs: DataFrame, model: PieceModel, rate: float = 0.1, seed: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, `piece_ids` and `lossless` (the pieces decode to the text) of every row's whole text."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"))
    id_type = rows.schema[id_col].dataType.simpleString()

    encoder = MergeEncoder(model, rate, seed)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            words = [split_text(t) if t else [] for t in texts]
            counts = np.array(list(map(len, words)))
            ends = np.cumsum(counts)
            place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            keys = mix(np.repeat(part.column("key").to_numpy().view(np.uint64), counts) + mix(place.astype(np.uint64) + np.uint64(1)))
            pieces = encoder.encode(list(chain.from_iterable(words)), keys)
            ids, lossless = [], []
            for text, a, b in zip(texts, ends - counts, ends):
                found = np.frombuffer(b"".join(pieces[a:b]), "<i4")
                ids.append(None if text is None else found)
                lossless.append(None if text is None else (model.decode(found.tolist()) if text else "") == text)
            sizes = np.array([0 if x is None else len(x) for x in ids])
            lists = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32), mask=np.r_[[x is None for x in ids], False]),
                pa.array(np.concatenate([x for x in ids if x is not None] or [np.empty(0, np.int32)]), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(id_col), lists, pa.array(lossless, pa.bool_())],
                                             [id_col, "piece_ids", "lossless"])

    return rows.mapInArrow(encode, f"`{id_col}` {id_type}, piece_ids array<int>, lossless boolean")


def decode_texts(encoded: DataFrame, model: PieceModel, ids_col: str = "piece_ids") -> DataFrame:
    """`encoded` with `text` in place of its piece ids."""
    rest = [c for c in encoded.columns if c not in (ids_col, "text")]
    schema = encoded.select(*rest, F.lit(None).cast("string").alias("text")).schema

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            texts = [None if x is None else model.decode(x) for x in part.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.select(rest).columns, pa.array(texts, pa.string())], [*rest, "text"])

    return encoded.select(*rest, ids_col).mapInArrow(decode, schema)
