"""Near duplicates by the Jaccard similarity of word shingles, found with PartEnum signatures.

Two sets as similar as asked for, of nearly equal size, differ in few elements.  The hashed
domain of shingles is cut into more parts than that, twice: of the parts of the first level one
has at most one difference, and of its second-level parts all but one agree.  Each document
therefore emits a signature for every choice of second-level parts, and similar sets share one.
Set sizes are cut into bands, since the number of parts depends on the size.

Documents that share a signature are compared exactly.  Equal sets are linked at once and go on as one.
Each other document meets the smallest id of its signatures.  Documents that are still apart within a
signature then meet those of other groups with which they share one of their rarest shingles, as all
similar sets do: no link that would join two groups is missed, and documents that only have a common
passage in common never meet.

Null and blank texts have no shingles and link with nothing.  Texts shorter than a shingle
count as one.  Equal rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.batches import hashed_words, mix, text_slices, window_hashes
from gridstats.llm.components import component_ids, result_only, settled, shared_keys

SMALL = 150  # sets below this size get more selective signatures


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each text, and each one's text."""
    split = [t.encode().lower().split() if t else [] for t in texts]
    hashes, counts = hashed_words(split)
    row = np.repeat(np.arange(len(texts)), counts)
    windows = window_hashes(hashes, words)
    at = np.flatnonzero(row[: len(windows)] == row[words - 1 :]) if len(windows) else np.empty(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    ends = np.cumsum(counts)
    whole = [window_hashes(hashes[ends[i] - counts[i] : ends[i]], int(counts[i])) for i in short]
    values, row = np.concatenate([windows[at], *whole]), np.concatenate([row[at], short])
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.r_[True, (values[1:] != values[:-1]) | (row[1:] != row[:-1])] if len(row) else np.empty(0, bool)
    return values[new], row[new]


def size_bands(most: int) -> np.ndarray:
    """The largest set size of each band, up to one that holds `most`."""
    out = [9]
    while out[-1] < most:
        out.append(out[-1] * 3 // 2 + 1)
    return np.array(out)


def signatures(values: np.ndarray, row: np.ndarray, rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets given as in `shingle_sets`, and the row of each."""
    sizes = np.bincount(row, minlength=rows)
    tops = size_bands(int(sizes.max(initial=0)))
    own = np.searchsorted(tops, sizes)
    # A set near the top of its band may be like one just above, and then joins that band too.
    above = (sizes > 0) & (100 * sizes >= percent * (tops[own] + 1))
    spread, out, out_row = mix(values), [], []
    tops = np.r_[tops, tops[-1] * 3 // 2 + 1]
    for band, chosen in ((own, sizes > 0), (own + 1, above)):
        top = tops[band]
        differences = 2 * top * (100 - percent) // (100 + percent)
        # Parts beyond those that differences can spoil let most sets leave out their empty ones,
        # which would match those of any other set.
        added = np.where(top < SMALL, 0, 1 + differences * differences // (4 * top))
        largest = np.minimum(top, sizes * 100 // percent)  # that a similar set of this band can be
        own_differences = (sizes + largest) * (100 - percent) // (100 + percent)
        same, small = differences == 0, top < SMALL
        for fits, parts, kept in ((same, 1, 1), (~same & small, 3, 2), (~same & ~small, 2, 1)):
            fits = fits & chosen
            first = np.where(fits, np.where(same, 1, differences // 2 + 1 + added), 0)
            base = np.r_[0, np.cumsum(first * parts)]
            use = fits[row]
            r, x = row[use], spread[use]
            cell = base[r] + (x % first[r].astype(np.uint64) * np.uint64(parts) + (x >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
            sums, filled = np.zeros(base[-1], np.uint64), np.bincount(cell, minlength=base[-1]) > 0
            np.add.at(sums, cell, mix(x))
            sums, filled = sums.reshape(-1, parts), filled.reshape(-1, parts)
            part_row = np.repeat(np.arange(rows), first)
            number = np.arange(len(part_row)) - (base[:-1] // parts)[part_row]
            choices = list(combinations(range(parts), kept))
            hollow = ~np.all([filled[:, choice].any(1) for choice in choices], axis=0)
            # One part more than the spare ones agrees; if all of these may be hollow, empty choices must count.
            all_count = np.bincount(part_row[hollow], minlength=rows) > first - 1 - own_differences // 2
            for n, choice in enumerate(choices):
                emit = filled[:, choice].any(1) | all_count[part_row]
                tag = (band[part_row] * 8 + n).astype(np.uint64) << np.uint64(32) | number.astype(np.uint64)
                out.append(mix(sums[:, choice].sum(1, dtype=np.uint64) ^ mix(tag))[emit])
                out_row.append(part_row[emit])
    return np.concatenate(out), np.concatenate(out_row)


def _shingled(docs: DataFrame, words: int, schema: str, make) -> DataFrame:
    """Applies make(ids, texts' values, rows, number of rows) to parts of the documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield make(part.column("doc_id"), *shingle_sets(part.column("text").to_pylist(), words), part.num_rows)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and n_shingles of every document."""
    return _shingled(docs, words, "doc_id bigint, n_shingles bigint", lambda ids, values, row, n: pa.RecordBatch.from_arrays(
        [ids, pa.array(np.bincount(row, minlength=n), pa.int64())], ["doc_id", "n_shingles"]))


def _signature_rows(docs: DataFrame, words: int, percent: int, part: int, parts: int) -> DataFrame:
    """Signatures and the documents that have them; of all signatures, one of `parts` equal parts."""

    def make(ids, values, row, n):
        found, of = signatures(values, row, n, percent)
        own = found % np.uint64(parts) == part
        found, of = found[own], of[own]
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), ids.take(pa.array(of))], ["key", "doc_id"])

    return _shingled(docs, words, "key bigint, doc_id bigint", make)


@result_only
def _shared_signatures(docs: DataFrame, words: int, percent: int, part: int, parts: int) -> DataFrame:
    return shared_keys(_signature_rows(docs, words, percent, part, parts))


def _candidates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, doc_id, first) of the signatures that documents share.

    The less similar sets may be, the more signatures they have.  These are then looked through in parts,
    since all of them at once would take several times the room of the texts.
    """
    parts = max(1, (100 - percent) // 10)
    return reduce(DataFrame.union, [_shared_signatures(docs, words, percent, part, parts) for part in range(parts)])


BUCKET_BITS = 18  # of a shingle's hash tell its bucket, where shingles are counted
HASH_BYTES = 5  # of each shingle in a comparison: enough to tell apart those of two documents


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()


def _unpacked(packed: np.ndarray) -> np.ndarray:
    out = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = packed.reshape(-1, HASH_BYTES)
    return out.view(">u8").ravel().astype(np.uint64)


def _sketch(values: np.ndarray) -> bytes:
    """One bit for each remainder of the values: whether it occurs an odd number of times.  Long enough for a bit per value."""
    bits = 1 << max(6, int(len(values) - 1).bit_length())
    odd = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """A number of elements that the sets of two sketches differ in at least: each one changes one bit."""
    while len(x) != len(y):  # the longer one folds to what fewer remainders give
        x, y = sorted((x, y), key=len)
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, its shingle hashes as bytes, their number and their sketch."""

    def make(ids, values, row, n):
        sizes = np.bincount(row, minlength=n)
        sets = np.split(values, np.cumsum(sizes)[:-1])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(map(_packed, sets), pa.binary()), pa.array(sizes, pa.int64()), pa.array(map(_sketch, sets), pa.binary())],
            ["doc_id", "shingles", "size", "sketch"])

    return _shingled(docs, words, "doc_id bigint, shingles binary, size bigint, sketch binary", make)


def _joined(pairs: DataFrame, sets: DataFrame, columns: list[str], test) -> DataFrame:
    """The pairs (a, b) for which test(row of a, row of b) holds, each given as the values of `columns`."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (zip(*(batch.column(f"{name}_{c}").to_pylist() for c in columns)) for name in "ab")
            yield batch.select(["a", "b"]).filter(pa.array(map(test, x, y), pa.bool_()))

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(compare, "a bigint, b bigint")


@result_only
def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar.

    Sketches, far shorter than sets, first rule out most of the others.  Only the sets of pairs that are left are shuffled.
    """

    def may_be(x, y) -> bool:
        least = _least_difference(*(np.frombuffer(s, np.uint8) for _, s in (x, y)))
        return (100 + percent) * least <= (100 - percent) * (x[0] + y[0])

    def are(x, y) -> bool:
        both = np.concatenate([_unpacked(np.frombuffer(s, np.uint8)) for s, in (x, y)])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(both) - common)

    pairs = settled(_joined(pairs, sets, ["size", "sketch"], may_be))
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return _joined(pairs, settled(sets.select("doc_id", "shingles").join(members, "doc_id", "left_semi")), ["shingles"], are)


def _copies(sets: DataFrame) -> DataFrame:
    """(a, b): every document b whose set a smaller document has too, and the smallest such a."""
    digests = sets.select("doc_id", F.md5("shingles").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    return digests.join(first.select("digest", "a"), "digest").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()


def _values(part: pa.RecordBatch) -> np.ndarray:
    """The shingle hashes of all sets in `part`, one set after the other."""
    return _unpacked(np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.uint8))


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each bucket: for a shingle, at least the number of sets that have it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for part in text_slices(batches, "shingles"):
            counts += np.bincount(_bucket(_values(part)), minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = sets.select("shingles").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _rare_elements(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, shingle): the shingles of each set that can be the rarest one it shares with a similar set.

    With shingles ordered from rare to frequent, all that two sets share lies at or after the rarest one
    shared.  So each shingle, given as its hash and the set's size, also limits the size of such a similar set:
    `most`.  Any order does, as long as it is the same for all sets, so counts by bucket are enough to put
    the shingles of common passages last.
    """
    counts = _bucket_counts(sets)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "shingles", 1 << 20):
            sizes, values = part.column("size").to_numpy(), _values(part)
            row, n = np.repeat(np.arange(len(sizes)), sizes), counts[_bucket(values)]
            order = np.lexsort((values, n, row))
            size, onwards = sizes[row], np.cumsum(sizes)[row] - np.arange(len(values))
            most = np.minimum((100 + percent) * onwards // percent - size, 100 * size // percent)
            use = (n[order] > 1) & (100 * most >= percent * size)
            shingle = pa.StructArray.from_arrays([pa.array(values[order][use].view(np.int64)), pa.array(size[use]), pa.array(most[use])],
                                                 ["hash", "size", "most"])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row[use])), shingle], ["doc_id", "shingle"])

    return sets.select("doc_id", "size", "shingles").mapInArrow(
        run, "doc_id bigint, shingle struct<hash: bigint, size: bigint, most: bigint>")


def _across_groups(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents of different groups that may be similar, from rows (key, doc_id, component_id).

    Keys are shingles as `_rare_elements` gives them.  Few shingles of a set allow for a similar one of its size or
    above, and only these are looked up among those of all others.
    """
    rows = rows.select("key.*", "doc_id", "component_id")
    mixed = (rows.groupBy("hash").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most"))
             .where("least < most").select("hash"))
    rows = settled(rows.join(settled(mixed), "hash", "left_semi"))
    return rows.where("most >= size").alias("x").join(rows.alias("y"), F.expr("""
        x.hash = y.hash AND x.component_id <> y.component_id AND x.size <= y.most AND y.size <= x.most
        AND (x.size < y.size OR x.size = y.size AND x.doc_id < y.doc_id)""")).select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


@result_only
def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, component_id) of documents that link with another: the smallest doc_id that links lead to.

    Two documents link when 100 * common shingles >= percent * all shingles of both.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    candidates = _candidates(rows, words, percent)
    members = candidates.select("doc_id").distinct()
    sets = settled(_sets(rows.join(members, "doc_id", "left_semi"), words))
    copies = settled(_copies(sets))
    # The first document of a signature is never a later copy, since copies have all signatures in common.
    candidates = candidates.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    firsts = candidates.where("first <> doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    groups = component_ids(copies.union(_similar(firsts, sets, percent)))
    # Documents that are too far from the first may be near another one: a second centre leaves few of them apart.
    apart = _apart(candidates, groups)
    if apart.isEmpty():
        return groups
    centres = apart.groupBy("key").agg(F.min_by(F.struct("doc_id", "component_id"), F.xxhash64("doc_id")).alias("centre"))
    met = (apart.join(centres, "key").where("component_id <> centre.component_id")
           .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct())
    links = _similar(met, sets, percent)
    if not links.isEmpty():
        groups = _with_links(groups, links)
        apart = _apart(apart, groups)
    left = apart.select("doc_id", "component_id").distinct()
    rare = settled(_rare_elements(sets.join(left, "doc_id", "left_semi"), percent).join(left, "doc_id")
                   .withColumnRenamed("shingle", "key"))
    links = _similar(_across_groups(rare), sets, percent)
    return groups if links.isEmpty() else _with_links(groups, links)


def _with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that (a, b) in `links` make of `groups`."""
    return component_ids(groups.select(F.col("component_id").alias("a"), F.col("doc_id").alias("b")).union(links))


def _apart(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, doc_id, component_id) of the signatures whose documents are not all in one group."""
    labelled = candidates.select("key", "doc_id").join(groups, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    mixed = (labelled.groupBy("key").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most"))
             .where("least < most").select("key"))
    return settled(labelled.join(mixed, "key", "left_semi"))
