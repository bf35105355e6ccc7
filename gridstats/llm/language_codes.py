"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  For each bit a binary classifier over
hashed letter trigrams tells languages with a 1 there from those with a 0;
its weights are log odds of trigram frequencies.  A text's language is the
codeword nearest to its bit predictions, where a wrong bit costs more the
surer its classifier is and the more reliable it was on labelled texts.
A text between two codewords is flagged as ambiguous.

Texts that are null or have no letter get `und`, score 0.  Equal texts get
equal predictions; nothing but the text is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.batches import text_slices

BUCKETS = 1 << 15
UNDETERMINED = "und"


@cache
def _folded() -> np.ndarray:
    """For each code point, its lower-case letter, or a space if it is no letter."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)), np.uint32, 0x110000)


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in order, and how many each text has; runs of other characters count as one space."""
    codes = [_folded()[np.frombuffer(f" {t} ".encode("utf-32-le", "replace"), np.uint32)] if t else np.empty(0, np.uint32)
             for t in texts]
    grams, counts = [], []
    for c in codes:
        c = c[np.r_[True, (c[1:] != 32) | (c[:-1] != 32)]] if len(c) else c
        if len(c) < 3:
            counts.append(0)
            continue
        h = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))
        grams.append((h ^ (h >> np.uint32(15))) % np.uint32(BUCKETS))
        counts.append(len(h))
    return (np.concatenate(grams) if grams else np.empty(0, np.uint32)), np.array(counts, np.int64)


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """n rows of +1 and -1 with every pair of rows and of columns well apart.

    Up to 6 languages, every way to split them in two is a bit; beyond that,
    the best of random codes of about 10 log2(n) bits.
    """
    if n <= 1:
        return np.ones((n, 1))
    if n <= 6:
        splits = np.arange(1, 2 ** (n - 1))
        bits = np.vstack([np.zeros(len(splits), int), [(splits >> k) & 1 for k in range(n - 1)]])
        return 2.0 * bits - 1
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        least = int(min(((code[i] != code[:i]).sum(1).min() for i in range(1, n))))
        if least > apart:
            best, apart = code, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: log odds of a 1
    slope: np.ndarray  # by bit
    offset: np.ndarray  # by bit
    trust: np.ndarray  # by bit

    def evidence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log odds by text and bit, over the root of the number of trigrams, as neighbours depend on each other."""
        grams, counts = letter_grams(texts)
        out = np.zeros((len(texts), self.weights.shape[1]))
        has = counts > 0
        if has.any():
            starts = np.r_[0, np.cumsum(counts[has])[:-1]]
            out[has] = np.add.reduceat(self.weights[grams], starts, axis=0) / np.sqrt(counts[has])[:, None]
        return out, has

    def decode(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, its share of the belief, and its lead over the next one."""
        margin = (evidence * self.slope + self.offset)[:, None, :] * self.code[None]
        loss = (np.logaddexp(0, -margin) * self.trust).sum(2)
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        belief /= belief.sum(1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)
        return loss.argmin(1), ranked[:, -1], lead


def _gram_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in text_slices(batches, "text"):
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                grams, _ = letter_grams(part.filter(pa.array(langs == lang)).column("text").to_pylist())
                total[lang] = total.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
        for lang, n in total.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())],
                ["lang", "gram", "n"])

    return docs.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn evidence into log odds; lightly damped so that separable data stay finite."""
    scale = float(np.abs(x).mean()) or 1.0
    a, b, x = 1.0, 0.0, x / scale
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        g = np.array([((p - y) * x).sum() + 0.1 * (a - 1), (p - y).sum() + 0.1 * b])
        h = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
    return a / scale, b


def fit_languages(labelled: DataFrame, per_language: int = 1_500, max_languages: int = 200) -> LanguageModel | None:
    """A model from rows with `text` and `lang`, or None without any.

    It learns from about `per_language` rows of each of the `max_languages`
    commonest languages, chosen by a hash of the text, so what the Spark
    driver gathers stays bounded at any size.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return None
    keep = F.lit(False)
    for r in sizes:
        most = int(min(1.0, per_language / r["count"]) * 1_000_000)
        keep = keep | ((F.col("lang") == r["lang"]) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < most))
    sample = rows.where(keep)
    counted = _gram_counts(sample).toPandas()
    languages = sorted(counted["lang"].unique())
    if not languages:
        return None
    counts = np.zeros((len(languages), BUCKETS))
    counts[[languages.index(x) for x in counted["lang"]], counted["gram"]] = counted["n"]
    rate = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    code = codewords(len(languages))
    bits = code.shape[1]
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    share = lambda side: (side.T @ rate + 1e-12) / np.maximum(side.sum(0), 1)[:, None]
    weights = np.log(share(ones) / share(zeros)).T.astype(np.float32)
    model = LanguageModel(languages, code, weights, np.ones(bits), np.zeros(bits), np.ones(bits))
    if len(languages) == 1:
        return model

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            evidence, has = model.evidence(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").filter(pa.array(has)), pa.array(list(evidence[has]), pa.list_(pa.float64()))], ["lang", "e"])

    seen = sample.mapInArrow(judge, "lang string, e array<double>").toPandas()
    evidence = np.array(seen["e"].tolist())
    truth = code[[languages.index(x) for x in seen["lang"]]]
    for b in range(bits):
        model.slope[b], model.offset[b] = _logistic(evidence[:, b], truth[:, b] > 0)
    wrong = ((evidence * model.slope + model.offset) * truth <= 0).mean(0)
    model.trust = np.log((1 - wrong + 1e-3) / (wrong + 1e-3)).clip(0.1)
    model.trust /= model.trust.sum() / 2
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       min_lead: float = 0.2, keep_text: bool = True) -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous: the best codeword leads the next by under `min_lead`.

    Columns of `docs` with these names are replaced.  keep_text=False leaves the text out of the result.
    """
    frame = docs.drop("lang_pred", "score", "ambiguous")
    kept = [c for c in frame.columns if keep_text or c != text_col]
    schema = frame.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")).schema

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, 1 << 20):
            texts = part.column(text_col).to_pylist()
            lang = np.full(len(texts), UNDETERMINED, object)
            score, lead = np.zeros(len(texts)), np.zeros(len(texts))
            if model is not None:
                evidence, has = model.evidence(texts)
                best, belief, ahead = model.decode(evidence)
                lang[has], score[has], lead[has] = np.array(model.languages, object)[best[has]], belief[has], ahead[has]
            yield pa.RecordBatch.from_arrays(
                [*part.select(kept).columns, pa.array(lang, pa.string()), pa.array(score), pa.array(lead < min_lead)],
                [*kept, "lang_pred", "score", "ambiguous"])

    return frame.mapInArrow(predict, schema)
