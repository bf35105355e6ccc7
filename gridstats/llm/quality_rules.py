"""Quality rules: ordered threshold rules learned from labelled text statistics.

`text_statistics` measures every whole text.  `learn_rules` covers the
documents labelled bad one rule at a time: a rule grows by adding the
threshold that separates best, is pruned on rows held back from growing, and
the documents that it covers are set aside before the next rule.  The result
reads as an ordered decision list and becomes one conditional expression.

Null and empty texts have zero in every statistic.  Repeated rows get equal
verdicts.  Without labelled rows of both kinds there are no rules, and every
document that passes the fixed base test is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.llm.batches import hashed_words, split_words, text_slices, whole_windows, window_hashes

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_upper", "n_digits", "n_exclaims")


def share(part: str, whole: str) -> Column:
    """Two statistics' quotient; 0 where the divisor is 0."""
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


# What rules may test, each from the statistics above.
FEATURES: dict[str, tuple[str, str]] = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclaim_share": ("n_exclaims", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: pd.DataFrame) -> np.ndarray:
        v = x[self.feature].to_numpy()
        return v > self.threshold if self.above else v <= self.threshold

    def expression(self) -> Column:
        v = share(*FEATURES[self.feature])
        return v > self.threshold if self.above else v <= self.threshold


Rule = tuple[Condition, ...]


def _repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Per row, the words that lie in a window of REPEAT_WINDOW words found twice or more in the row."""
    hashes, counts = hashed_words(words)
    at, row = whole_windows(counts, REPEAT_WINDOW)
    if not len(at):
        return np.zeros(len(words), np.int64)
    window = window_hashes(hashes, REPEAT_WINDOW)[at]
    order = np.lexsort((window, row))
    same = (window[order][1:] == window[order][:-1]) & (row[order][1:] == row[order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(np.repeat(np.arange(len(words)), counts)[covered], minlength=len(words))


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    return repeated


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and STATISTICS (all long) of every row's whole text."""
    rest = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    id_type = rest.schema[id_col].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            words = [split_words(t) for t in texts]
            out = {k: [] for k in STATISTICS}
            out["n_repeat_words"] = _repeated_words(words)
            for text, own in zip(texts, words):
                joined = b"".join(own)
                without = lambda chars: len(joined) - len(joined.translate(None, chars))
                out["n_words"].append(len(own))
                out["word_chars"].append(len(joined.decode()))
                out["n_symbols"].append(without(SYMBOLS))
                out["n_dup_lines"].append(_repeated_lines(text))
                out["n_lines"].append(text.count("\n") + 1)
                out["n_upper"].append(without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                out["n_digits"].append(without(b"0123456789"))
                out["n_exclaims"].append(without(b"!?"))
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col), *(pa.array(out[k], pa.int64()) for k in STATISTICS)], [id_col, *STATISTICS])

    return rest.mapInArrow(measure, f"`{id_col}` {id_type}, " + ", ".join(f"{k} bigint" for k in STATISTICS))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """How much purer a rule gets, times the bad rows it still covers."""
    if not bad:
        return 0.0
    return bad * (np.log2(bad / (bad + good)) - np.log2(bad_before / (bad_before + good_before)))


def _grow(x: pd.DataFrame, bad: np.ndarray, most: int) -> Rule:
    rule: list[Condition] = []
    inside = np.ones(len(x), bool)
    while len(rule) < most and (~bad[inside]).any() and bad[inside].any():
        best, best_gain = None, 1e-9
        b, g = int(bad[inside].sum()), int((~bad[inside]).sum())
        for name in FEATURES:
            values = x[name].to_numpy()[inside]
            distinct = np.unique(values)
            at = np.unique(np.linspace(0, len(distinct) - 2, 50).astype(int)) if len(distinct) > 1 else []
            for t in (distinct[at] + distinct[[i + 1 for i in at]]) / 2 if len(at) else []:
                over = values > t
                for above, hit in ((True, over), (False, ~over)):
                    gain = _gain(int(bad[inside][hit].sum()), int((~bad[inside][hit]).sum()), b, g)
                    if gain > best_gain:
                        best, best_gain = Condition(name, above, float(f"{t:.6g}")), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x)
    return tuple(rule)


def covers(rule: Rule, x: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in rule:
        hit &= c.holds(x)
    return hit


def _pruned(rule: Rule, x: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float]:
    """The rule's beginning that does best on held-back rows, and the share of bad ones among those it covers."""
    best, best_worth, purity = (), -2.0, 0.0
    for n in range(1, len(rule) + 1):
        hit = covers(rule[:n], x)
        b, g = int(bad[hit].sum()), int((~bad[hit]).sum())
        worth = (b - g) / (b + g) if b + g else -1.0
        if worth > best_worth:
            best, best_worth, purity = rule[:n], worth, (b / (b + g) if b + g else 0.0)
    return best, purity


def learn_rules(sample: pd.DataFrame, bad: np.ndarray, min_purity: float = 0.9, max_rules: int = 12,
                max_conditions: int = 4, seed: int = 0) -> list[Rule]:
    """Rules in order, each covering documents of which at least `min_purity` are bad on held-back rows."""
    x = pd.DataFrame({k: sample[a] / sample[b].where(sample[b] > 0, 1) for k, (a, b) in FEATURES.items()})
    held_back = np.random.default_rng(seed).random(len(x)) < 1 / 3
    rules: list[Rule] = []
    left = np.ones(len(x), bool)
    while len(rules) < max_rules:
        grow, prune = left & ~held_back, left & held_back
        if not bad[grow].any() or not bad[prune].any():
            break
        rule, purity = _pruned(_grow(x[grow], bad[grow], max_conditions), x[prune], bad[prune])
        if not rule or purity < min_purity:
            break
        rules.append(rule)
        left &= ~covers(rule, x)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list over statistics: false at the first rule that holds, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        hit = rule[0].expression()
        for c in rule[1:]:
            hit = hit & c.expression()
        out = F.when(hit, F.lit(False)).otherwise(out)
    return out


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Fixed test before the learned rules: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> list[Rule]:
    """Rules from documents and their labels (doc_id, quality: 0 is bad), using at most `max_labelled` labelled
    rows, chosen by a hash of the id.  Documents that fail the base test are left out: they never reach the rules."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id"))
    sample = rows.where(~base_failed()).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return learn_rules(sample, (sample["quality"] == 0).to_numpy())
