"""URL filter: explicit host and path rules first, gradient-boosted trees for the rest.

The trees see only how a URL is written: length, depth, digits, entropy,
parameters, hyphens, and how often its host's suffix was blocked among labelled URLs.
A null URL, or one without `://`, has an empty host and path; it is judged like any other.
Equal URLs get equal verdicts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ("url_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "host_parts", "suffix_rate")


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds `host` (A to Z lower-cased) and `path`, both empty for a URL without `://`."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, _PARTS, 2),
    })


def longest_rule(rules: list[Rule]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and whose path begins the URL's path.

    A struct of `rule` and `verdict`, or null.  Of equally long rules the one with the longer host wins.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character of a text's characters."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.size(chars)
    counts = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)) / n)
    return F.aggregate(counts, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def with_features(urls: DataFrame, suffix_rates: dict[str, float], usual_rate: float, url_col: str = "url") -> DataFrame:
    """Adds FEATURES to rows that have `host` and `path`."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.length(url).cast("double")
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    pairs = [x for suffix, rate in suffix_rates.items() for x in (F.lit(suffix), F.lit(rate))]
    rates = F.create_map(*pairs)[F.substring_index("host", ".", -1)] if pairs else F.lit(None)
    hyphens = F.length("host") - F.length(F.replace(F.col("host"), F.lit("-")))
    return urls.withColumns({
        "url_length": length,
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digit_share": F.coalesce(digits / F.nullif(length, F.lit(0.0)), F.lit(0.0)),
        # Past a few hundred characters a host says nothing new.
        "entropy": F.coalesce(_entropy(F.substring("host", 1, 256)), F.lit(0.0)),
        "parameters": (F.length(url) - F.length(F.regexp_replace(url, "[?&]", ""))).cast("double"),
        "hyphens": hyphens.cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "suffix_rate": F.coalesce(rates, F.lit(usual_rate)).cast("double"),
    })


@dataclass
class UrlModel:
    trees: GBTClassificationModel | None  # None: all labelled URLs had one verdict
    suffix_rates: dict[str, float]
    usual_rate: float

    def judge(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Adds `verdict` by the trees to rows that have `host` and `path`."""
        if self.trees is None:
            return urls.withColumn("verdict", F.lit("block" if self.usual_rate > 0.5 else "allow"))
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            with_features(urls, self.suffix_rates, self.usual_rate, url_col))
        judged = self.trees.transform(rows).withColumn("verdict", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
        return judged.drop(*FEATURES, "features", "rawPrediction", "probability", "prediction")


def fit_urls(labelled: DataFrame, max_labelled: int = 10_000, trees: int = 12, depth: int = 4,
             max_suffixes: int = 500) -> UrlModel:
    """A model from rows with `url` and `blocked` (boolean).

    It learns from at most `max_labelled` distinct URLs, chosen by a hash, and keeps block rates
    for the `max_suffixes` commonest suffixes; rates lean towards the usual one where URLs are few.
    """
    rows = (with_host_and_path(labelled.where("url IS NOT NULL AND blocked IS NOT NULL"))
            .groupBy("url", "host", "path").agg(F.avg(F.col("blocked").cast("double")).alias("rate"))
            .orderBy(F.xxhash64("url"), "url").limit(max_labelled)
            .select("url", "host", "path", (F.col("rate") > 0.5).cast("double").alias("label"))).persist()
    try:
        total = rows.agg(F.avg("label").alias("rate"), F.min("label").alias("least"), F.max("label").alias("most")).first()
        usual = total["rate"] or 0.0
        by_suffix = (rows.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
                     .agg(F.sum("label").alias("blocked"), F.count("*").alias("n")).orderBy(F.desc("n"), "suffix").limit(max_suffixes))
        rates = {r["suffix"]: (r["blocked"] + 10 * usual) / (r["n"] + 10) for r in by_suffix.collect()}
        if total["least"] == total["most"]:
            return UrlModel(None, rates, usual)
        ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(rows, rates, usual))
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, seed=0).fit(
            ready.select("features", "label").repartition(2, F.hash("features")))
        return UrlModel(model, rates, usual)
    finally:
        rows.unpersist()


def filter_urls(urls: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """`urls` with host, path, rule (its text, or null) and verdict: the longest fitting rule's, else the model's."""
    judged = model.judge(with_host_and_path(urls))
    found = longest_rule(rules)
    return judged.withColumn("fit", found).withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", "verdict")}).drop("fit")
