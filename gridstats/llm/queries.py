"""The corpus operators applied to the tables of a dataset folder.

Each function takes the session and the folder, reads whole tables and
returns its full result.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.datasets import load
from gridstats.llm import (
    chat_format,
    chunked_bpe,
    curve_clusters,
    exact_search,
    jaccard_join,
    language_codes,
    merge_dropout,
    packing,
    passages,
    quality_rules,
    surrogates,
    turn_repair,
    url_filter,
)


# Names the mapping from values to surrogates; a deployment sets a secret of its own.
SURROGATE_KEY = "corpus"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the fixed test and the learned rules keep it."""
    docs = load(spark, data_dir, "documents")
    rules = quality_rules.fit_rules(docs, load(spark, data_dir, "labels"))
    failed = quality_rules.base_failed()
    return quality_rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_codes.fit_languages(docs.where(~held_out))
    return language_codes.identify_languages(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


# Hosts that name gambling, adult content or advertising: labels to learn from, not a filter.
UNWANTED_HOSTS = r"casino|bets|poker|lotto|adult|porn|xxx|ads-|adserv"
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each page: by the longest fitting rule, else by how its URL is written."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    host = url_filter.with_host_and_path(pages).select("url", F.col("host").rlike(UNWANTED_HOSTS).alias("blocked"))
    model = url_filter.fit_urls(host)
    return url_filter.filter_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def varied_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece pieces with a tenth of the merges dropped, and whether they decode to its text."""
    model = merge_dropout.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = load(spark, data_dir, "documents")
    return merge_dropout.encode_texts(docs, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "lossless", "piece_ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    docs = load(spark, data_dir, "documents")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = packing.token_pieces(docs, file.read())
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests, packing.group_count(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scored other vectors of every vector whose id is divisible by 50."""
    vectors = exact_search.whole_vectors(load(spark, data_dir, "embeddings"))
    return exact_search.top_k(vectors.where(F.col("id") % 50 == 0), vectors, 5)


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and how many values were."""
    docs = load(spark, data_dir, "documents")
    return surrogates.replace_personal_data(docs.select("doc_id", "text"), SURROGATE_KEY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document's set of three-word shingles, and its group of documents linked by 90 % similarity."""
    docs = load(spark, data_dir, "documents")
    groups = jaccard_join.near_duplicate_groups(docs, words=3, percent=90)
    return jaccard_join.shingle_counts(docs, 3).join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the runs of 13 words or more that an earlier document has."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text and its loss spans."""
    return chat_format.digest_conversations(chat_format.format_conversations(conversations))


def repaired_conversations(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What is wrong with each of the conversations `conv_ids`, the cheapest edits that mend it, and a digest of the outcome."""
    ordered = turn_repair.ordered_turns(turns)
    counts, repairs = turn_repair.fault_counts(ordered), turn_repair.repair_digests(turn_repair.repair_turns(ordered))
    numbers = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return conv_ids.select("conv_id").distinct().join(counts, "conv_id", "left").join(repairs, "conv_id", "left").fillna(numbers).select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str, k: int = 40, dims: int = 64, rounds: int = 5) -> DataFrame:
    """Every vector's cluster and distance to its centroid, with the clusters' and the total inertia (at most the greatest long)."""
    whole = exact_search.whole_vectors(load(spark, data_dir, "embeddings")).where(F.size("v") == dims)
    vectors = whole.select("id", F.col("v").cast("array<bigint>").alias("v"))
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256), "v").limit(k).collect()
    start = np.array([row.v for row in drawn], object).reshape(-1, dims)
    assigned, centroids = curve_clusters.cluster_vectors(vectors, start, rounds)
    inertia = {i: int(total) for i, total in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    bounded = lambda total: min(total, curve_clusters.LONGEST)
    clusters = [(i, bounded(inertia.get(i, 0)), bounded(sum(inertia.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                for i, c in enumerate(centroids)]
    facts = spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids every document has, and digests of them and of the text read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encoded = chunked_bpe.encode_texts(load(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return chunked_bpe.decode_ids(encoded.drop("text"), vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
