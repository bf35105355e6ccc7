"""Turns the documents of a dataset folder into packed training sequences.

Each stage takes the documents that the previous one kept and returns documents,
except the last, which returns where each piece of them lies in the sequences.
`run` writes every stage's result under the session's shared checkpoint folder
and reads it again, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.datasets import load
from gridstats.llm import jaccard_join, language_codes, packing, passages, surrogates
from gridstats.llm.queries import SURROGATE_KEY
from gridstats.session import new_work_dir


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs` from `changed`, with the length of the new text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; the predicted one stands in for a missing label."""
    judged = language_codes.identify_languages(docs, language_codes.fit_languages(docs), min_lead=0.05)
    return judged.where("NOT ambiguous").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all that have none."""
    groups = jaccard_join.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has, otherwise as they were; those with nothing else go."""
    cut = passages.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return _with_text(docs, cut.withColumn("text", F.col("cut_text")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return _with_text(docs, surrogates.replace_personal_data(docs, SURROGATE_KEY))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids by piece, and each piece's place in sequences of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = packing.token_pieces(docs, file.read())
    return packing.pack_pieces(pieces, packing.group_count(docs))


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    folder = new_work_dir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
