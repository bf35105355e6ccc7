"""Encoding by shared chunks against the tokenizer on whole texts, and the way back."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridstats.datasets import load
from gridstats.llm import chunked_bpe, queries
from tests.conftest import data_root

# Made up for the test: what splitters and chunk joins could get wrong.
SHREDS = ["a", "b", " ", "  ", "\n", "'", "'re", "'ll", "s", "1", "<|endoftext|>", "<|end", "é", "я", " ", "　", "日",
          "\U0001F600", ".", "\t", "\x85", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def whole_ids(vocabulary, texts):
    return [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("mean", [2, 5, 30])
def test_joins_are_repaired(monkeypatch, vocabulary, mean):
    monkeypatch.setattr(chunked_bpe, "MEAN_CHUNK", mean)
    monkeypatch.setattr(chunked_bpe, "REMEMBERED", 5_000)
    encoder, rng = chunked_bpe.ChunkEncoder(vocabulary), random.Random(mean)
    for _ in range(60):
        texts = ["".join(rng.choices(SHREDS, k=rng.randint(0, 300))) for _ in range(10)]
        assert [own.tolist() for own in encoder.encode(texts)] == whole_ids(vocabulary, texts)


def test_shared_passage_is_encoded_once(monkeypatch, vocabulary):
    rng = random.Random(1)
    shared = " ".join(str(rng.random()) for _ in range(2_000))
    encoder, encoded = chunked_bpe.ChunkEncoder(vocabulary), []
    remember = encoder.remember
    monkeypatch.setattr(encoder, "remember", lambda chunk, ids: (encoded.append(len(chunk)), remember(chunk, ids)))
    encoder.encode(["one " + shared])
    encoded.clear()
    encoder.encode(["quite another beginning " + shared + " and end"])
    assert sum(encoded) < len(shared) / 5


def test_documents_with_odd_rows(spark, vocabulary):
    folder = f"{data_root()}/odd"
    texts = {r.doc_id: r.text or "" for r in load(spark, folder, "documents").collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = {(i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode()))
                for (i, text), ids in zip(texts.items(), whole_ids(vocabulary, texts.values()))}
    assert set(map(tuple, queries.encoded_documents(spark, folder).collect())) == expected


def test_long_texts_nulls_and_clashing_columns(spark, vocabulary):
    """Made-up texts without a spot to join at, or with many; a caller's own token_ids is replaced."""
    texts = [None, "", " " * 1_000_000, "ab" * 500_000, "word " * 400_000, "日本" * 100_000]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, ids int")
    encoded = chunked_bpe.encode_texts(docs, vocabulary)
    found = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()}
    assert [found[i] for i in range(len(texts))] == whole_ids(vocabulary, texts)
    back = {r.doc_id: (r.text, r.ids) for r in chunked_bpe.decode_ids(encoded, vocabulary).collect()}
    assert back == {i: (t or "", 1) for i, t in enumerate(texts)}
    assert chunked_bpe.encode_texts(docs.where("doc_id < 0"), vocabulary).collect() == []


def test_ids_that_are_no_text(spark, vocabulary):
    half = [i for i, token in enumerate(chunked_bpe.token_bytes(vocabulary)) if token == b"\xe6"]
    ids = spark.createDataFrame([(bytearray(np.array(half, "<u4").tobytes()),), (None,)], "token_ids binary")
    assert [r.text for r in chunked_bpe.decode_ids(ids, vocabulary).collect()] == ["�", ""]
