"""Encoding and decoding against the tokenizers library. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseline.llm.queries import encoded_documents
from caseline.llm.subword_tokens import LONG_WORD, read_vocabulary, with_decoded_text, with_token_ids

PARTS = ["a", "the", "ing", "é", "é", "Σ", "İ", "ß", " ", "\n", "\x1c", "\x85", "\x00", "'", "'S", "'re", "1", "²", "!", "_", "日本", "😀", "́", "ſ", "<|endoftext|>", "</w>"]


@pytest.fixture(scope="module")
def definition() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_texts(spark, definition):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(draw.choices("etaoinshr", k=draw.randint(1, 80))) for _ in range(1500)]
    texts += [f"a{chr(c)}1{chr(c)}! 'x{chr(c)}'" for c in range(0x250)]
    texts += ["a" * 3001, "banana" * LONG_WORD, "x" + " " * 1_000_000 + "y\n" * 50_000, "", "same", "same", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "ids int, text string")
    vocabulary = read_vocabulary(definition)
    encoded = with_token_ids(docs.withColumnRenamed("ids", "n").withColumn("ids", docs.text), vocabulary)
    got = {r.n: r for r in with_decoded_text(encoded.withColumn("decoded", encoded.n), vocabulary).collect()}
    library = Tokenizer.from_file(definition)
    for n, text in enumerate(texts):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[n].ids, "<u4").tolist() == wanted, text
        assert got[n].decoded == library.decode(wanted, skip_special_tokens=False)


def test_no_texts(spark, definition):
    vocabulary = read_vocabulary(definition)
    none = with_token_ids(spark.createDataFrame([], "text string, other int"), vocabulary)
    assert none.columns == ["other", "ids"] and with_decoded_text(none, vocabulary).count() == 0
    missing = spark.createDataFrame([(None,)], "ids binary")
    assert with_decoded_text(missing, vocabulary).first().decoded == ""


def test_every_document_is_encoded(spark, sf0001):
    rows = encoded_documents(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert all(r.n_tokens > 0 for r in rows)
