"""Operators that learn or measure, on held-out rows or against exact results. All texts and secrets are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from caseline.llm.language import fit_languages, identify_languages
from caseline.llm.nearest import nearest_neighbours, usable_vectors
from caseline.llm.secret_scan import TAGGED, find_secrets, train_tags
from caseline.llm.token_counts import PIECE, WORD_PATTERN, count_tokens, length_table, read_vocabulary, with_token_count

WORDS = {"en": "the of and house street with morning people thing water".split(), "da": "og det ikke været hus gade også mennesker vandet på".split()}


def texts(language: str, n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS[language], k=draw.randint(5, 60))) for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    train = [(i, t, lang) for lang in WORDS for i, t in enumerate(texts(lang, 60, 1))]
    model = fit_languages(spark.createDataFrame([*train, (1, "x", None), (2, None, "en")], "doc_id long, text string, lang string"))
    new = [(t, lang) for lang in WORDS for t in texts(lang, 40, 2)]
    odd = [(None, "und"), ("", "und"), ("12 %% 34", "und")]
    got = identify_languages(spark.createDataFrame([*new, *odd], "text string, wanted string").withColumnRenamed("wanted", "similarity_"), model).collect()
    assert all(r.language == r.similarity_ for r in got)
    assert [r.rejected for r in got] == [False] * len(new) + [True] * 3
    assert all(0 <= r.similarity <= 1 for r in got)


def test_language_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = identify_languages(docs, fit_languages(docs)).first()
    assert (row.language, row.similarity) == ("und", 0.0)


def test_secrets(spark):
    draw = random.Random(3)
    hexes = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f"{texts('en', 1, i)[0]}\nÆ token = \"{h}\" {texts('en', 1, i + 99)[0]}") for i, h in enumerate(hexes)]
    rows += [(100 + i, t) for i, t in enumerate(texts("en", 60, 8))]
    docs = spark.createDataFrame([*rows, (900, None), (901, "AKIA" + "Q" * 12 + " AKIAQ password: short")], "doc_id long, text string")
    model = train_tags(docs, "doc_id", "text")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs, model).collect()}
    for i, text in rows[:60]:
        at = text.index(hexes[i])
        assert got[i] == [("assign", text.index("token ="), at + 40), ("hex", at, at + 40)]
    assert all(not got[100 + i] for i in range(60)) and got[900] == [] and got[901][0] == ("access", 0, 16)
    # Upper-case digits match no pattern; the model knows them by their shape and surroundings.
    text = f"the water\nÆ token = ({hexes[0][:39]}F) people"
    new = spark.createDataFrame([(1, text.replace(hexes[0][:20], hexes[0][:20].upper()))], "doc_id long, text string")
    assert any(s.kind == TAGGED for s in find_secrets(new, model).first().secrets)
    assert find_secrets(docs, None).count() == docs.count()


def test_rare_secrets_train_a_model(spark):
    rows = [*enumerate(texts("en", 400, 4)), (400, "the token = " + "0a1b2c3d" * 5)]  # a made-up secret
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert train_tags(docs, "doc_id", "text", sample=20) is not None
    assert train_tags(docs.where("doc_id < 400"), "doc_id", "text", sample=20) is None


def test_neighbours(spark):
    random_ = np.random.default_rng(1)
    points = np.repeat(random_.normal(size=(100, 24)), 15, 0) + random_.normal(size=(1500, 24)) * 0.2
    points[1000:1400] = points[1000]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [float("inf")] + [1.0] * 23)]
    vectors = usable_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"))
    assert vectors.count() == 1500
    got: dict = {}
    for r in nearest_neighbours(vectors, vectors.where("id % 50 = 0"), probes=2, least_candidates=600, chunk=200).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    found = 0
    for q in range(0, 1500, 50):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        assert len(got[q]) == 10 and all(d == pytest.approx(distance[i]) for d, i in got[q])
        found += len({i for _, i in got[q]} & set(best))
    assert found >= 0.9 * 10 * len(got)
    few = vectors.where("id < 4")
    assert nearest_neighbours(few, few).count() == 12
    assert nearest_neighbours(few.where("false"), few).count() == 0


def test_neighbours_spread_over_many_lists(spark):
    points = np.random.default_rng(2).normal(size=(6000, 16))
    vectors = usable_vectors(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.id) for r in nearest_neighbours(vectors, vectors.where("id % 60 = 0"), probes=1, least_candidates=10).collect()}
    best = {(q, int(i)) for q in range(0, 6000, 60) for i in ((points - points[q]) ** 2).sum(1).argsort()[1:11]}
    assert len(got) == len(best) and len(got & best) >= 0.9 * len(best)


@pytest.mark.parametrize("blank", [" ", "\n", "\t \n", "\u00a0"])
def test_long_white_space(blank):
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a{}b", "a {} 1", "{}!", "x{}", "{}", "a{}\x1cb{}c"):
        text = text.replace("{}", blank * 1500)
        assert count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert count_tokens(encoding, f"a{blank * 1_200_000}b") > 2


def test_token_lengths(spark):
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*texts("en", 20, 1), *texts("da", 20, 2), "", None, "a" * 3000, " ".join(texts("en", 1, 5)) * (PIECE // 50)]
    counted = with_token_count(spark.createDataFrame([(t, 1) for t in rows], "text string, tokens int"), ranks)
    exact = sorted(len(encoding.encode_ordinary(t or "")) for t in rows)
    assert sorted(r.tokens for r in counted.collect()) == exact
    for r in length_table(counted).collect():
        limit = r.n_tokens
        assert (r.documents, r.longer) == (exact.count(limit), sum(n > limit for n in exact))
        assert (r.tokens_within, r.tokens_truncated) == (sum(n for n in exact if n <= limit), sum(min(n, limit) for n in exact))
        assert r.quantile == pytest.approx(sum(n <= limit for n in exact) / len(exact))
