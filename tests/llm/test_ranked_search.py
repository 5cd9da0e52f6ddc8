"""Ranked search against scores computed document by document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from caseline.llm import ranked_search
from caseline.llm.queries import ranked_documents
from caseline.llm.ranked_search import TERM_PATTERN, build_index, search


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(TERM_PATTERN, lowered)


def exact(docs: list, queries: dict, k: int) -> list:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for q, words in queries.items():
        scored = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(q, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)]
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize("group_terms", [20_000, 10])
def test_equals_plain_scores(spark, monkeypatch, group_terms):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", group_terms)
    monkeypatch.setattr(ranked_search, "STRATUM_DOCUMENTS", 7)
    draw = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "MiXed", "mixed", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(words, weights, k=draw.choice([0, 3, 3, 3, 20, 200])))) for i in range(600)]
    docs += [(None, "w30 w31"), (None, "mixed"), (900, None), (901, ""), (902, "?! ..."), (903, "w1 " * 40_000), (5, docs[9][1])]
    queries = [(1, "w0 w1 w2 W3"), (2, "mixed été 日本 w30"), (3, "nowhere"), (4, None), (5, "w31 w31"), (5, "w32"), (None, "w39 w1"), (6, "w0")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS m", "2 AS ids")
    got = search(build_index(table), spark.createDataFrame(queries, "item_id int, text string"), k=9).collect()
    merged: dict = {}
    for q, text in queries:
        merged.setdefault(q, set()).update(terms(text))
    assert sorted(map(tuple, got), key=lambda r: (r[0] is None, r[0] or 0, r[1])) == exact(docs, merged, 9)


def test_large_sums_stay_exact(spark):
    docs = spark.createDataFrame([(i, f"a{i} b c") for i in range(50)], "doc_id long, text string")
    many = " ".join(f"x{i}" for i in range(2_500_000 // 50)) + " a7 b"
    got = search(build_index(docs), spark.createDataFrame([(1, many)], "item_id long, text string"), k=3).collect()
    assert [(r.rank, r.id) for r in got] == [(1, 7), (2, 0), (3, 1)]


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(build_index(docs), queries, 5).count() == 0
    assert search(build_index(docs.union(queries)), queries.where("false"), 5).count() == 0


def test_benchmark_items_of_a_folder(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = {r.item_id: set(terms(r.text)) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    got = sorted(map(tuple, ranked_documents(spark, sf0001).collect()))
    assert got == exact(docs, items, 50)
