"""Operators on documents, against plain Python over the same small rows. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from caseline.llm.components import connected_components
from caseline.llm.contamination import benchmark_hits
from caseline.llm.licenses import evaluate, leading_expression, license_notices, parse_expression
from caseline.llm.mixing import document_sizes, mixed_order, shared_targets, source_targets
from caseline.llm.queries import mixed_words
from caseline.llm.repeated_passages import remove_repeated_passages
from caseline.llm.sharding import shard_by_size
from caseline.llm.similar_documents import similar_groups
from corpus_pipeline import mixed_sources
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, items string, _key int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(seed: int, n: int) -> list[str]:
    return [f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n)]


def changed(words: list[str], *places: int) -> str:
    return " ".join(f"x{i}" if i in places else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    base, long = sentence(1, 120), sentence(2, 9000)
    texts = [
        " ".join(base), " ".join(base).upper(), changed(base, 3), changed(base, 60), changed(base, 10, 50, 90),
        "", None, "   \t\n", "one", "ONE", "one two", "one two", "ÆØÅ æøå  x", "a\x00b c",
        " ".join(long), " ".join(long[:8990]), " ".join(sentence(3, 60) + base[20:100]), " ".join(["same"] * 300), " ".join(["same"] * 200),
    ]
    # Many documents that share a passage but little else, and a group of near copies in a chain.
    texts += [" ".join(base[:55] + sentence(100 + i, 40)) for i in range(30)]
    chain = sentence(9, 200)
    texts += [changed(chain, *range(0, 4 * i, 4)) for i in range(12)]
    return [(i, t, ["a", "b", None, "c"][i % 4], "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, shingle, percent):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, shingle=shingle, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 8


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 120)]
    star = [(7, i) for i in range(200, 260)]
    got = dict(connected_components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 121)}, **{i: 7 for i in [7, *range(200, 260)]}, 5: 5}


def test_repeated_passages_match_plain_search(docs, rows):
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t, *_ in rows}
    first: dict = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, sketch_bits=10).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        kept = [x for x, g in zip(w, gone, strict=True) if not g]
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), sum(gone), " ".join(kept))


@pytest.mark.parametrize("part_bytes", [1_000_000, 200])
def test_benchmark_hits_match_plain_search(spark, docs, rows, part_bytes):
    base = sentence(1, 120)
    items = [(10, " ".join(base[5:40])), (9, " ".join(base[50:63])), (8, "One, two!"), (7, None), (6, " .. "), (None, " ".join(base[80:100])), (9, "nowhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    got = {r.doc_id: r for r in benchmark_hits(docs, benchmark, part_bytes=part_bytes).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(str(x) for x in found if x is not None))


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert shared_targets([100, 100, 1000], [5, 2, 1], 1200) == pytest.approx([200, 200, 800])
    assert shared_targets([10, 0], [1, 1], 100) == [20, 0]


def test_mix_takes_its_targets_and_is_repeatable(docs):
    sized = document_sizes(docs)
    targets = source_targets(sized, (5, 2, 1))
    pieces = mixed_order(sized, targets, block=64).collect()
    taken, per_source = defaultdict(int), defaultdict(int)
    for p in pieces:
        taken[p.id] += p.n_words
        per_source[p.source] += p.n_words
    size = {r.id: r["size"] for r in sized.collect()}
    assert all(0 < n <= 2 * size[i] for i, n in taken.items())
    assert per_source == {r.source: int(r.target) for r in targets.collect()}
    assert sorted(pieces, key=str) == sorted(mixed_order(sized, targets, block=64).collect(), key=str)
    # Any stretch of the schedule is close to the weights.
    early = [p.n_words for p in pieces if p.slot < 100 and p.source == "a"]
    share = {r.source: r.target for r in targets.collect()}
    assert sum(early) / (100 * 64) == pytest.approx(share["a"] / sum(share.values()), abs=0.06)


def test_mix_takes_rows_that_repeat_an_id_or_have_none(spark, scratch):
    ids = [1, 1, None, None, 2]
    odd = spark.createDataFrame([(x, f"only row {i}", "a") for i, x in enumerate(ids)], "doc_id long, text string, source string")
    # One source gives 1.5 times its words: every row once at least, none more than twice.
    odd.write.parquet(f"{scratch}/documents.parquet")
    taken = [(r.doc_id, r.taken) for r in mixed_words(spark, scratch).collect()]
    assert sorted(map(str, (i for i, _ in taken))) == sorted(map(str, ids))
    assert all(3 <= n <= 6 for _, n in taken) and sum(n for _, n in taken) == 22
    times = Counter(r.text for r in mixed_sources(spark, odd, scratch).collect())
    assert len(times) == 5 and max(times.values()) <= 2


def test_shards_are_even_and_numbered(spark, docs):
    many = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'copy' ELSE concat('text ', id) END AS text", "1 AS slot")
    got = shard_by_size(many, F.xxhash64("text"), F.octet_length("text") + 1, shards=8).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += len(r.text) + 1
        slots[r.shard].append(r.slot)
    assert len(got) == 6000 and len(sizes) == 8
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_size(docs, F.xxhash64("text"), F.coalesce(F.octet_length("text"), F.lit(0)) + 1).count() == docs.count()


def test_license_expressions():
    assert parse_expression("MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 and BSD-3-Clause)") == [
        "MIT", "GPL-2.0-only", "Classpath-exception-2.0", "with", "BSD-3-Clause", "and", "or"]
    for malformed in ("", "MIT OR", "AND MIT", "(MIT", "MIT)", "MIT BSD"):
        assert parse_expression(malformed) == []
    assert evaluate(parse_expression("MIT OR GPL-3.0")) == (frozenset({"mit"}), 0.9)
    assert evaluate(parse_expression("MIT AND GPL-3.0")) == (frozenset({"mit", "gpl"}), 0.4)


def test_license_notices(spark):
    texts = ["Under the Apache License; the MIT-License, and GNU general public license.", "SPDX-License-Identifier: MPL-2.0 OR MIT\nx", None, "licenses by cc by", "mit license mit license"]
    got = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(n.label, n.word) for n in r.notices] for r in got] == [[("apache", 2), ("mit", 5), ("gpl", 8)], [], [], [("cc-by", 2)], [("mit", 0), ("mit", 2)]]
    assert [r.labels for r in got] == [["apache", "gpl", "mit"], ["mit"], [], ["cc-by"], ["mit"]]
    assert [r.score for r in got] == [0.4, 0.9, 0.0, 0.9, 0.9]


@pytest.mark.parametrize(("line", "expression"), [
    ("MIT -->", "MIT"), ("MIT-->", "MIT"), ("MIT */ int x;", "MIT"), ("MIT. See LICENSE", "MIT"), ("GPL-2.0+ */", "GPL-2.0+"),
    ("(MIT OR Apache-2.0) AND BSD-3-Clause for all files", "(MIT OR Apache-2.0) AND BSD-3-Clause"), ("MIT)", "MIT"),
    ("MIT OR (see the file)", "MIT"), ("MIT OR -->", "MIT"), ("`MIT`", "MIT"), ("-->", ""), ("(MIT", ""), ("", ""),
])
def test_expression_before_other_text(line, expression):
    assert leading_expression(line) == expression


def test_license_tags_before_other_text(spark):
    tag = "SPDX-License-Identifier:"
    texts = [f"<!-- {tag} MIT -->", f"{tag} MIT. See LICENSE", f"{tag} MIT some words {tag} GPL-2.0-only more words", f"{tag} <MIT>", f"{tag} --> none"]
    got = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [["mit"], ["mit"], ["gpl", "mit"], ["mit"], []]
    assert [r.expressions for r in got[:3]] == [["MIT"], ["MIT"], ["MIT", "GPL-2.0-only"]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    sized = document_sizes(empty)
    for result in (similar_groups(empty), remove_repeated_passages(empty), benchmark_hits(empty, benchmark), license_notices(empty),
                   mixed_order(sized, source_targets(sized, (1,))), shard_by_size(empty, F.xxhash64("text"), F.octet_length("text") + 1)):
        assert result.count() == 0


def test_repeated_and_missing_ids(spark):
    text = " ".join(sentence(4, 80))
    odd = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, text)], "doc_id long, text string")
    groups = sorted(map(tuple, similar_groups(odd).collect()), key=str)
    assert [g for g in groups if g[0] is not None] == [(1, 78, 1), (1, 78, 1), (2, 78, 1)] and len(groups) == 5
    kept = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_passages(odd).collect()), key=str)
    assert kept == [(1, 0), (1, 0), (2, 80), (None, 0), (None, 0)]


@pytest.mark.parametrize("parts", [1, 3])
def test_repeated_passages_of_texts_that_share_an_id(spark, parts):
    text, other = " ".join(sentence(4, 80)), " ".join(sentence(5, 90))
    rows = [(1, text), (2, text), (2, other), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(1, 80, 0), (2, 1, 0), (2, 80, 80), (2, 90, 0)]
