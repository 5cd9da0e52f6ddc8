"""Each stage of the pipeline on small made-up documents, and all of them on a folder of tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from corpus_pipeline import known_language, mixed_sources, one_of_similar, sharded, without_benchmark

COLUMNS = "doc_id long, text string, lang string, source string"
ENGLISH = "the house by the river was old and the garden behind it had been left to grow wild for years"
DANISH = "huset ved åen var gammelt og haven bagved havde fået lov til at vokse vildt i mange år uden hegn"


def _text(n: int, words: int = 40) -> str:
    return " ".join(f"w{n}x{i}" for i in range(words))


def test_texts_without_letters_go(spark, scratch):
    rows = [(i, f"{(ENGLISH, DANISH)[i % 2]} {i}", ("en", "da")[i % 2], "a") for i in range(20)]
    odd = [(90, "12 34 -- 56", None, "a"), (91, None, None, None), (92, "", "en", "a")]
    kept = known_language(spark, spark.createDataFrame(rows + odd, COLUMNS), scratch)
    assert sorted(kept.collect()) == sorted(rows)


def test_one_of_each_group_of_copies_stays(spark, scratch):
    texts = {1: _text(1), 2: _text(1), 3: _text(1) + " more", 4: _text(4), 5: None, 6: None}
    kept = one_of_similar(spark, spark.createDataFrame([(k, v, "en", "a") for k, v in texts.items()], COLUMNS), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]


def test_benchmark_texts_go(spark, scratch):
    spark.createDataFrame([("q1", _text(1, 15))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {1: f"before {_text(1, 15)} after", 2: _text(2), 3: None, 4: _text(1, 12)}
    kept = without_benchmark(spark, spark.createDataFrame([(k, v, "en", "a") for k, v in texts.items()], COLUMNS), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_shards_follow_the_mix_and_part_repeats(spark, scratch):
    docs = spark.createDataFrame([(i, _text(i, 400), "en", "ab"[i % 10 == 0]) for i in range(400)], COLUMNS)
    mixed = mixed_sources(spark, docs, scratch)
    assert mixed.columns == [*docs.columns, "mix_position"]
    rows = sorted(sharded(spark, mixed, scratch).collect(), key=lambda r: (r.shard, r.slot))
    positions = [r.mix_position for r in rows]
    assert positions == sorted(positions)
    places = defaultdict(list)
    for place, r in enumerate(rows):
        places[r.doc_id].append(place)
    repeated = [p for p in places.values() if len(p) > 1]
    assert repeated and min(b - a for a, b in repeated) > len(rows) // 8


def test_shards_without_a_mix(spark, scratch):
    docs = spark.createDataFrame([(i, _text(i), "en", "a") for i in range(50)] + [(None, None, None, None)], COLUMNS)
    rows = sharded(spark, docs, scratch).collect()
    assert len(rows) == 51 and {r.shard for r in rows} <= set(range(16))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents(spark, scratch, stage):
    spark.createDataFrame([("q1", _text(1))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert stage(spark, spark.createDataFrame([], COLUMNS), scratch).collect() == []


def test_whole_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert rows and all(sorted(s) == list(range(len(s))) for s in slots.values())
