"""Operators keep columns whose names they use themselves. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseline.llm.contamination import benchmark_hits
from caseline.llm.language import fit_languages, identify_languages
from caseline.llm.sharding import shard_by_size

NAMES = ["hit", "hit_", "_letter", "_key", "_size", "_range", "_part", "_first", "doc", "_id"]


def test_columns_with_internal_names(spark):
    docs = spark.createDataFrame([(i, f"some words {i}", "en") for i in range(30)], "doc_id long, text string, lang string")
    docs = docs.withColumns({name: F.lit(n) for n, name in enumerate(NAMES)})
    found = [
        benchmark_hits(docs, spark.createDataFrame([(1, "some words 3")], "item_id long, text string")),
        identify_languages(docs, fit_languages(docs)),
        shard_by_size(docs, F.xxhash64("text"), F.length("text"), shards=4),
    ]
    for rows in found:
        assert rows.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r[n] for n in NAMES) for r in rows.collect()} == {tuple(range(len(NAMES)))}
    assert found[0].where("n_hit > 0").count() == 1
    assert sorted(found[2].groupBy("shard").agg(F.max("slot") + 1 == F.count("slot")).collect())[0][1]
