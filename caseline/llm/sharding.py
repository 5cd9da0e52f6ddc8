"""Dealing documents to shards of nearly equal size by ranges of a key.

Splitters come from a sample of keys in which each document counts by its size. They cut the
key space into many small ranges, whose exact sizes are then summed. Ranges that turn out
overfull, such as a key that very many documents share, are subdivided by document id.
Neighbouring ranges are put together to shards. Documents with equal keys stay together
unless they overfill a range, and only the sample and one row per range reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_by_size(
    docs: DataFrame, key: Column, size: Column, id_column: str = "doc_id", shards: int = 16,
    ranges_per_shard: int = 256, sample_per_range: int = 16, seed: int = 23,
) -> DataFrame:
    """``docs`` with shard (from 0) and slot (gapless from 0 within the shard).

    ``key`` is a long, null counting as 0; ``size`` a positive long. Shards differ in size by
    about one range or one document, whichever is larger. The same rows give the same shards.
    Null and repeated ids are allowed; rows equal in key and id may swap slots. Columns of
    ``docs`` named shard or slot are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("doc"), F.col(id_column).alias("_id"),
        F.coalesce(key.cast("long"), F.lit(0)).alias("_key"), size.cast("long").alias("_size"))
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    ranges = shards * ranges_per_shard
    # Half of the sample goes by size and half by number, so that many tiny documents are cut up as well.
    weight = ranges * sample_per_range * (F.col("_size") / max(1, total) + 1 / max(1, n)) / 2
    chance = F.pmod(F.xxhash64("_id", "_key", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    sample = rows.where(chance < weight).select("_key", F.greatest(weight, F.lit(1.0)).alias("w")).toPandas()
    splitters = _splitters(sample["_key"].to_numpy(np.int64), sample["w"].to_numpy(float), ranges)

    @F.pandas_udf("int")
    def range_of(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for each in keys:
            yield pd.Series(np.searchsorted(splitters, each, "right").astype(np.int32))

    rows = rows.withColumn("_range", range_of("_key"))
    full = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size")).collect()
    parts = {r._range: int(max(1, -(-r["size"] * ranges // (2 * total)), -(-r.n * ranges // (2 * n)))) for r in full}
    divided = F.broadcast(spark.createDataFrame([(k, v) for k, v in parts.items() if v > 1], "_range int, _parts int"))
    rows = rows.join(divided, "_range", "left").withColumn(
        "_part", F.pmod(F.xxhash64("_id", F.lit(seed + 1)), F.coalesce("_parts", F.lit(1))).cast("int")
    ).drop("_parts")

    units = rows.groupBy("_range", "_part").agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size")).collect()
    places, before, filled = [], 0, [0] * shards
    for u in sorted(units):
        shard = min(shards - 1, int((before + u["size"] / 2) * shards / total))
        places.append((u._range, u._part, shard, filled[shard]))
        before += u["size"]
        filled[shard] += u.n
    places = F.broadcast(spark.createDataFrame(places, "_range int, _part int, shard int, _first long"))
    number = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("_key", "_id"))
    return (
        rows.join(places, ["_range", "_part"])
        .select("doc.*", "shard", (F.col("_first") + number - 1).alias("slot"))
    )


def _splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Keys at equal steps of weight. A key that fills several steps gets a range of its own."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys)
    keys, upto = keys[order], np.cumsum(weights[order])
    cuts = keys[np.minimum(np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges), len(keys) - 1)]
    repeated = cuts[1:][cuts[1:] == cuts[:-1]]
    return np.unique(np.concatenate([cuts, repeated[repeated < np.iinfo(np.int64).max] + 1]))
