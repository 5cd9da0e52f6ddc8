"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are rotated by one random orthogonal matrix, so that any first few dimensions hold
a fair share of a distance, and dealt to lists around centroids. A query scans the lists
nearest to it, as many as hold the wanted share of true neighbours; that number is measured on
a few queries that are compared with the whole table. A list is scanned one block of dimensions
after another over all its candidates. After each block a test asks whether the distance so
far, scaled to all dimensions, could still belong to a vector nearer than the best found;
candidates that fail it are abandoned. Distances of the survivors are then computed exactly, on
the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches, merged_sketch
from caseline.session import checkpointed


@dataclass
class ListIndex:
    """What every task needs for dealing vectors to lists."""

    rotation: np.ndarray
    centroids: np.ndarray


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) of the rows whose vector is not null, not all zero and finite in every component."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("id"), v.alias("vector")).where(finite & F.exists(v, lambda x: x != 0))
    return rows.where("id IS NOT NULL")


def fit_lists(vectors: DataFrame, sample: int = 20_000, per_list: int = 500, most_lists: int = 1024, seed: int = 5) -> ListIndex | None:
    """Rotation and centroids, fitted on at most about ``sample`` vectors chosen by a hash of their id."""
    n = vectors.count()
    if not n:
        return None
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, sample / n) * (1 << 30))
    rows = vectors.where(part).orderBy("id").limit(2 * sample).collect() or vectors.orderBy("id").limit(1).collect()
    points = np.array([r.vector for r in rows])
    random = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(random.normal(size=(points.shape[1], points.shape[1])))
    points = points @ rotation
    lists = max(1, min(most_lists, n // per_list, len(points)))
    centroids = points[random.permutation(len(points))[:lists]]
    for _ in range(12):
        nearest = _squares(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        size = np.bincount(nearest, minlength=lists)[:, None]
        centroids = np.where(size > 0, sums / np.maximum(size, 1), centroids)
    return ListIndex(rotation, centroids)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def lists_to_scan(dealt: DataFrame, queries: DataFrame, index: ListIndex, k: int, recall: float, trial: int = 256) -> int:
    """How many of the lists nearest to a query hold ``recall`` of its ``k`` true neighbours, on average.

    Measured on at most ``trial`` queries, chosen by a hash of their id: each is compared with
    every row of ``dealt`` (id, vector, list).
    """
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(trial).collect()
    if not asked:
        return 0
    ids, points = np.array([r.id for r in asked]), np.array([r.vector for r in asked])
    kind = np.dtype([("distance", np.float64), ("list", np.int32)])

    def empty() -> np.ndarray:
        return np.full(len(ids) * k, np.array((math.inf, -1), kind))

    def nearer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = np.concatenate([a.reshape(len(ids), -1), b.reshape(len(ids), -1)], 1)
        return np.take_along_axis(both, both["distance"].argpartition(k - 1, 1)[:, :k], 1).ravel()

    def compare(found: np.ndarray, batch: pa.RecordBatch) -> None:
        if batch.num_rows:
            rows = np.empty((len(ids), batch.num_rows), kind)
            rows["distance"] = _squares(points, np.array(batch.column(1).to_pylist()))
            rows["distance"][ids[:, None] == batch.column(0).to_numpy()] = math.inf
            rows["list"] = batch.column(2).to_numpy()
            found[:] = nearer(found, rows)

    found = merged_sketch(dealt, empty, compare, nearer).reshape(len(ids), k)
    place = _squares(points @ index.rotation, index.centroids).argsort(1, kind="stable").argsort(1)
    needed = np.sort(np.take_along_axis(place, np.maximum(found["list"], 0), 1)[np.isfinite(found["distance"])]) + 1
    return int(needed[max(0, math.ceil(recall * len(needed)) - 1)]) if len(needed) else 0


def nearest_neighbours(
    candidates: DataFrame, queries: DataFrame, k: int = 10, probes: int = 64, least_candidates: int = 2000,
    chunk: int = 4096, certainty: float = 2.1, recall: float = 0.95,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), id, distance.

    Both tables have (id, vector), as ``usable_vectors`` returns them, all of one length. A row
    is no candidate for the query of its own id. Distance is Euclidean, in double precision on
    the original vectors; equal distances go to the smaller id. A query scans its nearest
    ``probes`` lists at least, more where ``recall`` of the true neighbours takes more (see
    ``lists_to_scan``), and more until they hold ``least_candidates`` vectors, so it gets all
    candidates where there are few. ``certainty`` sets how far a partial distance must exceed
    its share before a candidate is abandoned.

    Lists are scanned in chunks of at most about ``chunk`` vectors and queries, so a list that
    holds much of the table is spread over many tasks. Empty tables give an empty result.
    """
    spark = candidates.sparkSession
    index = fit_lists(candidates)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    shared = spark.sparkContext.broadcast(index)

    def deal(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                points = np.array(batch.column(1).to_pylist()) @ shared.value.rotation
                yield pa.record_batch([*batch.columns, pa.array(_squares(points, shared.value.centroids).argmin(1), pa.int32())],
                                      ["id", "vector", "list"])

    dealt = checkpointed(candidates.mapInArrow(deal, "id long, vector array<double>, list int"))
    sizes = np.zeros(len(index.centroids), np.int64)
    for row in dealt.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    if probes < len(sizes):
        probes = max(probes, lists_to_scan(dealt, queries, index, k, recall))

    def probe(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = np.array(batch.column(1).to_pylist()) @ shared.value.rotation
            order = _squares(points, shared.value.centroids).argsort(1, kind="stable")
            enough = np.cumsum(sizes[order], 1) >= least_candidates
            count = np.maximum(np.where(enough.any(1), enough.argmax(1) + 1, order.shape[1]), min(probes, order.shape[1]))
            lists = [o[:n].tolist() for o, n in zip(order, count, strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], ["id", "vector", "lists"])

    probing = checkpointed(queries.mapInArrow(probe, "id long, vector array<double>, lists array<int>"))
    probing = probing.select("id", "vector", F.explode("lists").alias("list"))
    asked = dict(probing.groupBy("list").count().collect())
    grid = F.broadcast(spark.createDataFrame(
        [(i, math.ceil(n / chunk), math.ceil(asked.get(i, 0) / chunk)) for i, n in enumerate(sizes.tolist()) if n and asked.get(i)],
        "list int, rows int, columns int"))

    def cells(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every chunk of the other side."""
        placed = df.join(grid, "list").withColumn(own[:-1], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return placed.withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(
            "list", "row", "column", "id", "vector")

    def scan(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"query_id": [], "id": [], "distance": []})
        return _scan(rows, asking, shared.value.rotation, k, certainty)

    keys = ["list", "row", "column"]
    found = cells(dealt, "rows", "columns").groupBy(*keys).cogroup(cells(probing, "columns", "rows").groupBy(*keys)).applyInPandas(
        scan, "query_id long, id long, distance double")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def _scan(rows: pd.DataFrame, asking: pd.DataFrame, rotation: np.ndarray, k: int, certainty: float, step: int = 8) -> pd.DataFrame:
    rows = rows.sort_values("id")
    ids, original = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
    turned = np.ascontiguousarray((original @ rotation).T)  # one row per dimension: a block is contiguous
    size = len(turned)
    out = []
    for query_id, query in zip(asking["id"], asking["vector"], strict=True):
        turned_query = query @ rotation
        rounding = 1e-12 * (query @ query)  # equal vectors may differ a little once rotated
        # The nearest of a few candidates bound the distance that matters.
        first = np.flatnonzero(ids[: 8 * k] != query_id)
        near = np.sort(((original[first] - query) ** 2).sum(1))
        limit = near[k - 1] if len(near) >= k else math.inf
        alive = np.flatnonzero(ids != query_id)
        partial = np.zeros(len(alive))
        for at in range(0, size, step):
            block = turned[at : at + step]
            partial += ((block[:, alive] - turned_query[at : at + step, None]) ** 2).sum(0)
            seen = min(size, at + step)
            share = seen / size
            slack = 1 + 1e-9 if seen == size else (1 + certainty / math.sqrt(seen)) ** 2
            kept = partial <= limit * share * slack + rounding
            alive, partial = alive[kept], partial[kept]
            if len(alive) > 4 * k and seen < size:  # the most promising tighten the bound
                best = alive[np.argpartition(partial, k)[:k]]
                limit = min(limit, ((original[best] - query) ** 2).sum(1).max())
        distance = np.sqrt(((original[alive] - query) ** 2).sum(1))
        order = np.lexsort((ids[alive], distance))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "id": ids[alive][order], "distance": distance[order]}))
    return pd.concat(out)
