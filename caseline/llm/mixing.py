"""Mixing of several sources to target weights.

The sources' documents are shuffled, laid end to end and cut into blocks of equal numbers of
words. A schedule says which source each slot of the training order takes its next block from:
the multiples of the golden ratio, modulo 1, are mapped through the sources' cumulative
weights. Such points spread far more evenly than random ones, so every stretch of the schedule
comes close to the target weights. The k-th slot of a source takes its k-th block, starting
over when the source is used up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.running import with_running_total
from caseline.session import checkpointed

GOLDEN = (math.sqrt(5) - 1) / 2


def shared_targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float = 2.0) -> list[float]:
    """Words to take from each source: ``total`` by weight, none above ``repeats`` times its size.

    What a source cannot give is shared among the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    left = list(range(len(sizes)))
    while left:
        share = total / sum(weights[i] for i in left)
        full = [i for i in left if weights[i] * share > repeats * sizes[i]]
        if not full:
            for i in left:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = repeats * sizes[i]
            total -= targets[i]
        left = [i for i in left if i not in full]
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float], share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """One row for each source of ``sized`` (id, source, size): number, source, docs, source_size, target.

    Sources are numbered by code point, null last, and take ``weights`` in turn. Their list
    passes through the driver: a corpus has few sources, however large they are.
    """
    rows = sized.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in rows]
    each = [weights[i % len(weights)] for i in range(len(rows))]
    targets = shared_targets(sizes, each, share * sum(sizes), repeats)
    return sized.sparkSession.createDataFrame(
        [(i, r.source, r.docs, r["size"], t) for i, (r, t) in enumerate(zip(rows, targets, strict=True))],
        "number int, source string, docs long, source_size long, target double",
    )


def mixed_order(sized: DataFrame, targets: DataFrame, block: int = 2048, seed: int = 17) -> DataFrame:
    """The training order: pieces of documents, by slot.

    ``sized`` has (key, id, source, size) as ``document_sizes`` returns them, ``targets`` what
    ``source_targets`` returns. Columns: slot, source, key, id, first_word, n_words, position. A
    slot holds one block of one source; position orders all pieces, by slot and within it. Each
    source gives its target, rounded down to whole words. The same input gives the same order.

    Documents of size 0 are in no piece. A null source is a source of its own. Rows that
    repeat an id or have none are taken as separate documents; only ``key`` tells them apart.
    """
    spark = sized.sparkSession
    plan, bounds, slots = [], [], 0
    for r in targets.orderBy("number").collect():
        words, size = int(r.target), max(1, r.source_size)
        blocks = -(-size // block)
        own = words // size * blocks + -(-(words % size) // block)
        plan.append((r.number, r.source, r.source_size, words, blocks, own, math.isqrt(r.docs) + 1))
        slots += own
        bounds.append(slots)
    sources = F.broadcast(spark.createDataFrame(
        plan, "number int, source string, source_size long, words long, blocks long, slots long, buckets int"))

    own_place = F.when(F.col("id").isNull(), F.col("key"))  # null for all others, which leaves their hash as it is
    placed = sized.join(sources, sized.source.eqNullSafe(sources.source)).select(
        "number", "key", "id", "size", F.pmod(F.xxhash64("id", own_place, F.lit(seed)), F.col("buckets")).alias("bucket"),
        F.xxhash64("id", own_place, F.lit(seed + 1)).alias("place"),
    ).where("size > 0")
    placed = with_running_total(placed, "number", "bucket", ["place", "id", "size", "key"], "size", "start")
    pieces = placed.withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})"))
    ).select(
        "number", "block", "key", "id", "start", F.greatest("start", F.col("block") * block).alias("a"),
        F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block).alias("b"),
    )

    edges = np.array(bounds, float) / max(1, slots)

    @F.pandas_udf("int")
    def source_of(points: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for u in points:
            yield pd.Series(np.minimum(np.searchsorted(edges, u, "right"), len(edges) - 1))

    stretch = math.isqrt(slots) + 1
    schedule = spark.range(slots).select(
        F.col("id").alias("slot"), source_of(((F.col("id") + 1) * GOLDEN) % 1.0).alias("number"),
        F.expr(f"id div {stretch}").alias("stretch"), F.lit(1).alias("one"),
    )
    ranked = with_running_total(schedule, "number", "stretch", ["slot"], "one", "rank").select("number", "slot", "rank")
    # The points give a source a few slots too many or too few: the first are left out, the others come last.
    given = ranked.groupBy("number").agg(F.count(F.lit(1)).alias("given"))
    late = (
        sources.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
        .select("number", F.explode(F.expr("sequence(given, slots - 1)")).alias("rank"))
    )
    ranked = ranked.unionByName(late.withColumn("slot", F.lit(slots) + F.col("rank")))
    turns = ranked.join(sources, "number").where("rank < slots").select(
        "number", "source", "slot", F.expr("rank % blocks").alias("block"),
        F.expr("words - (rank div blocks) * source_size").alias("until"),
    )
    return (
        turns.join(pieces, ["number", "block"])
        .select("slot", "source", "key", "id", (F.col("a") - F.col("start")).alias("first_word"),
                (F.least("b", "until") - F.col("a")).alias("n_words"), (F.col("slot") * block + F.col("a") % block).alias("position"))
        .where("n_words > 0")
    )


def document_sizes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", key_column: str | None = None
) -> DataFrame:
    """(key, id, source, size) of each document; size counts words between ASCII white space, null texts have none.

    ``key`` is different for every row: that of ``key_column``, or a new number.
    """
    words = F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+"))
    return checkpointed(docs.select(
        (F.col(key_column) if key_column else F.monotonically_increasing_id()).alias("key"), F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
    ))
