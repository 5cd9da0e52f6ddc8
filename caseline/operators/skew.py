"""Joins that stay balanced when one key holds a large share of a table's rows.

Custom fields are heavily skewed: one bulk case can hold a tenth or more of all field rows,
and any key may. A plain shuffle join sends all of a key's rows to one task. Here the hot
keys are found first (a partially aggregated count, so the hot key itself is collapsed on
the map side), each hot key is given a number of salts in proportion to its size, the big
side's hot rows are spread over those salts, and the few partner rows of each hot key are
copied once per salt. Cold keys keep salt 0 and join as usual. Every big row still meets
every partner row of its key exactly once, so results are unchanged.

The hot keys stay in a Spark table, however many there are; only their number reaches the
driver. They are broadcast up to ``BROADCAST_KEYS`` and joined by a shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.session import checkpointed

SALT = "_salt"
SALTS = "_salts"


BROADCAST_KEYS = 100_000


def hot_keys(big: DataFrame, key: str, min_rows: int = 1_000_000) -> DataFrame:
    """(key, _n) for every key that holds at least ``min_rows`` rows."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return checkpointed(counts.where((F.col("_n") >= min_rows) & F.col(key).isNotNull()))


def with_salt_draw(rows: DataFrame, seed: int = 7) -> DataFrame:
    """``rows`` with the random number that ``skew_join`` turns into a salt.

    Rows that pass a shuffle on their way to the join need it before: a task that runs again may
    get them in another order and would give them other numbers, which loses or doubles rows.
    """
    return rows.withColumn(SALT, F.rand(seed))


def skew_join(
    small: DataFrame,
    big: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = 1_000_000,
    rows_per_salt: int = 250_000,
    hot: DataFrame | None = None,
    seed: int = 7,
) -> DataFrame:
    """Join with hot keys of ``big`` split over several tasks.

    ``how`` is ``inner`` (small joined to big), or ``left_semi`` / ``left_anti``, which keep
    or drop rows of ``big`` by whether ``small`` has their key. Outer joins are built from
    these by the callers, so that unmatched rows are never multiplied by salts. ``big`` must come
    straight from its files, or from ``with_salt_draw`` if it was shuffled since.
    """
    if hot is None:
        hot = hot_keys(big, key, min_rows=min_rows)
    n_hot = hot.count()
    if not n_hot:
        big = big.drop(SALT)
        if how == "inner":
            return small.join(big, key, "inner")
        return big.join(small.select(key).distinct(), key, how)

    salts = hot.select(key, F.ceil(F.col("_n") / rows_per_salt).cast("int").alias(SALTS))
    if n_hot <= BROADCAST_KEYS:
        salts = F.broadcast(salts)
    # Drawn where the rows are read: a task that runs again on the same input split draws the
    # same numbers.
    drawn = big if SALT in big.columns else with_salt_draw(big, seed)
    big_salted = drawn.join(salts, key, "left").withColumn(
        SALT, F.coalesce(F.floor(F.col(SALT) * F.col(SALTS)), F.lit(0)).cast("int")
    ).drop(SALTS)
    partner = small if how == "inner" else small.select(key).distinct()
    partner_salted = partner.join(salts, key, "left").withColumn(
        SALT,
        F.explode(
            F.when(F.col(SALTS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(SALTS) - 1)
            )
        ),
    ).drop(SALTS)
    if how == "inner":
        return partner_salted.join(big_salted, [key, SALT], "inner").drop(SALT)
    return big_salted.join(partner_salted, [key, SALT], how).drop(SALT)


def left_join_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    matched_flag: str,
    hot: DataFrame | None = None,
    **skew_options,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` where ``right`` may be skewed.

    Built as a skew-safe inner join plus the left rows whose key ``right`` lacks (an anti
    join against right's distinct keys, which are pre-aggregated and so never skewed).
    ``matched_flag`` names a boolean column telling the two kinds of row apart.
    """
    right_cols = [c for c in right.columns if c not in (key, SALT)]
    matched = skew_join(left, right, key, "inner", hot=hot, **skew_options).withColumn(
        matched_flag, F.lit(True)
    )
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    unmatched = unmatched.withColumn(matched_flag, F.lit(False))
    return matched.unionByName(unmatched)


def repeat_rows(df: DataFrame, times: str, chunk: int = 1_000_000, seed_column: str = "_piece") -> DataFrame:
    """Emit each row ``times`` times, spreading large repeat counts over many tasks.

    A row that must be repeated millions of times (a group of identical copies holding a
    large share of a table) is first cut into pieces of at most ``chunk`` repeats; the
    pieces are hash-partitioned, and only then expanded, so no single task generates a
    whole hot group. ``times`` names an integer column; the column is dropped.
    """
    n = F.col(times)
    pieces = df.where(n > 0).withColumn(
        seed_column, F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk)).cast("int") - 1))
    )
    spread = pieces.repartition(seed_column, *[c for c in df.columns if c != times][:1])
    length = F.least(F.lit(chunk), n - F.col(seed_column) * F.lit(chunk)).cast("int")
    return spread.withColumn("_rep", F.explode(F.sequence(F.lit(1), length))).drop(
        "_rep", seed_column, times
    )
