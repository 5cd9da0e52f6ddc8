"""Running totals over long groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of its group that come before each row.

    Rows of a group are ordered by ``bucket``, then by ``order``. Totals are summed within
    buckets and over the buckets' sums, so a task handles one bucket, or one sum per bucket.
    With about as many buckets as rows in a bucket, both stay near the square root of the
    group's rows.
    """
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    sums = sums.select(group, bucket, _or_zero(F.sum("_sum").over(across)).alias("_before"))
    return (
        df.join(sums, [group, bucket])
        .withColumn(name, F.col("_before") + _or_zero(F.sum(value).over(within)))
        .drop("_before")
    )


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("long")
