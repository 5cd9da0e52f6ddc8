"""A storage layout for the case extract that lets report windows skip most files.

``write_cases_by_month`` writes the extract partitioned by registration month
(``case_month=yyyy-MM``, rows without a time in the default partition), sorted by case time
within each file so Parquet row-group statistics on ``case_ts`` are tight. Readers with
the declared schema still see the month as an extra column, and
``operators.rules.window_filter`` adds a predicate on it whenever it is present, so a weekly
window reads one or two month folders instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH_COLUMN = "case_month"


def case_month(ts_column: str = "case_ts") -> F.Column:
    """The partition value of a case time: its calendar month as yyyy-MM."""
    return F.date_format(F.col(ts_column), "yyyy-MM")


def write_cases_by_month(cases: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write the case extract partitioned by registration month, time-sorted within files.

    Range partitioning on (month, time) gives each task a run of neighbouring months, so
    few files are written per month, and a busy month still spreads over several tasks.
    """
    laid_out = (
        cases.withColumn(MONTH_COLUMN, case_month())
        .repartitionByRange(MONTH_COLUMN, "case_ts")
        .sortWithinPartitions(MONTH_COLUMN, "case_ts")
    )
    laid_out.write.mode(mode).partitionBy(MONTH_COLUMN).parquet(path)
    return path
