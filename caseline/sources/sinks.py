"""Publishing a report as a CSV folder per window.

One folder per window, ``<root>/<date_from>_<date_to>/``: UTF-8 CSV with the Danish header
line, case_date as dd-MM-yyyy, values unaltered (no trimming), standard double-quote
quoting, null as an empty unquoted field and '' as a quoted empty field. Writing the same
window again replaces the folder as a whole or, if the write fails, not at all; other windows
are untouched.
The write is a distributed write of the report's partitions, never a single-machine file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseline.schemas import REPORT_COLUMNS, REPORT_HEADERS
from caseline.sources.whole import replace_folder

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "dd-MM-yyyy",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def window_folder(root: str, date_from: dt.date | str, date_to: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{dt.date.fromisoformat(str(date_from)).isoformat()}_{dt.date.fromisoformat(str(date_to)).isoformat()}"


def report_sink(report: DataFrame, root: str, date_from: dt.date | str, date_to: dt.date | str,
                file_format: str = "csv") -> str:
    """Write the report's window folder, replacing an earlier write of the same window.

    ``file_format`` is ``csv`` (the published form described above) or ``parquet`` (typed
    columns under the same headers, for downstream jobs).
    """
    path = window_folder(root, date_from, date_to)
    published = report.select(*[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADERS)])
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"unknown report format {file_format!r}; use csv or parquet")
    writer = published.write.mode("overwrite").format(file_format)
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    replace_folder(report.sparkSession, path, writer.save)
    return path


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A published folder read back as text: one row per report row, columns as headers.

    An unquoted empty field reads as null and a quoted one as ''. The CSV reader turns both
    into null when they share a spelling, so quoted empties are read as a random text, new
    for each call, and mapped back to ''.
    """
    quoted_empty = uuid.uuid4().hex
    schema = T.StructType([T.StructField(h, T.StringType()) for h in REPORT_HEADERS])
    reader = spark.read.schema(schema).option("multiLine", "true")
    for key, value in CSV_OPTIONS.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    raw = reader.option("emptyValue", quoted_empty).csv(path)
    return raw.select(
        *[F.when(F.col(h) == quoted_empty, F.lit("")).otherwise(F.col(h)).alias(h) for h in REPORT_HEADERS]
    )
