"""Case tables taken from the session's catalog, and reports published to a catalog table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseline.schemas import REPORT, TABLES
from caseline.sources.tables import CaseTables, check_schema


def catalog_table(spark: SparkSession, name: str, kind: str) -> DataFrame:
    """The catalog table ``name`` with the declared columns of ``kind``, checked before any row is read."""
    table = spark.table(name)
    check_schema(name, table.schema, TABLES[kind])
    return table.select(*TABLES[kind].fieldNames())


def catalog_tables(spark: SparkSession, cases: str, info: str, fields: str) -> CaseTables:
    return CaseTables(
        cases=catalog_table(spark, cases, "cases"),
        info=catalog_table(spark, info, "case_info"),
        fields=catalog_table(spark, fields, "case_fields"),
    )


def publish_report(report: DataFrame, name: str, date_from: dt.date | str, date_to: dt.date | str) -> DataFrame:
    """Replace one window's rows of the report table ``name``, and return them as read back.

    The table is created if absent. It is partitioned by window, so other windows stay as they
    are, and a window whose report became empty is emptied too.
    """
    spark = report.sparkSession
    window = {"date_from": dt.date.fromisoformat(str(date_from)), "date_to": dt.date.fromisoformat(str(date_to))}
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, date_from DATE, date_to DATE) "
              "USING parquet PARTITIONED BY (date_from, date_to)")
    partition = ", ".join(f"{column} = DATE'{day}'" for column, day in window.items())
    spark.sql(f"INSERT OVERWRITE {name} PARTITION ({partition}) SELECT * FROM {{report}}", report=report.select(*REPORT.fieldNames()))
    written = spark.table(name)
    for column, day in window.items():
        written = written.where(F.col(column) == F.lit(day))
    return written.select(*window, *REPORT.fieldNames())
