"""Declared-schema readers for the case extracts.

A table is read with its declared schema, never an inferred one. Before any row is read,
the schema of every file (from its footer) is checked: a missing declared column, or one
stored with another type, fails with an error that names the table and the column. Extra
columns are ignored and the declared column order is kept. The footers of a folder's files
are read by the executors, in any store that both Spark and Arrow can open.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from caseline.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table's files do not hold a declared column with its declared type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming the first missing or mistyped declared column."""
    present = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in present:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if present[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} has type {present[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(hadoop_path).isFile()


def _footer_schema(uri: str, declared: T.StructType) -> T.StructType:
    """The declared columns that a Parquet file holds, with the types Spark would read."""
    store, name = FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
    with store.open_input_file(name) as source:
        footer = pq.ParquetFile(source)
        columns = footer.schema_arrow
        old_times = {c.name for c in map(footer.schema.column, range(len(footer.schema))) if c.physical_type == "INT96"}
    return T.StructType([
        T.StructField(n, T.TimestampType() if n in old_times else from_arrow_type(columns.field(n).type, True))
        for n in declared.fieldNames() if n in columns.names
    ])


def check_files(spark: SparkSession, path: str, name: str, declared: T.StructType) -> None:
    """Check the footer of every Parquet file below a folder; the executors share the files."""

    def problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column(0).to_pylist():
                try:
                    check_schema(name, _footer_schema(uri, declared), declared)
                except SchemaMismatch as mismatch:
                    found.append(f"{mismatch} in {uri}")
            yield pa.record_batch([pa.array(found, pa.string())], ["problem"])

    files = spark.read.format("binaryFile").load(path).select("path")
    first = files.mapInArrow(problems, "problem string").first()
    if first is not None:
        raise SchemaMismatch(first["problem"])


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None,
               file_format: str = "parquet") -> DataFrame:
    """Read one table's files with its declared schema after checking the files' schema."""
    declared = schema if schema is not None else TABLES[name]
    found = spark.read.format(file_format).load(path).schema
    check_schema(name, found, declared)
    if file_format == "parquet" and not is_file(spark, path):
        check_files(spark, path, name, declared)
    return spark.read.format(file_format).schema(declared).load(path)


def table_scan(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table (cases, case_info, case_fields, report_cursors) from a folder."""
    return read_table(spark, table_path(tables_dir, name), name)


@dataclass(frozen=True)
class CaseTables:
    """The three case extracts, read with their declared schemas."""

    cases: DataFrame
    info: DataFrame
    fields: DataFrame


def load_case_tables(spark: SparkSession, tables_dir: str) -> CaseTables:
    return CaseTables(
        cases=table_scan(spark, tables_dir, "cases"),
        info=table_scan(spark, tables_dir, "case_info"),
        fields=table_scan(spark, tables_dir, "case_fields"),
    )


def load_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "report_cursors")
