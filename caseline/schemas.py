"""Declared schemas of the case extracts and the cursor history.

Every reader in the library applies these instead of inferring types, so that a file with
a missing or retyped column is rejected before any row is read.
"""

from __future__ import annotations

from pyspark.sql import types as T

CASES = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("case_ts", T.TimestampNTZType()),
        T.StructField("class_code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CASE_INFO = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField("case_type", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

CASE_FIELDS = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_value", T.StringType()),
    ]
)

REPORT_CURSORS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("set_at", T.TimestampNTZType()),
    ]
)

DETAIL_DELIVERIES = T.StructType([*CASE_INFO.fields, T.StructField("loaded_at", T.TimestampNTZType())])

TABLES: dict[str, T.StructType] = {
    "cases": CASES,
    "case_info": CASE_INFO,
    "case_fields": CASE_FIELDS,
    "report_cursors": REPORT_CURSORS,
    "detail_deliveries": DETAIL_DELIVERIES,
}

# The published report: column names, and the headers the spreadsheet and CSV carry.
REPORT_COLUMNS = ["case_number", "case_date", "case_type", "address", "title"]
REPORT_HEADERS = ["Sagsnummer", "Sagsdato", "Sagsart", "Adresse", "Titel"]

REPORT = T.StructType(
    [
        T.StructField("case_number", T.StringType()),
        T.StructField("case_date", T.DateType()),
        T.StructField("case_type", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)
