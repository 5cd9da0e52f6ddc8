"""Summaries of a published report: counts, latest date, column widths, table extent.

All of them are aggregates over the report DataFrame; only their one-row (or five-row)
results are small enough to show or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.schemas import REPORT_COLUMNS, REPORT_HEADERS

# Width a null cell takes in the published sheet (it is written as the text "None").
NULL_WIDTH = 4
# Padding added to each column's longest value or header.
WIDTH_PADDING = 2


def row_count(report: DataFrame, by: tuple[str, ...] = ("case_date",)) -> DataFrame:
    """Report rows per group (per case date by default); rows, not cases, are counted."""
    return report.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def latest_date(report: DataFrame, date_column: str = "case_date", by: tuple[str, ...] = ()) -> DataFrame:
    """The latest date and the row count; an empty report gives null and 0 (without ``by``)."""
    return report.groupBy(*by).agg(
        F.max(date_column).alias("latest_date"), F.count(F.lit(1)).alias("rows")
    )


def column_widths(
    report: DataFrame,
    columns: list[str] = REPORT_COLUMNS,
    headers: list[str] = REPORT_HEADERS,
    padding: int = WIDTH_PADDING,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Display width per column: ``padding`` + the longer of its header and longest value.

    Lengths count code points; a date counts as 10 (yyyy-MM-dd) and a null as 4. One
    aggregate pass (per ``by`` group, if given), then the widths become one row per column.
    """
    longest = [
        F.max(F.length(F.coalesce(F.col(c).cast("string"), F.lit("None")))).alias(f"_w{i}")
        for i, c in enumerate(columns)
    ]
    widths = report.groupBy(*by).agg(*longest)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(h).alias("header"),
            (F.greatest(F.coalesce(F.col(f"_w{i}"), F.lit(0)), F.lit(len(h))) + padding)
            .cast("int")
            .alias("width"),
        )
        for i, h in enumerate(headers)
    ]
    return widths.select(*by, F.explode(F.array(*rows)).alias("w")).select(*by, "w.*")


def column_letters(n: int) -> str:
    """Spreadsheet name of the n-th column (1-based): A..Z, then AA, AB, ..."""
    if n < 1:
        raise ValueError("column numbers start at 1")
    name = ""
    while n:
        n, rem = divmod(n - 1, 26)
        name = chr(ord("A") + rem) + name
    return name


def table_extent(report: DataFrame, headers: list[str] = REPORT_HEADERS, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows, columns, headers and the cell range ``A1:<last column><rows + 1>``."""
    last = column_letters(len(headers))
    return report.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")).select(
        *by,
        "rows",
        F.lit(len(headers)).cast("int").alias("columns"),
        F.lit(",".join(headers)).alias("headers"),
        F.concat(F.lit(f"A1:{last}"), (F.col("rows") + 1).cast("string")).alias("cell_range"),
    )


def notice_message(rows, week) -> F.Column:
    """The run's notice text: the number of new report rows and the week."""
    return F.concat(
        F.lit("der er: "), rows.cast("string"), F.lit(" nye sager i uge: "), week.cast("string")
    )
