"""The report as stored SQL text with typed parameters.

The SQL file is read as UTF-8 (its rule literals hold æ, ø and å) and run with
``spark.sql(text, args=..., cases=..., ...)``: the two dates are bound as DATE parameters,
never pasted into the text, and the three tables are passed as DataFrames that Spark
names itself, so no shared view is created or replaced. A value that is not a valid date
fails before any data is read.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from caseline.sources.tables import CaseTables


def report_sql_text() -> str:
    """The stored report query (``report_query.sql`` beside this module), read as UTF-8."""
    return resources.files("caseline.sources").joinpath("report_query.sql").read_text(encoding="utf-8")


def bind_date(name: str, value: dt.date | str) -> dt.date:
    """A date parameter value; anything but a date or an ISO yyyy-MM-dd text is refused."""
    if isinstance(value, dt.datetime):
        raise TypeError(f"parameter {name} must be a date, not a date-time")
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value)
        except ValueError as err:
            raise ValueError(f"parameter {name} is not a valid date: {value!r}") from err
    raise TypeError(f"parameter {name} must be a date, got {type(value).__name__}")


def parameterized_query(
    spark: SparkSession,
    tables: CaseTables,
    date_from: dt.date | str,
    date_to: dt.date | str,
    sql_text: str | None = None,
) -> DataFrame:
    """Run stored report SQL over the three tables with the window bound as DATE values."""
    args = {"date_from": bind_date("date_from", date_from), "date_to": bind_date("date_to", date_to)}
    return spark.sql(
        sql_text if sql_text is not None else report_sql_text(),
        args=args,
        cases=tables.cases,
        case_info=tables.info,
        case_fields=tables.fields,
    )
