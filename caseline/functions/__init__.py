"""Column expressions: text folding and cleaning, and calendar arithmetic."""

from caseline.functions.dates import (
    coerce_timestamp,
    format_date,
    iso_week,
    iso_year,
    last_sunday,
    midnight,
    previous_week,
    report_name,
    reporting_run_date,
    to_calendar_date,
)
from caseline.functions.text import (
    address_key,
    default_if_null,
    halve_spaces,
    match_key,
    nfc,
    trim_text,
)

__all__ = [
    "address_key",
    "coerce_timestamp",
    "default_if_null",
    "format_date",
    "halve_spaces",
    "iso_week",
    "iso_year",
    "last_sunday",
    "match_key",
    "midnight",
    "nfc",
    "previous_week",
    "report_name",
    "reporting_run_date",
    "to_calendar_date",
    "trim_text",
]
