"""Joins of cases to their details and custom fields.

Details (case type and address) are zero or more rows per case; custom fields are zero or
more per case and heavily skewed. Both joins keep cases without partner rows and flag
them, and both multiply repeated rows on either side, as a literal left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.operators.rules import WEEKLY_RULES, RuleSet, allowed_or_unmatched as rule3
from caseline.operators.rules import field_allowed
from caseline.operators.skew import left_join_many


def join_details(cases: DataFrame, info: DataFrame, **skew_options) -> DataFrame:
    """Each case row with each of its detail rows; a case without details gets one row.

    Columns: case_id, case_number, case_ts, title, has_info, case_type, address.
    """
    joined = left_join_many(
        cases.select("case_id", "case_number", "case_ts", "title"),
        info.select("case_id", "case_type", "address"),
        "case_id",
        "has_info",
        **skew_options,
    )
    return joined.select("case_id", "case_number", "case_ts", "title", "has_info", "case_type", "address")


def join_fields(cases: DataFrame, fields: DataFrame, **skew_options) -> DataFrame:
    """Each case row with each of its custom field rows, skew-safe for the bulk case.

    Columns: case_id, case_ts, has_field, field_name, field_value.
    """
    joined = left_join_many(
        cases.select("case_id", "case_ts"),
        fields.select("case_id", "field_name", "field_value"),
        "case_id",
        "has_field",
        **skew_options,
    )
    return joined.select("case_id", "case_ts", "has_field", "field_name", "field_value")


def field_filter_flags(fields: DataFrame, rules: RuleSet = WEEKLY_RULES) -> DataFrame:
    """One row per case with custom fields: field_rows and whether any row allows the case.

    This is the custom-field rule reduced to one row per case before any join, so the
    report never multiplies cases by their field rows. The aggregate combines on the map
    side, which collapses the bulk case before the shuffle.
    """
    return fields.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("field_rows"),
        F.bool_or(field_allowed(rules)).alias("allowed"),
    )


def field_pairs(cases: DataFrame, fields: DataFrame, rules: RuleSet = WEEKLY_RULES,
                **skew_options) -> DataFrame:
    """Each case-to-field pairing marked by the custom-field rule (rule 3).

    Columns: case_id, has_field, field_value, passes.
    """
    pairs = join_fields(cases, fields, **skew_options)
    return pairs.select(
        "case_id",
        "has_field",
        "field_value",
        rule3("field_value", "has_field", rules.excluded_field_values).alias("passes"),
    )
