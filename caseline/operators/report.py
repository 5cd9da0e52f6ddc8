"""The new-cases report: join, rules, cleaning, case-folded de-duplication and order.

``new_cases_report`` is the weekly report for one window. It is one lazy plan: the case
rows of the window (the window bounds reach the file scan), an inner join to the detail
rows that pass the detail rules, an anti join against cases whose custom fields all
exclude them (the field rule reduced to one row per case first, see
``joins.field_filter_flags``), the five cleaned columns, one row per group of rows equal
under ``match_key``, and ascending case date.

``apply_rules`` is the literal form of the same filter: one row per passing combination of
case row, detail row and field row, with repeats. It is the basis for audits that
count joined rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseline.functions.dates import to_calendar_date
from caseline.functions.text import default_if_null, halve_spaces, match_key, trim_text
from caseline.operators.joins import field_filter_flags
from caseline.operators.rules import (
    WEEKLY_RULES,
    RuleSet,
    all_pass,
    case_rules,
    field_allowed,
    info_rules,
    window_filter,
)
from caseline.operators.skew import SALT, skew_join, with_salt_draw
from caseline.schemas import REPORT_COLUMNS
from caseline.session import checkpointed

TEXT_COLUMNS = ["case_number", "case_type", "address", "title"]


def report_columns() -> list[Column]:
    """The five cleaned report columns, named.

    Number, type and title are trimmed of U+0020; the date drops its time; a missing
    address becomes '' and each pair of spaces in it becomes one (single pass, no trim).
    """
    return [
        trim_text("case_number").alias("case_number"),
        to_calendar_date("case_ts").alias("case_date"),
        trim_text("case_type").alias("case_type"),
        halve_spaces(default_if_null("address")).alias("address"),
        trim_text("title").alias("title"),
    ]


def project_report(cases: DataFrame, info: DataFrame) -> DataFrame:
    """Each case row with each detail row of equal case_id, cleaned into report columns.

    No rules and no de-duplication. Columns: case_id and the five report columns.
    """
    joined = cases.select("case_id", "case_number", "case_ts", "title").join(
        info.select("case_id", "case_type", "address"), "case_id", "inner"
    )
    return joined.select("case_id", *report_columns())


def distinct_rows(df: DataFrame, case_sensitive: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group of report rows equal on case_date and on each text column's key.

    Nulls agree with nulls. Each group keeps its least row, comparing the columns in report
    order by code points, nulls first. ``by`` adds grouping columns that are kept in front
    (a run date, a feed). The aggregate is partial on the map side, so repeated rows are
    collapsed before the shuffle.
    """
    return distinct_rows_at(df, {"_least": F.lit(True)}, by, case_sensitive).select(*by, "_least.*")


def distinct_rows_at(df: DataFrame, moments: dict[str, Column], by: tuple[str, ...] = (), case_sensitive: bool = False) -> DataFrame:
    """``distinct_rows`` for several sets of rows in one aggregate, such as a report at several moments.

    ``moments`` names each set and says which rows belong to it. Every group of equal rows gives
    one row: the columns of ``by``, and for each set the group's least row as a struct, null if
    the set has none of its rows.
    """
    keys = [F.col(c) for c in by] + [F.col("case_date")] + [
        match_key(c, case_sensitive).alias(f"_key_{c}") for c in TEXT_COLUMNS
    ]
    row = F.struct(*[F.col(c) for c in REPORT_COLUMNS])
    return df.groupBy(*keys).agg(*[F.min(F.when(held, row)).alias(name) for name, held in moments.items()]).select(*by, *moments)


def order_report(df: DataFrame) -> DataFrame:
    """Ascending case date; the remaining columns only make the order repeatable."""
    return df.orderBy("case_date", *TEXT_COLUMNS)


def reportable_rows(
    cases: DataFrame,
    info: DataFrame,
    fields: DataFrame,
    case_filter: Column,
    rules: RuleSet = WEEKLY_RULES,
    case_columns: tuple[str, ...] = ("case_id", "case_number", "case_ts", "title"),
    info_columns: tuple[str, ...] = ("case_id", "case_type", "address"),
) -> DataFrame:
    """Case-detail pairs that pass every rule, without multiplying by field rows.

    ``case_filter`` selects the case rows (the window, or any time for a backfill). A case
    is dropped by the field rule exactly when it has field rows and none of them allows it:
    the per-case flags are left-joined and a missing flag counts as allowed. Because the
    flags are the right side of a left outer join, the optimizer may prune their input
    with a runtime bloom filter of the window's case ids, applied to the custom-field scan
    below the aggregate, so a narrow window shuffles only its own field rows.
    """
    c = cases.where(case_filter & all_pass(case_rules(rules).values())).select(*case_columns)
    i = info.where(all_pass(info_rules(rules).values())).select(*info_columns)
    flags = field_filter_flags(fields, rules).select("case_id", F.col("allowed").alias("_allowed"))
    return (
        c.join(i, "case_id", "inner")
        .join(flags, "case_id", "left")
        .where(F.coalesce(F.col("_allowed"), F.lit(True)))
        .drop("_allowed")
    )


def new_cases_report(
    cases: DataFrame,
    info: DataFrame,
    fields: DataFrame,
    date_from: dt.date | str,
    date_to: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
    case_sensitive: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Distinct reportable cases registered in [date_from 00:00, date_to 00:00].

    Columns: case_number, case_date, case_type, address, title; ordered by case_date.
    A case with two distinct addresses gives two rows; two cases with the same cleaned
    output give one.
    """
    rows = reportable_rows(cases, info, fields, window_filter(cases, date_from, date_to), rules)
    report = distinct_rows(rows.select(*report_columns()), case_sensitive)
    return order_report(report) if ordered else report


def apply_rules(
    cases: DataFrame,
    info: DataFrame,
    fields: DataFrame,
    date_from: dt.date | str,
    date_to: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
    **skew_options,
) -> DataFrame:
    """Every passing combination of case row, detail row and field row, repeats kept.

    A case without field rows gives one combination without a field row (field_value
    null); a case without detail rows gives none. The field side joins skew-safe.
    Columns: case_id, case_number, case_ts, class_code, title, case_type, address,
    field_value.
    """
    c = cases.where(
        window_filter(cases, date_from, date_to) & all_pass(case_rules(rules).values())
    ).select("case_id", "case_number", "case_ts", "class_code", "title")
    i = info.where(all_pass(info_rules(rules).values())).select("case_id", "case_type", "address")
    pairs = c.join(i, "case_id", "inner")
    # Only the window's field rows matter; the semi join lets a bloom filter of the window's
    # ids prune the field scan before hot keys are counted and rows are shuffled.
    window_fields = with_salt_draw(fields).join(c.select("case_id"), "case_id", "left_semi")
    allowed = window_fields.where(field_allowed(rules)).select("case_id", "field_value", SALT)
    with_field = skew_join(pairs, allowed, "case_id", "inner", **skew_options)
    without_field = pairs.join(window_fields.select("case_id").distinct(), "case_id", "left_anti").withColumn(
        "field_value", F.lit(None).cast("string")
    )
    columns = ["case_id", "case_number", "case_ts", "class_code", "title", "case_type", "address", "field_value"]
    return with_field.select(*columns).unionByName(without_field.select(*columns))


def number_rows(ordered: DataFrame, column: str = "position") -> DataFrame:
    """Number the rows of a sorted DataFrame 1..n in its order, without a single-task sort.

    The sorted rows are checkpointed so their partitions are fixed, each partition's row
    count is taken (one number per partition reaches the driver), running offsets are
    computed from those counts, and each row's position is its partition's offset plus its
    index within the partition. The offsets table has one row per partition and is
    broadcast.
    """
    fixed = checkpointed(ordered)
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sizes = sorted(
        (r["_pid"], r["_n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for pid, n in sizes:
        offsets.append((pid, total))
        total += n
    spark = ordered.sparkSession
    table = F.broadcast(spark.createDataFrame(offsets, "_pid int, _offset long"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(table, "_pid").select((F.col("_offset") + index + 1).alias(column), *ordered.columns)
