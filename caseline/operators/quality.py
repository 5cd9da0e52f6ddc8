"""Data checks on the case extracts and audits of the report's rules.

``validate_extracts`` splits each extract into clean rows and quarantined rows (with a
reason) so that clean plus quarantined equals the input. ``rule_drop_counts`` and
``excluded_rows_audit`` explain which rule rejects which joined rows of a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.functions.text import match_key
from caseline.operators.rules import (
    WEEKLY_RULES,
    RuleSet,
    all_pass,
    case_rules,
    field_allowed,
    info_rules,
    passes,
    window_filter,
)
from caseline.operators.skew import hot_keys, left_join_many, repeat_rows, skew_join, with_salt_draw
from caseline.schemas import CASES

CASE_COLUMNS = [f.name for f in CASES.fields]


def case_duplicates(cases: DataFrame) -> DataFrame:
    """Case ids found in two or more rows: copies (rows) and versions (distinct rows)."""
    versions = cases.groupBy(*CASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("case_id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def orphan_details(cases: DataFrame, info: DataFrame, fields: DataFrame) -> DataFrame:
    """Case ids with details or custom fields but no case row, with their row counts."""
    info_rows = info.groupBy("case_id").agg(F.count(F.lit(1)).alias("info_rows"))
    field_rows = fields.groupBy("case_id").agg(F.count(F.lit(1)).alias("field_rows"))
    ids = info_rows.join(field_rows, "case_id", "full").select(
        "case_id",
        F.coalesce("info_rows", F.lit(0)).cast("bigint").alias("info_rows"),
        F.coalesce("field_rows", F.lit(0)).cast("bigint").alias("field_rows"),
    )
    return ids.join(cases.select("case_id").distinct(), "case_id", "left_anti")


def split_cases(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean case rows and quarantined ones (case_id, reason).

    Identical rows keep their first copy; each further copy is a 'repeated row'. A kept
    row without a case date is quarantined as 'no case date'.
    """
    groups = cases.groupBy(*CASE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    clean = groups.where(F.col("case_ts").isNotNull()).select(*CASE_COLUMNS)
    repeated = repeat_rows(
        groups.select("case_id", (F.col("_copies") - 1).alias("_times")), "_times"
    ).withColumn("reason", F.lit("repeated row"))
    undated = groups.where(F.col("case_ts").isNull()).select(
        "case_id", F.lit("no case date").alias("reason")
    )
    return clean, repeated.unionByName(undated)


def split_by_known_case(cases: DataFrame, child: DataFrame, **skew_options) -> tuple[DataFrame, DataFrame]:
    """Rows of a detail or field table whose case_id has a case row, and the others.

    Semi and anti joins on the child's key; the child's hot keys are counted once and both
    joins salt them, so a bulk case spreads over many tasks.
    """
    known = cases.select("case_id").distinct()
    detect = {k: skew_options.pop(k) for k in ("min_rows",) if k in skew_options}
    hot = hot_keys(child, "case_id", **detect)
    clean = skew_join(known, child, "case_id", "left_semi", hot=hot, **skew_options)
    unknown = skew_join(known, child, "case_id", "left_anti", hot=hot, **skew_options)
    return clean.select(*child.columns), unknown.select(*child.columns)


def validate_extracts(cases: DataFrame, info: DataFrame, fields: DataFrame, **skew_options):
    """Clean cases, case_info and case_fields tables, and one quarantine table.

    Returns (clean_cases, clean_info, clean_fields, quarantine) where quarantine has the
    columns table_name, case_id, reason.
    """
    clean_cases, bad_cases = split_cases(cases)
    clean_info, bad_info = split_by_known_case(cases, info, **dict(skew_options))
    clean_fields, bad_fields = split_by_known_case(cases, fields, **dict(skew_options))
    quarantine = (
        bad_cases.select(F.lit("cases").alias("table_name"), "case_id", "reason")
        .unionByName(bad_info.select(F.lit("case_info").alias("table_name"), "case_id", F.lit("unknown case").alias("reason")))
        .unionByName(bad_fields.select(F.lit("case_fields").alias("table_name"), "case_id", F.lit("unknown case").alias("reason")))
    )
    return clean_cases, clean_info, clean_fields, quarantine


def _window_pairs(cases: DataFrame, info: DataFrame, date_from, date_to, rules: RuleSet) -> DataFrame:
    """Case-detail pairs in the window with each case and detail rule as a definite outcome."""
    outcomes = {**case_rules(rules), **info_rules(rules)}
    c = cases.where(window_filter(cases, date_from, date_to)).select(
        "case_id", "case_number", "case_ts", "class_code", "title"
    )
    pairs = c.join(info.select("case_id", "case_type", "address"), "case_id", "inner")
    return pairs.select("*", *[passes(p).alias(f"_p{k}") for k, p in outcomes.items()])


CASE_INFO_RULES = (2, 4, 5, 6, 7, 8, 9, 10)


def rule_drop_counts(
    cases: DataFrame,
    info: DataFrame,
    fields: DataFrame,
    date_from: dt.date | str,
    date_to: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """Per rule 2..10: joined candidates it rejects, and those it alone rejects.

    Candidates are case row x detail row x field row, as ``apply_rules`` forms them, but
    they are counted without being formed: field rows are reduced to two counts per case
    (rows, rows passing the field rule), so the bulk case never fans out.
    Columns: rule, failed, only.
    """
    pairs = _window_pairs(cases, info, date_from, date_to, rules)
    stats = fields.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(field_allowed(rules), True)).alias("_ok"),
    )
    p = pairs.join(stats, "case_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    ok = F.coalesce(F.col("_ok"), F.lit(0))
    per_pair = F.greatest(n, F.lit(1))
    pass3 = F.when(n == 0, F.lit(1)).otherwise(ok)
    fail3 = n - ok

    def others_pass(k: int):
        rest = [F.col(f"_p{j}") for j in CASE_INFO_RULES if j != k]
        out = rest[0]
        for r in rest[1:]:
            out = out & r
        return out

    aggs = []
    for k in CASE_INFO_RULES:
        failing = ~F.col(f"_p{k}")
        aggs.append(F.sum(F.when(failing, per_pair).otherwise(0)).alias(f"f{k}"))
        aggs.append(F.sum(F.when(failing & others_pass(k), pass3).otherwise(0)).alias(f"o{k}"))
    all_pass = others_pass(0)
    aggs.append(F.sum(fail3).alias("f3"))
    aggs.append(F.sum(F.when(all_pass, fail3).otherwise(0)).alias("o3"))
    totals = p.agg(*aggs)
    rows = [
        F.struct(
            F.lit(k).cast("int").alias("rule"),
            F.coalesce(F.col(f"f{k}"), F.lit(0)).cast("bigint").alias("failed"),
            F.coalesce(F.col(f"o{k}"), F.lit(0)).cast("bigint").alias("only"),
        )
        for k in range(2, 11)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def excluded_rows_audit(
    cases: DataFrame,
    info: DataFrame,
    fields: DataFrame,
    date_from: dt.date | str,
    date_to: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
    **skew_options,
) -> DataFrame:
    """Joined candidates of the window that the report rejects, with the first rule to do so.

    Columns: case_id, class_code, case_type, title, field_value, first_rule.
    """
    pairs = _window_pairs(cases, info, date_from, date_to, rules)
    window_fields = with_salt_draw(fields.select("case_id", "field_value")).join(pairs.select("case_id"), "case_id", "left_semi")
    joined = left_join_many(pairs, window_fields, "case_id", "_has_field", **skew_options)
    p3 = F.when(~F.col("_has_field"), F.lit(True)).otherwise(field_allowed(rules))
    first = F.when(~F.col("_p2"), 2).when(~p3, 3)
    for k in (4, 5, 6, 7, 8, 9, 10):
        first = first.when(~F.col(f"_p{k}"), k)
    return joined.select(
        "case_id", "class_code", "case_type", "title", "field_value", first.cast("int").alias("first_rule")
    ).where(F.col("first_rule").isNotNull())


def field_rule_audit(
    cases: DataFrame,
    info: DataFrame,
    fields: DataFrame,
    date_from: dt.date | str,
    date_to: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """Per excluded custom-field value, the window's cases that this value alone keeps out.

    A case counts under value v when it passes every other rule in the window (with at
    least one passing detail row), has field rows, none of them allowed, and v is its only
    distinct non-null folded value: allowing v would put the case in the report. Cases
    whose field values are all null are kept out by no single value and are not counted.
    Columns: value_key (folded), cases. Field rows are reduced per case before any join.
    """
    c = cases.where(window_filter(cases, date_from, date_to) & all_pass(case_rules(rules).values()))
    i = info.where(all_pass(info_rules(rules).values()))
    candidates = c.select("case_id").join(i.select("case_id"), "case_id", "left_semi").distinct()
    per_case = fields.groupBy("case_id").agg(
        F.bool_or(field_allowed(rules)).alias("_allowed"),
        F.count_distinct(match_key("field_value")).alias("_values"),
        F.min(match_key("field_value")).alias("value_key"),
    )
    alone = per_case.where(~F.col("_allowed") & (F.col("_values") == 1))
    return (
        alone.join(candidates, "case_id", "left_semi")
        .groupBy("value_key")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
