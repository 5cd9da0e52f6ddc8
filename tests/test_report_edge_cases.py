"""The report's rules, null handling, cleaning and de-duplication on hand-built cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from caseline.operators.report import apply_rules, new_cases_report
from caseline.operators.summary import column_letters
from caseline.plans.weekly import CursorHistory
from tests.edge_cases import EXPECTED_ROWS, build

WINDOW = (dt.date(2024, 1, 8), dt.date(2024, 1, 14))


def test_report_rows_per_case(spark):
    cases, info, fields = build(spark)
    report = new_cases_report(cases, info, fields, *WINDOW).collect()
    assert len(report) == sum(EXPECTED_ROWS.values()) == 15
    per_case = Counter(r["case_number"].strip("C-") if r["case_number"] else "32" for r in report)
    got = {int(k): v for k, v in per_case.items()}
    want = {k: v for k, v in EXPECTED_ROWS.items() if v}
    assert got == want


def test_report_is_ordered_by_date(spark):
    cases, info, fields = build(spark)
    dates = [r["case_date"] for r in new_cases_report(cases, info, fields, *WINDOW).collect()]
    assert dates == sorted(dates)
    assert max(dates) == dt.date(2024, 1, 14)


def test_cleaning(spark):
    cases, info, fields = build(spark)
    rows = {r["case_number"]: r for r in new_cases_report(cases, info, fields, *WINDOW).collect()}
    assert rows["C-30"]["address"] == "a b  c  d"
    assert rows["C-18"]["case_type"] == "Aktindsigt"
    assert rows["C-31"]["address"] == "VEJ 1 "
    assert rows["C-15"]["address"] == ""
    assert None in rows


def test_report_keeps_case_with_one_allowed_field(spark):
    cases, info, fields = build(spark)
    kept = apply_rules(cases, info, fields, *WINDOW).where(F.col("case_id") == "10").collect()
    assert [r["field_value"] for r in kept] == ["Andet"]


def test_apply_rules_counts_fan_out(spark):
    cases, info, fields = build(spark)
    rows = apply_rules(cases, info, fields, *WINDOW)
    by_case = Counter(r["case_id"] for r in rows.collect())
    assert by_case["12"] == 3
    assert by_case["16"] == 2
    assert by_case["9"] == 0 and by_case["11"] == 0


def test_null_in_rule_list_is_refused():
    import pytest

    from caseline.operators.rules import WEEKLY_RULES, RuleSet

    with pytest.raises(ValueError):
        RuleSet(**{**WEEKLY_RULES.__dict__, "excluded_codes": ("a", None)})


def test_column_letters():
    assert [column_letters(n) for n in (1, 5, 26, 27, 28, 52, 53, 702, 703)] == [
        "A", "E", "Z", "AA", "AB", "AZ", "BA", "ZZ", "AAA"
    ]


def test_cursor_history_reads_empty_log(spark, scratch):
    history = CursorHistory(spark, f"{scratch}/log")
    assert history.read().count() == 0
