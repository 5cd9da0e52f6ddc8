"""The month-partitioned case layout gives the same reports and prunes month folders."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from caseline.operators.quality import excluded_rows_audit
from caseline.operators.report import apply_rules, new_cases_report
from caseline.sources.layout import MONTH_COLUMN, write_cases_by_month
from caseline.sources.tables import load_case_tables, read_table

D = dt.date


def _multiset(df):
    return Counter(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_partitioned_cases_same_results_and_pruned(spark, sf001, scratch):
    t = load_case_tables(spark, sf001)
    path = write_cases_by_month(t.cases, f"{scratch}/cases")
    cases = read_table(spark, path, "cases")
    assert MONTH_COLUMN in cases.columns and cases.count() == t.cases.count()
    window = (D(2024, 1, 8), D(2024, 2, 11))
    got = new_cases_report(cases, t.info, t.fields, *window)
    assert _multiset(got) == _multiset(new_cases_report(t.cases, t.info, t.fields, *window))
    assert _multiset(apply_rules(cases, t.info, t.fields, *window)) == _multiset(
        apply_rules(t.cases, t.info, t.fields, *window)
    )
    assert _multiset(excluded_rows_audit(cases, t.info, t.fields, *window)) == _multiset(
        excluded_rows_audit(t.cases, t.info, t.fields, *window)
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.split("\n") if "PartitionFilters" in line]
    assert any(re.search(r"case_month#\d+ >= 2024-01\)", f) and re.search(r"case_month#\d+ <= 2024-02\)", f)
               for f in filters), filters
