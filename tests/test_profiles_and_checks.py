"""Data checks, approximate profiles and the numbered report."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from caseline.operators import profiles as P
from caseline.operators import quality as Q
from caseline.operators.report import new_cases_report, number_rows, order_report
from caseline.plans import jobs
from caseline.sources.tables import load_case_tables


def _multiset(df):
    return Counter(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_validate_extracts_law(spark, sf001):
    t = load_case_tables(spark, sf001)
    clean_cases, clean_info, clean_fields, quarantine = Q.validate_extracts(t.cases, t.info, t.fields)
    q = quarantine.collect()
    by_table = Counter(r["table_name"] for r in q)
    assert clean_cases.count() + by_table["cases"] == t.cases.count()
    assert clean_info.count() + by_table["case_info"] == t.info.count()
    assert clean_fields.count() + by_table["case_fields"] == t.fields.count()
    assert set(r["reason"] for r in q) <= {"repeated row", "no case date", "unknown case"}
    # Clean cases hold each distinct dated row once.
    assert clean_cases.count() == t.cases.where(F.col("case_ts").isNotNull()).distinct().count()
    # Quarantined ids of detail tables are exactly the ids without a case row.
    known = {r["case_id"] for r in t.cases.select("case_id").distinct().collect()}
    assert all(r["case_id"] not in known for r in q if r["table_name"] != "cases")


def test_validate_extracts_with_salting(spark, sf0001):
    t = load_case_tables(spark, sf0001)
    plain = Q.validate_extracts(t.cases, t.info, t.fields)
    salted = Q.validate_extracts(t.cases, t.info, t.fields, min_rows=20, rows_per_salt=5)
    for a, b in zip(plain, salted):
        assert _multiset(a) == _multiset(b)


def test_approx_quantiles_rank_error(spark, sf001):
    cases = spark.read.parquet(f"{sf001}/cases.parquet")
    got = {r["month"]: r for r in P.approx_load_lag_quantiles(cases).collect()}
    lag = (P.lag_micros(cases) / F.lit(P.MICROS_PER_HOUR)).cast("double")
    per_month = (
        cases.where(F.col("case_ts").isNotNull())
        .select(F.trunc(F.col("case_ts").cast("date"), "month").alias("month"), lag.alias("lag"))
        .groupBy("month").agg(F.sort_array(F.collect_list("lag")).alias("lags")).collect()
    )
    assert set(got) == {r["month"] for r in per_month}
    for r in per_month:
        lags, n = r["lags"], len(r["lags"])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[r["month"]][name]
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_distinct_addresses_within_five_percent(spark, sf001):
    t = load_case_tables(spark, sf001)
    got = {r["year"]: r["distinct_addresses"] for r in P.approx_distinct_addresses(t.cases, t.info).collect()}
    exact = {
        r["year"]: r["n"]
        for r in P.address_activity(t.cases, t.info).groupBy("year")
        .agg(F.countDistinct("address_key").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_numbered_report(spark, sf001):
    t = load_case_tables(spark, sf001)
    report = new_cases_report(t.cases, t.info, t.fields, dt.date(2024, 1, 8), dt.date(2024, 12, 29), ordered=False)
    numbered = number_rows(order_report(report)).orderBy("position").collect()
    assert [r["position"] for r in numbered] == list(range(1, len(numbered) + 1))
    dates = [r["case_date"] for r in numbered]
    assert dates == sorted(dates)
    assert _multiset(report) == Counter(tuple("" if v is None else str(v) for v in list(r)[1:]) for r in numbered)


def test_report_as_of_law(spark, sf001):
    late = dt.datetime(2100, 1, 1)
    got = jobs.report_as_of(spark, sf001, dt.date(2024, 1, 8), dt.date(2024, 12, 29), as_of=late)
    assert _multiset(got) == _multiset(jobs.new_cases_report(spark, sf001))


def test_advance_cursor_laws(spark, sf001, scratch):
    rows = jobs.advance_cursor(spark, sf001, out_root=scratch).collect()
    end = dt.date(2027, 1, 3)
    assert rows and all(r["new_cursor"] >= r["old_cursor"] for r in rows)
    assert all(r["new_cursor"] <= end for r in rows if r["moved"])
    log = spark.read.parquet(f"{scratch}/cursor_log").collect()
    assert len(log) == sum(r["moved"] for r in rows)


def test_cursor_upsert_is_idempotent(spark, sf001, scratch):
    first = _multiset(jobs.cursor_upsert(spark, sf001, out_root=f"{scratch}/a"))
    second = _multiset(jobs.cursor_upsert(spark, sf001, out_root=f"{scratch}/b"))
    assert first == second
    current = _multiset(jobs.current_cursors(spark, sf001))
    assert len(first) == len(current)


def test_address_shape_audit_brute_force(spark, sf001):
    import re
    import unicodedata

    t = load_case_tables(spark, sf001)
    got = {(r["month"], r["problem"]): (r["rows"], r["cases"]) for r in P.address_shape_audit(t.cases, t.info).collect()}
    months = {}
    for r in t.cases.where(F.col("case_ts").isNotNull()).collect():
        months.setdefault(r["case_id"], set()).add(r["case_ts"].date().replace(day=1))

    def problem(a):
        if a is None:
            return "missing"
        if a.strip(" ") == "":
            return "blank"
        if any(unicodedata.category(ch).startswith("M") for ch in a):
            return "decomposed letters"
        if "  " in a:
            return "repeated spaces"
        if a != a.strip(" "):
            return "outer spaces"
        if a == a.upper() and any(ch.isalpha() for ch in a):
            return "upper case"
        if not re.search(r", \d{4} \S", a):
            return "no postcode"
        if len(a) > 200:
            return "too long"
        return None

    want_rows, want_cases = Counter(), {}
    for r in t.info.collect():
        p = problem(r["address"])
        for month in months.get(r["case_id"], ()):
            if p:
                want_rows[(month, p)] += 1
                want_cases.setdefault((month, p), set()).add(r["case_id"])
    assert got == {k: (v, len(want_cases[k])) for k, v in want_rows.items()}


def test_field_rule_audit_brute_force(spark, sf001):
    from caseline.operators.rules import WEEKLY_RULES

    t = load_case_tables(spark, sf001)
    window = (dt.date(2024, 1, 8), dt.date(2024, 12, 29))
    got = {r["value_key"]: r["cases"] for r in Q.field_rule_audit(t.cases, t.info, t.fields, *window).collect()}
    pairs = Q._window_pairs(t.cases, t.info, *window, WEEKLY_RULES)
    passing = pairs.where(" AND ".join(f"_p{k}" for k in Q.CASE_INFO_RULES))
    candidates = {r["case_id"] for r in passing.select("case_id").distinct().collect()}
    excluded = {v.lower() for v in WEEKLY_RULES.excluded_field_values}
    values = {}
    for r in t.fields.collect():
        values.setdefault(r["case_id"], []).append(None if r["field_value"] is None else r["field_value"].lower().rstrip(" "))
    want = Counter()
    for case_id in candidates:
        keys = values.get(case_id)
        if not keys:
            continue
        distinct = {k for k in keys if k is not None}
        if len(distinct) == 1 and distinct <= excluded:
            want[next(iter(distinct))] += 1
    assert got == dict(want) and got


def test_second_advance_continues_and_keeps_reports(spark, sf001, scratch):
    first = {r["feed"]: r for r in jobs.advance_cursor(spark, sf001, out_root=scratch).collect()}
    reports = spark.read.parquet(f"{scratch}/reports").count()
    log = spark.read.parquet(f"{scratch}/cursor_log").count()
    again = {r["feed"]: r for r in jobs.advance_cursor(spark, sf001, out_root=scratch).collect()}
    assert log and {f: r["old_cursor"] for f, r in again.items()} == {f: r["new_cursor"] for f, r in first.items()}
    assert not any(r["moved"] for r in again.values())
    assert spark.read.parquet(f"{scratch}/cursor_log").count() == log
    assert spark.read.parquet(f"{scratch}/reports").count() >= reports


def test_advance_without_any_reported_row_keeps_cursors(spark, sf001, scratch):
    rows = jobs.advance_cursor(spark, sf001, run_date="1990-01-01", out_root=scratch).collect()
    assert rows and all(r["new_cursor"] == r["old_cursor"] and not r["moved"] for r in rows)
