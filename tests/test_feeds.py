"""Rule lists as data: each feed's rows equal the report under that feed's own RuleSet."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter

from caseline.operators.cursors import current_cursors
from caseline.operators.report import new_cases_report
from caseline.operators.rules import WEEKLY_RULES
from caseline.plans.feeds import RULE_TABLE, feed_rule_sets, rule_rows
from caseline.plans.weekly import last_sunday_of, multi_feed_report
from caseline.schemas import CASE_FIELDS, CASE_INFO, CASES, REPORT_CURSORS
from caseline.sources.tables import CaseTables, load_case_tables, load_cursors


def _multiset(rows):
    return Counter(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_same_rules_equal_multi_feed_report(spark, sf001):
    tables, cursors = load_case_tables(spark, sf001), load_cursors(spark, sf001)
    feeds = [r["feed"] for r in cursors.select("feed").distinct().collect()]
    rules = spark.createDataFrame([row for f in feeds for row in rule_rows(f, WEEKLY_RULES)], RULE_TABLE)
    got = feed_rule_sets(spark, tables, cursors, rules, dt.date(2027, 1, 4)).collect()
    want = multi_feed_report(spark, tables, cursors, dt.date(2027, 1, 4))[0].collect()
    assert _multiset(got) == _multiset(want)


def test_each_feed_matches_its_own_rule_set(spark, sf001):
    tables, cursors = load_case_tables(spark, sf001), load_cursors(spark, sf001)
    run = dt.date(2027, 1, 4)
    variants = {
        "byggesager_nord": dataclasses.replace(WEEKLY_RULES, excluded_case_types=("Byggesag", "Enfamiliehus")),
        "byggesager_syd": dataclasses.replace(WEEKLY_RULES, excluded_field_values=(), title_terms=("af",)),
        "landzone_ugeliste": dataclasses.replace(
            WEEKLY_RULES, excluded_type_prefix="Land", title_fragments=("etablering", "af"),
            excluded_title_pattern="%terrasse%", excluded_codes=("02.34.02",),
        ),
        "erhverv_ugeliste": WEEKLY_RULES,
    }
    rules = spark.createDataFrame([row for f, rs in variants.items() for row in rule_rows(f, rs)], RULE_TABLE)
    got = feed_rule_sets(spark, tables, cursors, rules, run).collect()
    end = last_sunday_of(run)
    starts = {r["feed"]: r["cursor_date"] for r in current_cursors(cursors).collect() if r["readable"]}
    for feed, rs in variants.items():
        if starts[feed] > end:
            continue
        want = new_cases_report(tables.cases, tables.info, tables.fields, starts[feed], end, rs).collect()
        mine = [r[1:] for r in got if r["feed"] == feed]
        assert _multiset(mine) == _multiset(want), feed
    assert {r["feed"] for r in got} <= set(variants)


def test_unlisted_rules_exclude_nothing(spark):
    # Made-up rows: a null code, and a case whose only field value is null.
    day = dt.datetime(2024, 1, 9)
    cases = spark.createDataFrame([("a", "A", day, None, "t", day), ("b", "B", day, "1", "t", day)], CASES)
    info = spark.createDataFrame([("a", "x", "y"), ("b", "x", "y")], CASE_INFO)
    fields = spark.createDataFrame([("b", "f", None)], CASE_FIELDS)
    cursors = spark.createDataFrame([(f, "2024-01-08", day) for f in ("open", "strict")], REPORT_CURSORS)
    rules = [("open", "title_terms", 0, "zzz"), ("strict", "excluded_codes", 0, "9"), ("strict", "excluded_field_values", 0, "v")]
    got = feed_rule_sets(
        spark, CaseTables(cases, info, fields), cursors, spark.createDataFrame(rules, RULE_TABLE), dt.date(2024, 1, 15)
    ).collect()
    assert sorted((r["feed"], r["case_number"]) for r in got) == [("open", "A"), ("open", "B")]
