"""Skew-safe joins and row repetition give exactly the plain results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from caseline.operators.joins import join_fields
from caseline.operators.quality import excluded_rows_audit
from caseline.operators.report import apply_rules
from caseline.operators.skew import hot_keys, repeat_rows, skew_join
from caseline.sources.tables import load_case_tables, table_scan


def _multiset(df):
    return Counter(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_salted_left_join_equals_plain(spark, sf0001):
    cases = table_scan(spark, sf0001, "cases")
    fields = table_scan(spark, sf0001, "case_fields")
    hot = hot_keys(fields, "case_id", min_rows=20)
    assert not hot.isEmpty(), "the bulk case should count as hot at this threshold"
    salted = join_fields(cases, fields, min_rows=20, rows_per_salt=7)
    plain = (
        cases.select("case_id", "case_ts")
        .join(fields.withColumn("_m", F.lit(True)), "case_id", "left")
        .select("case_id", "case_ts", F.coalesce("_m", F.lit(False)).alias("has_field"), "field_name", "field_value")
    )
    assert _multiset(salted) == _multiset(plain)


def test_salted_semi_and_anti_joins(spark, sf0001):
    cases = table_scan(spark, sf0001, "cases").select("case_id").distinct()
    fields = table_scan(spark, sf0001, "case_fields")
    for how in ("left_semi", "left_anti"):
        salted = skew_join(cases, fields, "case_id", how, min_rows=20, rows_per_salt=5)
        plain = fields.join(cases, "case_id", how)
        assert _multiset(salted.select(*fields.columns)) == _multiset(plain.select(*fields.columns))


def test_inner_join_with_hot_key_on_both_sides(spark):
    # Made-up keys: key "h" is hot on the big side and repeated on the small side.
    small = spark.createDataFrame([("h", 1), ("h", 2), ("c", 3), ("x", 4)], "k string, a int")
    big = spark.createDataFrame([("h", i) for i in range(500)] + [("c", 1), ("c", 2)], "k string, b int")
    salted = skew_join(small, big, "k", "inner", min_rows=10, rows_per_salt=16)
    assert _multiset(salted.select("k", "a", "b")) == _multiset(small.join(big, "k").select("k", "a", "b"))


def test_every_hot_key_is_split(spark):
    big = spark.range(6000).selectExpr("id % 1500 AS k", "id AS b")
    assert hot_keys(big, "k", min_rows=4).count() == 1500
    small = spark.range(1500).selectExpr("id AS k", "-id AS a")
    salted = skew_join(small, big, "k", "inner", min_rows=4, rows_per_salt=1)
    assert _multiset(salted.select("k", "a", "b")) == _multiset(small.join(big, "k").select("k", "a", "b"))


def test_repeat_rows(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25)], "k string, n int")
    out = Counter(r["k"] for r in repeat_rows(df, "n", chunk=3).collect())
    assert out == {"b": 1, "c": 7, "d": 25}


def test_salts_are_drawn_before_any_shuffle(spark, sf0001):
    """Shuffled rows may reach a repeated task in another order, so no random number may follow one."""
    t = load_case_tables(spark, sf0001)
    window = (dt.date(2024, 1, 8), dt.date(2024, 12, 29))
    for audit in (apply_rules, excluded_rows_audit):
        split = audit(t.cases, t.info, t.fields, *window, min_rows=20, rows_per_salt=5)
        assert Counter(split.collect()) == Counter(audit(t.cases, t.info, t.fields, *window).collect())
        below = None
        for line in split._jdf.queryExecution().optimizedPlan().toString().splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            if "rand(" in line:
                below = depth
            elif below is not None and depth > below:
                assert "Join" not in line and "Aggregate" not in line
            else:
                below = None
