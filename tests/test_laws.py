"""Laws the cleaning and de-duplication steps must keep, checked on the small tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from caseline.functions.text import match_key, trim_text
from caseline.operators.report import TEXT_COLUMNS, distinct_rows, project_report
from caseline.sources.tables import load_case_tables


def _key(row):
    return (row["case_date"], *[None if row[c] is None else row[c].lower().rstrip(" ") for c in TEXT_COLUMNS])


def test_distinct_rows_partition_the_input(spark, sf0001):
    t = load_case_tables(spark, sf0001)
    rows = project_report(t.cases, t.info).drop("case_id")
    out = distinct_rows(rows).collect()
    keys = Counter(_key(r) for r in out)
    assert max(keys.values()) == 1, "output rows are pairwise unequal"
    # Every input row is equal to exactly one output row, and that row is its group's least.
    groups = {}
    for r in rows.collect():
        order = tuple((v is not None, v if v is not None else "") for v in (r["case_number"], r["case_date"], r["case_type"], r["address"], r["title"]))
        k = _key(r)
        if k not in groups or order < groups[k][0]:
            groups[k] = (order, tuple(r))
    assert set(keys) == set(groups)
    assert sorted(map(repr, (tuple(r) for r in out))) == sorted(map(repr, (g[1] for g in groups.values())))


def test_trim_is_idempotent_and_only_spaces(spark, sf0001):
    cases = load_case_tables(spark, sf0001).cases
    once = cases.select(trim_text("title").alias("t"))
    twice = once.select(trim_text("t").alias("t"))
    assert once.collect() == twice.collect()
    # Made-up values: tabs, no-break spaces and line breaks stay; only U+0020 goes.
    df = spark.createDataFrame([("  a\t ",), ("\u00a0b ",), ("   ",), (None,)], "s string")
    got = [r["t"] for r in df.select(trim_text(F.col("s")).alias("t")).collect()]
    assert got == ["a\t", "\u00a0b", "", None]


def test_match_key_keeps_leading_space_and_marks(spark):
    # Made-up values covering case, trailing and leading spaces, and a decomposed letter.
    df = spark.createDataFrame([("ÅRHUS  ",), (" århus",), ("a\u030arhus",), ("Århus\t",)], "s string")
    got = [r["k"] for r in df.select(match_key("s").alias("k")).collect()]
    assert got == ["århus", " århus", "a\u030arhus", "århus\t"]
