"""Past reports rebuilt in one pass, against reports computed run by run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseline.operators.report import TEXT_COLUMNS
from caseline.plans import jobs
from caseline.plans.weekly import published_reports_replay, weekly_backfill
from caseline.schemas import REPORT_COLUMNS
from caseline.sources.tables import CaseTables, table_scan


def details_at(deliveries, moment):
    known = deliveries.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz"))
    latest = known.groupBy("case_id").agg(F.max("loaded_at").alias("loaded_at"))
    return known.join(latest, ["case_id", "loaded_at"]).select("case_id", "case_type", "address")


def key(row) -> tuple:
    return (row.case_date, *[None if row[c] is None else row[c].lower().rstrip(" ") for c in TEXT_COLUMNS])


def test_replay_equals_run_by_run(spark, sf0001):
    cases, deliveries, fields = (table_scan(spark, sf0001, n) for n in ("cases", "detail_deliveries", "case_fields"))
    got: dict = {}
    for r in jobs.published_reports_replay(spark, sf0001).collect():
        got.setdefault(r.run_date, []).append(r)
    assert all(day.weekday() == 0 for day in got)
    assert {r.stands for rows in got.values() for r in rows} == {True, False}
    changed = sorted(day for day, rows in got.items() if not all(r.stands for r in rows))
    for day in [*changed[:3], *sorted(got)[10:12]]:
        moment = dt.datetime.combine(day, dt.time(6))
        run = F.col("run_date") == F.lit(day)
        seen = cases.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz"))
        then = weekly_backfill(CaseTables(seen, details_at(deliveries, moment), fields)).where(run).collect()
        now = weekly_backfill(CaseTables(cases, details_at(deliveries, dt.datetime(2100, 1, 1)), fields)).where(run).collect()
        standing = {key(r) for r in now}
        assert sorted([(*[r[c] for c in REPORT_COLUMNS], r.stands) for r in got[day]], key=str) == sorted(
            [(*[r[c] for c in REPORT_COLUMNS], key(r) in standing) for r in then], key=str)


def test_versions_of_details(spark):
    """A made-up case whose address is corrected before its run and again after it."""
    at = dt.datetime
    cases = spark.createDataFrame([("a", "N1", at(2024, 1, 3), "x", "T", at(2024, 1, 4))],
                                  "case_id string, case_number string, case_ts timestamp_ntz, class_code string, title string, loaded_at timestamp_ntz")
    rows = [("a", "Byggesag", "First 1", at(2024, 1, 4)), ("a", "Byggesag", "Second 2", at(2024, 1, 5)), ("a", "Byggesag", "Kept 3", at(2024, 1, 5)),
            ("a", "Byggesag", "Third 4", at(2024, 2, 1)), ("a", "Byggesag", "KEPT 3 ", at(2024, 2, 1)), ("a", "Byggesag", "Kept 3", at(2024, 1, 5))]
    deliveries = spark.createDataFrame(rows, "case_id string, case_type string, address string, loaded_at timestamp_ntz")
    fields = spark.createDataFrame([], "case_id string, field_name string, field_value string")
    got = published_reports_replay(cases, deliveries, fields).collect()
    assert sorted((r.run_date, r.address, r.stands) for r in got) == [(dt.date(2024, 1, 8), "Kept 3", True), (dt.date(2024, 1, 8), "Second 2", False)]
    assert published_reports_replay(cases, deliveries.where("address = 'Third 4'"), fields).count() == 0
