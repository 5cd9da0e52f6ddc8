"""Streams of detail deliveries: the same result for any order of arrival, batches and restarts."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from caseline.functions.dates import reporting_run_date
from caseline.operators.report import distinct_rows, report_columns, reportable_rows
from caseline.sources.tables import table_scan
from caseline.streaming import reports as ST


class Arrivals:
    """Files of a table that reach a folder one after another, in a given order of its parts."""

    def __init__(self, table, name: str, folder: str, parts: list[int]):
        self.spark, self.name, self.folder = table.sparkSession, name, f"{folder}/{name}"
        rows = table.toPandas()
        self._waiting = [rows.iloc[i :: len(parts)] for i in parts]
        self._count = 0
        os.makedirs(self.folder)

    def bring(self, files: int) -> None:
        for _ in range(files):
            path = f"{self.folder}/part-{self._count}.parquet"
            self._waiting.pop(0).to_parquet(path, index=False, coerce_timestamps="us")
            stamp = time.time() - 1000 + self._count
            os.utime(path, (stamp, stamp))
            self._count += 1

    def stream(self):
        return ST.case_stream(self.spark, self.folder, max_bytes_per_trigger=1, name=self.name)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_current_details(spark, sf0001, scratch, order):
    deliveries = table_scan(spark, sf0001, "detail_deliveries")
    arrivals = Arrivals(deliveries, "detail_deliveries", scratch, order)
    table = f"{scratch}/details"
    for files in (2, 1):
        arrivals.bring(files)
        ST.stream_current_details(arrivals.stream(), table, f"{scratch}/checkpoint").awaitTermination()
    latest = deliveries.groupBy("case_id").agg(F.max("loaded_at").alias("loaded_at"))
    wanted = deliveries.join(latest, ["case_id", "loaded_at"]).select(*deliveries.columns).distinct()
    assert sorted(map(str, spark.read.parquet(table).collect())) == sorted(map(str, wanted.collect()))
    # The same files once more, as after a lost checkpoint.
    ST.stream_current_details(arrivals.stream(), table, f"{scratch}/other").awaitTermination()
    assert spark.read.parquet(table).count() == wanted.count()


@pytest.mark.parametrize("cases_first", [True, False])
def test_cases_and_details_meet_in_any_order(spark, sf0001, scratch, cases_first):
    cases, deliveries, fields = (table_scan(spark, sf0001, n) for n in ("cases", "detail_deliveries", "case_fields"))
    one = Arrivals(cases, "cases", scratch, [0, 1])
    other = Arrivals(deliveries, "detail_deliveries", scratch, [1, 0])
    steps = [(2, 1), (0, 1)] if cases_first else [(1, 2), (1, 0)]
    for n_cases, n_deliveries in steps:
        one.bring(n_cases)
        other.bring(n_deliveries)
        ST.stream_cases_and_details(one.stream(), other.stream(), fields, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    rows = reportable_rows(cases, deliveries, fields, F.col("case_ts").isNotNull())
    wanted = distinct_rows(rows.select(reporting_run_date("case_ts").alias("run_date"), *report_columns()), by=("run_date",))
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == wanted.count() == distinct_rows(got, by=("run_date",)).count()
    assert distinct_rows(got.union(wanted.select(*got.columns)), by=("run_date",)).count() == got.count()
