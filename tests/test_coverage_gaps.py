"""Missed weekly runs, from a small cursor history made up for the test."""

from __future__ import annotations

import datetime as dt

from caseline.operators.cursors import feed_coverage_gaps
from caseline.schemas import REPORT_CURSORS

D = dt.date


def test_gaps_of_a_made_up_history(spark):
    rows = [
        ("a", "2023-12-31", dt.datetime(2024, 1, 1, 6)),
        ("a", "2023-12-31", dt.datetime(2024, 1, 1, 6)),
        ("a", "unreadable", dt.datetime(2024, 1, 10, 6)),
        ("a", "2024-01-21", dt.datetime(2024, 1, 24, 6)),
        ("a", "2024-02-04", dt.datetime(2024, 2, 5, 0)),
        ("b", "unreadable", dt.datetime(2024, 1, 1, 6)),
        ("c", "2024-01-28", dt.datetime(2024, 1, 29, 0)),
    ]
    got = feed_coverage_gaps(spark.createDataFrame(rows, REPORT_CURSORS), D(2024, 2, 5)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", D(2024, 1, 8), D(2023, 12, 31), D(2024, 1, 7), D(2024, 1, 22)),
        ("a", D(2024, 1, 15), None, D(2024, 1, 14), D(2024, 1, 22)),
        ("a", D(2024, 1, 29), D(2024, 1, 21), D(2024, 1, 28), None),
    ]
