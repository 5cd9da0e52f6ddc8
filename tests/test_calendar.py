"""Calendar expressions: window ends, ISO weeks, report names, run dates, cursor parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseline.functions import dates as D

D_ = dt.date


def _eval(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "d date")
    return df.select("d", *exprs).collect()


def test_weekly_calendar(spark):
    runs = [D_(2024, 1, 15), D_(2024, 1, 20), D_(2024, 1, 21), D_(2024, 1, 1), D_(2024, 12, 30), D_(2021, 1, 4)]
    prev_date, prev_week = D.previous_week("d")
    rows = _eval(
        spark, runs,
        D.last_sunday("d").alias("end"), D.iso_week("d").alias("week"), prev_week.alias("prev"),
        F.year("d").alias("year"), D.iso_year(prev_date).alias("prev_iso_year"), D.report_name("d").alias("name"),
    )
    got = {r["d"]: (r["end"], r["week"], r["prev"], r["year"], r["prev_iso_year"]) for r in rows}
    assert got == {
        D_(2024, 1, 15): (D_(2024, 1, 14), 3, 2, 2024, 2024),
        D_(2024, 1, 20): (D_(2024, 1, 14), 3, 2, 2024, 2024),
        D_(2024, 1, 21): (D_(2024, 1, 14), 3, 2, 2024, 2024),
        D_(2024, 1, 1): (D_(2023, 12, 31), 1, 52, 2024, 2023),
        D_(2024, 12, 30): (D_(2024, 12, 29), 1, 52, 2024, 2024),
        D_(2021, 1, 4): (D_(2021, 1, 3), 1, 53, 2021, 2020),
    }
    names = {r["d"]: r["name"] for r in rows}
    assert names[D_(2024, 1, 15)] == "20240115 Byggesager fra uge 2 2024"
    assert names[D_(2021, 1, 4)] == "20210104 Byggesager fra uge 53 2021"


def test_last_sunday_matches_python(spark):
    days = [D_(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 3000, 7)] + [D_(2024, 3, i) for i in range(1, 32)]
    rows = _eval(spark, days, D.last_sunday("d").alias("end"))
    assert all(r["end"] == D.last_sunday_of(r["d"]) for r in rows)
    assert all(r["end"].weekday() == 6 and 1 <= (r["d"] - r["end"]).days <= 7 for r in rows)


def test_iso_week_matches_python(spark):
    days = [D_(1995, 1, 1) + dt.timedelta(days=i) for i in range(0, 14975, 3)]
    rows = _eval(spark, days, D.iso_week("d").alias("w"), D.iso_year("d").alias("y"))
    assert all((r["y"], r["w"]) == tuple(r["d"].isocalendar())[:2] for r in rows)


def test_reporting_run_date(spark):
    ts = [
        dt.datetime(2024, 1, 14, 0, 0),   # Sunday midnight -> next day
        dt.datetime(2024, 1, 14, 9, 0),   # Sunday daytime -> eight days later
        dt.datetime(2024, 1, 8, 0, 0),    # Monday midnight -> next Monday
        dt.datetime(2024, 1, 8, 0, 0, 1),
        dt.datetime(2024, 1, 13, 23, 59),
    ]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r["r"] for r in df.select(D.reporting_run_date("t").alias("r")).collect()]
    assert got == [D_(2024, 1, 15), D_(2024, 1, 22), D_(2024, 1, 15), D_(2024, 1, 15), D_(2024, 1, 15)]
    # Brute force: the earliest Monday R with t <= (R - 1 day) 00:00.
    for t, r in zip(ts, got):
        monday = t.date() + dt.timedelta(days=(7 - t.date().weekday()) % 7)
        while not t <= dt.datetime.combine(monday - dt.timedelta(days=1), dt.time()):
            monday += dt.timedelta(days=7)
        assert r == monday


def test_coerce_timestamp(spark):
    texts = {
        "2024-01-08": dt.datetime(2024, 1, 8),
        "2024-01-08T00:00:00": dt.datetime(2024, 1, 8),
        "2024-01-08 00:00:00.000000": dt.datetime(2024, 1, 8),
        "2024-01-08 10:11": dt.datetime(2024, 1, 8, 10, 11),
        "2024-01-08T10:11:12.5": dt.datetime(2024, 1, 8, 10, 11, 12, 500000),
        "2024-02-30": None,
        "05-06-2023": None,
        "": None,
        "2024-01-08x": None,
        " 2024-01-08": None,
        "2024-1-8": None,
        "2024-01-08 10:11:12.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in texts] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", D.coerce_timestamp("s").alias("t")).collect()}
    assert got == {**texts, None: None}


def test_format_date(spark):
    row = _eval(spark, [D_(2024, 1, 5)], *[D.format_date("d", s).alias(s) for s in D.DATE_STYLES])[0]
    assert (row["dmy_slash"], row["iso"], row["compact"], row["dmy_dash"]) == (
        "05/01/2024", "2024-01-05", "20240105", "05-01-2024"
    )
