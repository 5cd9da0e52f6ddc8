"""Weekly runs in sequence: inclusive cursor repeats, empty runs, failed writes, restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseline.operators.report import new_cases_report
from caseline.plans import weekly as W
from caseline.schemas import REPORT_CURSORS
from caseline.sources.sinks import read_published
from caseline.sources.tables import CaseTables, load_case_tables
from tests.edge_cases import EXPECTED_ROWS, build

D = dt.date
FEED = "test_feed"


def _tables(spark):
    cases, info, fields = build(spark)
    return CaseTables(cases, info, fields)


def _history(spark, root, cursor):
    history = W.CursorHistory(spark, f"{root}/cursor_log")
    history.append(spark.createDataFrame([(FEED, cursor, dt.datetime(2024, 1, 1, 6))], REPORT_CURSORS))
    return history


def _run(spark, tables, history, root, run_date, on_stage=None):
    return W.weekly_report_run(
        spark, tables, history, f"{root}/reports", FEED, run_date,
        run_at=dt.datetime.combine(run_date, dt.time(6)), on_stage=on_stage,
    ).collect()[0]


def _published_ids(spark, root, date_from, date_to):
    path = f"{root}/reports/{date_from}_{date_to}"
    return sorted(r["Sagsnummer"] or "" for r in read_published(spark, path).collect())


def test_consecutive_runs(spark, scratch):
    tables = _tables(spark)
    history = _history(spark, scratch, "2024-01-08")

    first = _run(spark, tables, history, scratch, D(2024, 1, 15))
    assert (first["date_from"], first["date_to"], first["rows"]) == (D(2024, 1, 8), D(2024, 1, 14), 15)
    assert first["next_cursor"] == D(2024, 1, 14)
    assert first["report_name"] == "20240115 Byggesager fra uge 2 2024" and first["week"] == 3

    second = _run(spark, tables, history, scratch, D(2024, 1, 22))
    assert (second["date_from"], second["rows"], second["next_cursor"]) == (D(2024, 1, 14), 2, D(2024, 1, 14))
    assert _published_ids(spark, scratch, "2024-01-14", "2024-01-21") == ["C-4", "C-5"]

    third = _run(spark, tables, history, scratch, D(2024, 1, 29))
    assert (third["rows"], third["next_cursor"]) == (2, D(2024, 1, 14))

    log = history.read().where(F.col("feed") == FEED).orderBy("set_at").collect()
    assert [r["cursor"] for r in log] == ["2024-01-08", "2024-01-14", "2024-01-14", "2024-01-14"]


def test_empty_run_writes_nothing(spark, scratch):
    tables = _tables(spark)
    history = _history(spark, scratch, "2024-02-01")
    row = _run(spark, tables, history, scratch, D(2024, 2, 12))
    assert (row["rows"], row["latest_date"], row["next_cursor"]) == (0, None, D(2024, 2, 1))
    assert not os.path.exists(f"{scratch}/reports")
    assert history.read().count() == 1


def test_unreadable_cursor_fails_before_writing(spark, scratch):
    tables = _tables(spark)
    history = _history(spark, scratch, "15-01-2024")
    with pytest.raises(ValueError):
        _run(spark, tables, history, scratch, D(2024, 1, 15))
    assert not os.path.exists(f"{scratch}/reports")


def test_failed_write_leaves_cursor(spark, scratch):
    tables = _tables(spark)
    history = _history(spark, scratch, "2024-01-08")
    blocker = f"{scratch}/blocked"
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        W.weekly_report_run(spark, tables, history, blocker, FEED, D(2024, 1, 15))
    assert [r["cursor"] for r in history.read().collect()] == ["2024-01-08"]


@pytest.mark.parametrize("stop_at", ["report_staged", "report_written", "side_outputs_written"])
def test_restart_after_stop_equals_one_run(spark, scratch, stop_at):
    tables = _tables(spark)
    clean_root = f"{scratch}/clean"
    clean = _run(spark, tables, _history(spark, clean_root, "2024-01-08"), clean_root, D(2024, 1, 15))

    root = f"{scratch}/stopped"
    history = _history(spark, root, "2024-01-08")

    def stop(stage):
        if stage == stop_at:
            raise KeyboardInterrupt(stage)

    with pytest.raises(KeyboardInterrupt):
        _run(spark, tables, history, root, D(2024, 1, 15), on_stage=stop)
    again = _run(spark, tables, history, root, D(2024, 1, 15))
    assert again.asDict() == clean.asDict()
    assert history.read().count() == 2
    assert _published_ids(spark, root, "2024-01-08", "2024-01-14") == _published_ids(
        spark, clean_root, "2024-01-08", "2024-01-14"
    )
    assert sorted(os.listdir(f"{root}/reports")) == sorted(os.listdir(f"{clean_root}/reports"))


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_catch_up_equals_run_by_run(spark, sf001):
    tables = load_case_tables(spark, sf001)
    start, first, runs = D(2024, 1, 8), D(2024, 1, 15), 12
    got = W.catch_up_runs(spark, tables, start, first, runs).collect()
    want, cursor = [], start
    for k in range(runs):
        run_date = first + dt.timedelta(days=7 * k)
        end = W.last_sunday_of(run_date)
        rows = new_cases_report(tables.cases, tables.info, tables.fields, cursor, end).collect()
        want += [(run_date, cursor, *r) for r in rows]
        if rows:
            cursor = max(r["case_date"] for r in rows)
    assert sorted(map(_key, got)) == sorted(map(_key, want))
    rereported = W.rereported_rows(W.catch_up_runs(spark, tables, start, first, runs)).collect()
    assert all(r["times"] >= 2 for r in rereported)


def test_expected_rows_fixture_is_consistent():
    assert sum(EXPECTED_ROWS.values()) == 15


def test_same_day_rerun_keeps_window_folders_apart(spark, scratch):
    tables = _tables(spark)
    history = _history(spark, scratch, "2024-01-08")
    first = _run(spark, tables, history, scratch, D(2024, 1, 15))
    # A second run on the same day starts from the moved cursor: a different window and
    # folder, so the first, longer report is not replaced.
    second = _run(spark, tables, history, scratch, D(2024, 1, 15))
    assert (first["date_from"], second["date_from"]) == (D(2024, 1, 8), D(2024, 1, 14))
    assert len(_published_ids(spark, scratch, "2024-01-08", "2024-01-14")) == 15
    assert _published_ids(spark, scratch, "2024-01-14", "2024-01-14") == ["C-4"]


def test_all_feeds_run_publishes_then_advances(spark, sf001, scratch):
    from caseline.plans import jobs
    from caseline.sources.tables import load_cursors

    result = {r["feed"]: r for r in jobs.all_feeds_run(spark, sf001, D(2027, 1, 4), out_root=scratch).collect()}
    rows, rejected = W.multi_feed_report(spark, load_case_tables(spark, sf001), load_cursors(spark, sf001), D(2027, 1, 4))
    expected = Counter(r["feed"] for r in rows.collect())
    assert {f: r["rows"] for f, r in result.items()} == dict(expected)
    for feed, r in result.items():
        folder = f"{scratch}/reports/feed={feed}/window={r['date_from']}_{r['date_to']}"
        published = read_published(spark, folder).collect()
        assert len(published) == r["rows"]
        assert r["next_cursor"] == r["latest_date"] and r["latest_date"] <= r["date_to"]
    log = spark.read.parquet(f"{scratch}/cursor_log").collect()
    assert sorted(x["feed"] for x in log) == sorted(result)
    notices = {n["feed"]: n["message"] for n in spark.read.parquet(f"{scratch}/notices").collect()}
    assert all(notices[f] == f"der er: {r['rows']} nye sager i uge: 1" for f, r in result.items())
    widths = spark.read.parquet(f"{scratch}/column_widths").collect()
    assert len(widths) == 5 * len(result)


def test_stop_after_cursor_append_counts_as_done(spark, scratch):
    tables = _tables(spark)
    history = _history(spark, scratch, "2024-01-08")

    def stop(stage):
        if stage == "cursor_appended":
            raise KeyboardInterrupt(stage)

    with pytest.raises(KeyboardInterrupt):
        _run(spark, tables, history, scratch, D(2024, 1, 15), on_stage=stop)
    again = _run(spark, tables, history, scratch, D(2024, 1, 15))
    assert again["date_from"] == D(2024, 1, 14)
    assert [r["cursor"] for r in history.read().orderBy("set_at", "cursor").collect()][-1] == "2024-01-14"


def test_since_cursor_fails_on_unknown_or_unreadable_feed(spark, sf001):
    from caseline.operators.cursors import UnreadableCursor
    from caseline.plans import jobs

    with pytest.raises(UnreadableCursor, match="no stored cursor"):
        jobs.since_cursor(spark, sf001, feed="no_such_feed")
    rows = jobs.since_cursor(spark, sf001).collect()
    assert rows and all(r["date_from"] <= r["case_ts"].date() <= r["date_to"] for r in rows)


def test_scheduled_runs_equal_run_by_run_as_of(spark, sf001):
    tables = load_case_tables(spark, sf001)
    start, first, runs = D(2024, 1, 8), D(2024, 1, 15), 8
    got = W.scheduled_runs(spark, tables, start, first, runs).collect()
    want, cursor = [], start
    for k in range(runs):
        run_date = first + dt.timedelta(days=7 * k)
        end = W.last_sunday_of(run_date)
        seen = dt.datetime.combine(run_date, dt.time(6, 0))
        rows = W.report_as_of(tables, cursor, end, seen).collect() if cursor <= end else []
        want += [(run_date, cursor, *r) for r in rows]
        if rows:
            cursor = max(r["case_date"] for r in rows)
    assert sorted(map(_key, got)) == sorted(map(_key, want))

    overlap = W.report_window_overlap(W.scheduled_runs(spark, tables, start, first, runs), first).collect()
    by_run = {}
    for r in got:
        by_run.setdefault(r["run_date"], set()).add(_key(r)[2:])
    for r in overlap:
        previous = by_run.get(r["previous_run"], set())
        assert (r["reason"] == "repeated") == (_key(r)[3:] in previous)
    cursor_rows = [r for r in got if r["case_date"] == r["cursor_in"] and r["run_date"] > first]
    assert len(overlap) == len(cursor_rows)


def test_all_feeds_rerun_replaces_only_its_own_folders(spark, sf001, scratch):
    from caseline.plans import jobs

    first = {r["feed"]: r for r in jobs.all_feeds_run(spark, sf001, D(2027, 1, 4), out_root=scratch).collect()}
    folders = {f: f"{scratch}/reports/feed={f}/window={r['date_from']}_{r['date_to']}" for f, r in first.items()}
    counts = {f: read_published(spark, p).count() for f, p in folders.items()}
    # A second run a week later starts from the moved cursors: new windows, old ones stay.
    jobs.all_feeds_run(spark, sf001, D(2027, 1, 11), out_root=scratch).collect()
    assert {f: read_published(spark, p).count() for f, p in folders.items()} == counts
    # Repeating the first run's windows rewrites them in place, without duplicates.
    history = W.CursorHistory(spark, f"{scratch}/cursor_log_again", f"{sf001}/report_cursors.parquet")
    W.all_feeds_run(spark, load_case_tables(spark, sf001), history, scratch, D(2027, 1, 4))
    assert {f: read_published(spark, p).count() for f, p in folders.items()} == counts
