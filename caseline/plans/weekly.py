"""Whole reporting jobs: one weekly run, all feeds at once, catch-up runs, a backfill.

A weekly run reads its feed's cursor, reports cases from the cursor date to the Sunday
before the run date, publishes the report with its column profile, and only then appends
the new cursor to the history. The cursor's day is included again by the next run, which
also catches rows of that day loaded late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from caseline.functions.dates import (
    as_date,
    last_sunday_of,
    report_name,
    reporting_run_date,
)
from caseline.operators.cursors import current_cursors, feed_cursor
from caseline.operators.report import (
    distinct_rows,
    distinct_rows_at,
    new_cases_report,
    report_columns,
    reportable_rows,
)
from caseline.operators.rules import WEEKLY_RULES, RuleSet, window_filter
from caseline.operators.summary import column_widths, notice_message, table_extent
from caseline.schemas import REPORT_COLUMNS, REPORT_CURSORS, REPORT_HEADERS
from caseline.sources.sinks import CSV_OPTIONS, report_sink
from caseline.sources.tables import CaseTables, read_table
from caseline.sources.whole import replace_folder
from caseline.session import checkpointed

# Largest lookup table (rows) the jobs broadcast; larger ones join by shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000

LOADED_CASE = ("case_id", "case_number", "case_ts", "title", "loaded_at")


class CursorHistory:
    """An append-only cursor history: optional base files plus a log folder of appended rows."""

    def __init__(self, spark: SparkSession, log_path: str, base_path: str | None = None):
        self.spark = spark
        self.log_path = log_path
        self.base_path = base_path

    def read(self) -> DataFrame:
        parts = []
        if self.base_path:
            parts.append(read_table(self.spark, self.base_path, "report_cursors"))
        try:
            log = self.spark.read.schema(REPORT_CURSORS).parquet(self.log_path)
            log.schema  # the path is resolved here; a missing log is an empty history
            parts.append(log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        if not parts:
            return self.spark.createDataFrame([], REPORT_CURSORS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        rows.select(*REPORT_CURSORS.fieldNames()).coalesce(1).write.mode("append").parquet(self.log_path)


def write_parts(rows: DataFrame, path: str, *by: str) -> None:
    """Write a Parquet table in folders of ``by``, replacing only the folders that get rows."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


@dataclass(frozen=True)
class RunResult:
    feed: str
    date_from: dt.date
    date_to: dt.date
    rows: int
    latest_date: dt.date | None
    report_path: str | None


RUN_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("latest_date", T.DateType()),
    ]
)


def run_row(spark: SparkSession, result: RunResult, run_date: dt.date) -> DataFrame:
    """The one-row outcome of a run: window, counts, week, report name and next cursor."""
    base = spark.createDataFrame(
        [(result.feed, result.date_from, result.date_to, result.rows, result.latest_date)], RUN_SCHEMA
    )
    r = F.lit(run_date)
    return base.select(
        "feed",
        "date_from",
        "date_to",
        "rows",
        "latest_date",
        F.weekofyear(r).alias("week"),
        report_name(r).alias("report_name"),
        F.coalesce(F.col("latest_date"), F.col("date_from")).alias("next_cursor"),
    )


def weekly_report_run(
    spark: SparkSession,
    tables: CaseTables,
    history: CursorHistory,
    out_root: str,
    feed: str,
    run_date: dt.date | str,
    run_at: dt.datetime | None = None,
    rules: RuleSet = WEEKLY_RULES,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """One weekly run for a feed; returns its one-row outcome.

    Order of effects: the cursor is read and checked (an unreadable one raises before
    anything is written); the report is computed once and checkpointed (stage
    ``report_staged``); a non-empty report
    is written to its window folder (replacing an earlier write of that window), then its
    column widths and table extent beside it; only then is (feed, next cursor, run_at)
    appended to the history. An empty report writes nothing. A failed write raises before
    the cursor moves, so rerunning repeats the same window.
    """
    run_date = as_date(run_date)
    run_at = run_at or dt.datetime.combine(run_date, dt.time(6, 0))
    stage = on_stage or (lambda name: None)
    date_from = feed_cursor(history.read(), feed)
    date_to = last_sunday_of(run_date)
    report = new_cases_report(tables.cases, tables.info, tables.fields, date_from, date_to, rules)
    staged = checkpointed(report)
    stats = staged.agg(F.count(F.lit(1)).alias("n"), F.max("case_date").alias("latest")).first()
    rows, latest = int(stats["n"]), stats["latest"]
    stage("report_staged")
    path = None
    if rows > 0:
        path = report_sink(staged, out_root, date_from, date_to)
        stage("report_written")
        for name, table in (("column_widths", column_widths(staged)), ("table_extent", table_extent(staged))):
            replace_folder(spark, f"{path}_{name}", table.coalesce(1).write.mode("overwrite").parquet)
        stage("side_outputs_written")
        cursor_row = spark.createDataFrame([(feed, latest.isoformat(), run_at)], REPORT_CURSORS)
        history.append(cursor_row)
        stage("cursor_appended")
    result = RunResult(feed, date_from, date_to, rows, latest, path)
    return run_row(spark, result, run_date)


def _day_range(start: dt.date, end: dt.date):
    d = start
    while d <= end:
        yield d
        d += dt.timedelta(days=1)


def _lookup(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A driver-built lookup table, broadcast only when its row count is under the limit."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= BROADCAST_ROW_LIMIT else df


def multi_feed_report(
    spark: SparkSession,
    tables: CaseTables,
    cursors: DataFrame,
    run_date: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Reports of every feed from its own current cursor to the last Sunday, in one pass.

    Returns (rows, rejected). rows: feed and the five report columns. rejected: feeds whose
    current cursor is unreadable, with the raw text. The report is computed once from the
    earliest cursor; because report groups never span dates, each feed's rows are the
    shared rows dated on or after its cursor, assigned through a (feed, day) calendar.
    """
    date_to = last_sunday_of(as_date(run_date))
    current = current_cursors(cursors).collect()
    rejected = [(r["feed"], r["cursor_text"]) for r in current if not r["readable"]]
    starts = {r["feed"]: r["cursor_date"] for r in current if r["readable"] and r["cursor_date"] <= date_to}
    rejected_df = spark.createDataFrame(rejected, "feed string, cursor_text string")
    out_schema = "feed string, case_number string, case_date date, case_type string, address string, title string"
    if not starts:
        return spark.createDataFrame([], out_schema), rejected_df
    earliest = min(starts.values())
    shared = new_cases_report(tables.cases, tables.info, tables.fields, earliest, date_to, rules, ordered=False)
    calendar = [(feed, d) for feed, start in sorted(starts.items()) for d in _day_range(start, date_to)]
    days = _lookup(spark, calendar, T.StructType(
        [T.StructField("feed", T.StringType()), T.StructField("case_date", T.DateType())]
    ))
    rows = shared.join(days, "case_date", "inner").select("feed", *REPORT_COLUMNS)
    return rows, rejected_df


def advance_cursors(
    spark: SparkSession,
    tables: CaseTables,
    cursors: DataFrame,
    run_date: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """Each readable feed's cursor after a run: the latest reported date, or unchanged.

    Columns: feed, old_cursor, new_cursor, moved.
    """
    rows, _ = multi_feed_report(spark, tables, cursors, run_date, rules)
    latest = rows.groupBy("feed").agg(F.max("case_date").alias("_latest"))
    readable = current_cursors(cursors).where("readable").select("feed", F.col("cursor_date").alias("old_cursor"))
    joined = readable.join(latest, "feed", "left")
    new = F.coalesce(F.col("_latest"), F.col("old_cursor"))
    return joined.select("feed", "old_cursor", new.alias("new_cursor"), (new > F.col("old_cursor")).alias("moved"))


def run_summary(
    spark: SparkSession,
    tables: CaseTables,
    cursors: DataFrame,
    run_date: dt.date | str,
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """The run's notice per feed with new rows: count, latest date, current week, message."""
    rows, _ = multi_feed_report(spark, tables, cursors, run_date, rules)
    week = F.weekofyear(F.lit(as_date(run_date)))
    return (
        rows.groupBy("feed")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("case_date").alias("latest_date"))
        .select("feed", "rows", "latest_date", week.alias("week"))
        .withColumn("message", notice_message(F.col("rows"), F.col("week")))
    )


def catch_up_runs(
    spark: SparkSession,
    tables: CaseTables,
    start_cursor: dt.date | str,
    first_run: dt.date | str,
    runs: int,
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """A sequence of weekly runs, each from the cursor the previous one left, in one pass.

    Run k happens on first_run + 7k days and reports [cursor_in, last Sunday]. Its cursor
    out is the latest date it reports, so it depends only on which days hold reportable
    rows: the per-day availability (at most one row per day of the span) is the only thing
    collected, the cursors follow from it on the driver, and the report rows of all runs
    come from one shared plan joined to a (run, day) calendar. On a window's last day only
    rows at exactly 00:00 count, so that day is de-duplicated separately.

    Columns: run_date, cursor_in, and the five report columns.
    """
    start = as_date(start_cursor)
    first = as_date(first_run)
    run_dates = [first + dt.timedelta(days=7 * k) for k in range(runs)]
    ends = [last_sunday_of(r) for r in run_dates]
    out_schema = "run_date date, cursor_in date, case_number string, case_date date, case_type string, address string, title string"
    if not runs or ends[-1] < start:
        return spark.createDataFrame([], out_schema)
    midnight_flag = F.col("case_ts") == F.col("case_ts").cast("date").cast("timestamp_ntz")
    rows = reportable_rows(
        tables.cases, tables.info, tables.fields, window_filter(tables.cases, start, ends[-1]), rules
    ).select(*report_columns(), midnight_flag.alias("_at_midnight"))
    days = {
        r["case_date"]: r["_midnight"]
        for r in rows.groupBy("case_date").agg(F.bool_or("_at_midnight").alias("_midnight")).collect()
    }
    cursor = start
    full_days, end_days = [], []
    for run_date, end in zip(run_dates, ends):
        if end < cursor:
            continue
        covered = [d for d in days if cursor <= d < end] + ([end] if days.get(end) else [])
        full_days += [(run_date, cursor, d) for d in _day_range(cursor, end - dt.timedelta(days=1))]
        end_days.append((run_date, cursor, end))
        if covered:
            cursor = max(covered)
    cal_schema = T.StructType(
        [
            T.StructField("run_date", T.DateType()),
            T.StructField("cursor_in", T.DateType()),
            T.StructField("case_date", T.DateType()),
        ]
    )
    whole = distinct_rows(rows.drop("_at_midnight"))
    last_day = distinct_rows(rows.where("_at_midnight").drop("_at_midnight"))
    a = whole.join(_lookup(spark, full_days, cal_schema), "case_date", "inner")
    b = last_day.join(_lookup(spark, end_days, cal_schema), "case_date", "inner")
    cols = ["run_date", "cursor_in", *REPORT_COLUMNS]
    return a.select(*cols).unionByName(b.select(*cols))


def rereported_rows(catch_up: DataFrame) -> DataFrame:
    """Report rows published by two or more runs: times, first and last run date."""
    return (
        catch_up.groupBy(*REPORT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
        .where(F.col("times") >= 2)
    )


def weekly_backfill(tables: CaseTables, rules: RuleSet = WEEKLY_RULES) -> DataFrame:
    """The report every Monday run would publish over the whole history, in one plan.

    Each reportable row goes to the run whose window first covers it; rows are then
    de-duplicated within each run. Columns: run_date and the five report columns.
    """
    rows = reportable_rows(tables.cases, tables.info, tables.fields, F.col("case_ts").isNotNull(), rules)
    labelled = rows.select(reporting_run_date("case_ts").alias("run_date"), *report_columns())
    return distinct_rows(labelled, by=("run_date",))


def write_backfill(backfill: DataFrame, out_root: str) -> str:
    """Write one report folder per run date (run_date=yyyy-MM-dd), replacing earlier writes."""
    # Range partitioning keeps each task's rows to a few neighbouring run dates (few files),
    # while a run date with very many rows still spreads over several tasks.
    spread = backfill.repartitionByRange("run_date", "case_date", "case_number")
    spread.write.mode("overwrite").partitionBy("run_date").parquet(out_root)
    return out_root


def weekly_case_counts(backfill: DataFrame) -> DataFrame:
    """Per run date with rows: report rows, latest case date, and the week its name states."""
    return backfill.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("case_date").alias("latest_date")
    ).withColumn("week", F.weekofyear(F.date_sub("run_date", 7)))


def report_as_of(
    tables: CaseTables,
    date_from: dt.date | str,
    date_to: dt.date | str,
    as_of: dt.datetime,
    rules: RuleSet = WEEKLY_RULES,
    ordered: bool = True,
) -> DataFrame:
    """The window's report as a run at ``as_of`` saw it: only case rows loaded by then."""
    loaded = tables.cases.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return new_cases_report(loaded, tables.info, tables.fields, date_from, date_to, rules, ordered=ordered)


def report_revisions(
    tables: CaseTables,
    date_from: dt.date | str,
    date_to: dt.date | str,
    t1: dt.datetime,
    t2: dt.datetime,
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """Rows added to and removed from a window's report between load moments t1 and t2.

    Both reports come from one join and one aggregate.
    """
    early, late = (F.col("loaded_at") <= F.lit(t).cast("timestamp_ntz") for t in (t1, t2))
    in_window = window_filter(tables.cases, date_from, date_to) & (early | late)
    rows = reportable_rows(tables.cases, tables.info, tables.fields, in_window, rules, case_columns=LOADED_CASE)
    groups = distinct_rows_at(rows.select("loaded_at", *report_columns()), {"removed": early, "added": late})
    changes = F.array(*[F.struct(F.lit(c).alias("change"), F.col(c).alias("row")) for c in ("added", "removed")])
    changed = groups.where(~F.col("removed").eqNullSafe(F.col("added"))).select(F.inline(changes))
    return changed.where("row IS NOT NULL").select("change", "row.*")


__all__ = [
    "CursorHistory",
    "advance_cursors",
    "catch_up_runs",
    "multi_feed_report",
    "report_as_of",
    "report_revisions",
    "rereported_rows",
    "run_summary",
    "weekly_backfill",
    "weekly_case_counts",
    "weekly_report_run",
    "all_feeds_run",
]


def all_feeds_run(
    spark: SparkSession,
    tables: CaseTables,
    history: CursorHistory,
    out_root: str,
    run_date: dt.date | str,
    run_at: dt.datetime | None = None,
    rules: RuleSet = WEEKLY_RULES,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """One scheduled run for every feed, published in one distributed write.

    Every feed with a readable cursor reports from its cursor to the last Sunday before
    ``run_date`` (shared plan, see ``multi_feed_report``). The rows are checkpointed once;
    then, in order: all reports are written as CSV under
    ``<out_root>/reports/feed=<feed>/window=<from>_<to>/`` (dynamic partition overwrite, so
    a rerun replaces only its own feed-and-window folders); the column widths, table extents
    and notices are written beside them, also per feed and window; feeds with unreadable
    cursors are listed in ``rejected_feeds`` per run date; and only then is one cursor row appended per feed that
    reported rows. Returns one row per reporting feed, like ``weekly_report_run``.
    """
    run_date = as_date(run_date)
    run_at = run_at or dt.datetime.combine(run_date, dt.time(6, 0))
    stage = on_stage or (lambda name: None)
    cursors = history.read()
    rows, rejected = multi_feed_report(spark, tables, cursors, run_date, rules)
    date_to = last_sunday_of(run_date)
    starts = [(r["feed"], r["cursor_date"]) for r in current_cursors(cursors).where("readable").collect()]
    start_table = _lookup(spark, starts, T.StructType(
        [T.StructField("feed", T.StringType()), T.StructField("date_from", T.DateType())]
    ))
    staged = checkpointed(rows.join(start_table, "feed"))
    window = F.concat_ws("_", F.date_format("date_from", "yyyy-MM-dd"), F.lit(date_to.isoformat()))
    published = staged.select(
        "feed", window.alias("window"),
        *[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADERS)],
    ).repartitionByRange("feed", "window", "Sagsdato")
    writer = published.write.mode("overwrite").partitionBy("feed", "window").option(
        "partitionOverwriteMode", "dynamic"
    )
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(f"{out_root}/reports")
    stage("reports_written")

    starts_of = start_table.select("feed", window.alias("window"))
    for name, profile in (("column_widths", column_widths), ("table_extent", table_extent)):
        write_parts(profile(staged, by=("feed",)).join(starts_of, "feed"), f"{out_root}/{name}", "feed", "window")
    week = F.weekofyear(F.lit(run_date))
    summary = checkpointed(staged.groupBy("feed", "date_from").agg(
        F.count(F.lit(1)).alias("rows"), F.max("case_date").alias("latest_date")
    ))
    notices = summary.select("feed", window.alias("window"), "rows", "latest_date", week.alias("week"),
                             notice_message(F.col("rows"), week).alias("message"))
    write_parts(notices, f"{out_root}/notices", "feed", "window")
    write_parts(rejected.withColumn("run_date", F.lit(run_date)), f"{out_root}/rejected_feeds", "run_date")
    stage("side_outputs_written")

    history.append(summary.select(
        "feed", F.date_format("latest_date", "yyyy-MM-dd").alias("cursor"),
        F.lit(run_at).cast("timestamp_ntz").alias("set_at"),
    ))
    stage("cursors_appended")
    r = F.lit(run_date)
    return summary.select(
        "feed", "date_from", F.lit(date_to).alias("date_to"), "rows", "latest_date",
        F.weekofyear(r).alias("week"), report_name(r).alias("report_name"),
        F.col("latest_date").alias("next_cursor"),
    )


def scheduled_runs(
    spark: SparkSession,
    tables: CaseTables,
    start_cursor: dt.date | str,
    first_run: dt.date | str,
    runs: int,
    run_time: str = "06:00",
    rules: RuleSet = WEEKLY_RULES,
) -> DataFrame:
    """Weekly runs as the schedule produced them: each sees only rows loaded by its run time.

    Like ``catch_up_runs``, but run k (on first_run + 7k days at ``run_time``) reports only
    case rows whose loaded_at is at or before that moment, so rows that arrive late appear
    in a later run. The cursor chain follows from one per-day summary (the earliest load
    time of a reportable row per day, and of a reportable row at exactly 00:00), collected
    to the driver and bounded by the days of the span; report rows come from one shared
    plan joined to a (run, day) calendar, filtered by each run's load moment, and are
    de-duplicated per run. Columns: run_date, cursor_in, and the five report columns.
    """
    hours, minutes = (int(p) for p in run_time.split(":"))
    start = as_date(start_cursor)
    first = as_date(first_run)
    run_dates = [first + dt.timedelta(days=7 * k) for k in range(runs)]
    ends = [last_sunday_of(r) for r in run_dates]
    moments = [dt.datetime.combine(r, dt.time(hours, minutes)) for r in run_dates]
    out_schema = "run_date date, cursor_in date, case_number string, case_date date, case_type string, address string, title string"
    if not runs or ends[-1] < start:
        return spark.createDataFrame([], out_schema)
    midnight_flag = F.col("case_ts") == F.col("case_ts").cast("date").cast("timestamp_ntz")
    rows = reportable_rows(
        tables.cases, tables.info, tables.fields, window_filter(tables.cases, start, ends[-1]), rules,
        case_columns=("case_id", "case_number", "case_ts", "title", "loaded_at"),
    ).select(*report_columns(), "loaded_at", midnight_flag.alias("_at_midnight"))
    per_day = rows.groupBy("case_date").agg(
        F.min("loaded_at").alias("_first"),
        F.min(F.when(F.col("_at_midnight"), F.col("loaded_at"))).alias("_first_midnight"),
    ).collect()
    first_full = {r["case_date"]: r["_first"] for r in per_day}
    first_midnight = {r["case_date"]: r["_first_midnight"] for r in per_day if r["_first_midnight"] is not None}

    cursor = start
    calendar = []
    for run_date, end, moment in zip(run_dates, ends, moments):
        if end < cursor:
            continue
        covered = [d for d, t in first_full.items() if cursor <= d < end and t <= moment]
        if end in first_midnight and first_midnight[end] <= moment:
            covered.append(end)
        calendar += [(run_date, cursor, d, moment, False) for d in _day_range(cursor, end - dt.timedelta(days=1))]
        calendar.append((run_date, cursor, end, moment, True))
        if covered:
            cursor = max(covered)
    cal = _lookup(spark, calendar, T.StructType(
        [
            T.StructField("run_date", T.DateType()),
            T.StructField("cursor_in", T.DateType()),
            T.StructField("case_date", T.DateType()),
            T.StructField("_seen_at", T.TimestampNTZType()),
            T.StructField("_window_end", T.BooleanType()),
        ]
    ))
    seen = rows.join(cal, "case_date", "inner").where(
        (F.col("loaded_at") <= F.col("_seen_at")) & (~F.col("_window_end") | F.col("_at_midnight"))
    )
    per_run = distinct_rows(seen.select("run_date", "cursor_in", *REPORT_COLUMNS), by=("run_date", "cursor_in"))
    return per_run.select("run_date", "cursor_in", *REPORT_COLUMNS)


def report_window_overlap(scheduled: DataFrame, first_run: dt.date | str) -> DataFrame:
    """Rows a run publishes on its cursor day, and why: repeated or newly arrived.

    For each run after ``first_run``, its report rows dated on its cursor day are either
    'repeated' (the run a week earlier published the same row) or 'late' (that run did not:
    the row reached the extract after it ran, or it replaced the published form of its
    group). Columns: run_date, previous_run, reason and the five report columns.
    """
    first = as_date(first_run)
    cursor_day = scheduled.where(
        (F.col("case_date") == F.col("cursor_in")) & (F.col("run_date") > F.lit(first))
    ).withColumn("previous_run", F.date_sub("run_date", 7))
    before = scheduled.select(
        F.col("run_date").alias("_prev_run"), *[F.col(c).alias(f"_prev_{c}") for c in REPORT_COLUMNS]
    ).withColumn("_published", F.lit(True))
    condition = F.col("previous_run") == F.col("_prev_run")
    for c in REPORT_COLUMNS:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    matched = cursor_day.join(before, condition, "left")
    reason = F.when(F.col("_published"), F.lit("repeated")).otherwise(F.lit("late"))
    return matched.select("run_date", "previous_run", reason.alias("reason"), *REPORT_COLUMNS)


def missed_by_run(tables: CaseTables, run_time: str = "06:00", rules: RuleSet = WEEKLY_RULES) -> DataFrame:
    """Per Monday run, the report rows it could not publish: they reached the extract later.

    Each case row belongs to exactly one run, so whether the run could see it depends on the row
    alone. The whole-history backfill and what the runs saw come from one join and one
    aggregate. Missed are late arrivals, and groups whose published form a late, smaller row
    would have replaced. Columns: run_date and the five report columns.
    """
    rows = reportable_rows(tables.cases, tables.info, tables.fields, F.col("case_ts").isNotNull(), rules, case_columns=LOADED_CASE)
    seen = F.col("loaded_at") <= run_moment(F.col("run_date"), run_time)
    labelled = rows.select("loaded_at", reporting_run_date("case_ts").alias("run_date"), *report_columns())
    groups = distinct_rows_at(labelled, {"complete": F.lit(True), "published": seen}, by=("run_date",))
    return groups.where(~F.col("complete").eqNullSafe(F.col("published"))).select("run_date", "complete.*")


def run_moment(run_date: Column, run_time: str) -> Column:
    """When the run of a date happens: that day at ``run_time``."""
    hours, minutes = (int(p) for p in run_time.split(":"))
    return run_date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), F.lit(0))


def published_reports_replay(cases: DataFrame, deliveries: DataFrame, fields: DataFrame, run_time: str = "06:00",
                             rules: RuleSet = WEEKLY_RULES) -> DataFrame:
    """Every Monday's report as its run saw it, and whether each row still stands.

    A run sees the case rows loaded by its time, and each case's latest details delivered by then.
    A delivery holds from its own load time until the case's next one, so case rows meet details
    by that interval, once for all runs. A row stands if the run's report would still have it, up
    to letter case and trailing spaces, with all case rows and the latest details.

    Columns: run_date, the five report columns and stands.
    """
    by_time = Window.partitionBy("case_id").orderBy("loaded_at")
    following = Window.partitionBy("case_id").orderBy("version").rangeBetween(1, 1)
    details = deliveries.withColumn("version", F.dense_rank().over(by_time)).select(
        "case_id", "case_type", "address", F.col("loaded_at").alias("delivered_at"), F.min("loaded_at").over(following).alias("replaced_at"))
    rows = reportable_rows(cases, details, fields, F.col("case_ts").isNotNull(), rules, case_columns=LOADED_CASE,
                           info_columns=("case_id", "case_type", "address", "delivered_at", "replaced_at"))
    labelled = rows.select("loaded_at", "delivered_at", "replaced_at", reporting_run_date("case_ts").alias("run_date"), *report_columns())
    moment = run_moment(F.col("run_date"), run_time)
    latest = F.col("replaced_at").isNull()
    seen = (F.greatest("loaded_at", "delivered_at") <= moment) & (latest | (F.col("replaced_at") > moment))
    groups = distinct_rows_at(labelled.where(latest | seen), {"published": seen, "now": latest}, by=("run_date",))
    return groups.where("published IS NOT NULL").select("run_date", "published.*", F.col("now").isNotNull().alias("stands"))
