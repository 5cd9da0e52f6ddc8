"""Runnable jobs: each reads the extracts from a folder and returns its result DataFrame.

Every job takes the Spark session and the folder holding cases, case_info, case_fields and
report_cursors (one Parquet dataset each), reads them with their declared schemas, and
returns a lazy DataFrame unless it has outputs to publish, in which case it writes them
(under ``out_root``, or a fresh folder below the cluster's checkpoint folder) and returns
what it published. Parameters default to the weekly report's usual values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseline.functions import dates as D
from caseline.functions import text as X
from caseline.operators import cursors as C
from caseline.operators import joins as J
from caseline.operators import outcomes as O
from caseline.operators import profiles as P
from caseline.operators import quality as Q
from caseline.operators import report as R
from caseline.operators import rules as RU
from caseline.operators import summary as S
from caseline.plans import weekly as W
from caseline.schemas import CASES, TABLES
from caseline.session import checkpointed, stored, work_folder
from caseline.sources import sinks
from caseline.sources.jdbc import window_tables
from caseline.sources.stored_sql import parameterized_query as run_stored_sql
from caseline.sources.tables import load_case_tables, load_cursors, table_path
from caseline.sources.whole import replace_folder
from caseline.streaming import reports as streams
from caseline.sources.tables import table_scan as read_declared

DEFAULT_FROM = dt.date(2024, 1, 8)
DEFAULT_TO = dt.date(2024, 12, 29)
WEEK_TO = dt.date(2024, 1, 14)
DEFAULT_FEED = "byggesager_ugeliste"
DEFAULT_RUN = dt.date(2027, 1, 4)


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "cases")


def _info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "case_info")


def _distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = _cases(spark, tables_dir)
    return cases.where(F.col("case_ts").isNotNull()).select(D.to_calendar_date("case_ts").alias("case_date")).distinct()


# The report and its parts ---------------------------------------------------------------


def new_cases_report(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """The weekly report's rows for a window, ordered by case date."""
    t = load_case_tables(spark, tables_dir)
    return R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to)


def apply_rules(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Every passing case x detail x field combination of the window, repeats kept."""
    t = load_case_tables(spark, tables_dir)
    return R.apply_rules(t.cases, t.info, t.fields, date_from, date_to)


def project_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case-detail pair cleaned into the five report columns (no rules, no dedup)."""
    return R.project_report(_cases(spark, tables_dir), _info(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cleaned case-detail rows, one per group equal under the report's comparison."""
    projected = R.project_report(_cases(spark, tables_dir), _info(spark, tables_dir))
    return R.distinct_rows(projected.drop("case_id"))


def order_report(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """The report numbered in its published order (position 1..n by case date)."""
    t = load_case_tables(spark, tables_dir)
    report = R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to, ordered=False)
    return R.number_rows(R.order_report(report))


def join_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row with each detail row; cases without details flagged has_info false."""
    return J.join_details(_cases(spark, tables_dir), _info(spark, tables_dir))


def join_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row with each custom field row, skew-safe; has_field false without any."""
    return J.join_fields(_cases(spark, tables_dir), read_declared(spark, tables_dir, "case_fields"))


def field_filter_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case with custom fields: field_rows and whether any row allows the case."""
    return J.field_filter_flags(read_declared(spark, tables_dir, "case_fields"))


def row_count(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Report rows per case date for a window."""
    t = load_case_tables(spark, tables_dir)
    return S.row_count(R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to, ordered=False))


def latest_date(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """The window report's latest case date and row count (one row)."""
    t = load_case_tables(spark, tables_dir)
    return S.latest_date(R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to, ordered=False))


def column_widths(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Display width of each report column, as the published sheet sizes it."""
    t = load_case_tables(spark, tables_dir)
    return S.column_widths(R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to, ordered=False))


def table_extent(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Rows, columns, headers and spreadsheet cell range of the window's report."""
    t = load_case_tables(spark, tables_dir)
    return S.table_extent(R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to, ordered=False))


# Single rules as row marks --------------------------------------------------------------


def date_range(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=WEEK_TO) -> DataFrame:
    """Each case row marked by whether its time lies in the inclusive window."""
    return _cases(spark, tables_dir).select(
        "case_id", "case_ts", RU.date_range("case_ts", date_from, date_to).alias("passes")
    )


def exclude_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row marked by whether its code is outside the excluded codes."""
    return _cases(spark, tables_dir).select(
        "case_id", "class_code", RU.exclude_codes("class_code", RU.WEEKLY_RULES.excluded_codes).alias("passes")
    )


def allowed_or_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case-to-field pairing marked by the custom-field rule."""
    return J.field_pairs(_cases(spark, tables_dir), read_declared(spark, tables_dir, "case_fields"))


def exclude_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail row marked by whether its case type is outside the excluded types."""
    return _info(spark, tables_dir).select(
        "case_id", "case_type",
        RU.exclude_values("case_type", RU.WEEKLY_RULES.excluded_case_types).alias("passes"),
    )


def exclude_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail row marked by whether its case type lacks the referral prefix."""
    return _info(spark, tables_dir).select(
        "case_id", "case_type",
        RU.exclude_prefix("case_type", RU.WEEKLY_RULES.excluded_type_prefix).alias("passes"),
    )


def exclude_trimmed_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row marked by whether its trimmed title differs from the excluded title."""
    return _cases(spark, tables_dir).select(
        "case_id", "title", RU.exclude_trimmed_equal("title", RU.WEEKLY_RULES.excluded_title).alias("passes")
    )


def exclude_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row marked by whether its title lacks the two ordered fragments."""
    return _cases(spark, tables_dir).select(
        "case_id", "title", RU.exclude_fragments("title", RU.WEEKLY_RULES.title_fragments).alias("passes")
    )


def exclude_containing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row marked by whether its title contains none of the excluded terms."""
    return _cases(spark, tables_dir).select(
        "case_id", "title", RU.exclude_containing("title", RU.WEEKLY_RULES.title_terms).alias("passes")
    )


def exclude_trimmed_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row marked by whether its trimmed title misses the excluded pattern."""
    return _cases(spark, tables_dir).select(
        "case_id", "title",
        RU.exclude_trimmed_like("title", RU.WEEKLY_RULES.excluded_title_pattern).alias("passes"),
    )


def require_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail row marked by whether it has an address (empty counts as present)."""
    return _info(spark, tables_dir).select("case_id", "address", RU.require_present("address").alias("passes"))


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's comparison keys of each detail row's case type and address."""
    return _info(spark, tables_dir).select(
        "case_id", "case_type", X.match_key("case_type").alias("type_key"), X.match_key("address").alias("address_key")
    )


# Text and calendar columns ----------------------------------------------------------------


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case numbers and titles with U+0020 stripped from both ends."""
    return _cases(spark, tables_dir).select(
        "case_id", X.trim_text("case_number").alias("case_number"), X.trim_text("title").alias("title")
    )


def default_if_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with null read as the empty string."""
    return _info(spark, tables_dir).select("case_id", X.default_if_null("address").alias("address"))


def halve_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with each pair of spaces replaced by one, in a single pass."""
    return _info(spark, tables_dir).select("case_id", X.halve_spaces("address").alias("address"))


def to_calendar_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case row's registration date without the time of day."""
    return _cases(spark, tables_dir).select("case_id", "case_ts", D.to_calendar_date("case_ts").alias("case_date"))


def coerce_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cursor texts read as timestamps; unreadable ones become null."""
    return load_cursors(spark, tables_dir).select("feed", "cursor", "set_at", D.coerce_timestamp("cursor").alias("cursor_ts"))


def iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week and week-year of each distinct case date."""
    days = _distinct_dates(spark, tables_dir)
    return days.select("case_date", D.iso_week("case_date").alias("iso_week"), D.iso_year("case_date").alias("iso_year"))


def previous_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct case date with the date seven days earlier and that date's ISO week."""
    days = _distinct_dates(spark, tables_dir)
    prev, week = D.previous_week("case_date")
    return days.select("case_date", prev.alias("prev_date"), week.alias("prev_week"))


def last_sunday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct case date, taken as a run date, with the Sunday ending its window."""
    days = _distinct_dates(spark, tables_dir)
    return days.select("case_date", D.last_sunday("case_date").alias("window_end"))


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct case date in the job's four text forms."""
    days = _distinct_dates(spark, tables_dir)
    return days.select("case_date", *[D.format_date("case_date", s).alias(s) for s in D.DATE_STYLES])


def report_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct case date, taken as a run date, with the name of the report it publishes."""
    days = _distinct_dates(spark, tables_dir)
    return days.select(F.col("case_date").alias("run_date"), D.report_name("case_date").alias("report_name"))


def reporting_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated case row with the Monday run whose window first covers it."""
    return P.reporting_run_dates(_cases(spark, tables_dir))


def case_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case, the first weekly report that lists it, or what keeps it out of all of them."""
    t = load_case_tables(spark, tables_dir)
    return O.case_outcomes(t.cases, t.info, t.fields)


def detail_changes(spark: SparkSession, tables_dir: str, before=dt.datetime(2024, 1, 15, 6),
                   after=dt.datetime(2024, 12, 31)) -> DataFrame:
    """Per case, the detail rows that differ between its deliveries at two moments."""
    return O.detail_changes(read_declared(spark, tables_dir, "detail_deliveries"), before, after)


# Profiles and data checks ---------------------------------------------------------------


def case_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case ids delivered in more than one row, with copies and distinct versions."""
    return Q.case_duplicates(_cases(spark, tables_dir))


def orphan_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case ids with details or fields but no case row."""
    t = load_case_tables(spark, tables_dir)
    return Q.orphan_details(t.cases, t.info, t.fields)


def cases_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cases and rows per loosely compared address."""
    return P.cases_per_address(_info(spark, tables_dir))


def case_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each case type as printed, ignoring case."""
    return P.case_type_profile(_info(spark, tables_dir))


def field_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each custom field name and folded value."""
    return P.field_value_profile(read_declared(spark, tables_dir, "case_fields"))


def load_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delay per month of registration: rows, late rows, longest delay in hours."""
    return P.load_lag_by_month(_cases(spark, tables_dir))


def approx_load_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of load delay per month."""
    return P.approx_load_lag_quantiles(_cases(spark, tables_dir))


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses with case activity per registration year."""
    return P.approx_distinct_addresses(_cases(spark, tables_dir), _info(spark, tables_dir))


def busiest_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration year, the ten addresses with the most distinct cases."""
    return P.busiest_addresses(_cases(spark, tables_dir), _info(spark, tables_dir))


def address_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badly shaped detail addresses per month of registration and problem."""
    return P.address_shape_audit(_cases(spark, tables_dir), _info(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str, run_time: str = "06:00") -> DataFrame:
    """Case rows loaded after the Monday run that should have reported them."""
    return P.late_rows(_cases(spark, tables_dir), run_time)


def rule_drop_counts(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Per rule: joined rows of the window it rejects, and rows it alone rejects."""
    t = load_case_tables(spark, tables_dir)
    return Q.rule_drop_counts(t.cases, t.info, t.fields, date_from, date_to)


def field_rule_audit(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Per excluded custom-field value, the window's cases that this value alone keeps out."""
    t = load_case_tables(spark, tables_dir)
    return Q.field_rule_audit(t.cases, t.info, t.fields, date_from, date_to)


def excluded_rows_audit(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=WEEK_TO) -> DataFrame:
    """Joined rows of the window the report rejects, with the first rule rejecting each."""
    t = load_case_tables(spark, tables_dir)
    return Q.excluded_rows_audit(t.cases, t.info, t.fields, date_from, date_to)


def validate_extracts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split the extracts into clean tables and quarantined rows; returns the quarantine.

    Writes clean cases, case_info and case_fields and the quarantine table under out_root.
    """
    out_root = out_root or work_folder(spark, "validate_extracts")
    t = load_case_tables(spark, tables_dir)
    clean_cases, clean_info, clean_fields, quarantine = Q.validate_extracts(t.cases, t.info, t.fields)
    clean_cases.write.mode("overwrite").parquet(f"{out_root}/cases")
    clean_info.write.mode("overwrite").parquet(f"{out_root}/case_info")
    clean_fields.write.mode("overwrite").parquet(f"{out_root}/case_fields")
    quarantine.write.mode("overwrite").parquet(f"{out_root}/quarantine")
    return spark.read.parquet(f"{out_root}/quarantine")


# Cursors and runs -------------------------------------------------------------------------


def current_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's current stored cursor, read as a date where possible."""
    return C.current_cursors(load_cursors(spark, tables_dir))


def cursor_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cursor rows that are unreadable, repeated, tied or moved back."""
    return C.cursor_audit(load_cursors(spark, tables_dir))


def feed_coverage_gaps(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN) -> DataFrame:
    """Weekly runs per feed that left no usable cursor, so that catch-up runs can be scheduled."""
    return C.feed_coverage_gaps(load_cursors(spark, tables_dir), run_date)


def since_cursor(spark: SparkSession, tables_dir: str, feed: str = DEFAULT_FEED, run_date=DEFAULT_RUN) -> DataFrame:
    """Case rows a feed's next run must consider: cursor date through the last Sunday."""
    return C.since_cursor(_cases(spark, tables_dir), load_cursors(spark, tables_dir), feed, run_date)


def multi_feed_report(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN, out_root: str | None = None) -> DataFrame:
    """Every feed's report from its own cursor; unreadable feeds go to a side table."""
    out_root = out_root or work_folder(spark, "multi_feed_report")
    rows, rejected = W.multi_feed_report(spark, load_case_tables(spark, tables_dir), load_cursors(spark, tables_dir), run_date)
    rejected.write.mode("overwrite").parquet(f"{out_root}/rejected_feeds")
    return rows


def advance_cursor(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN, out_root: str | None = None) -> DataFrame:
    """Each readable feed's cursor after a run; moved feeds get a new history row.

    Cursors are read from the stored history and the log under out_root, so a later run in
    the same out_root continues from this one. Each feed's report is published first, in a
    folder of its feed and window that leaves earlier windows alone; then one cursor row per
    moved feed is appended to the log.
    """
    out_root = out_root or work_folder(spark, "advance_cursor")
    history = W.CursorHistory(spark, f"{out_root}/cursor_log", table_path(tables_dir, "report_cursors"))
    cursors = checkpointed(history.read())
    rows, _ = W.multi_feed_report(spark, load_case_tables(spark, tables_dir), cursors, run_date)
    readable = C.current_cursors(cursors).where("readable").select("feed", F.col("cursor_date").alias("old_cursor"))
    reported = stored(rows.join(readable, "feed"))
    window = F.concat_ws("_", "old_cursor", F.lit(D.last_sunday_of(D.as_date(run_date))))
    W.write_parts(reported.withColumn("window", window).drop("old_cursor"), f"{out_root}/reports", "feed", "window")
    latest = reported.groupBy("feed").agg(F.max("case_date").alias("_latest"))
    new = F.coalesce(F.col("_latest"), F.col("old_cursor"))
    result = checkpointed(readable.join(latest, "feed", "left").select(
        "feed", "old_cursor", new.alias("new_cursor"), (new > F.col("old_cursor")).alias("moved")
    ))
    run_at = dt.datetime.combine(D.as_date(run_date), dt.time(6, 0))
    history.append(result.where("moved").select(
        "feed", F.date_format("new_cursor", "yyyy-MM-dd").alias("cursor"), F.lit(run_at).cast("timestamp_ntz").alias("set_at")
    ))
    return result


def run_summary(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN) -> DataFrame:
    """The run's notice per feed with new rows: count, latest date, week and message."""
    return W.run_summary(spark, load_case_tables(spark, tables_dir), load_cursors(spark, tables_dir), run_date)


def cursor_upsert(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN, run_at: dt.datetime | None = None,
                  out_root: str | None = None) -> DataFrame:
    """Merge a run's moved cursors into the one-row-per-feed cursor table and rewrite it."""
    out_root = out_root or work_folder(spark, "cursor_upsert")
    run_date = D.as_date(run_date)
    run_at = run_at or dt.datetime.combine(run_date, dt.time(6, 0))
    cursors = load_cursors(spark, tables_dir)
    target_path = f"{out_root}/cursor_table"
    C.current_cursors(cursors).write.mode("overwrite").parquet(target_path)
    target = spark.read.parquet(target_path)
    moved = W.advance_cursors(spark, load_case_tables(spark, tables_dir), cursors, run_date).where("moved")
    merged = C.upsert_cursors(target, moved, run_at)
    replace_folder(spark, target_path, merged.coalesce(1).write.mode("overwrite").parquet)
    return spark.read.parquet(target_path)


def weekly_report_run(spark: SparkSession, tables_dir: str, feed: str = DEFAULT_FEED, run_date=DEFAULT_RUN,
                      out_root: str | None = None, on_stage=None) -> DataFrame:
    """One weekly run for a feed: report, publish with profile, then advance the cursor."""
    out_root = out_root or work_folder(spark, "weekly_report_run")
    history = W.CursorHistory(spark, f"{out_root}/cursor_log", table_path(tables_dir, "report_cursors"))
    return W.weekly_report_run(
        spark, load_case_tables(spark, tables_dir), history, f"{out_root}/reports", feed, run_date, on_stage=on_stage
    )


def all_feeds_run(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN, out_root: str | None = None,
                  on_stage=None) -> DataFrame:
    """One scheduled run for every feed: publish all reports, profiles and notices, then
    advance the cursors of the feeds that reported rows."""
    out_root = out_root or work_folder(spark, "all_feeds_run")
    history = W.CursorHistory(spark, f"{out_root}/cursor_log", table_path(tables_dir, "report_cursors"))
    return W.all_feeds_run(spark, load_case_tables(spark, tables_dir), history, out_root, run_date, on_stage=on_stage)


def catch_up_runs(spark: SparkSession, tables_dir: str, start_cursor=DEFAULT_FROM, first_run=dt.date(2024, 1, 15),
                  runs: int = 26) -> DataFrame:
    """A sequence of weekly runs, each from the cursor the previous left."""
    return W.catch_up_runs(spark, load_case_tables(spark, tables_dir), start_cursor, first_run, runs)


def scheduled_runs(spark: SparkSession, tables_dir: str, start_cursor=DEFAULT_FROM, first_run=dt.date(2024, 1, 15),
                   runs: int = 26, run_time: str = "06:00") -> DataFrame:
    """Weekly runs as scheduled, each seeing only the case rows loaded by its run time."""
    return W.scheduled_runs(spark, load_case_tables(spark, tables_dir), start_cursor, first_run, runs, run_time)


def report_window_overlap(spark: SparkSession, tables_dir: str, start_cursor=DEFAULT_FROM,
                          first_run=dt.date(2024, 1, 15), runs: int = 26, run_time: str = "06:00") -> DataFrame:
    """Per scheduled run, its cursor-day rows marked as repeated from the week before or late."""
    scheduled = scheduled_runs(spark, tables_dir, start_cursor, first_run, runs, run_time)
    return W.report_window_overlap(scheduled, first_run)


def rereported_rows(spark: SparkSession, tables_dir: str, start_cursor=DEFAULT_FROM, first_run=dt.date(2024, 1, 15),
                    runs: int = 26) -> DataFrame:
    """Report rows published more than once by a sequence of weekly runs."""
    return W.rereported_rows(catch_up_runs(spark, tables_dir, start_cursor, first_run, runs))


def weekly_backfill(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every Monday run's report over the whole history, one folder per run date."""
    out_root = out_root or work_folder(spark, "weekly_backfill")
    # Checkpointed once: the folders are written from it and it is what the job returns,
    # so the result is not recomputed or re-listed from hundreds of run-date folders.
    backfill = checkpointed(W.weekly_backfill(load_case_tables(spark, tables_dir)))
    W.write_backfill(backfill, out_root)
    return backfill.select("run_date", *R.REPORT_COLUMNS)


def weekly_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows and latest case date of every Monday run over the whole history."""
    return W.weekly_case_counts(W.weekly_backfill(load_case_tables(spark, tables_dir)))


def missed_by_run(spark: SparkSession, tables_dir: str, run_time: str = "06:00") -> DataFrame:
    """Per Monday run, the report rows it missed because they reached the extract later."""
    return W.missed_by_run(load_case_tables(spark, tables_dir), run_time)


def published_reports_replay(spark: SparkSession, tables_dir: str, run_time: str = "06:00") -> DataFrame:
    """Every Monday's report from the cases and details delivered by its run, with rows since overtaken marked."""
    deliveries, fields = (read_declared(spark, tables_dir, name) for name in ("detail_deliveries", "case_fields"))
    return W.published_reports_replay(_cases(spark, tables_dir), deliveries, fields, run_time)


def report_as_of(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=WEEK_TO,
                 as_of: dt.datetime = dt.datetime(2024, 1, 15, 6, 0)) -> DataFrame:
    """A window's report as a run at a past moment saw it."""
    return W.report_as_of(load_case_tables(spark, tables_dir), date_from, date_to, as_of)


def report_revisions(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=WEEK_TO,
                     t1: dt.datetime = dt.datetime(2024, 1, 15, 6, 0),
                     t2: dt.datetime = dt.datetime(2024, 12, 31, 0, 0)) -> DataFrame:
    """Rows a window's report gained and lost between two load moments."""
    return W.report_revisions(load_case_tables(spark, tables_dir), date_from, date_to, t1, t2)


# Sources and sinks ------------------------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str, name: str = "cases") -> DataFrame:
    """A case table read with its declared schema after a schema check."""
    return read_declared(spark, tables_dir, name).select(*TABLES[name].fieldNames())


def database_report(spark: SparkSession, url: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, num_partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The report of a window straight from a database that holds the three case tables."""
    t = window_tables(spark, url, date_from, date_to, num_partitions, properties)
    return R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to)


def parameterized_query(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """The report run as stored SQL with the window bound as DATE parameters."""
    return run_stored_sql(spark, load_case_tables(spark, tables_dir), date_from, date_to)


def report_sink(spark: SparkSession, tables_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                out_root: str | None = None) -> DataFrame:
    """Publish the window's report as a CSV folder and return it read back as text."""
    out_root = out_root or work_folder(spark, "report_sink")
    t = load_case_tables(spark, tables_dir)
    path = sinks.report_sink(R.new_cases_report(t.cases, t.info, t.fields, date_from, date_to), out_root, date_from, date_to)
    return sinks.read_published(spark, path)


# Streaming --------------------------------------------------------------------------------


def _stream_run(spark: SparkSession, tables_dir: str, name: str, start, out_root: str | None, table: str = "cases") -> DataFrame:
    out_root = out_root or work_folder(spark, name)
    stream = streams.table_stream(spark, table_path(tables_dir, table), name=table)
    query = start(stream, f"{out_root}/output", f"{out_root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out_root}/output")


def incremental_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Report rows per Monday run kept current from the streamed case extract (one-shot)."""
    t = load_case_tables(spark, tables_dir)
    return _stream_run(spark, tables_dir, "incremental_stream",
                       lambda s, o, c: streams.incremental_stream(s, t.info, t.fields, o, c), out_root)


def stream_cases_and_details(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Report rows per Monday run from streamed cases and streamed details, whichever comes first."""
    deliveries = streams.table_stream(spark, table_path(tables_dir, "detail_deliveries"), name="detail_deliveries")
    fields = read_declared(spark, tables_dir, "case_fields")
    return _stream_run(spark, tables_dir, "stream_cases_and_details",
                       lambda s, o, c: streams.stream_cases_and_details(s, deliveries, fields, o, c), out_root)


def stream_current_details(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Each case's latest delivered details, kept in a table by the streamed deliveries."""
    return _stream_run(spark, tables_dir, "stream_current_details", streams.stream_current_details, out_root,
                       table="detail_deliveries")


def stream_weekly_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Running distinct report row counts per Monday run from the streamed extract."""
    t = load_case_tables(spark, tables_dir)
    return _stream_run(spark, tables_dir, "stream_weekly_counts",
                       lambda s, o, c: streams.stream_weekly_counts(s, t.info, t.fields, o, c), out_root)


def stream_notices(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The run notice per Monday run (rows, week, message) from the streamed extract."""
    t = load_case_tables(spark, tables_dir)
    return _stream_run(spark, tables_dir, "stream_notices",
                       lambda s, o, c: streams.stream_notices(s, t.info, t.fields, o, c), out_root)


def stream_dedup_cases(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Each case id once, from the streamed extract, as its earliest-loaded row."""
    out = _stream_run(spark, tables_dir, "stream_dedup_cases",
                      lambda s, o, c: streams.stream_dedup_cases(s, o, c), out_root)
    return out.select(*CASES.fieldNames())


def stream_late_rows(spark: SparkSession, tables_dir: str, run_time: str = "06:00", out_root: str | None = None) -> DataFrame:
    """Late case rows flagged as they stream in."""
    return _stream_run(spark, tables_dir, "stream_late_rows",
                       lambda s, o, c: streams.stream_late_rows(s, o, c, run_time), out_root)
