"""The report cursor: its history, its current value per feed, and its audit.

Each feed keeps a cursor, the latest case date it has reported. The history is append-only
(feed, cursor text, set_at); the current cursor is the feed's most recently written row.
The cursor table is small and fixed in size (one row per feed per run), so its current
values are the only table the jobs collect to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseline.functions.dates import as_date, coerce_timestamp, last_sunday_of
from caseline.operators.rules import window_filter


class UnreadableCursor(ValueError):
    """A feed's stored cursor is missing or is not an ISO date."""


def with_readable(cursors: DataFrame) -> DataFrame:
    """Add cursor_ts (as coerce_timestamp reads it), cursor_date and readable."""
    ts = coerce_timestamp("cursor")
    return cursors.withColumn("cursor_ts", ts).withColumn(
        "cursor_date", F.col("cursor_ts").cast("date")
    ).withColumn("readable", F.col("cursor_ts").isNotNull())


def current_cursors(cursors: DataFrame) -> DataFrame:
    """One row per feed: the row with the greatest set_at.

    Among rows tied on set_at a readable one wins, then the later date, then the greater
    text. Earlier rows never matter, so a value that moved back is taken as written.
    Columns: feed, set_at, cursor_text, cursor_date, readable.
    """
    best = F.max(
        F.struct(
            F.col("set_at"),
            F.col("readable"),
            F.col("cursor_date"),
            F.col("cursor").alias("cursor_text"),
        )
    ).alias("_best")
    return (
        with_readable(cursors)
        .groupBy("feed")
        .agg(best)
        .select("feed", "_best.set_at", "_best.cursor_text", "_best.cursor_date", "_best.readable")
    )


def feed_cursor(cursors: DataFrame, feed: str) -> dt.date:
    """The current cursor date of one feed; raises if the feed is unknown or unreadable."""
    rows = current_cursors(cursors.where(F.col("feed") == feed)).collect()
    if not rows:
        raise UnreadableCursor(f"feed {feed!r} has no stored cursor")
    row = rows[0]
    if not row["readable"]:
        raise UnreadableCursor(f"feed {feed!r} has an unreadable cursor {row['cursor_text']!r}")
    return row["cursor_date"]


def since_cursor(cases: DataFrame, cursors: DataFrame, feed: str, run_date: dt.date | str) -> DataFrame:
    """Case rows a feed's next run must consider: its cursor date through the last Sunday.

    The cursor is the feed's current one; an unknown feed or an unreadable cursor raises.
    Rows on the cursor date itself are included, even if an earlier run reported them.
    Columns: case_id, case_ts, date_from, date_to.
    """
    date_from = feed_cursor(cursors, feed)
    date_to = last_sunday_of(as_date(run_date))
    return cases.where(window_filter(cases, date_from, date_to)).select(
        "case_id", "case_ts", F.lit(date_from).alias("date_from"), F.lit(date_to).alias("date_to")
    )


def cursor_audit(cursors: DataFrame) -> DataFrame:
    """Stored cursor rows a run could not use or that break the expected history.

    problem is the first that applies of: 'unreadable'; 'repeated' (second and later copies
    of an identical row); 'tie' (another row of the feed has the same set_at and a different
    value); 'moved back' (its date is before the latest readable date written earlier).
    Columns: feed, set_at, cursor, problem.
    """
    rows = with_readable(cursors)
    copies = Window.partitionBy("feed", "cursor", "set_at").orderBy("set_at")
    same_time = Window.partitionBy("feed", "set_at")
    rows = rows.withColumn("_copy", F.row_number().over(copies)).withColumn(
        "_values",
        F.size(F.collect_set(F.coalesce(F.concat(F.lit("v"), F.col("cursor")), F.lit("null"))).over(same_time)),
    )
    # Latest readable date among rows of the feed with a strictly smaller set_at: first per
    # (feed, set_at), then a running max over the earlier set_at values.
    per_time = rows.groupBy("feed", "set_at").agg(F.max("cursor_date").alias("_day_max"))
    earlier = Window.partitionBy("feed").orderBy("set_at").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("_before", F.max("_day_max").over(earlier)).drop("_day_max")
    rows = rows.join(per_time, ["feed", "set_at"], "left")
    problem = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("_copy") > 1, "repeated")
        .when(F.col("_values") > 1, "tie")
        .when(F.col("cursor_date") < F.col("_before"), "moved back")
    )
    return rows.select("feed", "set_at", "cursor", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def feed_coverage_gaps(cursors: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Weekly runs that left no usable cursor, with the window each should have reported.

    A feed covers a week (Monday to Monday) when it wrote a readable cursor in it. Listed are
    the uncovered weeks after a feed's first covered one and before ``run_date``, a Monday;
    cursors written from that day on are ignored. date_from is the cursor the missed run
    would have found (null if unreadable), date_to the Sunday before it, and resumed_run the
    Monday of the feed's next covered week, null while the gap is open.
    """
    end = F.lit(as_date(run_date))
    latest = F.max(F.struct("set_at", "readable", "cursor_date")).alias("latest")
    written = (
        with_readable(cursors)
        .where(F.col("set_at") < end.cast("timestamp_ntz"))
        .groupBy("feed", F.trunc(F.col("set_at").cast("date"), "week").alias("missed_run"))
        .agg(latest, F.bool_or("readable").alias("covered"))
    )
    weeks = written.where("covered").groupBy("feed").agg(F.min("missed_run").alias("first")).select(
        "feed", F.explode(F.sequence("first", F.date_sub(end, 7), F.expr("INTERVAL 7 DAYS"))).alias("missed_run")
    )
    by_week = Window.partitionBy("feed").orderBy("missed_run")
    before = by_week.rowsBetween(Window.unboundedPreceding, -1)
    after = by_week.rowsBetween(1, Window.unboundedFollowing)
    return (
        weeks.join(written, ["feed", "missed_run"], "left")
        .select(
            "feed",
            "missed_run",
            F.last("latest", ignorenulls=True).over(before)["cursor_date"].alias("date_from"),
            F.date_sub("missed_run", 1).alias("date_to"),
            F.first(F.when(F.col("covered"), F.col("missed_run")), ignorenulls=True).over(after).alias("resumed_run"),
            "covered",
        )
        .where(~F.coalesce("covered", F.lit(False)))
        .drop("covered")
    )


def upsert_cursors(current: DataFrame, moved: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Merge moved feeds (feed, new_cursor) into a one-row-per-feed cursor table.

    Moved feeds get the new date as yyyy-MM-dd text, set_at = run_at and readable true;
    every other feed keeps its row. Applying the same update twice gives the same table.
    """
    updates = moved.select(
        "feed",
        F.lit(run_at).cast("timestamp_ntz").alias("_set_at"),
        F.date_format("new_cursor", "yyyy-MM-dd").alias("_text"),
        F.col("new_cursor").alias("_date"),
    )
    merged = current.join(updates, "feed", "left")
    hit = F.col("_date").isNotNull()
    return merged.select(
        "feed",
        F.when(hit, F.col("_set_at")).otherwise(F.col("set_at")).alias("set_at"),
        F.when(hit, F.col("_text")).otherwise(F.col("cursor_text")).alias("cursor_text"),
        F.when(hit, F.col("_date")).otherwise(F.col("cursor_date")).alias("cursor_date"),
        F.when(hit, F.lit(True)).otherwise(F.col("readable")).alias("readable"),
    )
