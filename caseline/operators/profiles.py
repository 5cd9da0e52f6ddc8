"""Profiles of the case extracts: frequencies, load delays, address activity.

Every profile is a grouped aggregate that combines on the map side before its shuffle, so
a hot key (a bulk case, a busy address) is collapsed per input split instead of landing
whole on one task. Distinct counts group by (key, case_id) first for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseline.functions.dates import reporting_run_date
from caseline.functions.text import address_key, match_key

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _count_with_cases(df: DataFrame, keys: list) -> DataFrame:
    """rows and distinct cases per key, aggregated in two map-side-combined steps."""
    per_case = df.groupBy(*keys, "case_id").agg(F.count(F.lit(1)).alias("_rows"))
    out_keys = [F.col(c) for c in per_case.columns if c not in ("case_id", "_rows")]
    return per_case.groupBy(*out_keys).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("cases")
    )


def cases_per_address(info: DataFrame) -> DataFrame:
    """Distinct cases and rows per loose address key (NFC, case-folded, spaces normalized).

    Null addresses and empty keys are skipped. Columns: address_key, cases, rows.
    """
    keyed = info.select("case_id", address_key("address").alias("address_key")).where(
        F.col("address_key").isNotNull() & (F.col("address_key") != "")
    )
    return _count_with_cases(keyed, ["address_key"]).select("address_key", "cases", "rows")


def case_type_profile(info: DataFrame) -> DataFrame:
    """Rows and distinct cases per case type as printed, ignoring case.

    type_key = lower(trim(case_type)); null forms its own group; tabs and Unicode form kept.
    """
    keyed = info.select("case_id", F.lower(F.trim("case_type")).alias("type_key"))
    return _count_with_cases(keyed, ["type_key"]).select("type_key", "rows", "cases")


def field_value_profile(fields: DataFrame) -> DataFrame:
    """Rows and distinct cases per (field_name, folded field_value); nulls form groups."""
    keyed = fields.select("case_id", "field_name", match_key("field_value").alias("value_key"))
    return _count_with_cases(keyed, ["field_name", "value_key"]).select(
        "field_name", "value_key", "rows", "cases"
    )


def lag_micros(cases: DataFrame) -> F.Column:
    """loaded_at minus case_ts in microseconds (negative when loaded before the case time)."""
    return F.timestamp_diff("MICROSECOND", F.col("case_ts"), F.col("loaded_at"))


def load_lag_by_month(cases: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per month of case_ts: rows, rows loaded more than ``late_after_days`` late, max lag.

    Columns: month (first day), rows, late_rows, max_lag_hours.
    """
    lag = lag_micros(cases)
    return (
        cases.where(F.col("case_ts").isNotNull())
        .select(F.trunc(F.col("case_ts").cast("date"), "month").alias("month"), lag.alias("_lag"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > late_after_days * MICROS_PER_DAY, True)).alias("late_rows"),
            (F.max("_lag") / F.lit(MICROS_PER_HOUR)).cast("double").alias("max_lag_hours"),
        )
    )


def approx_load_lag_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of load lag in hours, per month.

    ``percentile_approx`` keeps a bounded sketch per month; with the default accuracy the
    rank error is at most 1/10000 of the month's rows.
    """
    lag_hours = (lag_micros(cases) / F.lit(MICROS_PER_HOUR)).cast("double")
    q = F.percentile_approx(lag_hours, [0.5, 0.9, 0.99], accuracy)
    return (
        cases.where(F.col("case_ts").isNotNull())
        .groupBy(F.trunc(F.col("case_ts").cast("date"), "month").alias("month"))
        .agg(q.alias("_q"))
        .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def address_activity(cases: DataFrame, info: DataFrame) -> DataFrame:
    """Pairs of dated case rows and detail rows, as (year, address_key, case_id)."""
    dated = cases.where(F.col("case_ts").isNotNull()).select("case_id", F.year("case_ts").alias("year"))
    keyed = info.select("case_id", address_key("address").alias("address_key")).where(
        F.col("address_key").isNotNull() & (F.col("address_key") != "")
    )
    return dated.join(keyed, "case_id", "inner")


def approx_distinct_addresses(cases: DataFrame, info: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct address keys with case activity per year (HyperLogLog++)."""
    return address_activity(cases, info).groupBy("year").agg(
        F.approx_count_distinct("address_key", rsd).cast("double").alias("distinct_addresses")
    )


def busiest_addresses(cases: DataFrame, info: DataFrame, top: int = 10, spread: int = 64) -> DataFrame:
    """Per year, the ``top`` address keys with the most distinct cases.

    Ranked by cases descending, ties by address_key ascending. The ranking first keeps the
    top rows within ``spread`` hash buckets of each year, in parallel, and only then ranks
    the at most ``top * spread`` survivors of a year together, so no task sorts a whole
    year's addresses.
    """
    counts = (
        address_activity(cases, info)
        .select("year", "address_key", "case_id")
        .distinct()
        .groupBy("year", "address_key")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    order = [F.col("cases").desc(), F.col("address_key").asc()]
    bucket = F.pmod(F.xxhash64("address_key"), F.lit(spread))
    local = Window.partitionBy("year", "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= top)
    )
    overall = Window.partitionBy("year").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(overall).cast("int"))
        .where(F.col("rank") <= top)
        .select("year", "rank", "address_key", "cases")
    )


def reporting_run_dates(cases: DataFrame) -> DataFrame:
    """Each dated case row with the Monday run whose window first covers it."""
    return cases.where(F.col("case_ts").isNotNull()).select(
        "case_id", "case_ts", reporting_run_date("case_ts").alias("run_date")
    )


def late_rows(cases: DataFrame, run_time: str = "06:00") -> DataFrame:
    """Case rows loaded after the Monday run that should have reported them had run.

    due = run_date at ``run_time``; days_late = whole days from due to loaded_at.
    Columns: case_id, case_ts, loaded_at, run_date, days_late.
    """
    hours, minutes = (int(p) for p in run_time.split(":"))
    offset = F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), F.lit(0))
    labelled = cases.where(F.col("case_ts").isNotNull()).withColumn(
        "run_date", reporting_run_date("case_ts")
    )
    due = F.col("run_date").cast("timestamp_ntz") + offset
    return labelled.where(F.col("loaded_at") > due).select(
        "case_id",
        "case_ts",
        "loaded_at",
        "run_date",
        F.floor(F.timestamp_diff("MICROSECOND", due, F.col("loaded_at")) / F.lit(MICROS_PER_DAY))
        .cast("int")
        .alias("days_late"),
    )


# Address problems, in the order they are tested; each detail row counts under the first.
ADDRESS_PROBLEMS = [
    ("missing", lambda a: a.isNull()),
    ("blank", lambda a: F.trim(a) == ""),
    ("decomposed letters", lambda a: a.rlike(r"\p{M}")),
    ("repeated spaces", lambda a: a.contains("  ")),
    ("outer spaces", lambda a: a != F.trim(a)),
    ("upper case", lambda a: (a == F.upper(a)) & a.rlike(r"\p{L}")),
    ("no postcode", lambda a: ~a.rlike(r", \d{4} \S")),
    ("too long", lambda a: F.length(a) > 200),
]


def address_shape_audit(cases: DataFrame, info: DataFrame) -> DataFrame:
    """Detail rows whose address lacks the usual shape 'street number, postcode town'.

    Each detail row of a dated case counts once, under the first problem that applies
    (missing, blank, decomposed letters, repeated spaces, outer spaces, upper case, no
    postcode, too long); well-shaped addresses are not listed. One row per month of
    registration and problem: rows and distinct cases. One grouped aggregate, combined
    on the map side.
    """
    dated = cases.where(F.col("case_ts").isNotNull()).select(
        "case_id", F.trunc(F.col("case_ts").cast("date"), "month").alias("month")
    ).distinct()
    address = F.col("address")
    problem = None
    for name, test in ADDRESS_PROBLEMS:
        problem = F.when(test(address), name) if problem is None else problem.when(test(address), name)
    flagged = info.join(dated, "case_id", "inner").select("case_id", "month", problem.alias("problem"))
    return _count_with_cases(flagged.where(F.col("problem").isNotNull()), ["month", "problem"]).select(
        "month", "problem", "rows", "cases"
    )
