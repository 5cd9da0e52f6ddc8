"""Reports for many feeds whose exclusion lists are data, not literals.

A rule table holds (feed, rule, position, value) rows; ``rule`` names a ``RuleSet`` field
(for example ``excluded_codes`` or ``title_terms``) and ``position`` orders list values
(it matters only for ``title_fragments``). Each feed's lists are gathered into one row of
arrays, and that row travels with the feed's candidate rows through a broadcast join on
the feed: the table has one row per feed, so its size is bounded by the number of feeds.
The rules are then evaluated with built-in array functions (``array_contains``,
``exists``, ``like`` on a per-feed pattern), so rule changes need no code change and no
Python runs per row. A rule a feed does not list excludes nothing. The rule table is
counted first; it is broadcast only below ``RULE_ROWS_LIMIT`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseline.functions.dates import as_date, last_sunday_of
from caseline.functions.text import match_key
from caseline.operators.cursors import current_cursors
from caseline.operators.report import distinct_rows, report_columns
from caseline.operators.rules import RuleSet, window_filter
from caseline.schemas import REPORT_COLUMNS
from caseline.sources.tables import CaseTables

RULE_TABLE = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

LIST_RULES = ("excluded_codes", "excluded_field_values", "excluded_case_types", "title_terms", "title_fragments")
SINGLE_RULES = ("excluded_type_prefix", "excluded_title", "excluded_title_pattern")

# Largest number of rows a driver-built or rule-derived lookup table may hold and still be
# broadcast; larger ones join by shuffle.
CALENDAR_LIMIT = 2_000_000
RULE_ROWS_LIMIT = 1_000_000


def rule_rows(feed: str, rules: RuleSet) -> list[tuple]:
    """A ``RuleSet`` written as rule-table rows for one feed."""
    rows = []
    for name in LIST_RULES:
        rows += [(feed, name, i, v) for i, v in enumerate(getattr(rules, name))]
    for name in SINGLE_RULES:
        rows.append((feed, name, 0, getattr(rules, name)))
    return rows


def _like_escape(c: Column) -> Column:
    return F.regexp_replace(c, r"([\\%_])", r"\\$1")


def feed_rule_arrays(rule_table: DataFrame) -> DataFrame:
    """One row per feed: folded lists, lower-cased terms and patterns as columns."""
    ordered = rule_table.groupBy("feed", "rule").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"]).alias("v")
    )
    wide = ordered.groupBy("feed").pivot("rule", list(LIST_RULES + SINGLE_RULES)).agg(F.first("v"))
    empty = F.array().cast("array<string>")

    def folded(name: str) -> Column:
        return F.transform(F.coalesce(F.col(name), empty), lambda v: match_key(v))

    def lowered(name: str) -> Column:
        return F.transform(F.coalesce(F.col(name), empty), lambda v: F.lower(v))

    def single(name: str) -> Column:
        return F.lower(F.element_at(F.col(name), 1))

    fragments = lowered("title_fragments")
    pattern = F.when(
        F.size(fragments) > 0,
        F.concat(F.lit("%"), F.array_join(F.transform(fragments, _like_escape), "%"), F.lit("%")),
    )
    return wide.select(
        "feed",
        folded("excluded_codes").alias("r_codes"),
        folded("excluded_field_values").alias("r_field_values"),
        folded("excluded_case_types").alias("r_case_types"),
        lowered("title_terms").alias("r_terms"),
        pattern.alias("r_fragments"),
        single("excluded_type_prefix").alias("r_prefix"),
        single("excluded_title").alias("r_title"),
        single("excluded_title_pattern").alias("r_pattern"),
    )


def _feed_rules_pass() -> Column:
    title = F.lower(F.col("title"))
    trimmed = F.lower(F.trim(F.col("title")))
    case_type = F.lower(F.col("case_type"))
    checks = [
        (F.size("r_codes") == 0) | ~F.array_contains(F.col("r_codes"), match_key("class_code")),
        (F.size("r_case_types") == 0) | ~F.array_contains(F.col("r_case_types"), match_key("case_type")),
        F.when(F.col("r_prefix").isNull(), True).otherwise(~F.startswith(case_type, F.col("r_prefix"))),
        F.when(F.col("r_title").isNull(), True).otherwise(trimmed != F.col("r_title")),
        F.when(F.col("r_fragments").isNull(), True).otherwise(~F.call_function("like", title, F.col("r_fragments"))),
        ~F.exists(F.col("r_terms"), lambda t: title.contains(t)),
        F.when(F.col("r_pattern").isNull(), True).otherwise(~F.call_function("like", trimmed, F.col("r_pattern"))),
        F.col("address").isNotNull(),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def feed_rule_sets(
    spark: SparkSession,
    tables: CaseTables,
    cursors: DataFrame,
    rule_table: DataFrame,
    run_date: dt.date | str,
) -> DataFrame:
    """Every feed's report, from its own cursor to the last Sunday, under its own rules.

    Feeds are those of the cursor table with a readable cursor on or before the window end
    and at least one rule row. Columns: feed and the five report columns.
    """
    date_to = last_sunday_of(as_date(run_date))
    rule_count = rule_table.count()
    small_rules = rule_count <= RULE_ROWS_LIMIT

    def bounded(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small_rules else df

    ruled = {r["feed"] for r in rule_table.select("feed").distinct().collect()}
    current = current_cursors(cursors).collect()
    starts = {
        r["feed"]: r["cursor_date"]
        for r in current
        if r["readable"] and r["cursor_date"] <= date_to and r["feed"] in ruled
    }
    out_schema = "feed string, case_number string, case_date date, case_type string, address string, title string"
    if not starts:
        return spark.createDataFrame([], out_schema)

    calendar = []
    for feed, start in sorted(starts.items()):
        day = start
        while day <= date_to:
            calendar.append((feed, day))
            day += dt.timedelta(days=1)
    days = spark.createDataFrame(calendar, "feed string, _day date")
    if len(calendar) <= CALENDAR_LIMIT:
        days = F.broadcast(days)
    arrays = bounded(feed_rule_arrays(rule_table.where(F.col("feed").isin(list(starts)))))

    cases = tables.cases.where(window_filter(tables.cases, min(starts.values()), date_to)).select(
        "case_id", "case_number", "case_ts", "class_code", "title"
    )
    pairs = cases.join(tables.info.select("case_id", "case_type", "address"), "case_id", "inner")
    per_feed = pairs.join(days, F.col("_day") == F.col("case_ts").cast("date"), "inner").join(arrays, "feed")
    kept = per_feed.where(_feed_rules_pass())

    blocked, null_only = _blocked_by_fields(
        tables.fields, rule_table.where(F.col("feed").isin(list(starts))), broadcast_rules=small_rules
    )
    no_value = (kept["case_id"] == null_only["case_id"]) & (F.size(kept["r_field_values"]) > 0)
    rows = kept.join(null_only, no_value, "left_anti").join(blocked, ["feed", "case_id"], "left_anti")
    return distinct_rows(rows.select("feed", *report_columns()), by=("feed",)).select("feed", *REPORT_COLUMNS)


def _blocked_by_fields(fields: DataFrame, rule_table: DataFrame,
                       broadcast_rules: bool = True) -> tuple[DataFrame, DataFrame]:
    """Cases the custom-field rule drops: (feed, case_id) pairs, and case ids for all feeds.

    A (feed, case) pair is blocked when the case has field rows and none is allowed by the
    feed.

    Field values are first reduced to distinct (case, folded value) pairs, which collapses
    the bulk case map-side. A case is allowed by a feed when it has a non-null value outside
    the feed's excluded list: it is blocked when its non-null values number no more than
    its values the feed excludes (an equi-join of values to the small excluded-value table).
    Cases with only null values are blocked for every feed that excludes any value, so they
    are returned as a separate list of case ids.
    """
    values = fields.select("case_id", match_key("field_value").alias("value_key")).distinct()
    per_case = values.groupBy("case_id").agg(F.count("value_key").alias("_values"))
    excluded = (
        rule_table.where(F.col("rule") == "excluded_field_values")
        .select("feed", match_key("value").alias("value_key"))
        .distinct()
    )
    hits = values.join(F.broadcast(excluded) if broadcast_rules else excluded, "value_key").groupBy("feed", "case_id").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    all_excluded = hits.join(per_case, "case_id").where(F.col("_hits") >= F.col("_values")).select("feed", "case_id")
    null_only = per_case.where(F.col("_values") == 0).select("case_id")
    return all_excluded, null_only
