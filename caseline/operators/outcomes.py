"""What became of each case, and how its details changed between deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseline.functions.dates import reporting_run_date
from caseline.operators.rules import WEEKLY_RULES, RuleSet, case_rules, field_allowed, info_rules, passes

PASSED = 99


def _first_failing(predicates: dict[int, Column]) -> Column:
    """The lowest-numbered rule that is false or unknown, ``PASSED`` if there is none."""
    return F.array_min(F.array(*[F.when(passes(p), PASSED).otherwise(number) for number, p in predicates.items()]))


def case_outcomes(cases: DataFrame, info: DataFrame, fields: DataFrame, rules: RuleSet = WEEKLY_RULES) -> DataFrame:
    """One row per case id: case_id, outcome, first_run, rule.

    ``reported``: some combination of its case, detail and field rows passes every rule, and
    first_run is the earliest Monday run that covers one; ``no date``: no case row has a time;
    ``no details``: it has no detail row; ``excluded``: rule is the furthest rule at which a
    combination fails.

    Case, detail and field rows are combined freely, so the furthest first failure of all
    combinations is the least of the three tables' furthest ones. Each table is reduced to one
    row per case before the joins, and no combination is formed.
    """
    run = F.when(F.col("case_ts").isNotNull(), reporting_run_date("case_ts"))
    case = cases.select("case_id", run.alias("run"), _first_failing(case_rules(rules)).alias("fails"))
    case = case.groupBy("case_id").agg(
        F.max(F.when(F.col("run").isNotNull(), F.col("fails"))).alias("case_fails"),
        F.min(F.when(F.col("fails") == PASSED, F.col("run"))).alias("run"),
    )
    details = info.groupBy("case_id").agg(F.max(_first_failing(info_rules(rules))).alias("info_fails"))
    values = fields.groupBy("case_id").agg(F.max(_first_failing({3: field_allowed(rules)})).alias("field_fails"))
    fails = F.least("case_fails", "info_fails", F.coalesce("field_fails", F.lit(PASSED)))
    outcome = (
        F.when(F.col("case_fails").isNull(), "no date")
        .when(F.col("info_fails").isNull(), "no details")
        .when(fails == PASSED, "reported")
        .otherwise("excluded")
    )
    return case.join(details, "case_id", "left").join(values, "case_id", "left").withColumn("outcome", outcome).select(
        "case_id", "outcome",
        F.when(F.col("outcome") == "reported", F.col("run")).alias("first_run"),
        F.when(F.col("outcome") == "excluded", fails).alias("rule"),
    )


def detail_changes(deliveries: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Detail rows that a case has at only one of two moments: case_id, change, case_type, address.

    A case's details at a moment are the distinct rows of its latest delivery up to then.
    change is ``removed``, ``added``, or ``new`` where the case had no delivery before. Texts
    compare exactly and nulls equal nulls; repeated rows change nothing.
    """
    loaded = F.col("loaded_at")
    early = loaded <= F.lit(before).cast("timestamp_ntz")
    known = deliveries.where(loaded <= F.lit(after).cast("timestamp_ntz"))
    latest = known.groupBy("case_id").agg(F.max(F.when(early, loaded)).alias("first"), F.max(loaded).alias("last"))
    held = known.join(latest, "case_id").where((loaded == F.col("last")) | (loaded == F.col("first")))
    pairs = held.groupBy("case_id", "case_type", "address").agg(
        F.coalesce(F.bool_or(loaded == F.col("first")), F.lit(False)).alias("was"),
        F.bool_or(loaded == F.col("last")).alias("is"),
        F.max("first").isNull().alias("unknown"),
    )
    change = F.when(F.col("was"), "removed").when(F.col("unknown"), "new").otherwise("added")
    return pairs.where(F.col("was") != F.col("is")).select("case_id", change.alias("change"), "case_type", "address")
