"""The new-cases report kept current with Structured Streaming.

The case extract is read as a file stream in file order; details and custom fields are
static tables, reduced once (details filtered by the detail rules, fields to the set of
cases they block) and checkpointed so every micro-batch joins the same small inputs
instead of recomputing them. Each kept row goes to its Monday run and is emitted once:
de-duplication state lives in the state store (RocksDB when configured), keyed by the
report's grouping, and the file sink's commit log makes output exactly-once across
restarts. Unlike the batch cursor, nothing is reported twice, and rows that arrive late
still appear under their own run date.

With static details, a case row that arrives before its detail rows is not matched (they are
fixed when the query starts); restart the query to pick up new details, or read the details as a
stream too (``stream_cases_and_details``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseline.functions.dates import reporting_run_date
from caseline.functions.text import match_key
from caseline.operators.joins import field_filter_flags
from caseline.operators.profiles import late_rows
from caseline.operators.report import TEXT_COLUMNS, report_columns
from caseline.operators.summary import notice_message
from caseline.operators.rules import WEEKLY_RULES, RuleSet, all_pass, case_rules, info_rules
from caseline.schemas import CASES, DETAIL_DELIVERIES, REPORT_COLUMNS, TABLES
from caseline.session import checkpointed
from caseline.sources.tables import is_file
from caseline.sources.whole import finish_replacement, replace_folder


def case_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_bytes_per_trigger: int = 64 * 1024**3, name: str = "cases") -> DataFrame:
    """An extract (the cases by default) as a stream of files, oldest first, with its declared schema.

    A micro-batch takes as many files as fit ``max_bytes_per_trigger``, one at least.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false").option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int = 64 * 1024**3, name: str = "cases") -> DataFrame:
    """Stream the extract ``name`` at ``path``, a folder of files or a single file."""
    folder, file_glob = path, None
    if is_file(spark, path):
        folder, file_glob = path.rstrip("/").rsplit("/", 1)
    return case_stream(spark, folder, file_glob, max_bytes_per_trigger, name)


def _run(query_df: DataFrame, out_path: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        query_df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start(out_path)
    )


def reportable_stream(stream: DataFrame, info: DataFrame, fields: DataFrame,
                      rules: RuleSet = WEEKLY_RULES) -> DataFrame:
    """Streamed case rows joined to details, filtered by every rule but the window.

    Streamed details are joined as they arrive; the join's state keeps both sides for good, as
    either may come first by any time.

    Output: run_date, the five report columns and the grouping keys.
    """
    details = info.where(all_pass(info_rules(rules).values())).select("case_id", "case_type", "address")
    blocked = field_filter_flags(fields, rules).where(~F.col("allowed")).select("case_id")
    details = details if details.isStreaming else checkpointed(details)
    blocked = checkpointed(blocked)
    kept = (
        stream.where(F.col("case_ts").isNotNull() & all_pass(case_rules(rules).values()))
        .join(details, "case_id", "inner")
        .join(blocked, "case_id", "left_anti")
    )
    cleaned = kept.select(reporting_run_date("case_ts").alias("run_date"), *report_columns())
    return cleaned.select("*", *[match_key(c).alias(f"_key_{c}") for c in TEXT_COLUMNS])


def _dedup_keys() -> list[str]:
    return ["run_date", "case_date", *[f"_key_{c}" for c in TEXT_COLUMNS]]


def _distinct_report_rows(rows: DataFrame) -> DataFrame:
    """Drop repeats of report groups across micro-batches and restarts.

    The state keeps every group ever seen, so a row arriving however late is recognized.
    """
    return rows.dropDuplicates(_dedup_keys())


def incremental_stream(stream: DataFrame, info: DataFrame, fields: DataFrame, out_path: str,
                       checkpoint: str, rules: RuleSet = WEEKLY_RULES) -> StreamingQuery:
    """Append each new report row once, under its Monday run, to a Parquet table.

    A group's representative is its first row to arrive. Start with a one-shot trigger:
    it processes all files available and stops; rerun it to process new files.
    """
    rows = _distinct_report_rows(reportable_stream(stream, info, fields, rules))
    return _run(rows.select("run_date", *REPORT_COLUMNS), out_path, checkpoint)


def stream_cases_and_details(cases: DataFrame, deliveries: DataFrame, fields: DataFrame, out_path: str,
                             checkpoint: str, rules: RuleSet = WEEKLY_RULES) -> StreamingQuery:
    """Append each report row once, under its Monday run, when both the case and its details are there.

    Both extracts are streams, and either side may arrive first. A case meets every version of its
    details, replaced ones too, so the groups reported don't depend on the order of arrival.
    """
    return incremental_stream(cases, deliveries, fields, out_path, checkpoint, rules)


def stream_current_details(deliveries: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the table at ``table_path`` at each case's latest delivery: its distinct rows of greatest loaded_at.

    Each micro-batch is merged with the table into a new one, which then replaces it as a whole, so
    readers find a complete table after every batch. Merging the same rows again changes nothing:
    a batch that is repeated after a stop, and deliveries in any order, give the same table. A
    batch rewrites the whole table; let it hold a night's deliveries, not single ones.
    """
    newest = Window.partitionBy("case_id").orderBy(F.desc("loaded_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*DETAIL_DELIVERIES.fieldNames())
        if finish_replacement(spark, table_path):
            rows = rows.unionByName(spark.read.schema(DETAIL_DELIVERIES).parquet(table_path))
        current = rows.distinct().withColumn("_age", F.rank().over(newest)).where("_age = 1").drop("_age")
        replace_folder(spark, table_path, current.write.mode("overwrite").parquet)

    return (
        deliveries.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _replace_counts(counts: DataFrame, path: str) -> None:
    """Write a table of one row per run date as one file.

    The rows are shuffled to the writing task, so each state partition is counted in a task of its
    own. ``coalesce(1)`` would count them all in the writing task.
    """
    counts.repartition(1).write.mode("overwrite").parquet(path)


def stream_weekly_counts(stream: DataFrame, info: DataFrame, fields: DataFrame, out_path: str,
                         checkpoint: str, rules: RuleSet = WEEKLY_RULES) -> StreamingQuery:
    """Running count of distinct report rows per Monday run.

    Each micro-batch rewrites the complete count table (one row per run date, so bounded
    by the number of weeks); a restart continues from the checkpointed state.
    """
    rows = _distinct_report_rows(reportable_stream(stream, info, fields, rules))
    counts = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _replace_counts(batch, out_path)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def stream_notices(stream: DataFrame, info: DataFrame, fields: DataFrame, out_path: str,
                   checkpoint: str, rules: RuleSet = WEEKLY_RULES) -> StreamingQuery:
    """The run notice per Monday run, kept current as case rows stream in.

    Same counts as ``stream_weekly_counts`` (distinct report rows per run date), with the
    ISO week of the run date and the notice text a run would send. Each micro-batch
    rewrites the complete table, one row per run date.
    """
    rows = _distinct_report_rows(reportable_stream(stream, info, fields, rules))
    counts = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        week = F.weekofyear("run_date")
        message = notice_message(F.col("rows"), week).alias("message")
        _replace_counts(batch.select("run_date", "rows", week.alias("week"), message), out_path)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def stream_dedup_cases(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each case id once: its least-loaded_at row, however late a repeat arrives.

    A streaming aggregate keeps, per case id, the least row by loaded_at (ties broken by the
    other columns) and the micro-batch times at which the id was first and last seen. The
    batch time is fixed per micro-batch and kept in the offset log, so a replayed batch
    sees the same value. Each batch's updated ids whose first and last sighting are this
    batch are new, and only those are written, into a folder per batch id that a replay
    overwrites. Later batches only bring later loads of a file-ordered extract, so the
    first emitted row is the least one. Read the output with the case columns selected
    (the per-batch folders add a ``batch`` partition column).
    """
    columns = [f.name for f in CASES.fields]
    payload = [c for c in columns if c not in ("case_id", "loaded_at")]
    state = stream.withColumn("_seen", F.current_timestamp()).groupBy("case_id").agg(
        F.min(F.struct("loaded_at", *payload)).alias("_least"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        rows = new.select("case_id", *[F.col(f"_least.{c}").alias(c) for c in payload + ["loaded_at"]])
        rows.select(*columns).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def stream_late_rows(stream: DataFrame, out_path: str, checkpoint: str, run_time: str = "06:00") -> StreamingQuery:
    """Flag case rows, as they arrive, that were loaded after their Monday run had run."""
    return _run(late_rows(stream, run_time), out_path, checkpoint)
