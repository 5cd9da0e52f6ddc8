"""Streaming jobs: exactly-once output across restarts, equal to the batch results."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseline.functions.text import match_key
from caseline.operators.profiles import late_rows
from caseline.operators.report import TEXT_COLUMNS
from caseline.plans.weekly import weekly_backfill, weekly_case_counts
from caseline.sources.tables import load_case_tables
from caseline.streaming import reports as ST


def _split_extract(spark, sf_dir, folder, parts=3):
    """Write the case extract as ``parts`` files in load order, oldest file first."""
    cases = spark.read.parquet(f"{sf_dir}/cases.parquet").toPandas().sort_values("loaded_at", kind="stable")
    os.makedirs(folder)
    size = -(-len(cases) // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}.parquet"
        cases.iloc[i * size:(i + 1) * size].to_parquet(path, index=False, coerce_timestamps="us")
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _stage(dst_folder, names):
    os.makedirs(dst_folder, exist_ok=True)
    for name in names:
        target = f"{dst_folder}/{os.path.basename(name)}"
        with open(name, "rb") as fin, open(target, "wb") as fout:
            fout.write(fin.read())
        st = os.stat(name)
        os.utime(target, (st.st_mtime, st.st_mtime))


def _keys(df):
    return Counter(
        tuple(str(v) for v in r)
        for r in df.select("run_date", "case_date", *[match_key(c).alias(c) for c in TEXT_COLUMNS]).collect()
    )


def test_incremental_stream_restart(spark, sf0001, scratch):
    parts = _split_extract(spark, sf0001, f"{scratch}/all")
    live = f"{scratch}/live"
    tables = load_case_tables(spark, sf0001)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _stage(live, parts[:2])
    ST.incremental_stream(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    _stage(live, parts[2:])
    ST.incremental_stream(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    ST.incremental_stream(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    result = spark.read.parquet(out)
    keys = _keys(result)
    assert first > 0 and max(keys.values()) == 1
    assert keys == _keys(weekly_backfill(tables))


def test_stream_weekly_counts(spark, sf0001, scratch):
    parts = _split_extract(spark, sf0001, f"{scratch}/all")
    live = f"{scratch}/live"
    tables = load_case_tables(spark, sf0001)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _stage(live, parts[:1])
    ST.stream_weekly_counts(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    _stage(live, parts[1:])
    ST.stream_weekly_counts(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    got = {r["run_date"]: r["rows"] for r in spark.read.parquet(out).collect()}
    want = {r["run_date"]: r["rows"] for r in weekly_case_counts(weekly_backfill(tables)).collect()}
    assert got == want


def test_stream_dedup_cases(spark, sf0001, scratch):
    parts = _split_extract(spark, sf0001, f"{scratch}/all")
    live = f"{scratch}/live"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # Made-up re-delivery: the first file's rows arrive again, a year later, in a last file.
    extra = f"{scratch}/all/part-9.parquet"
    late = spark.read.parquet(parts[0]).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 365 DAYS"))
    late.toPandas().to_parquet(extra, index=False, coerce_timestamps="us")
    _stage(live, parts[:2])
    ST.stream_dedup_cases(ST.case_stream(spark, live), out, ckpt).awaitTermination()
    _stage(live, parts[2:] + [extra])
    ST.stream_dedup_cases(ST.case_stream(spark, live), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    cases = spark.read.parquet(f"{sf0001}/cases.parquet")
    assert got.count() == got.select("case_id").distinct().count() == cases.select("case_id").distinct().count()
    least = cases.groupBy("case_id").agg(F.min("loaded_at").alias("least"))
    assert got.join(least, "case_id").where(F.col("loaded_at") != F.col("least")).count() == 0


def test_stream_late_rows(spark, sf0001, scratch):
    parts = _split_extract(spark, sf0001, f"{scratch}/all")
    live = f"{scratch}/live"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _stage(live, parts)
    ST.stream_late_rows(ST.case_stream(spark, live), out, ckpt).awaitTermination()
    ST.stream_late_rows(ST.case_stream(spark, live), out, ckpt).awaitTermination()
    got = Counter(tuple(map(str, r)) for r in spark.read.parquet(out).collect())
    want = Counter(tuple(map(str, r)) for r in late_rows(spark.read.parquet(f"{sf0001}/cases.parquet")).collect())
    assert got == want


def test_stream_notices_restart(spark, sf0001, scratch):
    parts = _split_extract(spark, sf0001, f"{scratch}/all")
    live = f"{scratch}/live"
    tables = load_case_tables(spark, sf0001)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _stage(live, parts[:2])
    ST.stream_notices(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    _stage(live, parts[2:])
    ST.stream_notices(ST.case_stream(spark, live), tables.info, tables.fields, out, ckpt).awaitTermination()
    got = {r["run_date"]: (r["rows"], r["message"]) for r in spark.read.parquet(out).collect()}
    counts = weekly_case_counts(weekly_backfill(tables)).collect()
    want = {
        r["run_date"]: (r["rows"], f"der er: {r['rows']} nye sager i uge: {r['run_date'].isocalendar()[1]}")
        for r in counts
    }
    assert got == want


@pytest.mark.parametrize("start", [ST.stream_notices, ST.stream_weekly_counts])
def test_each_state_partition_is_counted_in_its_own_task(spark, sf0001, scratch, start):
    tables = load_case_tables(spark, sf0001)
    _stage(f"{scratch}/live", _split_extract(spark, sf0001, f"{scratch}/all", 1))
    query = start(ST.case_stream(spark, f"{scratch}/live"), tables.info, tables.fields, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    tracker, partitions = spark.sparkContext.statusTracker(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [tracker.getStageInfo(s).numTasks for s in sorted(stages)]
    # Distinct rows, their counts by run date, and the table's single file.
    assert tasks[-3:] == [partitions, partitions, 1]
