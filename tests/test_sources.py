"""Readers and writers: schema checks, stored SQL, the CSV sink, the JDBC reader."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseline.operators.report import new_cases_report
from caseline.schemas import REPORT
from caseline.sources.sinks import read_published, report_sink
from caseline.sources.stored_sql import parameterized_query
from caseline.sources.tables import SchemaMismatch, load_case_tables, read_table, table_scan
from caseline.sources.whole import finish_replacement, replace_folder

D = dt.date
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _multiset(rows):
    return Counter(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_schema_check_names_table_and_column(spark, sf0001, scratch):
    cases = spark.read.parquet(f"{sf0001}/cases.parquet")
    cases.drop("title").write.parquet(f"{scratch}/missing")
    cases.withColumn("case_ts", F.col("case_ts").cast("string")).write.parquet(f"{scratch}/retyped")
    cases.withColumn("extra", F.lit(1)).select("extra", *cases.columns).write.parquet(f"{scratch}/extra")
    with pytest.raises(SchemaMismatch, match="table cases: column title is missing"):
        read_table(spark, f"{scratch}/missing", "cases")
    with pytest.raises(SchemaMismatch, match="table cases: column case_ts has type string"):
        read_table(spark, f"{scratch}/retyped", "cases")
    extra = read_table(spark, f"{scratch}/extra", "cases")
    assert extra.columns == cases.columns and extra.count() == cases.count()


@pytest.mark.parametrize("good_first", [True, False])
def test_every_file_of_a_folder_is_checked(spark, sf0001, scratch, good_first):
    cases = spark.read.parquet(f"{sf0001}/cases.parquet")
    retyped = cases.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    for n, (bad, problem) in enumerate(((cases.drop("title"), "title is missing"), (retyped, "loaded_at has type timestamp,"))):
        folder = f"{scratch}/mixed{n}"
        for part in (cases, bad) if good_first else (bad, cases):
            part.coalesce(1).write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch, match=f"table cases: column {problem}"):
            read_table(spark, folder, "cases")
    cases.repartition(3).write.parquet(f"{scratch}/good parts")
    assert read_table(spark, f"{scratch}/good parts", "cases").count() == cases.count()


def test_table_scan_keeps_rows(spark, sf0001):
    for name in ("cases", "case_info", "case_fields", "report_cursors"):
        raw = spark.read.parquet(f"{sf0001}/{name}.parquet")
        assert _multiset(table_scan(spark, sf0001, name).collect()) == _multiset(raw.collect())


def test_stored_sql_equals_report(spark, sf001):
    tables = load_case_tables(spark, sf001)
    got = parameterized_query(spark, tables, "2024-01-08", D(2024, 12, 29)).collect()
    want = new_cases_report(tables.cases, tables.info, tables.fields, D(2024, 1, 8), D(2024, 12, 29)).collect()
    assert [r["case_date"] for r in got] == sorted(r["case_date"] for r in got)
    assert _multiset(got) == _multiset(want)


@pytest.mark.parametrize("bad", ["2024-13-01", "2024-01-08' OR '1'='1", "08-01-2024", 20240108])
def test_stored_sql_refuses_bad_dates(spark, sf0001, bad):
    tables = load_case_tables(spark, sf0001)
    with pytest.raises((ValueError, TypeError)):
        parameterized_query(spark, tables, bad, D(2024, 12, 29))


def test_csv_sink_round_trip(spark, scratch):
    # Made-up report rows with the characters CSV must protect.
    rows = [
        (" C-1 ", D(2024, 1, 8), "Byggesag", "Vej 1, 8000 By", 'Titel med "citat"'),
        ("C-2", D(2024, 1, 9), "Type\tmed tab", "", "Linje 1\nLinje 2"),
        (None, D(2024, 1, 10), "Aktindsigt", "  to  mellemrum ", "å og æ, ø"),
        ("C-4", D(2024, 1, 11), "\x00", "", None),
    ]
    df = spark.createDataFrame(rows, REPORT)
    path = report_sink(df, scratch, D(2024, 1, 8), D(2024, 1, 14))
    assert path.endswith("/2024-01-08_2024-01-14")
    back = read_published(spark, path).collect()
    want = [(r[0], r[1].strftime("%d-%m-%Y"), r[2], r[3], r[4]) for r in rows]
    assert Counter(tuple(r) for r in back) == Counter(want)
    header = next(open(p) for p in __import__("glob").glob(f"{path}/part-*.csv") if open(p).read())
    assert header.readline().strip() == "Sagsnummer,Sagsdato,Sagsart,Adresse,Titel"
    # A second write of the same window replaces the first; another window is untouched.
    report_sink(df.limit(1), scratch, D(2024, 1, 8), D(2024, 1, 14))
    report_sink(df, scratch, D(2024, 1, 15), D(2024, 1, 21))
    assert read_published(spark, path).count() == 1
    assert read_published(spark, f"{scratch}/2024-01-15_2024-01-21").count() == 4


def test_parquet_sink_keeps_types(spark, scratch):
    rows = [(" C-1 ", D(2024, 1, 8), "Byggesag", "", None)]
    path = report_sink(spark.createDataFrame(rows, REPORT), scratch, D(2024, 1, 8), D(2024, 1, 14), "parquet")
    back = spark.read.parquet(path)
    assert back.columns == ["Sagsnummer", "Sagsdato", "Sagsart", "Adresse", "Titel"]
    assert [tuple(r) for r in back.collect()] == rows
    with pytest.raises(ValueError):
        report_sink(spark.createDataFrame(rows, REPORT), scratch, D(2024, 1, 8), D(2024, 1, 14), "xlsx")


def test_failed_write_leaves_the_earlier_report(spark, scratch):
    df = spark.createDataFrame([(str(i), D(2024, 1, 8), "t", "a", "x") for i in range(20)], REPORT)
    path = report_sink(df, scratch, D(2024, 1, 8), D(2024, 1, 14))
    failing = df.withColumn("title", F.when(F.col("case_number") != "19", "new").otherwise(F.raise_error(F.lit("made to fail"))))
    with pytest.raises(Exception, match="made to fail"):
        report_sink(failing, scratch, D(2024, 1, 8), D(2024, 1, 14))
    assert {r.Titel for r in read_published(spark, path).collect()} == {"x"}
    report_sink(df.limit(3), scratch, D(2024, 1, 8), D(2024, 1, 14))
    assert read_published(spark, path).count() == 3


def test_replacement_finished_after_a_stop(spark, scratch):
    path, rows = f"{scratch}/tables/one", spark.range(5)
    assert not finish_replacement(spark, path)
    rows.write.parquet(f"{scratch}/_tables/next/one")  # as if stopped after the old table had moved away
    assert finish_replacement(spark, path) and spark.read.parquet(path).count() == 5
    replace_folder(spark, path, spark.read.parquet(path).where("id > 2").write.mode("overwrite").parquet)
    assert spark.read.parquet(path).count() == 2
