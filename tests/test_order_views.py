"""The report over case tables derived from the order tables (integer case ids).

The views below turn orders, customers and line items into cases, details and custom
fields with rule literals planted by key, so every rule fires at every size.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from caseline.operators.report import new_cases_report
from caseline.operators.summary import column_widths, latest_date

CASES_SQL = """
SELECT o_orderkey AS case_id,
       concat(' C-', CAST(o_orderkey AS STRING), ' ') AS case_number,
       o_orderdate + (o_orderkey % 3) * INTERVAL 8 HOURS AS case_ts,
       CASE o_orderkey % 29 WHEN 0 THEN '02.00.20' WHEN 1 THEN '01.02.05' WHEN 2 THEN '01.04.00'
            WHEN 3 THEN NULL ELSE '02.34.02' END AS class_code,
       CASE o_orderkey % 31 WHEN 0 THEN ' Plansager ' WHEN 1 THEN 'Sag henvist til ny ansøgningstype'
            WHEN 2 THEN 'FEJLOPRETTET sag' WHEN 3 THEN 'En Testsag' WHEN 4 THEN 'BBR Erhvervsindsats '
            WHEN 5 THEN NULL ELSE concat(' Sag ', o_orderpriority) END AS title
FROM orders
"""

INFO_SQL = """
SELECT o_orderkey AS case_id,
       CASE o_orderkey % 23 WHEN 0 THEN 'Stikprøvekontrol' WHEN 1 THEN 'aktindsigt ' WHEN 2 THEN 'Klagesager JUR'
            WHEN 3 THEN 'Klagesager BYG' WHEN 4 THEN 'Henvist til ny ansøgningstype i BOM 2' WHEN 5 THEN NULL
            ELSE concat(c_mktsegment, ' ') END AS case_type,
       CASE WHEN o_orderkey % 19 = 0 THEN NULL
            ELSE concat(c_name, repeat(' ', CAST(1 + o_orderkey % 4 AS INT)), CAST(c_nationkey AS STRING)) END AS address
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderkey % 37 <> 0
"""

FIELDS_SQL = """
SELECT l_orderkey AS case_id,
       CASE l_linenumber WHEN 1 THEN 'Aktindsigt' WHEN 2 THEN 'Juridisk' WHEN 3 THEN 'Adresser'
            WHEN 4 THEN NULL ELSE l_returnflag END AS field_value
FROM lineitem
"""


@pytest.mark.parametrize("sf,rows,latest", [("sf0.001", 88, dt.date(1998, 12, 23)), ("sf0.01", 856, dt.date(1998, 12, 26))])
def test_report_over_order_views(spark, data_dir, sf, rows, latest):
    folder = os.path.join(data_dir, sf)
    for table in ("orders", "customer", "lineitem"):
        spark.read.parquet(f"{folder}/{table}.parquet").createOrReplaceTempView(table)
    cases, info, fields = spark.sql(CASES_SQL), spark.sql(INFO_SQL), spark.sql(FIELDS_SQL)
    report = new_cases_report(cases, info, fields, dt.date(1998, 1, 5), dt.date(1998, 12, 27))
    summary = latest_date(report).first()
    assert (summary["rows"], summary["latest_date"]) == (rows, latest)
    widths = [r["width"] for r in column_widths(report).orderBy("position").collect()]
    headers = ["Sagsnummer", "Sagsdato", "Sagsart", "Adresse", "Titel"]
    values = report.collect()
    want = [2 + max([len(h)] + [len(str(v[i])) if v[i] is not None else 4 for v in values]) for i, h in enumerate(headers)]
    assert widths == want
    assert widths[1:] == [12, 12, 24, 21]
