"""Case outcomes against every combination of rows, detail changes and catalog reports on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import uuid

import pytest

from caseline.operators.outcomes import case_outcomes, detail_changes
from caseline.schemas import CASE_FIELDS, CASE_INFO, CASES, DETAIL_DELIVERIES, REPORT
from caseline.sources.catalog import catalog_table, publish_report
from caseline.sources.tables import SchemaMismatch

T = dt.datetime
# Made-up rows, each with the first rule it fails (99: none).
CASE_ROWS = [("01.00.00", "Carport", 99), ("01.04.00", "Carport", 2), ("01.00.00", "Plansager", 6), (None, "testsag", 2),
             ("01.00.00", "En testsag", 8)]
INFO_ROWS = [("Byggeri", "Vej 1", 99), ("Aktindsigt", "Vej 1", 4), ("Byggeri", None, 10), (None, "Vej 1", 4)]
FIELD_ROWS = [("Byggesag", 99), ("Juridisk", 3), (None, 3)]


def test_outcomes_equal_those_of_all_combinations(spark):
    cases, info, fields, wanted = [], [], [], {}
    some = [c for n in (1, 2) for c in itertools.combinations(CASE_ROWS, n)]
    details = [i for n in (0, 1, 2) for i in itertools.combinations(INFO_ROWS, n)]
    values = [f for n in (0, 1, 2) for f in itertools.combinations(FIELD_ROWS, n)]
    for number, (c, i, f) in enumerate(itertools.product(some, details, values)):
        key = str(number)
        # The second row of a case is a week younger than the first.
        times = [T(2024, 1, 9 + 7 * n, 12) for n in range(len(c))]
        cases += [(key, "1", t, code, title, t) for t, (code, title, _) in zip(times, c)]
        info += [(key, kind, address) for kind, address, _ in i]
        fields += [(key, "x", value) for value, _ in f]
        fails = [(min(a[2], b[2], v), t) for (a, t), b, v in itertools.product(zip(c, times), i, [x[1] for x in f] or [99])]
        passed = [t for rule, t in fails if rule == 99]
        if passed:
            wanted[key] = ("reported", min(passed).date() + dt.timedelta(days=6), None)
        else:
            wanted[key] = ("excluded", None, max(fails)[0]) if fails else ("no details", None, None)
    cases.append(("undated", "1", None, "01.00.00", "Carport", T(2024, 1, 9)))
    wanted["undated"] = ("no date", None, None)
    got = case_outcomes(spark.createDataFrame(cases, CASES), spark.createDataFrame(info, CASE_INFO),
                        spark.createDataFrame(fields, CASE_FIELDS)).collect()
    assert len(got) == len(wanted)
    assert {r[0]: tuple(r[1:]) for r in got} == wanted


def test_detail_changes(spark):
    a, b, late = T(2024, 1, 1), T(2024, 2, 1), T(2024, 5, 1)
    rows = [
        ("kept", "x", None, a), ("kept", "x", None, b), ("kept", "x", None, b),
        ("moved", "x", "old", a), ("moved", "x", "new", b), ("moved", "x", "later", late),
        ("still", "x", "y", a), ("fresh", None, "y", b), ("future", "x", "y", late),
    ]
    got = detail_changes(spark.createDataFrame(rows, DETAIL_DELIVERIES), T(2024, 1, 15), T(2024, 3, 1))
    assert {tuple(r) for r in got.collect()} == {
        ("moved", "removed", "x", "old"), ("moved", "added", "x", "new"), ("fresh", "new", None, "y")}


def test_report_table_keeps_other_windows(spark, scratch):
    schema = f"reports_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{scratch}/{schema}'")
    row = ("1", dt.date(2024, 1, 9), "Byggeri", "", None)
    full, empty = spark.createDataFrame([row], REPORT), spark.createDataFrame([], REPORT)
    for end in ("2024-01-14", "2024-01-21"):
        assert [tuple(r)[2:] for r in publish_report(full, f"{schema}.r", "2024-01-07", end).collect()] == [row]
    assert publish_report(empty, f"{schema}.r", "2024-01-07", "2024-01-14").count() == 0
    assert spark.table(f"{schema}.r").count() == 1
    with pytest.raises(SchemaMismatch, match=r"reports_.*case_id"):
        catalog_table(spark, f"{schema}.r", "cases")
