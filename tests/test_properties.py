"""Generated tables: the report equals a plain-Python reading of its rules on every draw.

All rows are made up; the generator mixes rule literals with case, padding and null
variants so that every rule and the folding are exercised.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseline.operators.report import apply_rules, new_cases_report
from caseline.schemas import CASE_FIELDS, CASE_INFO, CASES

CODES = ["02.34.02", "02.00.20", " 01.02.05", "01.04.00 ", "02-00-20", None]
TITLES = ["Carport", " Plansager ", "plansager  ", "Sag HENVIST til ny ansøgningstype", "Ansøgningstype henvist til",
          "FEJLOPRETTET", "En testsag", "BBR erhvervsindsats ", "BBR Erhvervsindsats 2024", " Plansager", None]
TYPES = ["Byggesag", "aktindsigt ", " Aktindsigt", "KLAGESAGER byg", "Henvist til ny ansøgningstype i BOM x",
         "Stikprøvekontrol\t", "", None]
ADDRESSES = ["Vej 1", "VEJ 1 ", "vej  1", "a   b", "", None]
VALUES = ["Juridisk", "JURIDISK  ", " Adresser", "Andet", "", None]
NUMBERS = [" C-1 ", "c-1", "C-2", None]

BASE = dt.datetime(2024, 1, 8)
TIMES = [BASE + dt.timedelta(hours=h) for h in (-1, 0, 10, 24 * 3, 24 * 6, 24 * 6 + 9)] + [None]

case_rows = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from(NUMBERS), st.sampled_from(TIMES), st.sampled_from(CODES),
              st.sampled_from(TITLES)),
    min_size=1, max_size=12,
)
info_rows = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(TYPES), st.sampled_from(ADDRESSES)), max_size=12)
field_rows = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(VALUES)), max_size=14)

DATE_FROM, DATE_TO = dt.date(2024, 1, 8), dt.date(2024, 1, 14)


def fold(s):
    return None if s is None else s.lower().rstrip(" ")


def trim(s):
    return None if s is None else s.strip(" ")


def passes(case, info):
    _, number, ts, code, title = case
    _, ctype, address = info
    if ts is None or not (dt.datetime(2024, 1, 8) <= ts <= dt.datetime(2024, 1, 14)):
        return False
    if code is None or fold(code) in ("02.00.20", "01.02.05", "01.04.00"):
        return False
    if ctype is None or fold(ctype) in ("stikprøvekontrol", "aktindsigt", "klagesager jur", "klagesager byg"):
        return False
    if ctype.lower().startswith("henvist til ny ansøgningstype i bom"):
        return False
    if title is None:
        return False
    low = title.lower()
    if trim(title).lower() == "plansager" or trim(title).lower() == "bbr erhvervsindsats":
        return False
    first = low.find("henvist til")
    if first >= 0 and low.find("ansøgningstype", first + len("henvist til")) >= 0:
        return False
    if "fejloprettet" in low or "testsag" in low:
        return False
    return address is not None


def brute_force(cases, infos, fields):
    rows = []
    for case in cases:
        mine = [v for cid, v in fields if cid == case[0]]
        allowed = not mine or any(v is not None and fold(v) not in ("aktindsigt", "juridisk", "adresser") for v in mine)
        for info in infos:
            if info[0] == case[0] and allowed and passes(case, info):
                rows.append((trim(case[1]), case[2].date(), trim(info[1]),
                             (info[2] or "").replace("  ", " "), trim(case[4])))
    groups = {}
    for r in rows:
        key = (r[1], fold(r[0]), fold(r[2]), fold(r[3]), fold(r[4]))
        order = tuple((v is not None, v if v is not None else "") for v in (r[0], r[1], r[2], r[3], r[4]))
        if key not in groups or order < groups[key][0]:
            groups[key] = (order, r)
    return sorted((g[1] for g in groups.values()), key=repr)


def frames(spark, cases, infos, fields):
    loaded = dt.datetime(2024, 2, 1)
    c = spark.createDataFrame([(str(i), n, t, code, title, loaded) for i, n, t, code, title in cases], CASES)
    i = spark.createDataFrame([(str(k), a, b) for k, a, b in infos], CASE_INFO)
    f = spark.createDataFrame([(str(k), "Kategori", v) for k, v in fields], CASE_FIELDS)
    return c, i, f


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case_rows, info_rows, field_rows)
def test_report_equals_brute_force(spark, cases, infos, fields):
    c, i, f = frames(spark, cases, infos, fields)
    got = sorted((tuple(r) for r in new_cases_report(c, i, f, DATE_FROM, DATE_TO).collect()), key=repr)
    assert got == brute_force(cases, infos, fields)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case_rows, info_rows, field_rows)
def test_literal_join_collapses_to_report(spark, cases, infos, fields):
    c, i, f = frames(spark, cases, infos, fields)
    from caseline.operators.report import distinct_rows, report_columns

    literal = distinct_rows(apply_rules(c, i, f, DATE_FROM, DATE_TO).select(*report_columns()))
    report = new_cases_report(c, i, f, DATE_FROM, DATE_TO, ordered=False)
    assert sorted(map(repr, literal.collect())) == sorted(map(repr, report.collect()))


day_times = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 48), st.sampled_from([0, 0, 9]), st.sampled_from(TITLES[:4])),
    min_size=0, max_size=10,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day_times)
def test_catch_up_equals_run_by_run_with_gaps(spark, rows):
    # Made-up cases spread over seven weeks, with empty weeks and Sunday cases at 00:00 and 09:00.
    from caseline.plans.weekly import catch_up_runs, last_sunday_of
    from caseline.sources.tables import CaseTables

    start = dt.date(2024, 1, 8)
    cases = [(i, f"C-{i}", dt.datetime.combine(start + dt.timedelta(days=d), dt.time(h)), "02.34.02", t)
             for i, (_, d, h, t) in enumerate(rows)]
    infos = [(i, "Byggesag", f"Vej {k}") for i, (k, _, _, _) in enumerate(rows)]
    c, i, f = frames(spark, cases, infos, [])
    tables = CaseTables(c, i, f)
    first, runs = dt.date(2024, 1, 15), 7
    got = sorted(map(repr, (tuple(r) for r in catch_up_runs(spark, tables, start, first, runs).collect())))
    want, cursor = [], start
    for k in range(runs):
        run_date = first + dt.timedelta(days=7 * k)
        end = last_sunday_of(run_date)
        report = new_cases_report(c, i, f, cursor, end).collect() if cursor <= end else []
        want += [repr((run_date, cursor, *r)) for r in report]
        if report:
            cursor = max(r["case_date"] for r in report)
    assert got == sorted(want)


def test_characters_that_nfc_changes_without_combining_marks(spark):
    from caseline.functions.text import nfc

    pairs = [("\u037e", ";"), ("\u1f71", "\u03ac"), ("\u2001", "\u2003"), ("\u1100\u1161", "\uac00"), ("a\u030a", "\u00e5"), ("\u00e5", "\u00e5"), (None, None)]
    texts = [text for text, _ in pairs]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(nfc("t")).collect()
    assert [r[0] for r in rows] == [composed for _, composed in pairs]


def test_timestamp_text_with_a_trailing_line_break_is_null(spark):
    from caseline.functions.dates import coerce_timestamp

    row = spark.createDataFrame([("2024-01-08\n", "2024-01-08")], "a string, b string").select(coerce_timestamp("a"), coerce_timestamp("b")).first()
    assert row[0] is None and row[1] is not None
