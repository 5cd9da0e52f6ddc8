"""Hand-built case tables covering each rule, null handling and the cleaning steps.

All rows are made up for the tests. Each case starts from the defaults below and changes
what its entry says; ``EXPECTED_ROWS`` is how many report rows it adds for the window
2024-01-08 .. 2024-01-14.
"""

from __future__ import annotations

import datetime as dt

from caseline.schemas import CASE_FIELDS, CASE_INFO, CASES

DEFAULT = {
    "case_ts": "2024-01-10 10:00",
    "class_code": "02.34.02",
    "title": "Carport",
    "info": [("Byggesag", "Vej 1")],
    "fields": [],
}

CASES_SPEC: dict[int, dict] = {
    1: {},
    2: {"case_ts": "2024-01-08 00:00"},
    3: {"case_ts": "2024-01-07 23:59"},
    4: {"case_ts": "2024-01-14 00:00"},
    5: {"case_ts": "2024-01-14 09:00"},
    6: {"case_ts": None},
    7: {"class_code": "01.02.05"},
    8: {"class_code": None},
    9: {"fields": ["Juridisk"]},
    10: {"fields": ["Juridisk", "Andet"]},
    11: {"fields": [None]},
    12: {"fields": ["A", "B", "C"]},
    13: {"info": []},
    14: {"info": [("Byggesag", None)]},
    15: {"info": [("Byggesag", "")]},
    16: {"info": [("Byggesag", "Vej 1"), ("Byggesag", "Vej 2")]},
    17: {"info": [("aktindsigt  ", "Vej 1")]},
    18: {"info": [(" Aktindsigt", "Vej 1")]},
    19: {"info": [("Henvist til ny ansøgningstype i BOM 2", "Vej 1")]},
    20: {"info": [(None, "Vej 1")]},
    21: {"title": " Plansager "},
    22: {"title": "Plansager nord"},
    23: {"title": "Sag henvist til ny ansøgningstype"},
    24: {"title": "Ansøgningstype henvist til"},
    25: {"title": "FEJLOPRETTET sag"},
    26: {"title": "En Testsag"},
    27: {"title": "BBR Erhvervsindsats "},
    28: {"title": "BBR Erhvervsindsats 2024"},
    29: {"title": None},
    30: {"info": [("Byggesag", "a  b   c    d")]},
    31: {"info": [("Byggesag", "Vej 1"), ("Byggesag", "VEJ 1 ")]},
    32: {"case_number": None},
}

EXPECTED_ROWS = {
    1: 1, 2: 1, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 1, 11: 0, 12: 1, 13: 0, 14: 0,
    15: 1, 16: 2, 17: 0, 18: 1, 19: 0, 20: 0, 21: 0, 22: 1, 23: 0, 24: 1, 25: 0, 26: 0, 27: 0,
    28: 1, 29: 0, 30: 1, 31: 1, 32: 1,
}


def _ts(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def build(spark):
    """(cases, case_info, case_fields) DataFrames for the cases above."""
    cases, info, fields = [], [], []
    loaded = dt.datetime(2024, 1, 15, 5, 0)
    for cid, override in CASES_SPEC.items():
        spec = {**DEFAULT, **override}
        number = spec.get("case_number", f" C-{cid} ")
        case_id = str(cid)
        cases.append((case_id, number, _ts(spec["case_ts"]), spec["class_code"], spec["title"], loaded))
        for case_type, address in spec["info"]:
            info.append((case_id, case_type, address))
        for value in spec["fields"]:
            fields.append((case_id, "Kategori", value))
    return (
        spark.createDataFrame(cases, CASES),
        spark.createDataFrame(info, CASE_INFO),
        spark.createDataFrame(fields, CASE_FIELDS),
    )
