"""Files with differing column types, on hand-made rows."""

import datetime as dt
from decimal import Decimal

from lakekit.operators.drift import file_cells, load_merged, type_drift

SCHEMA = "source_file string, amount double, day date, rescued_data string"


def test_types_widen_and_no_text_is_lost(spark):
    day = dt.date(2026, 1, 2)
    rows = [
        ("a", 3.0, day, None), ("a", 4.0, None, "not an object"), ("b", 2.5, None, None), ("b", None, day, '{"amount": " 007 ", "note": ""}'),
        ("c", None, None, '{"day": "soon", "note": "x", "count": "12", "_file_path": "c.csv"}'), ("d", None, day, "[1]"),
    ]
    cells = file_cells(spark.createDataFrame(rows, SCHEMA), ["amount", "day"])
    report = type_drift(cells)
    assert {tuple(r) for r in report.collect()} == {
        ("amount", "INTEGER", 1, "DECIMAL"), ("amount", "DECIMAL", 1, "DECIMAL"), ("amount", "EMPTY", 2, "DECIMAL"),
        ("day", "DATE", 3, "STRING"), ("day", "STRING", 1, "STRING"), ("note", "EMPTY", 1, "STRING"), ("note", "STRING", 1, "STRING"),
        ("count", "INTEGER", 1, "INTEGER"),
    }
    merged = {r["column_name"]: r["merged_type"] for r in report.collect()}
    loaded = {(r["source_file"], r["amount"], r["day"], r["note"], r["count"], *(r["texts"] or {}).items()) for r in load_merged(cells, merged).collect()}
    text = "2026-01-02"
    assert loaded == {
        ("a", Decimal(3), text, None, None), ("a", Decimal(4), None, None, None), ("b", Decimal("2.5"), None, None, None),
        ("b", Decimal(7), text, "", None, ("amount", " 007 ")), ("c", None, "soon", "x", Decimal(12)), ("d", None, text, None, None),
    }
