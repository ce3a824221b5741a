"""Data-quality findings on made-up rows."""

from __future__ import annotations

import datetime as dt

from usagelens.operators import quality

DAY = dt.date(2025, 3, 1)
COLUMNS = "src_file_name string, date date, company_id string, active_users bigint, events bigint, raw_json string"


def test_repeated_loads_are_found_whatever_the_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    # Made-up loads: file f holds one row three times and one, with NULLs, twice; file g differs in its text only.
    rows = [("f", DAY, "a", 1, 2, "{}")] * 3 + [("f", DAY, "b", None, 5, None)] * 2
    rows += [("g", DAY, "a", 1, 2, "{}"), ("g", DAY, "a", 1, 2, "{ }")]
    found = quality.duplicate_file_loads(spark.createDataFrame(rows, COLUMNS))
    assert [tuple(r) for r in found.collect()] == [("f", DAY, 3, 3)]
