"""CRM CSV files, attribute history and the cycle from raw files, on made-up files with known
answers and on the given tables against plain Python."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from usagelens.operators import companies
from usagelens.plans.defaults import RUN_TIME
from usagelens.sources.store import TableStore
from usagelens.sources.tables import read_table

UTC = dt.timezone.utc
HEADER = "company_id,name,country,industry_tag,last_contact_at,file_date,src_file_name"


def lines(spark, files: dict[str, list[str]], first: int = 1):
    rows = [(name, k, line) for name, text in files.items() for k, line in enumerate(text, first)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def when(*at):
    return dt.datetime(*at)


def test_attribute_history(spark):
    """Made-up files: a change and its return, NULLs, a gap, repeated and ambiguous rows."""
    def d(day):
        return dt.date(2025, 1, day)

    rows = [("a", "A", None, "t", 1), ("a", "A", None, "t", 2), ("a", "A", "SE", "t", 4), ("a", "A", None, "t", 6),
            ("a", "x", None, "t", 8), ("a", "y", None, "t", 8), ("a", "A", None, "t", 9), ("a", "A", None, "t", 9),
            ("A", "a", "SE", "t", 3), ("b", "x", "SE", "t", 5), ("b", "y", "SE", "t", 5)]
    crm = spark.createDataFrame([(*r[:4], d(r[4])) for r in rows], "company_id string, name string, country string, industry_tag string, file_date date")
    states, unclear = companies.split_ambiguous(crm)
    assert {tuple(r) for r in unclear.collect()} == {("a", d(8)), ("b", d(5))}
    assert {tuple(r) for r in companies.attribute_history(states).collect()} == {
        ("a", d(1), d(3), "A", None, "t"), ("a", d(4), d(5), "A", "SE", "t"), ("a", d(6), None, "A", None, "t"),
        ("A", d(3), None, "a", "SE", "t"),
    }


def usage_file(day: int, fetched: int, counts: dict[str, int]) -> tuple[str, list[str]]:
    date = f"2025-01-{day:02}"
    records = [f'{{"company_id": "{c}", "date": "{date}", "active_users": {n}, "events": {n}, "raw_ts": null}}' for c, n in counts.items()]
    return f"date={date}/usage_{date}_{fetched}_f000.ndjson", records
