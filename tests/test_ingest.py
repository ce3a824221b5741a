"""Ingestion: page flattening, loose counts, page following, NDJSON landing and staging."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from usagelens.plans import ingest as g
from usagelens.sources import api_pages

from frames import assert_same, duck

PAGE_COLS = "fetch_id bigint, feed string, page_date date, page_no int, per_page int, fetched_at timestamp, body string"


def python_count(v):
    """``int(v or 0)`` as the API client computes it; None where it raises."""
    try:
        return int(v or 0)
    except (TypeError, ValueError):
        return None


# Made-up page bodies covering every loose count form the feed sends.
ODD_ITEMS = [
    {"company_id": "c_1", "active_users": 3, "events": "12", "ts": "2025-01-01T00:00:00Z"},
    {"company_id": "c_2", "active_users": 3.9, "events": -2.5, "extra": 1},
    {"company_id": None, "active_users": True, "events": False},
    {"active_users": "", "events": None, "ts": "2025-01-02T03:00:00+05:00"},
    {"company_id": "c_3", "active_users": "3.9", "events": 0},
    {"company_id": "c_4", "active_users": "abc", "events": " 7 "},
    {"company_id": "c_5", "active_users": "-4", "events": 1e3},
]


def _pages(spark, bodies):
    t = dt.datetime(2025, 1, 2, 1, 0)
    rows = [(i + 1, "f", dt.date(2025, 1, 1), p, 100, t + dt.timedelta(minutes=i), b) for i, (p, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_COLS)


def test_explode_and_normalize_match_python(spark):
    body = json.dumps({"items": ODD_ITEMS, "next_page": "2"})
    empty = json.dumps({"items": [], "next_page": 0})
    missing = json.dumps({"next_page": None})
    pages = _pages(spark, [(1, body), (2, empty), (3, missing)])
    items = api_pages.explode_pages(pages)
    got = {r["item_index"]: r for r in api_pages.normalize_items(items).collect()}
    assert sorted(got) == list(range(len(ODD_ITEMS)))
    for i, item in enumerate(ODD_ITEMS):
        r = got[i]
        au, ev = python_count(item.get("active_users")), python_count(item.get("events"))
        assert r["company_id"] == item.get("company_id")
        assert r["date"] == dt.date(2025, 1, 1)
        assert r["raw_ts"] == item.get("ts")
        assert r["valid"] == (au is not None and ev is not None)
        assert (r["active_users"], r["events"]) == (au, ev)
    flags = {r["fetch_id"]: r["next_page_truthy"] for r in items.select("fetch_id", "next_page_truthy").distinct().collect()}
    assert flags == {1: True}
    texts = [json.loads(r["item"]) for r in items.orderBy("item_index").collect()]
    assert texts == ODD_ITEMS


def test_followed_pages_stop_at_falsy_or_missing_page(spark):
    def page(n, nxt, cid):
        return json.dumps({"items": [{"company_id": cid, "active_users": 1, "events": 1}], "next_page": nxt})

    # Made-up fetch log: page 2 fetched twice (the later fetch counts), page 3 says stop,
    # page 4 must not be read; a second day lacks page 2, so page 3 is never reached.
    bodies = [(1, page(1, 2, "a")), (2, page(2, "3", "stale")), (2, page(2, "3", "b")), (3, page(3, False, "c")), (4, page(4, None, "d"))]
    day1 = _pages(spark, bodies)
    day2 = _pages(spark, [(1, page(1, 2, "x")), (3, page(3, None, "y"))]).withColumn("page_date", F.lit(dt.date(2025, 1, 2)))
    good, bad = api_pages.ingest_records(day1.unionByName(day2.withColumn("fetch_id", F.col("fetch_id") + 10)))
    got = sorted((r["date"].day, r["company_id"]) for r in good.collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (2, "x")]
    assert bad.count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reconcile_landed_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(g.reconcile_feed_with_landed_files(spark, data_dir), duck(data_dir, g.RECONCILE_LANDED_SQL))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_crm_staging_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(g.load_crm_files_to_staging(spark, data_dir), duck(data_dir, g.CRM_STAGED_ROWS_SQL))


def test_stage_replace_and_append(spark, odd_dir):
    from usagelens.sources.store import TableStore

    store = TableStore.fresh(spark, "test")
    once = g.stage_usage_rows(spark, odd_dir, store=store).count()
    assert g.stage_usage_rows(spark, odd_dir, store=store).count() == once
    assert g.stage_usage_rows(spark, odd_dir, mode="append", store=store).count() == 2 * once
    records = g.read_usage_ndjson(spark, odd_dir)
    assert once == records.where("company_id IS NOT NULL AND date IS NOT NULL").count()


def test_validation_reasons(spark, odd_dir):
    checked = g.validate_usage_quarantine(spark, odd_dir)
    lines = g._lines(spark, odd_dir).where(F.col("file_name").endswith(".ndjson"))
    assert checked.count() == lines.count()
    bad = checked.where("status = 'quarantined'")
    assert bad.where("size(reasons) = 0").count() == 0
    assert checked.where("status <> 'quarantined' AND size(reasons) > 0").count() == 0
    blank = checked.join(lines.where(F.trim("line") == ""), ["file_name", "line_no"], "left_semi")
    assert {tuple(r["reasons"]) for r in blank.collect()} <= {("unparseable",)}


def _truthy(v):
    return bool(v) if not isinstance(v, str) else v != ""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_followed_pages_match_a_client_loop(spark, request, which):
    import pandas as pd

    data_dir = request.getfixturevalue(which)
    pages = pd.read_parquet(f"{data_dir}/api_pages.parquet")
    latest = pages.sort_values(["fetched_at", "fetch_id"]).groupby(["feed", "page_date", "page_no"]).tail(1)
    by_key = {(r.feed, r.page_date, r.page_no): r for r in latest.itertuples()}
    want = set()
    for feed, day in {(f, d) for f, d, _ in by_key}:
        p = 1
        while (feed, day, p) in by_key:
            r = by_key[(feed, day, p)]
            want.add(int(r.fetch_id))
            try:
                nxt = json.loads(r.body).get("next_page")
            except (ValueError, AttributeError):
                nxt = None
            if not _truthy(nxt):
                break
            p += 1
    got = {r[0] for r in api_pages.followed_pages(g._t(spark, data_dir, "api_pages")).select("fetch_id").collect()}
    assert got == want


def _loose_values(n: int, seed: int = 7):
    """Made-up JSON count values of every kind the feed sends, within the bigint range."""
    import random

    rnd = random.Random(seed)
    makers = [
        lambda: rnd.randint(-10**12, 10**12),
        lambda: round(rnd.uniform(-1e6, 1e6), rnd.randint(0, 4)),
        lambda: rnd.choice([True, False, None, 0, 0.0, "", "0"]),
        lambda: f"{rnd.choice(['', ' ', '+', '-'])}{rnd.randint(0, 99999)}{rnd.choice(['', ' '])}",
        lambda: f"{rnd.randint(0, 999)}.{rnd.randint(0, 99)}",
        lambda: rnd.choice(["abc", "12a", "1e3", "--1", "NaN", " ", "0x1F"]),
    ]
    return [rnd.choice(makers)() for _ in range(n)]


def test_loose_counts_match_python_on_generated_values(spark):
    values = _loose_values(400)
    body = json.dumps({"items": [{"company_id": "c", "active_users": v, "events": 0} for v in values], "next_page": None})
    items = api_pages.normalize_items(api_pages.explode_pages(_pages(spark, [(1, body)])))
    got = {r["item_index"]: r["active_users"] for r in items.collect()}
    for i, v in enumerate(values):
        assert got[i] == python_count(v), (v, got[i])
