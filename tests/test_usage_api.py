"""The usage API data source: paging per date until next_page is falsy."""

from __future__ import annotations

import json
import tempfile
import urllib.error
from pathlib import Path

import pytest

from usagelens.sources import api_pages
from usagelens.sources.usage_api import DatePartition, UsageApiReader, page_url, read_usage_api, save_usage_pages


def test_page_url_adds_query_or_fills_template():
    assert page_url("https://api.example/usage", "2025-01-02", 3, 50) == (
        "https://api.example/usage?date=2025-01-02&page=3&per_page=50"
    )
    assert page_url("file:///p/{date}/{page}.json", "2025-01-02", 3, 50) == "file:///p/2025-01-02/3.json"


def test_reads_each_date_until_next_page_is_falsy(spark):
    root = Path(tempfile.mkdtemp(prefix="api-pages-"))
    # Made-up API pages: day 1 has three pages (the last says stop with ""), day 2 one
    # page with next_page false and an extra page that must not be read, day 3 none.
    chain = {
        "2025-01-01": [("2", ["a", "b"]), ("3", ["c"]), ("", ["d"])],
        "2025-01-02": [(False, ["e"]), (None, ["never"])],
        "2025-01-03": [(None, [])],
    }
    for day, pages in chain.items():
        (root / day).mkdir()
        for i, (nxt, ids) in enumerate(pages, start=1):
            items = [{"company_id": c, "active_users": 1, "events": 2} for c in ids]
            (root / day / f"{i}.json").write_text(json.dumps({"items": items, "next_page": nxt}))
    pages = read_usage_api(spark, f"file://{root}/{{date}}/{{page}}.json", "2025-01-01", "2025-01-03", pause=0)
    got = sorted((str(r["page_date"]), r["page_no"]) for r in pages.collect())
    assert got == [("2025-01-01", 1), ("2025-01-01", 2), ("2025-01-01", 3), ("2025-01-02", 1), ("2025-01-03", 1)]
    assert pages.rdd.getNumPartitions() == 3
    items = api_pages.normalize_items(api_pages.explode_pages(pages))
    assert sorted(r["company_id"] for r in items.collect()) == ["a", "b", "c", "d", "e"]


def reader_answering(answers, **options):
    """A reader whose requests get the given answers (made up for the test) in turn."""
    reader = UsageApiReader({"url": "u", "start": "2025-01-01", "end": "2025-01-01", "pause": 0, "backoff": 0, **options})
    asked = []

    def answer(url):
        asked.append(url)
        found = answers[len(asked) - 1]
        if isinstance(found, Exception):
            raise found
        return found

    reader._get = answer
    return reader, asked


def http_error(code):
    return urllib.error.HTTPError("u", code, "", None, None)


def test_failed_pages_are_asked_for_again():
    page, last = '{"items": [], "next_page": 2}', '{"items": []}'
    reader, asked = reader_answering([http_error(503), page, '{"items": [', TimeoutError(), last])
    assert [(r[2], r[5]) for r in reader.read(DatePartition("2025-01-01"))] == [(1, page), (2, last)]
    assert len(asked) == 5


@pytest.mark.parametrize(("answers", "requests"), [([http_error(404)], 1), ([http_error(429)] * 3, 3)])
def test_lasting_errors_fail_the_read(answers, requests):
    reader, asked = reader_answering(answers)
    with pytest.raises(urllib.error.HTTPError):
        list(reader.read(DatePartition("2025-01-01")))
    assert len(asked) == requests


def test_saved_pages_outlive_the_api(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"items": [{"company_id": "a"}]}')
    pages = save_usage_pages(spark, f"file://{tmp_path}/{{page}}.json", "2025-01-01", "2025-01-02", pause=0)
    (tmp_path / "1.json").write_text("gone")
    assert pages.count() == 2 and pages.select("fetch_id").distinct().count() == 2
