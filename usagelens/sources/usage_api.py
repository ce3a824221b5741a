"""Reading the paged usage API as a Spark data source.

Each requested date is one input partition, so executors fetch dates in parallel; the
pages of one date are fetched in order, page 1, 2, ... until a page's ``next_page`` is
falsy. Rows are the fetched pages, shaped like the fetch log the ingestion jobs read
(``feed, page_date, page_no, per_page, fetched_at, body``), so
:func:`usagelens.sources.api_pages.explode_pages` and the jobs after it apply as they
are.

Options:

* ``url``: the endpoint. Plain URLs get ``date``, ``page`` and ``per_page`` as query
  parameters; a URL holding ``{date}``, ``{page}`` or ``{per_page}`` is filled in
  instead (which also lets fetched pages kept as files be read again).
* ``start``, ``end``: the inclusive date range (``YYYY-MM-DD``).
* ``per_page`` (default 1000), ``token`` (sent as a bearer token), ``timeout``
  seconds (default 30), ``pause`` seconds between pages (default 0.1), ``feed``
  (the label stored with each page, default the URL).
* ``attempts`` (default 3) and ``backoff`` seconds (default 1): how often a page is asked
  for, and the wait before the second attempt, which doubles each time.

Dropped connections, timeouts, server errors, and answers that ask for patience (408, 429) are
worth another attempt, and so is a page cut off in transit. Other HTTP errors and a page that
fails to the last fail the task; nothing partial is returned for a date. Fetching is
not repeatable (pages and fetch times change), so :func:`save_usage_pages` writes the pages
out once and reads them from there.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from usagelens.session import scratch_dir

PAGE_SCHEMA = "feed string, page_date date, page_no int, per_page int, fetched_at timestamp, body string"


def truthy(value) -> bool:
    """Python truthiness of a decoded JSON value."""
    return bool(value)


def page_url(url: str, day: str, page: int, per_page: int) -> str:
    """The request URL of one page."""
    if "{" in url:
        return url.format(date=day, page=page, per_page=per_page)
    query = urllib.parse.urlencode({"date": day, "page": page, "per_page": per_page})
    return f"{url}{'&' if '?' in url else '?'}{query}"


def worth_retrying(error: Exception) -> bool:
    """Whether the same request may succeed later."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code >= 500 or error.code in (408, 429)
    return isinstance(error, (OSError, http.client.HTTPException, ValueError))


class DatePartition(InputPartition):
    """The pages of one requested date."""

    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


class UsageApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.per_page = int(options.get("per_page", 1000))
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", 30))
        self.pause = float(options.get("pause", 0.1))
        self.feed = options.get("feed", self.url)
        self.attempts = int(options.get("attempts", 3))
        self.backoff = float(options.get("backoff", 1))

    def partitions(self):
        days = (self.end - self.start).days + 1
        return [DatePartition((self.start + dt.timedelta(days=i)).isoformat()) for i in range(max(days, 0))]

    def _get(self, url: str) -> str:
        request = urllib.request.Request(url)
        if self.token:
            request.add_header("Authorization", f"Bearer {self.token}")
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode("utf-8")

    def _page(self, url: str) -> tuple[str, dict]:
        """A page as text and decoded, asked for up to ``attempts`` times."""
        for attempt in range(1, self.attempts + 1):
            try:
                body = self._get(url)
                return body, json.loads(body)
            except Exception as error:
                if attempt == self.attempts or not worth_retrying(error):
                    raise
            time.sleep(self.backoff * 2 ** (attempt - 1))
        raise ValueError("attempts must be 1 or more")

    def read(self, partition: DatePartition):
        day = dt.date.fromisoformat(partition.day)
        page = 1
        while True:
            body, decoded = self._page(page_url(self.url, partition.day, page, self.per_page))
            fetched = dt.datetime.now(dt.timezone.utc)
            yield (self.feed, day, page, self.per_page, fetched, body)
            if not truthy(decoded.get("next_page")):
                return
            page += 1
            time.sleep(self.pause)


class UsageApiDataSource(DataSource):
    """``spark.read.format("usage_api")``: the pages of a date range, one partition per date."""

    @classmethod
    def name(cls) -> str:
        return "usage_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return UsageApiReader(dict(self.options))


def read_usage_api(spark, url: str, start, end, per_page: int = 1000, **options):
    """The pages of every date from ``start`` to ``end``, fetched by the executors, with
    a ``fetch_id`` hashed from the page and its fetch time, as in the fetch log."""
    spark.dataSource.register(UsageApiDataSource)
    reader = spark.read.format("usage_api").option("url", url).option("start", str(start)).option("end", str(end))
    reader = reader.option("per_page", str(per_page))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    pages = reader.load()
    fetch_id = F.xxhash64("feed", "page_date", "page_no", "fetched_at")
    return pages.select(fetch_id.alias("fetch_id"), *pages.columns)


def save_usage_pages(spark, url: str, start, end, per_page: int = 1000, **options):
    """Fetch the pages of a date range once, keep them below the shared checkpoint folder and
    return what was kept: however often the result is used, the API is not called again."""
    path = scratch_dir(spark, "api-pages")
    read_usage_api(spark, url, start, end, per_page, **options).write.parquet(path)
    return spark.read.parquet(path)
