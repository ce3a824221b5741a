"""Usage API pages: flattening fetched pages into items and items into usage records.

A page body is ``{"items": [...], "next_page": ...}`` with loosely typed values, so it
is parsed into a Variant and read with ``try_variant_get``: every step is a built-in
expression, and pages are processed in parallel across the fetch log's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date, is_truthy, loose_count

COUNT_FIELDS = ("active_users", "events")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per item of each page, keeping the page's fetch, feed, date and number.

    ``item`` is the element as compact JSON text and ``item_index`` its 0-based
    position; a missing, NULL or empty ``items`` list gives no row.
    ``next_page_truthy`` says whether the page points on to another.
    """
    body = pages.select(
        "fetch_id", "feed", "page_date", "page_no", "per_page", "fetched_at", F.try_parse_json("body").alias("_v")
    )
    return body.select(
        "fetch_id",
        "feed",
        "page_date",
        "page_no",
        "fetched_at",
        is_truthy(_field(F.col("_v"), "next_page")).alias("next_page_truthy"),
        F.posexplode(F.try_variant_get(F.col("_v"), "$.items", "array<variant>")).alias("item_index", "_item"),
    ).select(
        "fetch_id",
        "feed",
        "page_date",
        "page_no",
        "fetched_at",
        F.col("item_index").cast("int").alias("item_index"),
        "_item",
        F.to_json(F.col("_item")).alias("item"),
        "next_page_truthy",
    )


def normalize_items(items: DataFrame) -> DataFrame:
    """The five-field usage record of each item, plus whether both counts were readable.

    ``date`` is the requested page date whatever ``ts`` says; counts follow
    :func:`loose_count`; other item fields are dropped.
    """
    v = F.col("_item")
    counts = {c: loose_count(_field(v, c)) for c in COUNT_FIELDS}
    return items.select(
        "fetch_id",
        "feed",
        "item_index",
        F.try_variant_get(v, "$.company_id", "string").alias("company_id"),
        F.col("page_date").alias("date"),
        counts["active_users"].alias("active_users"),
        counts["events"].alias("events"),
        F.try_variant_get(v, "$.ts", "string").alias("raw_ts"),
        (counts["active_users"].isNotNull() & counts["events"].isNotNull()).alias("valid"),
        "item",
    )


def coerce_profile(items: DataFrame) -> DataFrame:
    """Each distinct raw count value per field with its coerced integer (or failure) and
    how often it occurs. A missing field is written ``'absent'``."""
    per_field = items.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), _field(F.col("_item"), c).alias("v")) for c in COUNT_FIELDS])
        ).alias("f")
    ).select("f.field", "f.v")
    coerced = loose_count(F.col("v"))
    return (
        per_field.select(
            "field",
            F.coalesce(F.to_json(F.col("v")), F.lit("absent")).alias("raw_value"),
            coerced.alias("coerced"),
        )
        .groupBy("field", "raw_value")
        .agg(
            F.max("coerced").alias("coerced"),
            F.max(F.col("coerced").isNotNull()).alias("ok"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def followed_pages(pages: DataFrame, start=None, end=None) -> DataFrame:
    """The pages a client following ``next_page`` from page 1 would read, per feed and date.

    Of a page fetched twice the later fetch counts. Page ``p`` is read when pages
    ``1..p-1`` all exist and each points on; a missing page ends the chain. Stated
    without ordering a date's pages in one task: the last page read is the smaller of
    the first page that does not point on and the page before the first gap (the
    first page whose predecessor is missing), found by aggregation and a self-join on
    the page number.
    """
    if start is not None:
        pages = pages.where(F.col("page_date") >= F.lit(as_date(start)))
    if end is not None:
        pages = pages.where(F.col("page_date") <= F.lit(as_date(end)))
    key = ["feed", "page_date"]
    latest = (
        pages.where(F.col("page_no") >= 1)
        .groupBy(*key, "page_no")
        .agg(F.max_by(F.struct("fetch_id", "per_page", "fetched_at", "body"), F.struct("fetched_at", "fetch_id")).alias("p"))
        .select(*key, "page_no", "p.*")
    )
    meta = latest.select(*key, "page_no", is_truthy(_field(F.try_parse_json("body"), "next_page")).alias("points_on"))
    stops = meta.where(~F.col("points_on")).groupBy(*key).agg(F.min("page_no").alias("stop"))
    after = meta.select(*key, (F.col("page_no") + 1).alias("page_no"), F.lit(True).alias("has_prev"))
    gaps = (
        meta.join(after, [*key, "page_no"], "left")
        .where((F.col("page_no") > 1) & F.col("has_prev").isNull())
        .groupBy(*key)
        .agg((F.min("page_no") - 1).alias("before_gap"))
    )
    big = F.lit(2**31 - 1)
    bounds = (
        meta.where(F.col("page_no") == 1)
        .select(*key)
        .join(stops, key, "left")
        .join(gaps, key, "left")
        .select(*key, F.least(F.coalesce("stop", big), F.coalesce("before_gap", big)).alias("_last"))
    )
    return latest.join(bounds, key).where(F.col("page_no") <= F.col("_last")).drop("_last")


def ingest_records(pages: DataFrame, start=None, end=None, freeze: bool = False) -> tuple[DataFrame, DataFrame]:
    """Normalized usage records of the followed pages, and the quarantined items.

    Items with a count that cannot be read as an integer go to quarantine with the
    reason ``unreadable_count`` and the raw item text; repeated items stay. With
    ``freeze`` the parsed items are checkpointed once, so writing both outputs parses
    the pages once.
    """
    items = normalize_items(explode_pages(followed_pages(pages, start, end)))
    if freeze:
        items = items.checkpoint(eager=True)
    good = items.where("valid").select("feed", "company_id", "date", "active_users", "events", "raw_ts")
    bad = items.where(~F.col("valid")).select(
        "fetch_id", "feed", "date", "item_index", "item", F.lit("unreadable_count").alias("reason")
    )
    return good, bad
