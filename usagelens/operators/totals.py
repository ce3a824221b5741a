"""Event totals per company and day, bookmarks and the incremental window.

Sums run as partial plus final hash aggregation, so the shuffle carries one partial
row per key and task however many raw rows a large tenant contributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date, null_safe_sum, utc_date
from usagelens.operators.activity import in_window

EVENT_KEY = ["event_id", "company_id", "date", "events"]


def event_totals(usage: DataFrame, start=None, end=None) -> DataFrame:
    """Plain sums of events per company and date; an all-NULL group stays NULL."""
    return (
        in_window(usage, "date", start, end)
        .groupBy("company_id", "date")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )


def event_totals_null_safe(usage: DataFrame, start=None, end=None) -> DataFrame:
    """Sums of events per company and date with NULL as 0, as the aggregate table stores them."""
    return (
        in_window(usage, "date", start, end)
        .groupBy("company_id", "date")
        .agg(null_safe_sum(F.col("events")).cast("bigint").alias("events"))
    )


def distinct_events(feed: DataFrame) -> DataFrame:
    """The distinct (event_id, company_id, date, events) tuples: redeliveries removed.

    Two rows with one id and different counts are two events and both stay.
    """
    return feed.select(*EVENT_KEY).distinct()


def event_totals_deduped(feed: DataFrame) -> DataFrame:
    """Event totals per company and date over the distinct event tuples; NULL if all NULL."""
    return distinct_events(feed).groupBy("company_id", "date").agg(F.sum("events").cast("bigint").alias("events"))


def event_totals_normalized(feed: DataFrame) -> DataFrame:
    """Totals per company and UTC day of the event time, every row counted, NULL as 0."""
    return (
        feed.groupBy("company_id", utc_date(F.col("ts")).alias("day"))
        .agg(null_safe_sum(F.col("events").cast("bigint")).cast("bigint").alias("events"))
    )


def last_watermark(log: DataFrame, job: str | None = None) -> DataFrame:
    """The latest processed date per job, or of one job (NULL when it has no rows)."""
    if job is None:
        return log.groupBy("job_name").agg(F.max("processed_date").alias("last_processed_date"))
    mine = log.where(F.col("job_name") == F.lit(job))
    return mine.agg(F.max("processed_date").alias("last_processed_date")).select(
        F.lit(job).alias("job_name"), "last_processed_date"
    )


def pending_window(log: DataFrame, job: str, today, floor) -> DataFrame:
    """From the day after the job's bookmark (or ``floor``) to yesterday; no row if empty."""
    last = last_watermark(log, job)
    start = F.date_add(F.coalesce(F.col("last_processed_date"), F.lit(as_date(floor))), 1)
    end = F.date_sub(F.lit(as_date(today)), 1)
    return last.select("job_name", start.alias("start_date"), end.alias("end_date")).where(
        F.col("start_date") <= F.col("end_date")
    )


def rows_since(feed: DataFrame, mark=None, ts_col: str = "arrived_at") -> DataFrame:
    """Rows that arrived after ``mark`` (all rows when it is None), with the new mark.

    The new mark is a one-row aggregate joined back by a constant key, so Spark
    broadcasts a single row instead of gathering the rows into one window partition.
    """
    new = feed if mark is None else feed.where(F.col(ts_col) > F.lit(mark).cast("timestamp"))
    top = new.agg(F.max(ts_col).alias("new_mark")).withColumn("_k", F.lit(1))
    return new.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k").drop("_k")


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Per date: rows, redeliveries, ids seen with clashing counts and the excess they add."""
    tuples = feed.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("c"))
    per_date = tuples.groupBy("date").agg(
        F.sum("c").cast("bigint").alias("rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        (F.sum(F.coalesce(F.col("events"), F.lit(0)) * F.col("c")) - F.sum(F.coalesce(F.col("events"), F.lit(0))))
        .cast("bigint")
        .alias("excess_events"),
    )
    values = tuples.select("date", "event_id", "events").distinct()
    clashes = (
        values.groupBy("date", "event_id")
        .agg(F.count(F.lit(1)).alias("v"))
        .where(F.col("v") > 1)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("clashing_ids"))
    )
    return per_date.join(clashes, "date", "left").select(
        "date",
        "rows",
        "redelivered",
        F.coalesce(F.col("clashing_ids"), F.lit(0)).cast("bigint").alias("clashing_ids"),
        "excess_events",
    )


def compare_totals(feed_totals: DataFrame, staged_totals: DataFrame) -> DataFrame:
    """Feed and staged totals side by side per company and date (full outer join)."""
    f = feed_totals.withColumnRenamed("events", "feed_events")
    s = staged_totals.withColumnRenamed("events", "staged_events")
    return f.join(s, ["company_id", "date"], "full_outer").select(
        "company_id",
        "date",
        "feed_events",
        "staged_events",
        (F.col("staged_events") - F.col("feed_events")).alias("diff"),
    )
