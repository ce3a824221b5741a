"""Structured Streaming over the event-level usage feed: redelivery removal and daily
event totals kept current with late events accepted within a delay.

Redelivery removal holds Spark state for the delay only. The totals keep their state in
tables, by day. Progress lives in each query's checkpoint folder, so a restart resumes
after the last committed batch and a replayed batch gives the same output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.operators.merge import upsert_totals
from usagelens.operators.totals import EVENT_KEY
from usagelens.session import ensure_utc
from usagelens.sources.store import TableStore

DEFAULT_DELAY = "7 days"
DAY_TOTALS = "stream_day_totals"
ACCEPTED, CLOSINGS, LATE_DROPS = "stream_accepted_events", "stream_day_closings", "stream_late_drops"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_feed(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The event feed landed as Parquet files below ``source``, as a stream.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, so a feed landed
    in arrival order is read in arrival order.
    """
    ensure_utc(spark)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .schema("event_id bigint, company_id string, date date, events bigint, ts timestamp, arrived_at timestamp")
        .parquet(source)
    )


def dedupe_events(feed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each distinct (event_id, company_id, date, events) once, as first delivered.

    Copies arriving while the watermark (highest ``ts`` seen minus ``delay``) has not
    passed the event's ``ts`` are dropped; state for an event is kept no longer.
    """
    return feed.withWatermark("ts", delay).dropDuplicatesWithinWatermark(EVENT_KEY)


def start_dedupe(
    spark: SparkSession, source: str, target: str, checkpoint: str, delay: str = DEFAULT_DELAY, files_per_batch: int = 1
) -> StreamingQuery:
    """Append each distinct event once to the Parquet folder ``target`` (the file sink
    commits every batch exactly once) and process every file available now.

    Every batch loads, saves and writes a file for each partition of the state, however few
    events it holds. So a new stream has at most two for each core; a restarted one keeps its own.
    """
    deduped = dedupe_events(read_feed(spark, source, files_per_batch), delay)
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    before = spark.conf.get(STATE_PARTITIONS)
    spark.conf.set(STATE_PARTITIONS, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the stream keeps the settings that it starts with
    finally:
        spark.conf.set(STATE_PARTITIONS, before)


def closing_times(store: TableStore, days: DataFrame) -> DataFrame:
    """``closed_at`` of those of the ``days`` (day) that have closed so far.

    A day closes with the first later day that does, so only closings from the earliest of the
    days on are read.
    """
    first = days.agg(F.min("day")).first()[0]
    closings = store.read(CLOSINGS).where(F.col("day") >= F.lit(first)).groupBy("day").agg(F.min("closed_at").alias("closed_at"))
    return (
        days.alias("d").join(closings.alias("c"), F.col("c.day") >= F.col("d.day"))
        .groupBy("d.day").agg(F.min("closed_at").alias("closed_at"))
    )


def same_event(a: str, b: str) -> list[Column]:
    """Join condition of two aliased tables: copies of one event of one day."""
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in [*EVENT_KEY, "day"]]


def accept_events(store: TableStore, batch: DataFrame, batch_id: int, delay: str) -> DataFrame:
    """Keep the batch's events that are on time and new; return all that were accepted for its days.

    A day (UTC date of ``ts``) closes at the earliest arrival of an event whose ``ts`` is more
    than ``delay`` past the day's end. Arrivals after that are late: they are kept apart and
    left for a backfill. Only arrival times decide, so the result doesn't depend on
    where batches end. Only the days in the batch are read and rewritten; a replay replaces
    what the batch's first try left there.
    """
    rows = batch.withColumn("day", F.to_date("ts")).checkpoint(eager=True)
    # the last day that an event closes, by being more than the delay past its end
    closes = F.date_sub(F.to_date(F.col("ts") - F.expr(f"INTERVAL {delay}") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    closing = rows.groupBy(closes.alias("day")).agg(F.min("arrived_at").alias("closed_at"))
    store.append(CLOSINGS, closing)  # a replay adds the same times again, which changes no minimum

    days = rows.select("day").distinct()
    timed = rows.join(closing_times(store, days), "day", "left").withColumn(
        "late", F.coalesce(F.col("arrived_at") > F.col("closed_at"), F.lit(False))
    )
    late = timed.where("late").withColumn("batch_id", F.lit(batch_id))
    store.overwrite_partitions(LATE_DROPS, late, reads_target=False)

    key = [*EVENT_KEY, "day"]
    touched = F.col("day").isin([r[0] for r in days.collect()])
    earlier = store.read(ACCEPTED).where(touched & (F.col("batch_id") != batch_id))
    new = timed.where(~F.col("late")).select(*key).distinct().alias("n").join(earlier.alias("o"), same_event("n", "o"), "left_anti")
    store.overwrite_partitions(ACCEPTED, earlier.unionByName(new.withColumn("batch_id", F.lit(batch_id))))
    return store.read(ACCEPTED).where(touched)


def update_day_totals(store: TableStore, batch: DataFrame, batch_id: int, delay: str, now) -> None:
    """Bring the totals of the companies and days that a batch changes up to date.

    They are summed anew from the accepted events, so a replayed batch changes nothing.
    """
    accepted = accept_events(store, batch, batch_id, delay)
    changed = accepted.where(F.col("batch_id") == batch_id).select("company_id", "day").distinct()
    events = accepted.join(changed, ["company_id", "day"], "left_semi")
    totals = events.groupBy("company_id", F.col("day").alias("date")).agg(
        F.sum(F.coalesce("events", F.lit(0))).cast("bigint").alias("events")
    )
    rows = totals.checkpoint(eager=True)
    days = [r[0] for r in rows.select("date").distinct().collect()]
    if days:
        stored = store.read(DAY_TOTALS).where(F.col("date").isin(days))
        store.overwrite_partitions(DAY_TOTALS, upsert_totals(stored, rows, now))


def start_event_totals(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
    files_per_batch: int = 1,
    now=None,
) -> StreamingQuery:
    """Keep ``store``'s day totals current from the feed below ``source``, read in arrival
    order. Processes every file available now, then stops."""

    def write(batch: DataFrame, batch_id: int) -> None:
        update_day_totals(store, batch, batch_id, delay, now if now is not None else F.current_timestamp())

    return (
        read_feed(spark, source, files_per_batch).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_day_totals(store: TableStore) -> DataFrame:
    """The totals table as ``(company_id, day, events)``."""
    return store.read(DAY_TOTALS).select("company_id", F.col("date").alias("day"), "events")


def late_drops(store: TableStore) -> DataFrame:
    """Per day, the events dropped because their first copy came after the day had closed.

    Late copies of events that were counted in time are no drops. ``dropped_events`` is what
    a backfill adds to the day's totals.
    """
    first = store.read(LATE_DROPS).groupBy(*EVENT_KEY, "day").agg(F.min("arrived_at").alias("arrived_at"))
    dropped = first.alias("l").join(store.read(ACCEPTED).alias("a"), same_event("l", "a"), "left_anti")
    by_day = dropped.groupBy("day").agg(
        F.count("*").alias("dropped"),
        F.sum(F.coalesce("events", F.lit(0))).cast("bigint").alias("dropped_events"),
        F.max("arrived_at").alias("last_arrival"),
    )
    closed = closing_times(store, by_day.select("day"))
    return by_day.join(closed, "day").select("day", "closed_at", "dropped", "dropped_events", "last_arrival")
