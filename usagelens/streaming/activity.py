"""Structured Streaming of staged usage into the activity table and its metrics.

Each micro-batch is summed by company and day, and its sums replace those that an earlier
try of the same batch left, so a retried batch adds nothing twice. The days it touched are
rebuilt from the sums of all batches. Then the metrics are recomputed of each touched company's
rows whose 30-row frames include a touched date. A batch reads the touched and later days and
an extract of each company's latest rows before them, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.operators import activity as act
from usagelens.schemas import ACTIVITY_STORED
from usagelens.session import ensure_utc
from usagelens.sources.recent import ACTIVITY, COLUMNS, earlier_rows, forget_recent
from usagelens.sources.store import TableStore

SUMS = "stream_usage_sums"
KEY = ["company_id", "activity_date"]
STAGED_COLUMNS = "company_id string, date date, active_users bigint, events bigint, src_ingested_at timestamp, src_file_name string, raw_json string"


def read_staged_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Staged usage landed as Parquet files below ``source``, oldest file first."""
    ensure_utc(spark)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .schema(STAGED_COLUMNS)
        .parquet(source)
    )


def dependent_rows(rows: DataFrame) -> DataFrame:
    """Rows whose 30-row frame includes a ``touched`` row: the touched rows themselves and, per
    company, up to 29 rows after each of them."""
    frame = act.company_order().rowsBetween(-(act.ROWS_30 - 1), Window.currentRow)
    return rows.withColumn("_dep", F.max("touched").over(frame)).where("_dep").drop("touched", "_dep")


def with_rebuilt(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Daily sums of ``stored`` rows, replaced or joined by ``touched`` ones of ``rebuilt``.

    A rebuilt row takes over the creation time of the stored row that it replaces. Both lie side by
    side once the rows are in company and date order, as the metrics need them anyway, so neither
    is looked up in the other.
    """
    rows = stored.withColumn("touched", F.lit(False)).unionByName(rebuilt.withColumn("touched", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("company_id").orderBy("date", "touched")
    replaces = F.lag("date").over(order) == F.col("date")
    return (
        rows.withColumns(
            {
                "created_at": F.when(replaces, F.lag("created_at").over(order)).otherwise(F.col("created_at")),
                "_replaced": F.coalesce(F.lead("date").over(order) == F.col("date"), F.lit(False)),
            }
        )
        .where(~F.col("_replaced"))
        .drop("_replaced")
    )


def apply_batch(store: TableStore, dim: DataFrame, batch: DataFrame, batch_id: int, now=None) -> None:
    """Take in the batch's sums, then rebuild its keys and refresh the dependent metrics."""
    sums = act.daily_usage(batch).withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True)
    days = sorted(r[0] for r in sums.select("date").distinct().collect())
    if not days:
        return
    others = store.read(SUMS).where(F.col("date").isin(days) & (F.col("batch_id") != F.lit(batch_id)))
    so_far = others.unionByName(sums).checkpoint(eager=True)
    store.overwrite_partitions(SUMS, so_far, reads_target=False)

    rebuilt = act.daily_usage(so_far.join(sums.select("company_id", "date"), ["company_id", "date"], "left_semi"))
    table = store.read(ACTIVITY)
    stored = (
        table.where(F.col("activity_date") >= F.lit(days[0]))
        .select(*COLUMNS, "created_at")
        .unionByName(earlier_rows(store, days[0]), allowMissingColumns=True)
        .join(sums.select("company_id").distinct(), "company_id", "left_semi")
        .withColumnRenamed("activity_date", "date")
    )
    usage = with_rebuilt(stored, rebuilt)
    # marked while they meet, so that the finished rows needn't be joined to the keys again
    fresh = act.with_metrics(act.shape_activity_rows(act.enrich_usage(usage, dim), keep=["touched", "created_at"]))
    clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    out = (
        dependent_rows(fresh)
        .withColumns({"created_at": F.coalesce("created_at", clock), "updated_at": clock})
        .select(*ACTIVITY_STORED)
        .checkpoint(eager=True)
    )
    dates = [r[0] for r in out.select("activity_date").distinct().collect()]
    kept = table.where(F.col("activity_date").isin(dates)).join(out.select(*KEY), KEY, "left_anti")
    kept = kept.select(*ACTIVITY_STORED).checkpoint(eager=True)
    forget_recent(store, days[0])
    store.overwrite_partitions(ACTIVITY, kept.unionByName(out), reads_target=False)


def start_activity(
    spark: SparkSession, source: str, dim: DataFrame, store: TableStore, checkpoint: str, files_per_batch: int = 1, now=None
) -> StreamingQuery:
    """Keep ``store``'s activity table current with every staged file available now."""
    stream = read_staged_stream(spark, source, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(store, dim, df, bid, now))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_activity(store: TableStore) -> DataFrame:
    """The activity table's key, measures and metrics."""
    return store.read(ACTIVITY).select(
        *KEY, "active_users", "events", *act.METRIC_COLUMNS
    )
