"""Structured Streaming of landed NDJSON usage files into the staged usage table.

The landing folder is a file stream source: its checkpoint records every file taken,
so each file is staged once, a restart resumes after the last committed batch, and a
file seen once is not read again even if it later changes.

Each micro-batch holds whole files. It parses and validates their lines as the batch
loader does, quarantines refused lines, and appends the rest to staging.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.schemas import USAGE_SEEN
from usagelens.session import ensure_utc
from usagelens.sources import landed
from usagelens.sources.store import TableStore

STAGED_USAGE, BATCHES = "stg_product_usage", "stream_staged_batches"
PREPARED = USAGE_SEEN


def read_landing_stream(spark: SparkSession, landing: str, files_per_batch: int = 50) -> DataFrame:
    """The ``.ndjson`` files below ``landing`` as a stream of lines with their file."""
    ensure_utc(spark)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", f"*{landed.NDJSON_SUFFIX}")
        .option("recursiveFileLookup", "true")
        .text(landing)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )


def batch_records(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of a micro-batch of whole files that can be staged, and its refused lines.

    Every line is parsed once and stays where it was read. Only refused lines get their number in
    the file: the position in their split plus the line count of the file's earlier splits.
    """
    place = F.struct("_block", F.monotonically_increasing_id().alias("_o")).alias("line_no")
    tagged = landed.tagged_records(batch.select(F.col("_path").alias("file_name"), place, "line"))
    refused_line = F.when(F.col("_reason").isNotNull(), F.col("line"))
    frozen = tagged.withColumn("line", refused_line).checkpoint(eager=True)
    good, bad = landed.split_records(frozen)

    splits = frozen.groupBy("file_name", "line_no._block").agg(F.min("line_no._o").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    number = (F.col("line_no._o") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    numbered = bad.withColumn("_block", F.col("line_no._block")).join(offsets, ["file_name", "_block"])
    return good, numbered.select("file_name", number.alias("line_no"), "reason", "line")


def _prepared(store: TableStore, folder: str) -> DataFrame:
    """The rows that the latest batch prepared; none before the first batch."""
    try:
        return store.spark.read.schema(PREPARED).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return store.spark.createDataFrame([], PREPARED)


def stage_batch(store: TableStore, batch: DataFrame, batch_id: int, now=None, stream: str = "usage") -> None:
    """Stage one micro-batch of landed lines, once however often it is replayed.

    The batch's rows are written to a folder of their own first, in place of those of the batch
    before, then appended to staging, then the batch is marked as staged. A replay of a marked batch does nothing. If a run
    stopped before the mark, the rows it had prepared are taken out of staging again.
    Files of other batches are never touched, whatever their names.
    """
    done = (F.col("batch_id") == batch_id) & (F.col("stream") == stream)
    if store.read(BATCHES).where(done).limit(1).count():
        return
    good, bad = batch_records(batch)
    bad.write.mode("overwrite").parquet(f"{store.root}/_quarantine/usage_lines/stream={stream}/batch_id={batch_id}")
    folder = f"{store.root}/_prepared/{stream}"
    before = _prepared(store, folder).where(F.col("batch_id") == batch_id).drop("batch_id")
    if dates := [r[0] for r in before.select("date").distinct().collect()]:
        staged = store.read(STAGED_USAGE).where(F.col("date").isin(dates)).select(*before.columns)
        kept = staged.exceptAll(before).checkpoint(eager=True)
        emptied = set(dates) - {r[0] for r in kept.select("date").distinct().collect()}
        store.overwrite_partitions(STAGED_USAGE, kept, reads_target=False)
        store.drop_partitions(STAGED_USAGE, sorted(emptied))
    rows = landed.staged_rows(good, now if now is not None else F.current_timestamp())
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
    store.append(STAGED_USAGE, _prepared(store, folder))
    store.append(BATCHES, store.spark.createDataFrame([(stream, batch_id)], "stream string, batch_id long"))


def start_staging(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, files_per_batch: int = 50, now=None
) -> StreamingQuery:
    """Stage every ``.ndjson`` file available below ``landing`` now, then stop."""
    stream = read_landing_stream(spark, landing, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: stage_batch(store, df, bid, now))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
