"""Delivering the activity table: batches for a SQL database, and a layout for looking up one company."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.plans.history import build_company_activity_history
from usagelens.schemas import ACTIVITY_COLUMNS
from usagelens.session import checkpoint_root, scratch_dir

# What the database table declares: text lengths in characters, and counts as 32-bit integers.
TEXT_LIMITS = {"company_id": 100, "company_name": 255, "country": 100, "industry_tag": 100}
INT_COLUMNS = ["active_users", "events", "rolling_7d_active_users", "rolling_30d_events"]
INT_RANGE = (-(2**31), 2**31 - 1)
BUCKETS = 64


def split_sendable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows the database table takes, with its integer type, and the keys of the others with reasons."""
    reasons = F.array_compact(
        F.array(
            *[F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in TEXT_LIMITS.items()],
            *[F.when(~F.col(c).between(*INT_RANGE), F.lit(f"out_of_range:{c}")) for c in INT_COLUMNS],
        )
    )
    checked = rows.withColumn("_reasons", reasons)
    held = checked.where(F.size("_reasons") > 0).select("company_id", "activity_date", F.col("_reasons").alias("reasons"))
    # a conditional cast: rows that are held back never reach it
    ints = {c: F.when(F.col(c).between(*INT_RANGE), F.col(c)).cast("int") for c in INT_COLUMNS}
    return checked.where(F.size("_reasons") == 0).drop("_reasons").withColumns(ints), held


def numbered_batches(rows: DataFrame, batch_size: int) -> DataFrame:
    """Number batches of ``batch_size`` rows within each date, in order of company id.

    Rows are split into ranges of (date, company) first and sorted there, so no date is sorted in
    one task. A row's place is its place in its range plus the rows of the date's earlier ranges.
    Their counts are one row for each date and range, few enough to be sent to every task.
    """
    key, path = ["activity_date", "company_id"], scratch_dir(rows.sparkSession, "export-ranges")
    ranged = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    ranged = ranged.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    ranged.write.parquet(path)  # written once: a retry could cut the ranges elsewhere
    ranged = rows.sparkSession.read.schema(ranged.schema).parquet(path)
    earlier = Window.partitionBy("activity_date").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("activity_date", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.col("_before") + F.col("_row") - F.col("_first")
    return ranged.join(F.broadcast(before), ["activity_date", "_range"]).select(
        *rows.columns, (F.floor(place / batch_size) + 1).cast("int").alias("batch_no")
    )


def export_activity_jdbc_rows(
    spark: SparkSession, data_dir: str, batch_size: int = 1000, held_back: str | None = None
) -> DataFrame:
    """The activity rows that an export sends, each with its batch within its date.

    Rows the target table would refuse are written, with reasons, to the Parquet folder ``held_back``.
    """
    history, path = build_company_activity_history(spark, data_dir), scratch_dir(spark, "rows-to-export")
    history.write.parquet(path)  # computed once: both parts are read from here, one of them twice
    good, held = split_sendable(spark.read.schema(history.schema).parquet(path))
    held.write.mode("overwrite").parquet(held_back or scratch_dir(spark, "rows-held-back"))
    return numbered_batches(good, batch_size).select(*ACTIVITY_COLUMNS, "batch_no")


def write_by_company(rows: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Save rows as a table bucketed by company: a lookup of one id reads one file.

    Each company's rows lie in the bucket of its id's hash, sorted by id, so Parquet's statistics
    skip most of that file as well. Choose ``buckets`` so that a file has a few hundred MB.
    """
    (
        rows.repartition(buckets, "company_id")
        .write.bucketBy(buckets, "company_id")
        .sortBy("company_id", "activity_date")
        .option("path", path)
        .saveAsTable(table)
    )


def lookup_company(spark: SparkSession, table: str, company_id: str) -> DataFrame:
    """All rows of one company, exact id, from a table that :func:`write_by_company` saved."""
    return spark.table(table).where(F.col("company_id") == F.lit(company_id))


def lookup_company_history(spark: SparkSession, data_dir: str, company_id: str = "c_000000001") -> DataFrame:
    """One company's activity over all dates, read from the table laid out by company."""
    table = f"activity_by_company_{uuid.uuid4().hex[:12]}"
    write_by_company(build_company_activity_history(spark, data_dir), table, f"{checkpoint_root(spark)}/usagelens/{table}")
    return lookup_company(spark, table, company_id).select(*ACTIVITY_COLUMNS)
