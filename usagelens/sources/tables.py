"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "crm_files",
    "crm_csv_lines",
    "company_dim",
    "api_pages",
    "landed_lines",
    "usage_staged",
    "usage_event_feed",
    "job_watermarks",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``.

    Reads are lazy: filters and projections applied later reach the Parquet scan as
    pushed filters and a pruned read schema.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
