"""Writing results out: a lookup-friendly layout of the activity table and delivery to
an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_clustered(df: DataFrame, path: str, date_col: str, key: str, files_per_date: int = 1) -> None:
    """Write ``df`` with one folder per ``date_col`` value and rows sorted by ``key``
    inside each file.

    A range repartition on (date, key) gives each task a contiguous slice of dates and
    keys, so a date's rows spread over at most a few files with disjoint key ranges;
    Parquet's per-file and per-row-group min/max of ``key`` then let a lookup of one
    company and date skip everything but one folder and usually one row group.
    Partition counts follow the data (``files_per_date`` tasks per distinct date), and
    the range boundaries come from Spark's sampling, so a large date is split rather
    than given to one task.
    """
    dates = df.select(date_col).distinct().count()
    (
        df.repartitionByRange(max(1, dates * files_per_date), date_col, key)
        .sortWithinPartitions(date_col, key)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .parquet(path)
    )


def export_jdbc(
    df: DataFrame, url: str, table: str, batch_size: int = 10_000, connections: int = 8, properties: dict | None = None
) -> None:
    """Append ``df`` to the database table ``table`` at ``url`` in batched inserts.

    At most ``connections`` tasks write at once (the frame is coalesced to that many
    partitions, so the database sees a bounded number of sessions), each sending
    ``batch_size`` rows per round trip. Driver class and credentials go in
    ``properties``.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.coalesce(connections).write.jdbc(url, table, mode="append", properties=props)
