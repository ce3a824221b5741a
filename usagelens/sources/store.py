"""The analytics tables: partitioned Parquet under one root, registered in the catalog.

Parquet has no MERGE, UPDATE or DELETE, so every change is a partition rewrite:

* upserts compute the new content of the touched partitions, cut its lineage with
  ``checkpoint()`` (into ``spark.checkpoint.dir``) and write it with dynamic partition
  overwrite by path, so only those partitions are replaced and a plan that reads the
  partitions it replaces is safe, also when a task is retried after an executor loss;
* deletes run ``INSERT OVERWRITE ... PARTITION`` with an empty source, which makes
  Spark remove that partition's files, then drop the partition from the catalog.

Writes are not atomic across partitions or tables: one writer per table is assumed and
each step is written so that repeating it gives the same result.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagelens import schemas
from usagelens.session import checkpoint_root, ensure_utc


@dataclass(frozen=True)
class TableSpec:
    schema: StructType
    partition: str
    core: bool


# Staging, dimension, activity, aggregate and bookmark tables with their partitioning.
TABLES: dict[str, TableSpec] = {
    "stg_crm_companies": TableSpec(schemas.CRM_STORED, "file_date", True),
    "crm_refused_lines": TableSpec(schemas.CRM_REFUSED, "delivered", False),
    "stg_product_usage": TableSpec(schemas.USAGE_STAGED, "date", True),
    "dim_companies": TableSpec(schemas.COMPANY_DIM_SNAPSHOTS, "snapshot", True),
    "company_activity_daily": TableSpec(schemas.ACTIVITY_TABLE, "activity_date", True),
    "daily_company_events": TableSpec(schemas.EVENT_TOTALS, "date", False),
    "etl_watermark": TableSpec(schemas.WATERMARK_LOG, "job_name", False),
    # Day totals kept by the event-totals stream (day = UTC date of the event time).
    "stream_day_totals": TableSpec(schemas.EVENT_TOTALS, "date", False),
    # What the event-totals stream accepted, which days it closed and what came too late.
    "stream_accepted_events": TableSpec(schemas.EVENTS_ACCEPTED, "day", False),
    "stream_day_closings": TableSpec(schemas.DAY_CLOSINGS, "day", False),
    "stream_late_drops": TableSpec(schemas.LATE_DROPS, "batch_id", False),
    # Batches of landed files that reached staging, by stream.
    "stream_staged_batches": TableSpec(schemas.STAGED_BATCHES, "batch_id", False),
    # Daily sums that the activity stream has taken in, by micro-batch.
    "stream_usage_sums": TableSpec(schemas.BATCH_SUMS, "date", False),
    # Extracts of each company's latest activity rows.
    "recent_activity_rows": TableSpec(schemas.RECENT_ROWS, "through", False),
}


def _sql_literal(v) -> str:
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP'{v.isoformat()}'"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


class TableStore:
    """The tables of one deployment: a root folder and a catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        self.database = database

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "TableStore":
        """A new, empty store below the shared checkpoint folder, unique to this call."""
        tag = uuid.uuid4().hex[:12]
        safe = re.sub(r"[^0-9A-Za-z_]", "_", name)
        store = cls(spark, f"{checkpoint_root(spark)}/usagelens-{safe}-{tag}", f"usagelens_{safe}_{tag}")
        store.create_tables(known_empty=True)
        return store

    # -- layout ----------------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_tables(self, reset: bool = False, known_empty: bool = False) -> DataFrame:
        """Create every table if missing; with ``reset``, empty the core four.

        A catalog that lives in memory only has forgotten the tables of earlier sessions. Their
        partitions are listed once here, unless the root is ``known_empty``.
        Returns one row per table with its partition column and location.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
        for name, spec in TABLES.items():
            missing = not self.spark.catalog.tableExists(self.qualified(name))
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING parquet "
                f"PARTITIONED BY (`{spec.partition}`) LOCATION '{self.path(name)}'"
            )
            if missing and not known_empty:
                self._recover(name)
            if reset and spec.core:
                self.truncate(name)
        rows = [(n, s.partition, s.core, self.path(n)) for n, s in TABLES.items()]
        return self.spark.createDataFrame(rows, "table_name string, partition_column string, core boolean, location string")

    def _recover(self, table: str) -> None:
        """Tell the catalog which partitions the table's folder holds."""
        try:
            self.spark.catalog.recoverPartitions(self.qualified(table))
        except Py4JJavaError as err:  # a table never written has no folder yet
            if "FileNotFoundException" not in str(err.java_exception):
                raise

    # -- reads -----------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The table as the catalog knows it: only partitions that a query needs are listed."""
        return self.spark.table(self.qualified(table))

    def partition_values(self, table: str) -> list[str]:
        """The partition values of a table as text, from the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def partition_dates(self, table: str) -> list[dt.date]:
        """The partition values of a table partitioned by date, in order."""
        return sorted(map(dt.date.fromisoformat, self.partition_values(table)))

    # -- writes ----------------------------------------------------------------------

    def _refresh(self, table: str) -> None:
        self.spark.catalog.refreshTable(self.qualified(table))

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        """Write rows by partition and add the partitions written to the catalog.

        Rows are rebalanced by partition value first: files follow the size of the data, not
        the number of tasks, and a large partition is still split over several.
        """
        spec, touched = TABLES[table], Observation()
        (
            rows.hint("rebalance", spec.partition)
            .observe(touched, F.collect_set(spec.partition).alias("values"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(spec.partition)
            .parquet(self.path(table))
        )
        if values := touched.get["values"]:
            parts = " ".join(f"PARTITION (`{spec.partition}` = {_sql_literal(v)})" for v in sorted(values))
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {parts}")
        self._refresh(table)

    def overwrite_partitions(self, table: str, df: DataFrame, reads_target: bool = True) -> None:
        """Replace exactly the partitions present in ``df`` with its rows.

        When ``df`` may read the partitions it replaces (``reads_target``), its rows are
        first checkpointed, so the write never reads files it is deleting.
        """
        spec = TABLES[table]
        frozen = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if reads_target:
            frozen = frozen.checkpoint(eager=True)
        self._write(table, frozen, "overwrite")

    def replace_files(self, table: str, rows: DataFrame, files: DataFrame) -> None:
        """Replace the rows that earlier loads of ``files`` (landed_file) left by ``rows``.

        Rows of other files stay, also in the partitions that are rewritten.
        """
        part, stored = TABLES[table].partition, self.read(table)
        before = stored.join(files, "landed_file", "left_semi").select(part)
        touched = [r[0] for r in before.union(rows.select(part)).distinct().collect()]
        kept = stored.where(F.col(part).isin(touched)).join(files, "landed_file", "left_anti")
        content = kept.unionByName(rows).checkpoint(eager=True)
        left = {r[0] for r in content.select(part).distinct().collect()}
        self.overwrite_partitions(table, content, reads_target=False)
        self.drop_partitions(table, [v for v in touched if v not in left])

    def replace_partition(self, table: str, value: dt.date | int, rows: DataFrame) -> None:
        """Make ``rows``, which must not read it, the content of one partition."""
        spec = TABLES[table]
        columns = [F.col(f.name).cast(f.dataType) for f in spec.schema.fields if f.name != spec.partition]
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.path(table)}/{spec.partition}={value}")
        part = f"`{spec.partition}` = {_sql_literal(value)}"
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS PARTITION ({part})")
        self._refresh(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to the table's partitions."""
        spec = TABLES[table]
        self._write(table, df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]), "append")

    def drop_partitions(self, table: str, values) -> None:
        """Remove the partitions with the given values, files and catalog entries."""
        if not values:
            return
        spec = TABLES[table]
        data_cols = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields if f.name != spec.partition
        )
        for v in values:
            part = f"`{spec.partition}` = {_sql_literal(v)}"
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION ({part}) SELECT {data_cols} WHERE false")
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION ({part})")
        self._refresh(table)

    def truncate(self, table: str) -> None:
        """Remove every row of a table (Spark deletes its partitions' files)."""
        spec = TABLES[table]
        values = [r[0] for r in self.read(table).select(spec.partition).distinct().collect()]
        self.drop_partitions(table, values)
