"""Reading the text tables and saving intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import scratch_dir

#: Whether Spark removes a query's shuffle files when the query ends.
EXCHANGES_GO = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; the path may be in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the shared checkpoint folder and read it back.

    It cuts the lineage: a costly step runs once however often its result is read, and a
    lost executor costs only the tasks it was running. What its tasks exchanged is of no use
    after that and leaves the executors' disks at once.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    before = spark.conf.get(EXCHANGES_GO)
    spark.conf.set(EXCHANGES_GO, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(EXCHANGES_GO, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A name for each different document, also where ids are missing or repeated."""
    return F.concat_ws(":", F.coalesce(docs["doc_id"].cast("string"), F.lit("none")), F.md5(docs["text"]))


def with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns together as ``row``: whatever extra columns are called,
    they don't clash with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns)).alias("row"))


def replace_text(rows: DataFrame, docs: DataFrame, text: Column, unchanged: Column) -> DataFrame:
    """The columns of ``docs`` from ``row``, with a new text and, where present, ``n_chars``."""
    new = rows.withColumns({"new_text": text, "unchanged": unchanged})
    n_chars = F.when(F.col("unchanged"), F.col("row")["n_chars"]).otherwise(F.length("new_text"))
    changed = {"text": F.col("new_text"), "n_chars": n_chars}
    return new.select(
        *(changed.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns)
    )
