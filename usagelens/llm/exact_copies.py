"""Exact copies: documents whose texts are the same but for white space.

Texts are grouped by a 128-bit content hash. The bytes of the texts behind each hash are
compared as well, so that two texts that share a hash by chance stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group of each row (doc_id, text): which document stays, and how many rows are equal.

    Of equal texts the longest original stays, then the one with the smallest doc_id; a row
    without a doc_id stays only if no other row of its group has one. Null counts as empty, and
    all texts without a letter or sign are equal. Repeated rows are returned as often as they
    come and count as often; those under the doc_id that stays are all marked as kept. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("hash", hashed(F.col("content")))
    # Equal texts are merged before the shuffle: a group of copies sends one text from each task.
    shared = rows.select("hash", "content").distinct().groupBy("hash").count().where("count > 1")
    shared = saved(shared.select("hash", F.lit(True).alias("shared")), "shared-hashes")
    members = saved(
        rows.join(shared, "hash", "left").select(
            "doc_id",
            "n_chars",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("shared"), F.encode("content", "UTF-8")).otherwise(F.col("hash")).alias("class"),
        ),
        "hashed-documents",
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), -F.col("n_chars"), "doc_id"))["doc_id"]
    groups = members.groupBy("class").agg(first.alias("keep_id"), F.count("*").alias("group_size"))
    return members.join(groups, "class").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, one row for each document."""
    return exact_copies(table(spark, data_dir, "documents"))
