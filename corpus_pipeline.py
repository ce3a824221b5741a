"""Prepare a corpus for training: documents in, packed training sequences out.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet below the shared checkpoint folder and reads it again for the
next one. A run with a name can be started again after a failure: it goes on after the last
finished stage. All stages but the last keep the columns of ``documents``.

Null, empty and very long texts, repeated rows, missing ids and empty tables pass every stage.
Documents without a doc_id can't be judged by quality and stay; near duplicates, blank
texts among them, leave one document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm import mixing, packing, quality, secret_scan, simhash
from usagelens.llm.tables import saved, table
from usagelens.session import checkpoint_root, scratch_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose perplexity is above their language's threshold."""
    trusted = quality.trusted_documents(table(spark, data_dir, "labels"))
    # saved first: Spark then knows how few they are, and the texts needn't travel to meet them
    rejected = saved(quality.judge(docs, trusted).where("not kept").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secret_scan.redact(docs, scratch_dir(spark, "blob-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def finished(spark: SparkSession, folder: str) -> str | None:
    """The folder of a complete result among a stage's attempts, if there is one."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    A second run under the same ``name`` reads the stages that the first one finished, so take a
    new name for new input. Every attempt writes to a folder of its own and none is removed.
    """
    docs = table(spark, data_dir, "documents")
    root = f"{checkpoint_root(spark)}/usagelens/corpus-{name or uuid.uuid4().hex}"
    for stage_name, stage in STAGES:
        folder = f"{root}/{stage_name.replace(' ', '-')}"
        if not finished(spark, folder):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{uuid.uuid4().hex}")
        docs = spark.read.parquet(finished(spark, folder))
    return docs
