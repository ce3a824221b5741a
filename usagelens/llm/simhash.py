"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits. Two that differ in at most ``distance`` bits have a half that
differs in at most ``distance // 2``, so each half gets a tree of its own with that small
search radius. A level of a tree splits fingerprints by their Hamming distance to a vantage
point at the median. By the triangle bound, only fingerprints within the radius beyond the
median can have a partner inside; they are sent to both sides, all others to one. Each leaf
is a shard in which whole fingerprints are compared exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagelens.llm.components import components
from usagelens.llm.tables import row_key, saved, table

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer; 0 for a text without words.

    Works on UTF-8 bytes: lower-casing bytes changes A-Z only, and white space never lies
    inside a character.
    """
    words = WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    shifted = [words[k:] for k in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(s), HASH_SEED) for s in zip(*shifted)])
    n = len(hashes) // 8
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The fingerprint (long) of every row's text, beside the row's other columns."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield batch.drop(columns="text").assign(fingerprint=np.array(prints, np.int64))

    others = StructType([field for field in docs.schema if field.name != "text"])
    return docs.mapInPandas(hashed, others.add("fingerprint", "long"))


def _half(half: int) -> Column:
    """One 32-bit half of the fingerprint, as a long."""
    return F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))


def tree_leaves(prints: DataFrame, n: int, distance: int, leaf_rows: int) -> DataFrame:
    """Every fingerprint once for each leaf that can hold one of its partners.

    Vantage points are fingerprints picked by hash order, one for each level; medians are
    taken over all rows. Adds the columns ``half`` and ``leaf``.
    """
    levels = max(0, math.ceil(1.2 * math.log2(max(1, n) / leaf_rows)))
    if not levels:
        return prints.withColumns({"half": F.lit(0), "leaf": F.lit(0).cast("long")})
    picked = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(levels)
    points = [[r[0], r[1]] for r in picked.select(_half(0), _half(1)).collect()]
    away = {
        f"m{half}_{k}": F.percentile_approx(F.bit_count(_half(half).bitwiseXOR(F.lit(p[half]))), 0.5)
        for half in (0, 1)
        for k, p in enumerate(points)
    }
    medians = prints.agg(*(c.alias(name) for name, c in away.items())).first()
    radius = distance // 2

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for half in (0, 1):
                part = (whole >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
                row, leaf = np.arange(len(batch)), np.zeros(len(batch), np.int64)
                for k, point in enumerate(points):
                    d = np.bitwise_count(part[row] ^ np.uint64(point[half])).astype(int)
                    inner, outer = d <= medians[f"m{half}_{k}"] + radius, d > medians[f"m{half}_{k}"]
                    row = np.concatenate((row[inner], row[outer]))
                    leaf = np.concatenate((2 * leaf[inner], 2 * leaf[outer] + 1))
                yield batch.iloc[row].assign(half=half, leaf=leaf)

    return prints.mapInPandas(walk, "fingerprint long, node long, half int, leaf long")


def link_within(prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Edges that connect exactly the fingerprints reachable in steps of ``distance`` bits.

    A search that never visits a fingerprint twice gives at most one edge for each, however
    many pairs a group of near copies has.
    """
    left, right = [], []
    rest = np.arange(len(prints))
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            i = front.pop()
            near = np.bitwise_count(prints[rest] ^ prints[i]) <= distance
            if near.any():
                found = rest[near]
                front += found.tolist()
                left += [int(nodes[i])] * len(found)
                right += nodes[found].tolist()
                rest = rest[~near]
    return left, right


def near_links(prints: DataFrame, distance: int = 3, leaf_rows: int = 1024) -> DataFrame:
    """Edges (a, b) between nodes whose fingerprints lie within ``distance`` bits.

    ``prints`` holds distinct fingerprints with a node id each. A leaf of more than four
    times ``leaf_rows`` is cut into blocks, and each pair of blocks is a task of its own.
    """
    leaves = saved(tree_leaves(prints, prints.count(), distance, leaf_rows), "leaves")
    most = 4 * leaf_rows
    large = (
        leaves.groupBy("half", "leaf").agg(F.count("*").alias("n")).where(F.col("n") > most)
        .withColumn("blocks", F.ceil(2 * F.col("n") / most).cast("int"))
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (
        leaves.join(large.drop("n"), ["half", "leaf"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        bits = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        a, b = link_within(bits, group["node"].to_numpy(np.int64), distance)
        return pd.DataFrame({"a": a, "b": b}, dtype=np.int64)

    return tasks.select("half", "leaf", "low", "high", "fingerprint", "node").groupBy(
        "half", "leaf", "low", "high"
    ).applyInPandas(linked, "a long, b long")


def fingerprint_groups(prints: DataFrame, distance: int, leaf_rows: int) -> DataFrame:
    """Each distinct fingerprint and its ``group``, the smallest fingerprint reachable from it."""
    distinct = saved(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct(), "distinct-fingerprints")
    return distinct.join(components(near_links(distinct, distance, leaf_rows)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("group")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, leaf_rows: int = 1024
) -> DataFrame:
    """Fingerprint and group of each document (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most ``distance`` bits. Texts without words share fingerprint 0. Rows without a doc_id
    connect others like any row, keep a null doc_id and get their group's id, which is null if
    no member has one.
    Repeated rows are returned as often as they come.
    """
    prints = saved(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    grouped = saved(fingerprint_groups(prints, distance, leaf_rows).join(least, "fingerprint"), "groups")
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(ids, "group"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, leaf_rows: int = 1024
) -> DataFrame:
    """One document of each group of near duplicates, all columns unchanged.

    The one with the smallest doc_id stays; documents without an id come last. Documents
    that share an id are told apart by their texts. All null, empty and blank texts are one group.
    """
    keyed = docs.select("doc_id", row_key(docs).alias("key"), "text")
    prints = saved(fingerprints(keyed, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first")
    kept = prints.join(fingerprint_groups(prints, distance, leaf_rows), "fingerprint").groupBy("group").agg(first)
    return docs.join(kept, row_key(docs) == kept["first"], "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
