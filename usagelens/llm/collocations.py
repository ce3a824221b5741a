"""Phrase collocations: words that occur together far more often than apart.

Texts are cut at trigger words, chosen by hash, into chunks that overlap by the longest phrase
less a word. Equal passages give equal chunks wherever they stand, so the corpus becomes a
dictionary of distinct chunks with their frequencies, and phrases are counted once for each
distinct chunk. A phrase belongs to the chunk in which it starts before the overlap.

Most phrases are rare. A first pass adds up hashed phrase counts in a sketch of fixed size; only
phrases whose cell reaches the minimum are then counted exactly. The sketch never misses a
frequent phrase. The more distinct phrases there are, the more rare ones slip through to the
exact count, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.llm.tables import saved, table

#: Phrases have up to so many words and occur so often at least.
LONGEST, MIN_COUNT = 4, 30
#: A phrase is dropped for a longer one that makes up this percentage of its occurrences.
COVERED_PERCENT = 80
#: Languages list their best phrases up to this rank.
TOP = 2000
SCORE_SCALE = 2_000_000
#: One of so many words is a trigger.
TRIGGER_ONE_IN = 32

#: Ends a piece of text; phrases don't cross it. Parts a chunk from its overlap: ``OVERLAP``.
BREAK, OVERLAP = b"\n", b"\t"
LETTERS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9
)

#: Cells of the sketch, one byte each, and of the blocks in which it travels.
CELLS, BLOCK = 1 << 26, 1 << 18


def chunks(text: str | None) -> list[bytes]:
    """Chunks of a text, each with its overlap after a tab; words are parted by single spaces."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS)
    words = [w for w in plain.replace(BREAK, b" \n ").split(b" ") if w]
    cuts = [k for k, w in enumerate(words) if k and not crc32(w) % TRIGGER_ONE_IN]
    return [
        b" ".join(words[a:b]) + OVERLAP + b" ".join(words[b : b + LONGEST - 1])
        for a, b in zip([0, *cuts], [*cuts, len(words)])
        if a < b
    ]


def dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of each language with their frequency: lang, chunk, times."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks(text) for text in batch["text"].to_pylist()]
            langs = batch["lang"].take(pa.array(np.repeat(np.arange(len(found)), [len(c) for c in found])))
            flat = pa.array([c for text in found for c in text], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs, flat], ["lang", "chunk"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    found = docs.select(lang, "text").mapInArrow(parsed, "lang string, chunk string")
    return found.groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class Parsed:
    """The words of a batch of chunks laid end to end."""

    def __init__(self, batch: pa.RecordBatch):
        marked = pc.replace_substring(batch["chunk"], "\t", " \t ")
        split = pc.split_pattern(marked, " ")
        self.words = split.flatten()
        self.row = pc.list_parent_indices(split).to_numpy()
        self.times = batch["times"].to_numpy()
        self.langs = batch["lang"]
        keep = pc.not_equal(self.words, "")
        self.words, self.row = self.words.filter(keep), self.row[keep.to_numpy(zero_copy_only=False)]
        tab = pc.equal(self.words, "\t").to_numpy(zero_copy_only=False)
        # Words after the tab of their chunk only complete phrases that start before it.
        tabs = np.cumsum(tab)
        self.owned = (tabs == self.row)[~tab]
        self.words, self.row = self.words.filter(pa.array(~tab)), self.row[~tab]
        self.coded = self.words.dictionary_encode()
        self.ends = pc.equal(self.words, "\n").to_numpy(zero_copy_only=False)
        self.owned &= ~self.ends

    def starts(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each phrase length, where its phrases start."""
        going, n = self.owned, len(self.row)
        for length in range(1, LONGEST + 1):
            if length > 1:
                last = np.arange(n) + length - 1
                inside = last < n
                last = np.where(inside, last, 0)
                going = going & inside & (self.row[last] == self.row) & ~self.ends[last]
            yield length, np.flatnonzero(going)

    def cells(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Phrase length, starts, and the sketch cell of each phrase there."""
        spelt, seed = self.coded.dictionary.to_pylist(), {}
        of_word = np.array([xxhash.xxh64_intdigest(w) for w in spelt], np.uint64)[self.coded.indices.to_numpy()]
        of_lang = np.array(
            [seed.setdefault(v, xxhash.xxh64_intdigest(v)) for v in self.langs.to_pylist()], np.uint64
        )[self.row]
        for length, at in self.starts():
            mixed = of_lang[at]
            for k in range(length):
                mixed = (mixed ^ of_word[at + k]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield length, at, (mixed % np.uint64(CELLS)).astype(np.int64)


def frequent_cells(parse: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each cell of the sketch: whether its phrases together occur often enough.

    Each task sends the blocks of its own sketch that hold anything. What comes back to the
    driver has a fixed size: eight megabytes.
    """

    def added(cells: np.ndarray, where: np.ndarray, counts: np.ndarray) -> None:
        cells[where] = np.minimum(cells[where] + np.minimum(counts, min_count).astype(np.uint16), min_count)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint8)
        for batch in batches:
            words = Parsed(batch)
            found = [(cell, words.times[words.row[at]]) for _, at, cell in words.cells()]
            cell, times = (np.concatenate(part) for part in zip(*found))
            where, place = np.unique(cell, return_inverse=True)
            added(cells, where, np.bincount(place, times).astype(np.int64))
        for k, block in enumerate(cells.reshape(-1, BLOCK)):
            if block.any():
                packed = pa.compress(block.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([packed])], ["block", "cells"])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch["block"], batch["cells"]):
                block = np.frombuffer(pa.decompress(packed, BLOCK, "zstd", asbytes=True), np.uint8)
                total = sums.setdefault(k, np.zeros(BLOCK, np.uint8))
                added(total, np.arange(BLOCK), block)
        bits = [np.packbits(block >= min_count).tobytes() for block in sums.values()]
        yield pd.DataFrame({"block": list(sums), "bits": bits})

    sketches = parse.mapInArrow(sketched, "block long, cells binary").repartition("block")
    bits = np.zeros((CELLS // BLOCK, BLOCK // 8), np.uint8)
    for k, block in sketches.mapInPandas(summed, "block long, bits binary").collect():
        bits[k] = np.frombuffer(block, np.uint8)
    return bits.ravel()


def phrase_counts(parse: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of up to four words that occur often enough: lang, phrase, words, f."""
    often = parse.sparkSession.sparkContext.broadcast(frequent_cells(parse, min_count))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Parsed(batch)
            for length, at, cell in words.cells():
                at = at[(often.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1]
                parts = [words.words.take(pa.array(at + k)) for k in range(length)]
                found = pa.table({
                    "lang": words.langs.take(pa.array(words.row[at])),
                    "phrase": pc.binary_join_element_wise(*parts, " "),
                    "f": words.times[words.row[at]],
                }).group_by(["lang", "phrase"]).aggregate([("f", "sum")])
                found = found.rename_columns({"f_sum": "f"}).append_column("words", pa.array([length] * len(found), pa.int32()))
                yield from found.select(["lang", "phrase", "words", "f"]).to_batches()

    counts = parse.mapInArrow(counted, "lang string, phrase string, words int, f long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def _part(first: int | Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts l and r of their weakest cut's parts and its score.

    Scores are computed in decimals: the products may pass 64 bits.
    """
    cuts = counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(1, F.col("k")), "right": _part(F.col("k") + 1, F.col("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr(f"CAST(f AS DECIMAL(20, 0)) * {SCORE_SCALE} div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "f").agg(weakest).select(
        "lang", "phrase", "words", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score"
    )


def covering(counts: DataFrame) -> DataFrame:
    """For each shorter phrase inside a longer one, the count of the most frequent longer one."""
    n = F.col("words")
    inner = (
        counts.where("words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), n - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n - F.col("size") + 1)))
    )
    inner = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "f")
    return inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best phrases of each language among the rows (lang, text), by rank.

    Returns lang, rank, phrase, its count a, the counts l and r of its parts, the language's number
    of words n, and the score. Null texts have no words, a null lang is ``und``. Repeated rows
    count as often as they come. Other columns are ignored. ``min_count`` is at most 255.
    """
    parse = saved(dictionary(docs), "chunks")
    counts = saved(phrase_counts(parse, min_count), "phrase-counts")
    owned = F.split(F.substring_index("chunk", OVERLAP.decode(), 1), " ")
    n_words = F.size(F.filter(owned, lambda w: (w != "") & (w != BREAK.decode())))
    totals = parse.groupBy("lang").agg(F.sum(n_words * F.col("times")).alias("n"))
    free = F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED_PERCENT, F.lit(True))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored(counts)
        .join(covering(counts), ["lang", "phrase"], "left")
        .where(free)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(table(spark, data_dir, "documents"))
