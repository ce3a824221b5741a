"""Quality rules on repetition: how much of a text lies inside repeated word sequences.

Rolling hashes of several n-gram lengths are built from one another in numpy; a text fails
where too many of its characters lie inside n-grams, or lines, that it repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from usagelens.llm.tables import table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Most of a text's word characters that may lie in repeated n-grams of each length.
NGRAM_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Most of them that may lie in lines that an earlier line equals.
LINE_LIMIT = 0.30

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, "
    "repeated_share double, dup_line_share double"
)


def covered(words: list[str], lengths: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, which words lie inside an n-gram that occurs twice or more."""
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling, done = ids, 1
    for n in sorted(lengths):
        while done < n and len(rolling):
            rolling = rolling[:-1] * BASE + ids[done:]
            done += 1
        if len(rolling) < 2:
            yield n, np.zeros(len(words), bool)
            continue
        order = np.argsort(rolling, kind="stable")
        same = rolling[order[1:]] == rolling[order[:-1]]
        edges = np.zeros(len(words) + 1, np.int64)
        starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
        edges[starts] += 1
        edges[starts + n] -= 1
        yield n, np.cumsum(edges[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The result columns after doc_id for one text; null counts as empty."""
    text = text or ""
    words = WORDS.findall(text)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars = int(sizes.sum())

    seen: set[str] = set()
    n_dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
            dup_chars += sum(map(len, WORDS.findall(line)))
        elif WORDS.search(line):
            seen.add(line)

    n_repeat, worst, too_much = 0, 0.0, False
    for n, inside in covered(words, tuple(NGRAM_LIMITS)):
        if n == 5:
            n_repeat = int(inside.sum())
        share = float(sizes[inside].sum()) / max(1, chars)
        worst, too_much = max(worst, share), too_much or share > NGRAM_LIMITS[n]
        if not inside.any():  # longer n-grams can't repeat either
            break
    base_failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    line_share = dup_chars / max(1, chars)
    kept = not (base_failed or too_much or line_share > LINE_LIMIT)
    n_symbols = len(SYMBOLS.findall(text))
    return len(words), chars, n_symbols, n_dup_lines, n_repeat, base_failed, kept, worst, line_share


def repetition(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row (doc_id, text), repeated rows included.

    Null, empty and very short texts fail the base rule of ten words.
    """
    names = [c.split()[0] for c in RESULT.split(", ")]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([measure(text) for text in batch["text"]], columns=names[1:])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(measured, RESULT)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition(table(spark, data_dir, "documents"))
