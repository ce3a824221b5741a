"""Spelling variants: words that differ from another by one inserted, deleted or replaced letter.

Two such words agree everywhere but in one short stretch, so each word is listed once for every
stretch, under what is left without it. The words of a list are compared in dense tiles: padded
matrices of code points give the common prefix and suffix of every pair at once, and a single
edit is a pair whose prefix and suffix reach the longer length minus one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

#: Words have at least this many letters and occurrences.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A word is a variant of a near word that is this many times as frequent.
MORE_FREQUENT = 10
#: One of so many runs of letters, picked by hash, loses a letter.
DAMAGED_ONE_IN = 31

#: A stretch has two letters in words of up to 32, so a list holds at most 90 ** 2 + 90 words:
#: the letters are a-z and 64 accented ones. Longer words have 16 stretches.
STRETCHES = 16
#: Side of a tile, and the most letters compared at once.
TILE, MOST_CELLS = 64, 1 << 22

NEAR = "word string, n_near long, form string, form_n long"


def words(docs: DataFrame) -> DataFrame:
    """Every word of at least seven letters that occurs twice or more, with its count ``n``.

    A word is a whole run of Latin letters, A-Z lower-cased. Of the runs, those whose hash with
    their doc_id is divisible by 31 lose the letter that the hash points to; a run without a
    doc_id never does.
    """
    runs = docs.select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}+"), 0)).alias("run")
    )
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length("run") == F.length("run")
    runs = runs.withColumn("run", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", upper, upper.lower())))
    runs = runs.withColumn("hash", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run")))
    lost = (F.col("hash") % F.length("run")).cast("int")
    damaged = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))
    word = F.when(F.col("hash") % DAMAGED_ONE_IN == 0, damaged).otherwise(F.col("run"))
    counts = runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))


def _stretch(longest: Column) -> Column:
    """Letters in a stretch of words of which the longer has so many."""
    return F.greatest(F.lit(2), F.ceil(longest / STRETCHES)).cast("int")


def listed(vocabulary: DataFrame) -> DataFrame:
    """Lists of words that agree outside of one stretch, for each length of the longer word.

    A word of ``longest`` letters lacks the whole stretch in its key, a shorter one all but one
    letter of it. Lists of a single word are left out.
    """
    size = F.length("word")
    keyed = (
        vocabulary.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest"))
        .withColumn("stretch", _stretch(F.col("longest")))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("longest") - 1, F.col("stretch"))))
    )
    after = F.col("start") + F.col("stretch") - (F.col("longest") - size) + 1
    rest = F.xxhash64(F.substring("word", F.lit(1), F.col("start")), F.substring("word", after, size))
    return (
        keyed.groupBy("longest", "stretch", "start", rest.alias("rest"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
        .where(F.size("words") > 1)
        .drop("rest")
    )


def common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of unequal rows: (tile, i, letter), (tile, j, letter)."""
    return (left[:, :, None] == right[:, None]).argmin(axis=-1)


def tiles(sizes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of blocks that cover all pairs within each list, by block side.

    Gives for each side the list, and the row numbers of the left and the right block; -1 pads.
    """
    side = np.minimum(TILE, 1 << np.ceil(np.log2(sizes)).astype(int))
    for s in np.unique(side):
        which = np.flatnonzero(side == s)
        blocks = -(-sizes[which] // s)
        pairs = [np.triu_indices(b) for b in blocks] if blocks.max() > 1 else [(np.zeros(1, int),) * 2] * len(which)
        owner = np.repeat(which, [len(p[0]) for p in pairs])
        rows = []
        for block in map(np.concatenate, zip(*pairs)):
            within = block[:, None] * s + np.arange(s)
            rows.append(np.where(within < sizes[owner, None], offsets[owner, None] + within, -1))
        yield owner, *rows


def near_words(spelt: list[str], longest: int, stretch: int, start: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs (i, j) of words that are one edit apart, over lists laid end to end.

    The longer word of each pair has ``longest`` letters and the edit lies in the list's stretch,
    which begins at ``start``; thus a pair is found in one list only.
    """
    def matrix(texts: list[str]) -> np.ndarray:
        return np.array([*texts, ""], f"<U{longest}").view(np.uint32).reshape(-1, longest)

    forward, backward = matrix(spelt), matrix([w[::-1] for w in spelt])
    full = forward[:, -1] != 0
    found = [np.zeros((2, 0), int)]
    for owner, left, right in tiles(sizes, np.cumsum(sizes) - sizes):
        step = max(1, MOST_CELLS // (left.shape[1] ** 2 * longest))
        for k in range(0, len(owner), step):
            a, b = left[k : k + step], right[k : k + step]
            prefix = common(forward[a], forward[b])
            near = prefix + common(backward[a], backward[b]) >= longest - 1
            near &= full[a][:, :, None] | full[b][:, None]
            near &= (a >= 0)[:, :, None] & (b >= 0)[:, None]
            near &= prefix // stretch == (start[owner[k : k + step]] // stretch)[:, None, None]
            t, i, j = np.nonzero(near)
            i, j, twice = a[t, i], b[t, j], (a[:, 0] == b[:, 0])[t]
            found += [np.stack((i, j)), np.stack((j, i))[:, ~twice]]
    return tuple(np.concatenate(found, axis=1))


def _near_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a list its number of near words there, and the most frequent of them."""
    for batch in batches:
        longest = batch["longest"].to_numpy()
        for m in np.unique(longest):
            lists = batch.filter(pa.array(longest == m))
            members = lists["words"].flatten()
            spelt, n = members.field("word").to_pylist(), members.field("n").to_numpy()
            sizes = np.diff(lists["words"].offsets.to_numpy())
            i, j = near_words(spelt, int(m), lists["stretch"][0].as_py(), lists["start"].to_numpy(), sizes)
            if not len(i):
                continue
            # The most frequent near word comes first, then the first in code-point order.
            order = np.array(sorted(set(j.tolist()), key=lambda k: (-n[k], spelt[k])))
            place = np.zeros(len(n), int)
            place[order] = np.arange(len(order))
            by_word = np.lexsort((place[j], i))
            word, first, count = np.unique(i[by_word], return_index=True, return_counts=True)
            best = j[by_word][first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([spelt[k] for k in word]), pa.array(count), pa.array([spelt[k] for k in best]), pa.array(n[best])],
                ["word", "n_near", "form", "form_n"],
            )


def variants(vocabulary: DataFrame) -> DataFrame:
    """Near words, form and root of each word (word, n), which must be distinct.

    ``form`` is the most frequent near word, if it is at least ten times as frequent. ``root`` is
    where following the forms ends: the word itself if it has none.
    """
    near = listed(vocabulary).mapInArrow(_near_of_lists, NEAR).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias("best")
    )
    common_enough = -F.col("best.rarity") >= F.col("n") * MORE_FREQUENT
    formed = saved(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common_enough, F.col("best.form")).alias("form"),
            F.when(common_enough, -F.col("best.rarity")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = formed.agg(F.max("n")).first()[0] or 1
    # Each step to a form multiplies the count by ten, and each join doubles the steps taken.
    steps = max(1, int(math.log10(most)))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of the rows (doc_id, text).

    Null texts have no words. Repeated rows count as often as they come. Other columns are
    ignored. A table without words gives no rows.
    """
    return variants(saved(words(docs), "words"))


def document_word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return word_variants(table(spark, data_dir, "documents"))
