"""Quality of documents by the perplexity of a Kneser-Ney language model.

The model is an interpolated modified Kneser-Ney bigram model, trained on trusted text. Words
that are frequent enough in one language have a class of their own. How frequent depends on how
much text the language has: the vocabulary grows with the corpus, but no faster than the cube
root of its size, so every task can hold it. Rarer words fall into classes by their shape,
which share their probability evenly among words.

Each document's classes are written once. The bigrams of trusted documents are summed and
meet the statistics of their contexts. To score documents, a task asks once for the count of
every different bigram in its part of the documents. What travels is the documents' classes and
these lists, never the whole table of bigrams for each task.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

#: Classes of rare words, then the class of a text's edges; frequent words follow.
SHAPES = ("word", "capitals", "number", "other", "edge")
EDGE = SHAPES.index("edge")
#: Matches only words whose shape is "word", and nearly all of them.
PLAIN = r"""^[.,;:!?()"'-]*\p{L}\p{Ll}*[.,;:!?()"'-]*$"""
#: Different words that a task collects before it sends their counts.
MAX_KEPT = 500_000
#: Bytes of text that a task splits into words at a time.
SPLIT_BYTES = 8 << 20
#: Text whose word counts one task adds up.
SHARD_CHARS = 32 << 20
#: Class numbers have 24 bits; a bigram is its first class, shifted by these, plus its second.
BITS = 24
SECOND = (1 << BITS) - 1


def shape(word: str) -> str:
    """The class of a rare word: plain word, other capitals, number, or anything else."""
    core = word.strip(".,;:!?()\"'-")
    if core.isalpha():
        return "word" if len(core) == 1 or core[1:].islower() else "capitals"
    return "number" if core[:1].isdecimal() and core[-1:].isdecimal() else "other"


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SPLIT_BYTES, as their words need several times that memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * SPLIT_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and all their words in order.

    Words are what stands between characters of ``[\\x20\\x09-\\x0D]``; null texts have none.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    # splitting an empty text would give one empty word
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pc.fill_null(pc.list_value_length(split), 0).to_numpy(), split.flatten()


def class_numbers(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """The class of each word: its place among the frequent ones, or its shape."""
    place = pc.index_in(words, value_set=frequent)
    rare = words.filter(place.is_null())
    shapes = np.full(len(rare), SHAPES.index("word"), np.int64)
    # most rare words are plain ones; only the others are looked at one by one
    other = pc.invert(pc.match_substring_regex(rare, PLAIN))
    others = rare.filter(other).dictionary_encode()
    known = [SHAPES.index(shape(word)) for word in others.dictionary.to_pylist()]
    shapes[other.to_numpy(zero_copy_only=False)] = np.array(known, np.int64)[others.indices.to_numpy()]
    found = pc.fill_null(place, 0).to_numpy().astype(np.int64) + len(SHAPES)
    found[place.is_null().to_numpy(zero_copy_only=False)] = shapes
    return found


def _compressed(data: bytes) -> bytes:
    """Compressed bytes after their original length."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompressed(packed: bytes) -> bytes:
    return pa.decompress(packed[4:], int.from_bytes(packed[:4], "little"), "zstd", asbytes=True)


def _added(counts: Iterable[tuple[pa.Array, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """Different words in order and the sums of their counts."""
    parts = [pa.table({"word": words, "n": n}) for words, n in counts]
    total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).sort_by("word").combine_chunks()
    return total["word"].combine_chunks(), total["n_sum"].to_numpy()


WORD_COUNTS = "shard long, lang string, words binary, counts binary"
PACKED = "doc_id long, lang string, n_words long, n_rare long, classes binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a schema of longs, strings and binaries."""
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.record_batch({name: pa.array(values, types[kind]) for (name, kind), values in zip(fields, columns, strict=True)})


def frequent_words(texts: DataFrame, rarity: float = 1e-3) -> list[str]:
    """The words (of text, lang) that are frequent in at least one language, most frequent first.

    In a language with ``n`` characters of text, that takes ``rarity * n ** (2/3)``
    occurrences, and 2 at least. Texts without a language are one of their own. All
    occurrences count, however the rows are split over tasks: each task sends the counts of a
    stretch of text to the shards of their words, which add them up.
    """
    lang = F.coalesce("lang", F.lit("")).alias("lang")
    sizes = texts.groupBy(lang).agg(F.sum(F.length("text")).alias("n")).collect()
    least = {r["lang"]: max(2.0, rarity * (r["n"] or 0) ** (2 / 3)) for r in sizes}
    shards = 1 + sum(r["n"] or 0 for r in sizes) // SHARD_CHARS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: defaultdict[str, list[tuple[pa.Array, np.ndarray]]] = defaultdict(list)

        def report() -> pa.RecordBatch:
            rows = []
            for own_lang, counts in seen.items():
                words, n = _added(counts)  # neighbours in order compress well
                words = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
                shard = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % shards
                order = np.argsort(shard, kind="stable")
                for some in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    if len(some):
                        rows.append((int(shard[some[0]]), own_lang, _compressed(b" ".join(words[some])), _compressed(n[some].tobytes())))
            seen.clear()
            return _batch(rows, WORD_COUNTS)

        held = 0
        for batch in _slices(batches):
            for own_lang in batch["lang"].unique():
                counts = words_of(batch["text"].filter(pc.equal(batch["lang"], own_lang)))[1].value_counts()
                seen[own_lang.as_py()].append((counts.field("values"), counts.field("counts").to_numpy()))
                held += len(counts)
            if held > MAX_KEPT:
                yield report()
                held = 0
        yield report()

    def added(part: pd.DataFrame) -> pd.DataFrame:
        found: Counter[str] = Counter()
        for own_lang, rows in part.groupby("lang"):
            words = words_of(pa.array([b" ".join(map(_decompressed, rows["words"])).decode()]))[1]
            words, n = _added([(words, np.frombuffer(b"".join(map(_decompressed, rows["counts"])), np.int64))])
            enough = n >= least[own_lang]
            found.update(dict(zip(words.filter(pa.array(enough)).to_pylist(), n[enough].tolist(), strict=True)))
        return pd.DataFrame({"word": list(found), "n": list(found.values())}, dtype=object)

    frequent = saved(
        texts.select("text", lang).mapInArrow(counted, WORD_COUNTS).groupBy("shard").applyInPandas(added, "word string, n long"),
        "frequent-words",
    )
    return [r["word"] for r in sorted(frequent.collect(), key=lambda r: (-r["n"], r["word"]))]


def packed_classes(docs: DataFrame, words: list[str]) -> DataFrame:
    """The class numbers of each document's words, compressed.

    Frequent words have small numbers, so most upper bits are zero; they are stored apart.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = np.array([EDGE])
        for batch in _slices(batches):
            sizes, spoken = words_of(batch["text"])
            found = np.split(class_numbers(spoken, pa.array(words, spoken.type)), sizes.cumsum()[:-1])
            texts = [_packed(np.concatenate((edge, ids, edge))) for ids in found[: len(sizes)]]
            yield _batch(list(zip(batch["doc_id"].to_pylist(), batch["lang"].to_pylist(), *zip(*texts), strict=True)), PACKED)

    return docs.where("doc_id is not null").select("doc_id", "lang", "text").mapInArrow(packed, PACKED)


def _packed(ids: np.ndarray) -> tuple[int, int, bytes]:
    """Number of words, of rare words, and the packed class numbers of a text with its edges."""
    parts = ids.astype(np.uint16).tobytes() + (ids >> 16).astype(np.uint8).tobytes()
    return len(ids) - 2, int((ids < EDGE).sum()), _compressed(parts)


def _pairs(classes: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bigram at every position of some documents."""
    texts = [_decompressed(packed) for packed in classes]
    sizes = np.array([len(text) // 3 for text in texts])
    low = np.frombuffer(b"".join(text[: 2 * n] for text, n in zip(texts, sizes, strict=True)), np.uint16)
    high = np.frombuffer(b"".join(text[2 * n :] for text, n in zip(texts, sizes, strict=True)), np.uint8)
    ids = low.astype(np.int64) + (high.astype(np.int64) << 16)
    within = np.ones(len(ids), bool)
    within[sizes.cumsum() - 1] = False  # no bigram goes from one text to the next
    return np.repeat(np.arange(len(texts)), sizes - 1), ((ids[:-1] << BITS) + ids[1:])[within[:-1]]


def _bigrams(classes: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct bigrams of some documents at a time: which rows, row of each bigram, bigram, count.

    They come in the order of the bigrams.
    """
    for start in range(0, len(classes), 1_000):
        some = slice(start, min(start + 1_000, len(classes)))
        row, pairs = _pairs(classes[some])
        keys, n = np.unique((pairs << 10) + row, return_counts=True)
        yield some, keys & (1 << 10) - 1, keys >> 10, n


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different whole numbers from 0, in order; sorting them is much faster than hashing them."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _bigram_counts(packed: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                keys, n = np.unique(_pairs(batch["classes"][start : start + 2_000])[1], return_counts=True)
                yield pd.DataFrame({"pair": keys, "n": n})

    return packed.select("classes").mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """What scoring needs besides the bigram table, by class."""

    unigram: np.ndarray  # log-probability of a class without context
    backoff: np.ndarray  # log-weight of a context for bigrams it was never seen with
    occurrences: np.ndarray  # of a class as context; 1 if it was never seen
    discounts: np.ndarray  # for bigrams seen 0, 1, 2 and more times

    def logp(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log-probability of bigrams that were seen ``n`` times."""
        first, second = pairs >> BITS, pairs & SECOND
        kept = n - self.discounts[np.minimum(n, 3)]
        return np.log(kept / self.occurrences[first] + np.exp(self.backoff[first] + self.unigram[second]))


def _discounts(n: Column | str) -> list[Column]:
    return [F.sum((F.col(n) == k).cast("long")).alias(f"n{k}") for k in (1, 2, 3, 4)]


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from how many n-grams occur 1 to 4 times.

    Falls back to 0.5, 1, 1.5 where a corpus is too small to have all four.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k) for k, d in zip((0.95, 1.95, 2.95), found, strict=True))


def _discount(n: str, d: tuple[float, float, float]) -> Column:
    return F.when(F.col(n) == 1, d[0]).when(F.col(n) == 2, d[1]).otherwise(d[2])


def train(packed: DataFrame, size: int) -> tuple[Model, DataFrame]:
    """Fit the model to the packed classes of trusted documents over ``size`` classes.

    Returns the model's bounded part and the table of seen bigrams (pair, n, logp). An empty
    table gives a model that finds all classes equally likely.
    """
    counts = saved(_bigram_counts(packed).sortWithinPartitions("pair"), "bigram-counts")  # sorted, they take less space
    pairs = counts.select(
        "pair", "n", F.shiftright("pair", BITS).alias("context"), F.col("pair").bitwiseAND(SECOND).alias("next")
    )
    d2 = modified_discounts(*(x or 0 for x in pairs.agg(*_discounts("n")).first()))
    follows = pairs.groupBy("next").agg(F.count("*").alias("n"))  # distinct contexts of each class
    d1 = modified_discounts(*(x or 0 for x in follows.agg(*_discounts("n")).first()))
    contexts = pairs.groupBy("context").agg(
        F.sum("n").alias("all"), F.sum(_discount("n", d2)).alias("held_back")
    )

    # both tables have one row per class at most, and classes are bounded
    n_follow, held = np.zeros(size), np.zeros(size)
    for row in follows.withColumn("held", _discount("n", d1)).collect():
        n_follow[row["next"]], held[row["next"]] = row["n"], row["held"]
    kinds = max(1.0, n_follow.sum())
    left = held.sum() / kinds if n_follow.sum() else 1.0
    unigram = (n_follow - held) / kinds + left / size
    occurrences, held_back = np.ones(size), np.ones(size)
    for row in contexts.collect():
        occurrences[row["context"]], held_back[row["context"]] = row["all"], row["held_back"]

    model = Model(np.log(unigram), np.log(held_back / occurrences), occurrences, np.array([0.0, *d2]))

    def estimated(pair: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(model.logp(pair.to_numpy(np.int64), n.to_numpy(np.int64)))

    return model, counts.withColumn("logp", F.pandas_udf(estimated, "double")("pair", "n"))


def _shard(pairs: Column | np.ndarray, shards: int) -> Column | np.ndarray:
    """The shard that holds a bigram's count."""
    return pairs % 1_000_003 % shards


def _zipped(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte of all values: upper bytes are mostly zero."""
    return _compressed(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unzipped(packed: bytes) -> np.ndarray:
    return np.frombuffer(_decompressed(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def score(packed: DataFrame, model: Model, seen: DataFrame, task_docs: int = 5_000) -> DataFrame:
    """doc_id and logp, the log-probability of each document's classes; repeated ids are merged.

    Documents are dealt into parts of about ``task_docs`` and the counts of bigrams into shards.
    Each part asks every shard for the counts of its different bigrams, of which it has
    far fewer than words.
    """
    parts = math.ceil(max(1, packed.count()) / task_docs)
    shards = math.ceil(4 * math.sqrt(parts))

    def asked(docs: pd.DataFrame) -> pd.DataFrame:
        pairs = _distinct(_pairs(docs["classes"])[1])
        shard = _shard(pairs, shards)
        rows = [(k, docs["part"].iloc[0], _zipped(np.diff(pairs[shard == k], prepend=0))) for k in range(shards)]
        return pd.DataFrame(rows, columns=["shard", "part", "pairs"])

    def answered(counts: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        # an end beyond all bigrams, so that every search finds a place
        known, n = np.append(counts["pair"].to_numpy(np.int64), 1 << 2 * BITS), np.append(counts["n"].to_numpy(np.int64), 0)
        rows = []
        for r in requests.itertuples():
            pairs = _unzipped(r.pairs).cumsum()
            at = np.searchsorted(known, pairs)
            rows.append((r.part, r.shard, _zipped(np.where(known[at] == pairs, n[at], 0))))
        return pd.DataFrame(rows, columns=["part", "shard", "counts"])

    def summed(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        bigrams = list(_bigrams(docs["classes"]))
        pairs = _distinct(np.concatenate([found for _, _, found, _ in bigrams]))
        shard, n = _shard(pairs, shards), np.zeros(len(pairs), np.int64)
        for r in answers.itertuples():
            n[shard == r.shard] = _unzipped(r.counts)
        logp, total = model.logp(pairs, n), np.zeros(len(docs))
        for some, row, found, times in bigrams:
            total[some] = np.bincount(row, times * logp[np.searchsorted(pairs, found)], some.stop - some.start)
        return pd.DataFrame({"doc_id": docs["doc_id"], "logp": total}).groupby("doc_id", as_index=False).sum()

    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")
    docs = packed.select("doc_id", "classes", part).groupBy("part")
    requests = docs.applyInPandas(asked, "shard int, part int, pairs binary")
    counts = seen.select("pair", "n", _shard(F.col("pair"), shards).cast("int").alias("shard"))
    answers = counts.groupBy("shard").cogroup(requests.groupBy("shard")).applyInPandas(answered, "part int, shard int, counts binary")
    return docs.cogroup(answers.groupBy("part")).applyInPandas(summed, "doc_id long, logp double")


def judge(
    docs: DataFrame,
    trusted: DataFrame,
    tolerance: float = 3.0,
    steadying_words: int = 50,
    rarity: float = 1e-3,
) -> DataFrame:
    """Perplexity of each document (doc_id, text, lang) and whether it is good enough.

    ``trusted`` holds the doc_ids of trusted documents. The model learns from nine tenths of
    them. The others, which it has not seen, give each language's threshold on the scale of
    log-perplexity: the median plus ``tolerance`` times the distance from the median to the
    90th percentile, which is taken to be 0.5 at least. Before that, a document's mean log-probability is drawn towards its
    language's mean with the weight of ``steadying_words``, since a few words say little;
    null and empty texts are drawn all the way and so are kept. Languages without held-out
    trusted text, null among them, use the threshold of all languages.
    ``rarity`` decides which words have a class of their own (see ``frequent_words``).
    Returns doc_id, lang, n_words, perplexity, threshold and kept, one row per doc_id; rows
    without a doc_id get no verdict.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(10)).alias("fold")
    marked = trusted.where("doc_id is not null").select("doc_id", fold).distinct()
    words = frequent_words(docs, rarity)
    packed = saved(packed_classes(docs, words), "classes")
    # joined by shuffle at every size: trusted ids grow with the corpus
    learnt = packed.join(marked.where("fold > 0").hint("merge"), "doc_id", "left_semi")
    model, seen = train(learnt, len(SHAPES) + len(words))
    sizes = packed.groupBy("doc_id").agg(
        F.first("lang").alias("lang"), F.sum("n_words").alias("n_words"), F.sum("n_rare").alias("n_rare")
    )
    total = packed.agg(F.sum("n_words")).first()[0] or 0
    # a rare word is taken to make up one word of the whole text, whatever its shape
    logp = F.col("logp") - F.col("n_rare") * math.log(max(2, total))
    scored = saved(
        score(packed, model, seen).join(sizes, "doc_id").withColumn("logp", logp)
        .join(marked.where("fold = 0"), "doc_id", "left"),
        "perplexity",
    )
    steady = F.lit(steadying_words)
    means = scored.groupBy("lang").agg((F.sum("logp") / F.greatest(F.sum("n_words"), F.lit(1))).alias("mean"))
    drawn = scored.alias("s").join(means.alias("m"), F.expr("s.lang <=> m.lang")).select(
        "s.*", F.exp(-(F.col("logp") + steady * F.col("mean")) / (F.col("n_words") + steady)).alias("perplexity")
    )
    held_out = drawn.where("fold = 0")
    middle, high = (F.log(F.percentile_approx("perplexity", q, 10_000)) for q in (0.5, 0.9))
    limit = F.exp(middle + tolerance * F.greatest(high - middle, F.lit(0.5)))
    by_lang = held_out.groupBy("lang").agg(limit.alias("own"))
    overall = held_out.agg(limit.alias("overall"))
    return (
        drawn.alias("d").join(by_lang.alias("b"), F.expr("d.lang <=> b.lang"), "left").join(overall, how="left")
        .withColumn("threshold", F.coalesce("own", "overall"))
        .select(
            "doc_id", "d.lang", "n_words", "perplexity", "threshold",
            F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"),
        )
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """doc_ids of the documents whose label says that their text is good."""
    return labels.where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, its language's threshold, and the verdict."""
    labels = table(spark, data_dir, "labels")
    return judge(table(spark, data_dir, "documents"), trusted_documents(labels))
