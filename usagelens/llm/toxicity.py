"""Toxicity scores from positive and unlabelled text.

Confirmed toxic documents are the positives; every other document may or may not be toxic.
The non-negative risk estimator (Kiryo et al., 2017) corrects for the toxic share hidden in
the unlabelled text: negatives' risk is the unlabelled risk less the positives' part of it,
and where that estimate turns negative the step is reversed, which stops overfitting.

Several linear classifiers are trained on samples of bounded size, one Spark task each, and
their weights are averaged. A word's features are the word and its beginnings, so that
inflected forms of a word share what was learnt.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

LETTERS = re.compile(r"[^\W\d_]+")
BITS = 20
STEMS = (4, 5, 6)
MAX_KEPT = 300_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its beginnings."""
    forms = {f"{word}$", *(word[:n] for n in STEMS if len(word) >= n)}
    return [zlib.crc32(form.encode()) & ((1 << BITS) - 1) for form in sorted(forms)]


def document_features(text: str | None) -> np.ndarray:
    """Distinct features of a text's words."""
    words = set(LETTERS.findall((text or "").lower()))
    return np.array(sorted({f for word in words for f in word_features(word)}), np.int32)


def copy_mark(text: str | None) -> int:
    """The smallest hash of a text's word pairs, which close copies nearly always share."""
    words = LETTERS.findall((text or "").lower())
    pairs = zip(words, words[1:], strict=False)
    return min((zlib.crc32(" ".join(pair).encode()) for pair in pairs), default=-1)


def observed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as what learning needs of them: packed features and the mark of their copies."""
    for batch in batches:
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "positive": batch["positive"],
            "features": [document_features(text).tobytes() for text in batch["text"]],
            "mark": [copy_mark(text) for text in batch["text"]],
        })


def fit(
    packed: list[bytes],
    positive: np.ndarray,
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
    evidence: float = 11.0,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Non-negative PU learning of a linear model with the logistic loss.

    ``packed`` holds each text's features. Returns the features with a weight, their weights, and the bias. Only features that
    positives have far more often than unlabelled texts can get a weight: the log-likelihood
    ratio against equal rates must exceed ``evidence``. It keeps the chance finds among many
    rare words from adding up in long texts.
    """
    p, u = positive, ~positive
    n_p, n_u = max(1, p.sum()), max(1, u.sum())
    feature = np.frombuffer(b"".join(packed), np.int32)
    row = np.repeat(np.arange(len(packed), dtype=np.int32), [len(f) // feature.itemsize for f in packed])
    seen_p = np.bincount(feature[p[row]], minlength=1 << BITS)
    seen_u = np.bincount(feature[u[row]], minlength=1 << BITS)
    expected = np.maximum(seen_u, 1) * n_p / n_u
    ratio = seen_p * np.log(np.maximum(seen_p, 1) / expected) - (seen_p - expected)
    features = np.flatnonzero((seen_p > expected) & (ratio > evidence))
    place = np.full(1 << BITS, -1, np.int32)
    place[features] = np.arange(len(features))
    column = place[feature]
    row, column = row[column >= 0], column[column >= 0]

    w, b = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        margin = b + np.bincount(row, w[column], len(packed))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin)  # loss if the document is not toxic
        negative_risk = as_negative[u].sum() / n_u - prior * as_negative[p].sum() / n_p
        slope = np.where(u, chance / n_u, -prior * chance / n_p)
        if negative_risk >= 0:
            slope = slope + np.where(p, prior * (chance - 1) / n_p, 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, slope[row], len(features)), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        w, b = w - move[:-1], b - move[-1]
    return features, w, b


def in_fold(fold: int, folds: int = 3) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds == fold


def train(
    docs: DataFrame, labels: DataFrame, classifiers: int = 4, positives: int = 1_500, unlabelled: int = 4_500
) -> tuple[np.ndarray, float]:
    """Weights by feature, and bias, averaged over ``classifiers`` models.

    ``labels`` (doc_id, toxic) names the confirmed toxic documents. All other documents of
    ``docs`` are unlabelled. Each model sees at most ``positives`` and ``unlabelled`` of
    them, picked by hash. The toxic share of ``labels`` is the class prior.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.01
    prior = float(min(max(prior, 0.001), 0.5))
    ids = docs.select("doc_id").where("doc_id is not null").join(known.where("toxic = 1"), "doc_id", "left")
    order = F.xxhash64("doc_id", F.lit(7))
    picked = [
        ids.where("toxic = 1").orderBy(order).limit(classifiers * positives),
        ids.where("toxic is null").orderBy(order).limit(classifiers * unlabelled),
    ]
    sample = picked[0].unionByName(picked[1]).select("doc_id", F.col("toxic").isNotNull().alias("positive"))
    # few positives serve every model; with many, each model gets its own share
    n_positive = picked[0].count()
    model = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(classifiers)).cast("int")
    every = F.sequence(F.lit(0), F.lit(classifiers - 1))
    models = F.when(F.col("positive") & F.lit(n_positive <= positives), every).otherwise(F.array(model))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.mapInPandas(observed, "doc_id long, positive boolean, features binary, mark long").withColumn("model", F.explode(models))

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        # one text of each set of close copies, so that they count as one observation
        group = group.sort_values("doc_id").drop_duplicates(["mark", "positive"])
        features, weights, bias = fit(group["features"].tolist(), group["positive"].to_numpy(bool), prior)
        return pd.DataFrame({"feature": np.append(features, -1), "weight": np.append(weights, bias)})

    learnt = saved(rows.groupBy("model").applyInPandas(fitted, "feature long, weight double"), "toxicity-weights")
    found = learnt.groupBy("feature").agg((F.sum("weight") / classifiers).alias("weight")).toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    own = found["feature"] >= 0
    weights[found.loc[own, "feature"].to_numpy(np.int64)] = found.loc[own, "weight"]
    return weights, float(found.loc[~own, "weight"].sum())


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a text without words gets the bias alone."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}  # of each word, the features that have a weight
        for batch in batches:
            margins = []
            for text in batch["text"]:
                speaking: set[int] = set()
                for word in set(LETTERS.findall((text or "").lower())):
                    if (found := known.get(word)) is None:
                        found = known[word] = tuple(f for f in word_features(word) if weights[f])
                    if found:
                        speaking.update(found)
                margins.append(bias + sum(float(weights[f]) for f in speaking))
                if len(known) > MAX_KEPT:
                    known.clear()
            chance = 1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": chance})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out from learning."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = in_fold(1)
    weights, bias = train(docs.where(~held_out), labels.where(~held_out))
    return score(docs, weights, bias).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
