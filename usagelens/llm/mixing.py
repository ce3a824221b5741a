"""Mix sources to target weights.

Sources share a word budget by weight. A source that would repeat more often than allowed
is clamped at its cap and the excess goes to the others in proportion to their weights,
until no source is above its cap (water-filling). Each source then contributes whole
repetitions of all its documents plus a seeded sample that makes up the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.tables import replace_text, row_key, saved, table, with_row

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column | str) -> Column:
    """Number of white-space separated words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_to_targets(sources: DataFrame, budget: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    Each round clamps every source whose share exceeds ``max_epochs`` times its size and
    shares what is left among the free ones. At least one source is clamped in each round
    but the last. Only two sums leave the executors. If the budget exceeds all caps, every
    source ends at its cap. Sources of size or weight 0 get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.sum(F.when(full, cap)).alias("clamped"),
            F.sum(F.when(~full, F.col("weight"))).alias("free"),
        ).first()
        if not row["free"]:
            break
        share = max(0.0, budget - (row["clamped"] or 0.0)) / row["free"]
        if share <= level:
            break
        level = share
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def sample_repetitions(
    sized: DataFrame, targets: DataFrame, seed: int = 17, bucket_rows: int = 4096
) -> DataFrame:
    """Whole and fractional repetitions of each document.

    ``sized`` has doc_id, source and size; ``targets`` has source, source_size and target.
    Every document is taken ``repeats`` whole times. For the remaining fraction the
    source's documents are put in a seeded order and taken until the target is reached;
    the last one adds only its leading ``part`` words, so the sum meets the target.

    The order is dealt into hash buckets whose sizes are summed first, so only the bucket
    in which the target falls is sorted, however large the source is.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    n_buckets = max(1, sized.count() // bucket_rows)
    docs = sized.withColumns({"place": order, "bucket": F.pmod(order, F.lit(n_buckets))})
    goal = targets.withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    goal = goal.withColumn(
        "rest", F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size")
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        docs.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("before", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    )
    edge = (
        buckets.alias("b")
        .join(goal.alias("g"), F.expr("b.source <=> g.source"))
        .where("before < rest and before + bucket_size >= rest")
        .select("g.source", F.col("bucket").alias("edge"), (F.col("rest") - F.col("before")).alias("open"))
    )
    plan = saved(
        goal.alias("g")
        .join(edge.alias("e"), F.expr("g.source <=> e.source"), "left")
        .select("g.*", "edge", "open"),
        "mix-plan",
    )
    drawn = docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.*", "source_size", "target", "whole", "edge", "open"
    )
    earlier = (
        Window.partitionBy("source")
        .orderBy("place", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    at_edge = drawn.where("bucket = edge").withColumn(
        "extra",
        F.greatest(
            F.lit(0),
            F.least("size", F.col("open") - F.coalesce(F.sum("size").over(earlier), F.lit(0))),
        ),
    )
    others = drawn.where("edge is null or bucket != edge").withColumn(
        "extra", F.when(F.col("bucket") < F.col("edge"), F.col("size")).otherwise(F.lit(0))
    )
    whole_extra = (F.col("extra") == F.col("size")) & (F.col("size") > 0)
    return at_edge.unionByName(others).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + whole_extra.cast("long")).cast("int").alias("repeats"),
        F.when(whole_extra, 0).otherwise(F.col("extra")).cast("long").alias("part"),
        (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    epochs: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document (doc_id, text, source) enters the mix, in words.

    Sources take the weights in turn, ordered by code point with null last; null is a
    source of its own. The budget is ``epochs`` times all words. Documents without words
    are kept with ``taken`` 0 and as many whole repeats as their source. Repeated rows count
    each. An empty table gives an empty result.
    """
    sized = saved(docs.select("doc_id", "source", n_words("text").alias("size")), "mix-sizes")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = saved(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", turn),
        "mix-sources",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return sample_repetitions(sized, fill_to_targets(sources, epochs * total, max_epochs), seed)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: size, target and words taken of each."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "part"
    )


def apply_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    A fractional repetition holds the document's leading words up to where the source meets
    its target; ``n_chars``, where present, follows its text. ``options`` are those of
    ``mix``, which here draws documents by id and text, so that rows without a doc_id and
    different texts under one take part.
    """
    keyed = docs.select(row_key(docs).alias("doc_id"), "text", "source")
    taken = mix(keyed, **options).groupBy(F.col("doc_id").alias("key")).agg(
        F.first("repeats").alias("repeats"), F.max("part").alias("part")
    )
    copies = F.concat(
        F.array_repeat(F.lit(-1).cast("long"), F.col("repeats")),
        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")),
    )
    # possessive, so that Java matches thousands of repetitions in a loop, not by recursion
    leading = F.expr(r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){', words, '}+'), 0)")
    named = with_row(docs)
    rows = (
        named.join(taken.where("repeats > 0 or part > 0"), row_key(named) == F.col("key"))
        .withColumn("words", F.explode(copies))
    )
    whole = F.col("words") < 0
    return replace_text(rows, docs, F.when(whole, F.col("text")).otherwise(leading), whole)
