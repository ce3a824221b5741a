"""Find personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The words that
share a sentence with each of these entities are counted over the corpus. A word that
hardly ever occurs without one entity discloses it even where the entity itself was
removed, so it has to go too. How much it tells is measured in bits: the pointwise mutual information of word and
entity, lowered for words with little evidence. Words above the threshold become findings
of kind ``term`` wherever they occur.

Everything is a DataFrame expression or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

SPACE = r"\x20\x09-\x0D"
#: Possessive quantifiers and the look-behinds only keep the search linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LETTER = r"[\p{L}\p{M}]"
#: Sentences end at a mark before white space or at a blank line, never inside a phone number.
SENTENCE_END = (
    rf"(?<=[.!?\u2026])[{SPACE}]++(?![().0-9-])|(?<=[\u3002\uFF01\uFF1F])|\r?\n[\x20\t]*+\r?\n[{SPACE}]*+"
)
KINDS = ("email", "ip", "card", "phone", "term")
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def part(k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(k % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, k: total + part(k)) % 10 == 0


def spans(text: Column, pattern: Column, kind: int) -> Column:
    """All leftmost matches of a pattern that don't overlap, with their places.

    The text between matches and the matches alternate, so their lengths add up to places.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(so_far: Column, k: Column) -> Column:
        begin = so_far["at"] + F.length(F.get(gaps, k))
        end = begin + F.length(F.get(hits, k))
        span = F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.get(hits, k).alias("value")
        )
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    places = F.filter(F.sequence(F.lit(0), F.size(hits)), lambda k: k < F.size(hits))
    return F.aggregate(places, start, add, lambda so_far: so_far["found"])


def base_spans(text: Column) -> Column:
    """Findings of the four base kinds, by start, then kind.

    A cheap test decides which texts are searched at all: most hold no @, + or digit group.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def kind(number: int, test: Column, pattern: str, valid: object) -> Column:
        return F.when(test, F.filter(spans(text, F.lit(pattern), number), valid)).otherwise(none)

    def ip_valid(span: Column) -> Column:
        return F.forall(F.split(span["value"], r"\."), lambda part: part.cast("double") <= 255)

    def card_valid(span: Column) -> Column:
        digits = _digits(span["value"])
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)

    found = [
        kind(0, F.contains(text, F.lit("@")), EMAIL, lambda s: F.lit(True)),
        kind(1, F.rlike(text, F.lit(r"[0-9]\.[0-9]")), IP, ip_valid),
        kind(2, F.rlike(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){11}")), CARD, card_valid),
        kind(3, F.rlike(text, F.lit(r"\+[0-9]")), PHONE, lambda s: F.length(_digits(s["value"])).between(9, 15)),
    ]
    return F.array_sort(F.concat(*found))


def _terms(text: Column) -> Column:
    """The words of a text, cut where letters end; joined words count whole and in parts."""
    joined = rf"(?<!{LETTER}){LETTER}++(?:['\u2019-]{LETTER}++)++"
    return F.array_distinct(
        F.concat(*(F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (f"{LETTER}{{3,}}+", joined)))
    )


def sentences(texts: DataFrame) -> DataFrame:
    """doc_id, version, place, entities and terms of each sentence of (doc_id, version, text).

    ``place`` is the same for equal sentences. Terms are the words outside the entities.
    """
    cut = texts.select(
        "doc_id", "version", F.explode_outer(F.array_distinct(F.split("text", SENTENCE_END))).alias("sentence")
    )
    found = cut.withColumn("entities", F.array_distinct(F.transform(base_spans(F.col("sentence")), lambda s: s["value"])))
    outside = F.aggregate("entities", F.col("sentence"), lambda rest, entity: F.replace(rest, entity, F.lit(" ")))
    return found.select("doc_id", "version", F.xxhash64("sentence").alias("place"), "entities", _terms(outside).alias("terms"))


def entity_terms(found: DataFrame, least_contexts: int = 3, least_share: float = 0.5) -> DataFrame:
    """entity, term, contexts and places: words that could disclose an entity.

    ``found`` has the sentences (place, entities, terms) that hold an entity. Equal sentences
    count once, so that copies of a passage are one observation. Common words stand beside
    many entities, and those that miss ``least_share`` already here need not be looked up in
    the corpus.
    """
    different = found.dropDuplicates(["place"])
    mentions = different.select("place", "terms", F.explode("entities").alias("entity"))
    places = mentions.groupBy("entity").agg(F.count("*").alias("places")).where(F.col("places") >= least_contexts)
    pairs = (
        mentions.join(places, "entity").select("entity", "places", F.explode("terms").alias("term"))
        .groupBy("entity", "places", "term").agg(F.count("*").alias("contexts"))
        .where(F.col("contexts") >= least_contexts)
    )
    beside = different.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    return pairs.join(beside, "term").where(share_of_uses() >= least_share).drop("uses")


def share_of_uses() -> Column:
    """Which part of the sentences with a term hold the entity, less one for chance."""
    return (F.col("contexts") - 1) / F.col("uses")


def disclosed_bits(total: int) -> Column:
    """Pointwise mutual information of a term and an entity, in bits.

    The entity is in ``places`` of ``total`` different sentences.
    """
    return F.log2(share_of_uses() * F.greatest(F.lit(total), F.col("places")) / F.col("places"))


def personal_data(
    docs: DataFrame, least_contexts: int = 3, least_share: float = 0.5, least_bits: float = 4.0
) -> DataFrame:
    """doc_id, text and spans (start, kind, end, value) of each row (doc_id, text).

    A word becomes a finding of kind ``term`` if it shares ``least_contexts`` different
    sentences with the same entity, if these are at least ``least_share`` of the different
    sentences that hold the word, and if it tells ``least_bits`` about the entity. Words
    inside another finding are part of that one.

    Null texts count as empty, and empty ones have no spans. Repeated rows are all returned. Spans are ordered by
    start, then kind.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))
    based = saved(texts.withColumn("spans", base_spans(F.col("text"))), "personal-data")
    cut = sentences(texts)
    beside = saved(
        sentences(based.where(F.size("spans") > 0)).where(F.size("entities") > 0).select("place", "entities", "terms"),
        "entity-sentences",
    )
    near = saved(entity_terms(beside, least_contexts, least_share), "entity-terms")
    held = saved(
        cut.select("doc_id", "version", "place", F.explode_outer("terms").alias("term"))
        .join(near.select("term").distinct(), "term", "left_semi"),
        "term-uses",
    )
    uses = held.select("term", "place").distinct().groupBy("term").agg(F.count("*").alias("uses"))
    total = cut.agg(F.approx_count_distinct("place")).first()[0]
    telling = near.join(uses, "term").where(
        (share_of_uses() >= least_share) & (disclosed_bits(total) >= least_bits)
    )
    # saved, so that Spark knows their size before it decides whether to shuffle the texts
    patterns = saved(
        held.join(telling.select("term").distinct(), "term", "left_semi").groupBy("doc_id", "version").agg(
            F.concat(
                F.lit(f"(?<!{LETTER})(?:"),
                F.array_join(F.sort_array(F.collect_set("term"), asc=False), "|"),  # longer ones first
                F.lit(f")(?!{LETTER})"),
            ).alias("pattern")
        ),
        "term-patterns",
    )
    same = F.expr("a.doc_id <=> b.doc_id and a.version = b.version")
    terms = saved(  # for the same reason
        texts.alias("a").join(patterns.alias("b"), same)
        .select("a.doc_id", "a.version", spans(F.col("text"), F.col("pattern"), 4).alias("terms"))
        .dropDuplicates(["doc_id", "version"]),
        "term-spans",
    )
    none = F.array().cast(f"array<{SPAN}>")
    own = F.filter(
        F.coalesce("terms", none),
        lambda t: ~F.exists("spans", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])),
    )
    return based.alias("a").join(terms.alias("b"), same, "left").select(
        "a.doc_id", "a.text", F.array_sort(F.concat("spans", own)).alias("spans")
    )


def sanitised(text: Column, found: Column) -> Column:
    """The text with every finding replaced by its kind in brackets, terms by ``[term]``."""
    kinds = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def replace(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        mark = F.concat(so_far["out"], before, F.lit("["), F.get(kinds, span["kind"]), F.lit("]"))
        return F.struct(
            F.when(span["start"] >= so_far["at"], mark).otherwise(so_far["out"]).alias("out"),
            F.greatest(so_far["at"], span["end"]).alias("at"),
        )

    rest = F.length(text)
    return F.aggregate(
        found, start, replace, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, rest))
    )


def _listed(found: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and its text without them."""
    found = personal_data(table(spark, data_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.when(F.size("spans") > 0, sanitised(F.col("text"), F.col("spans"))).otherwise(F.col("text")).alias("sanitised_text"),
    )
