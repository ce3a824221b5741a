"""Scan every historical version of a text for secrets, each distinct content once.

A ledger records which contents (by SHA-256) were scanned under which version of the rules,
and what was found. A run scans only pairs that the ledger lacks, adds them to it, and joins
findings back to every document that holds the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import replace_text, table, with_row
from usagelens.session import scratch_dir


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long a match (or its group) must be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: The first three are the base kinds; the others add formats with a fixed marker.
RULES = (
    Rule(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        least=8,
        group=1,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    # up to the END line whatever lies between, as encrypted keys have headers, but not past another BEGIN line
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[^-]*+(?:-(?!----(?:BEGIN |END [A-Z ]*PRIVATE KEY-----))[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
LEDGER = "blob string, rules string, findings array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A digest of the rules: changing any of them makes every content unseen again."""
    return hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def scanner(rules: tuple[Rule, ...] = RULES) -> Callable[[str], list[tuple[str, int, int]]]:
    """A function from a text to its findings (kind, start, end) in code points.

    Each rule takes leftmost matches that don't overlap and drops those that are too short.
    Findings are ordered by start, then by rule.
    """
    compiled = [(n, rule, re.compile(rule.pattern, re.ASCII)) for n, rule in enumerate(rules)]

    def scan(text: str) -> list[tuple[str, int, int]]:
        found = [
            (m.start(), n, rule.kind, m.end())
            for n, rule, pattern in compiled
            for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least
        ]
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    return scan


def with_blob(docs: DataFrame) -> DataFrame:
    """Add ``blob``, the SHA-256 of the text; a null text counts as empty."""
    return docs.withColumn("blob", F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256))


def scan_unseen(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with all texts of ``docs`` (doc_id, text) and return it.

    One document carries each unseen content, so copies are neither moved nor scanned.
    ``ledger_path`` is a Parquet folder in shared storage, created on the first run and only
    added to. A rerun after a failure repeats what never reached it. Returns blob and
    findings, one row per content, for these rules.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)

    def ledger() -> DataFrame:
        rows = spark.read.schema(LEDGER).parquet(ledger_path)
        return rows.where(F.col("rules") == version).select("blob", "findings")

    versions = with_blob(docs.select("doc_id", "text"))
    carriers = (
        versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
        .join(ledger().select("blob"), "blob", "left_anti")
    )
    same = (F.col("v.blob") == F.col("c.blob")) & F.col("v.doc_id").eqNullSafe(F.col("c.doc_id"))
    unseen = versions.alias("v").join(carriers.alias("c"), same, "left_semi")

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan = scanner(rules)
        for batch in batches:
            findings = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in scan(text or "")]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"blob": batch["blob"], "rules": version, "findings": findings})

    found = unseen.mapInPandas(scanned, LEDGER).dropDuplicates(["blob"])
    found.write.mode("append").parquet(ledger_path)
    return ledger()


def scan_versions(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, blob and findings of every row of ``docs``, copies and repeated rows included.

    Texts without secrets, null and empty texts have an empty list of findings.
    """
    findings = scan_unseen(docs, ledger_path, rules).where(F.size("findings") > 0)
    none = F.array().cast(findings.schema["findings"].dataType)
    versions = with_blob(docs.select("doc_id", "text")).select("doc_id", "blob")
    return versions.join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", none).alias("findings")
    )


def redact(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; overlapping ones by a single mark.

    All rows and columns stay; ``n_chars``, where present, follows the new text.
    """
    findings = scan_unseen(docs, ledger_path, rules).where(F.size("findings") > 0)
    cleaned = F.expr(
        """aggregate(findings, named_struct('out', '', 'at', 0), (s, f) -> named_struct(
             'out', if(f.start >= s.at, concat(s.out, substring(text, s.at + 1, f.start - s.at), '[secret]'), s.out),
             'at', greatest(s.at, f.end)),
           s -> concat(s.out, substring(text, s.at + 1)))"""
    )
    rows = with_blob(with_row(docs)).join(findings, "blob", "left")
    unchanged = F.col("findings").isNull()
    return replace_text(rows, docs, F.when(unchanged, F.col("text")).otherwise(cleaned), unchanged)


def spans_text(findings: Column) -> Column:
    """Findings as kind:start:end, comma-joined in their order."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
    )


def _of_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda f: f["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, against a ledger of this run's own."""
    scanned = scan_versions(table(spark, data_dir, "documents"), scratch_dir(spark, "blob-ledger"))
    return scanned.select(
        "doc_id",
        *(F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans_text(_of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"),
        "blob",
    )
