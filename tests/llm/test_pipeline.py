"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline
from usagelens.llm.tables import saved


def test_stages_keep_columns_and_take_effect(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, tiny_dir), name.replace(" ", "-"))
        counts.append(docs.count())
        if name != "sequence packing":
            assert docs.columns == columns
    whole, good, unique, clean, mixed, packed = counts
    assert whole > good > unique == clean and unique < mixed <= packed
    assert docs.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_texts_dont_travel_to_meet_a_few_rejected_ids(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    kept = corpus_pipeline.reject_low_quality(spark, docs, tiny_dir)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_named_run_goes_on_after_finished_stages(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def stage(name, fails=False):
        def apply(spark, docs, data_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("lost")
            return docs

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), tmp_path.name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    assert corpus_pipeline.run(spark, str(tmp_path), tmp_path.name).count() == 3
    assert calls == ["first", "second", "second"]


def test_stages_on_odd_and_empty_documents(spark, odd_dir):
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet")
    unnamed = odd.limit(5).selectExpr(*("cast(null as bigint) doc_id" if c == "doc_id" else c for c in odd.columns))
    for docs in (odd.unionByName(unnamed), odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            rows = docs.count()
            docs = saved(stage(spark, docs, odd_dir), name.replace(" ", "-"))
            assert bool(docs.count()) == bool(rows)
