"""Schema-drift alignment and the clustered activity layout."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from usagelens.operators.quality import align_to_schema
from usagelens.plans import history
from usagelens.schemas import USAGE_STAGED

from frames import assert_same


def test_align_maps_aliases_casts_and_reports(spark):
    # Made-up drifting records: renamed, re-cased, missing, uncastable and extra fields.
    records = [
        {"company_id": "c_1", "date": "2025-01-02", "active_users": "3", "events": 7},
        {"companyId": "c_2", "Usage_Date": "2025-01-03", "users": 4, "event_count": "x"},
        {"COMPANY_ID": "c_3", "date": "not a date", "events": None, "colour": "blue"},
        "not json",
    ]
    lines = spark.createDataFrame([(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)], "i int, line string")
    fields = F.from_json("line", "map<string,string>")
    fixed = {"src_ingested_at": F.lit(None), "src_file_name": F.lit("f"), "raw_json": F.col("line")}
    out = {r["i"]: r for r in align_to_schema(lines, fields, USAGE_STAGED, {"date": ["usage_date"], "active_users": ["users"], "events": ["event_count"], "company_id": ["companyId"]}, fixed, keep=["i"]).collect()}
    assert (out[0]["company_id"], str(out[0]["date"]), out[0]["active_users"], out[0]["events"]) == ("c_1", "2025-01-02", 3, 7)
    assert out[0]["mismatches"] == []
    assert (out[1]["company_id"], str(out[1]["date"]), out[1]["active_users"], out[1]["events"]) == ("c_2", "2025-01-03", 4, None)
    assert out[1]["mismatches"] == ["uncastable:events"]
    assert out[2]["company_id"] == "c_3" and out[2]["date"] is None
    assert out[2]["mismatches"] == ["missing:active_users", "uncastable:date", "unexpected:colour"]
    assert out[3]["mismatches"] == ["missing:active_users", "missing:company_id", "missing:date", "missing:events"]


def test_clustered_activity_round_trip_and_layout(spark, small_dir):
    from usagelens.session import scratch_dir

    target = scratch_dir(spark, "clustered")
    back = history.write_clustered_activity(spark, small_dir, target)
    assert_same(back, history.build_company_activity_history(spark, small_dir).toPandas())
    root = Path(target.removeprefix("file:"))
    folders = sorted(p.name for p in root.glob("activity_date=*"))
    dates = back.select("activity_date").distinct().count()
    assert len(folders) == dates
    for folder in folders[:20]:
        for f in (root / folder).glob("*.parquet"):
            ids = pq.read_table(f, columns=["company_id"]).column("company_id").to_pylist()
            assert ids == sorted(ids)
