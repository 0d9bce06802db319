"""Streams over responses that land in parts (all values are made up for the tests)."""

import json
import os

from viewpulse.plans import jobs
from viewpulse.sources.schemas import RESPONSE_SCHEMAS

FETCHED = "2024-07-01T00:00:00.000000Z"


def _response(cycle, key, items, landed="2024-07-01T00:10:00Z", fetched=FETCHED):
    return {"cycle_id": cycle, "request_key": key, "fetched_at": fetched, "landed_at": landed, "error": None, "items": items}


def _land(spark, workdir, kind, path, responses):
    source = os.path.join(workdir, f"{kind}-{len(os.listdir(workdir))}.jsonl")
    with open(source, "w", encoding="utf-8") as lines:
        lines.writelines(json.dumps(r) + "\n" for r in responses)
    spark.read.schema(RESPONSE_SCHEMAS[kind]).json(source).coalesce(1).write.mode("append").parquet(path)


def _counter(views):
    return [{"id": "a", "statistics": {"viewCount": views}}]


def test_stored_keys_are_not_sent_to_the_driver(spark, workdir, monkeypatch):
    path, plans = os.path.join(workdir, "keys"), []
    spark.range(5).write.parquet(path)
    keep = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda frame, label: plans.append(frame._jdf.queryExecution().executedPlan().toString()) or keep(frame, label))
    assert jobs._append_new(spark, spark.range(3, 7), path, ["id"]) == 2
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
