"""Document-store sinks against a fake client that records what it receives (made up for the test)."""

import json
import os
from datetime import datetime, timezone

from linkpulse.sources.docstore import insert_documents, upsert_documents


class RecordingClient:
    """Stands in for a document database client; appends every call to a file."""

    def __init__(self, log_dir: str) -> None:
        self.log_dir = log_dir

    def __getitem__(self, name):
        return RecordingDatabase(self.log_dir, name)


class RecordingDatabase:
    def __init__(self, log_dir, name):
        self.log_dir, self.name = log_dir, name

    def __getitem__(self, collection):
        return RecordingCollection(os.path.join(self.log_dir, f"{self.name}.{collection}.{os.getpid()}.jsonl"))


class RecordingCollection:
    def __init__(self, path):
        self.path = path

    def _append(self, kind, payload):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps({"kind": kind, "payload": payload}, default=str) + "\n")

    def insert_many(self, docs, ordered=True):
        self._append("insert", docs)

    def bulk_write(self, ops, ordered=True):
        self._append("bulk", ops)


class Factory:
    def __init__(self, log_dir):
        self.log_dir = log_dir

    def __call__(self):
        return RecordingClient(self.log_dir)


def recorded(log_dir):
    calls = []
    for name in sorted(os.listdir(log_dir)):
        with open(os.path.join(log_dir, name), encoding="utf-8") as f:
            calls.extend(json.loads(line) for line in f)
    return calls


def test_insert_writes_every_row_in_batches(spark, scratch):
    df = spark.range(0, 2500, numPartitions=3).selectExpr("cast(id as int) as name", "cast(id as float) as speed")
    insert_documents(df, Factory(scratch), "vehicle_data", "raw_positions", batch_size=400)
    calls = recorded(scratch)
    docs = [d for c in calls for d in c["payload"]]
    assert sorted(d["name"] for d in docs) == list(range(2500))
    assert all(len(c["payload"]) <= 400 for c in calls)


def test_upsert_sends_one_operation_per_key_and_nan_as_null(spark, scratch):
    t = datetime(2026, 3, 2, 7, 0, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [(t, "L1", 2, 5.0), (t, "L1", 2, 5.0), (t, None, 1, float("nan"))],
        "time timestamp, link string, vcount long, vspeed double",
    )
    upsert_documents(df, Factory(scratch), "vehicle_data", "processed_data", update_op=lambda f, u: {"filter": f, "update": u})
    ops = [op for c in recorded(scratch) for op in c["payload"]]
    assert len(ops) == 2
    by_link = {op["filter"]["link"]: op["update"]["$set"] for op in ops}
    assert by_link["L1"] == {"vcount": 2, "vspeed": 5.0}
    assert {op["filter"]["time"] for op in ops} == {str(t)}
    assert by_link[None] == {"vcount": 1, "vspeed": None}
