"""Versions of replicated rows against a replay record by record, and against the published tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import data_dir

from patronage.streaming.cdc import cdc_ingest
from patronage.streaming.history import cdc_row_history, row_versions

SCHEMA = "topic string, kafka_partition int, kafka_offset long, key string, value string, ts timestamp_ntz"


def replay(records) -> set[tuple]:
    """Each record applied in turn."""
    seen, rows, out = set(), {}, []
    for r in sorted(records, key=lambda r: r.kafka_offset):
        try:
            change = json.loads(r.value or "")
        except ValueError:
            continue
        place = (r.topic, r.kafka_partition, r.kafka_offset)
        if change["op"] not in "curd" or place in seen:
            continue
        seen.add(place)
        key = (r.topic.split(".")[2], "|".join(json.loads(r.key).values()))
        row = rows.setdefault(key, {"image": {}, "time": r.ts, "version": 0, "open": None})
        row["time"] = max(row["time"], r.ts)
        if row["open"]:
            row["open"][-1] = row["time"]
            row["open"] = None
        if change["op"] == "d":
            row["image"] = {}
            continue
        row["version"] += 1
        row["image"] = row["image"] | {k: v or "" for k, v in (change["after"] or {}).items()}
        row["open"] = [*key, row["version"], tuple(sorted(row["image"].items())), row["time"], None]
        out.append(row["open"])
    return set(map(tuple, out))


def rows(frame) -> set[tuple]:
    return {(r.table_name, r.row_key, r.version, tuple(sorted(r.image.items())), r.valid_from, r.valid_to)
            for r in frame.collect()}


def test_times_that_run_back_and_deletes(spark):
    def record(offset: int, op: str, after: dict | None, second: int) -> tuple:
        return ("a.b.stock", 0, offset, '{"wh":"1","sku":"2"}', json.dumps({"op": op, "after": after}),
                dt.datetime(2019, 12, 1, 0, 0, second))

    log = [record(1, "c", {"p": "1"}, 5), record(2, "u", {"q": None}, 4), record(3, "d", None, 9),
           record(4, "x", {"p": "7"}, 10), record(5, "r", {"p": "9"}, 11), record(2, "u", {"q": None}, 4)]
    at = [dt.datetime(2019, 12, 1, 0, 0, s) for s in (5, 9, 11)]
    assert rows(row_versions(spark.createDataFrame(log, SCHEMA))) == {
        ("stock", "1|2", 1, (("p", "1"),), at[0], at[0]), ("stock", "1|2", 2, (("p", "1"), ("q", "")), at[0], at[1]),
        ("stock", "1|2", 3, (("p", "9"),), at[2], None)}
    assert row_versions(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_replay_and_ends_in_the_published_tables(spark, folder):
    base = data_dir(folder)
    found = rows(cdc_row_history(spark, base))
    assert found and found == replay(spark.read.parquet(f"{base}/cdc_log.parquet").collect())
    live = {(table, key, *field) for table, key, _, image, _, end in found if end is None for field in image}
    assert live == set(map(tuple, cdc_ingest(spark, base).collect()))
