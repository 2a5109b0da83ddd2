"""Streaming jobs end in the same state as their batch result SQL, also when the
input arrives in several micro-batches and a job is stopped and resumed."""

from __future__ import annotations

import os

import pytest

from shopstream.plans import  topics
from shopstream.streaming import overdue


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_merged_tables_keep_few_runs_and_the_latest_changes(spark, tables_dir, monkeypatch):
    """Random changes in 20 batches, each retried once; a key's older changes may come later."""
    import random
    from shopstream.sources import merged
    monkeypatch.setattr(merged, "FANOUT", 3)
    draw = random.Random(1)
    table = merged.MergedTable(spark, tables_dir, "k")
    latest: dict = {}
    import datetime as dt
    for batch in range(20):
        rows = [(draw.randint(0, 30), dt.datetime(2026, 3, 1, draw.randint(0, 23)), 0, batch * 10 + i, draw.random()) for i in range(10)]
        df = spark.createDataFrame(rows, "k int, rowtime timestamp, msg_partition int, msg_offset long, value double").coalesce(1)
        table.merge(df, batch)
        table.merge(df.withColumn("value", df.value + 1), batch)
        for row in rows:
            latest[row[0]] = max(latest.get(row[0], row), row, key=lambda r: r[1:4])
    assert {r.k: r.value for r in table.read().collect()} == {k: row[4] for k, row in latest.items()}
    runs = table._state()[1]["runs"]
    assert all(sum(run["level"] == level for run in runs) < 3 for level in range(4)) and len(runs) <= 8


def test_parcels_are_judged_once_when_the_log_has_passed_the_time_they_were_due(spark, tables_dir):
    """Made-up statuses in three batches; the watermark follows the log without delay but for ten minutes of lateness."""
    import datetime as dt
    from shopstream.schemas import SHIPMENTS
    start, topic = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc), os.path.join(tables_dir, "topics", "shipments")
    position = iter(range(100))

    def land(*records):
        rows = [{name: None for name in SHIPMENTS.names} | {"msg_partition": 0, "msg_offset": next(position), "packet": packet, "status": status,
                "rowtime": start + dt.timedelta(seconds=second)} for packet, status, second in records]
        spark.createDataFrame([tuple(row[name] for name in SHIPMENTS.names) for row in rows], SHIPMENTS).coalesce(1).write.mode("append").parquet(topic)

    def alerts():
        run.queries[0].processAllAvailable()
        return sorted((r.packet, round((r.due_at - start.replace(tzinfo=None)).total_seconds(), 3)) for r in spark.read.parquet(run.path("OVERDUE_PARCELS")).collect())

    land(("silent", "underway", 0), ("in time", "underway", 0), ("in time", "delivered", 300), ("late", "underway", 0), ("late", "lost", 300.001),
         ("early", "delivered", 0), ("early", "underway", 60), ("moved", "underway", 200), ("moved", "delivered", 450), ("clock", "other", 900))
    run = overdue.stream_overdue_parcels(spark, tables_dir, lateness="10 minutes", topics_dir=os.path.join(tables_dir, "topics"), trigger="1 second")
    try:
        assert alerts() == []
        land(("moved", "underway", 100), ("clock", "other", 900.001))
        assert alerts() == [("late", 300), ("silent", 300)]
        land(("silent", "underway", 1000), ("clock", "other", 4000))
        assert alerts() == [("late", 300), ("moved", 400), ("silent", 300)]
    finally:
        run.stop()
