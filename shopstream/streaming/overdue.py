"""Alerts for parcels that are underway but reported neither delivered nor lost in time.

An alert can't be taken back, so a parcel is judged only when the watermark has passed the time it was due: by then all
earlier statuses have arrived. A timer does that, without a further record of the parcel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shopstream.operators.reduce import ship_by_value
from shopstream.schemas import SHIPMENTS
from shopstream.sources.topics import read_table
from shopstream.streaming.jobs import WEEK, Run


class Overdue(StatefulProcessor):
    """One parcel's earliest underway and final times, in microseconds, until it is judged. That it was stays in state, so a
    repeated status raises no second alert."""

    def __init__(self, limit: int) -> None:
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.parcel = handle.getValueState("parcel", "underway long, final long, judged boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before, final, judged = self.parcel.get() if self.parcel.exists() else (None, None, False)
        if judged or key[0] is None:
            return iter(())
        underway = before
        for row in rows:
            if row.status == "underway":
                underway = row.time if underway is None else min(underway, row.time)
            elif row.status in ("delivered", "lost"):
                final = row.time if final is None else min(final, row.time)
        if underway != before:
            if before is not None:
                self.handle.deleteTimer(self._wake(before))
            self.handle.registerTimer(self._wake(underway))
        self.parcel.update((underway, final, False))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        underway, final, judged = self.parcel.get()
        if not judged:
            self.parcel.update((None, None, True))
            if final is None or final > underway + self.limit:
                yield Row(packet=key[0], underway=underway)

    def _wake(self, underway: int) -> int:
        """The first millisecond after the parcel was due."""
        return (underway + self.limit) // 1000 + 1

    def close(self) -> None:
        pass


def overdue_parcels(statuses: DataFrame, limit_minutes: int, lateness: str) -> DataFrame:
    """One alert for each parcel of a status stream with no final status up to ``limit_minutes`` after it was first underway.

    A parcel counts as soon as the stream is ``lateness`` past the time it was due. Copies of a record change nothing. State
    keeps one small row for each parcel.
    """
    ship_by_value(Overdue)
    limit = limit_minutes * 60_000_000
    timed = statuses.withWatermark("rowtime", lateness).select("packet", "status", F.unix_micros("rowtime").alias("time"))
    found = timed.groupBy("packet").transformWithState(Overdue(limit), "packet string, underway long", "Append", "EventTime")
    return found.select("packet", F.timestamp_micros("underway").alias("underway_at"), F.timestamp_micros(F.col("underway") + limit).alias("due_at"))


def _end_log(run: Run, base_dir: str, lateness: str) -> None:
    """Close a replayed topic with a record of no parcel that moves the watermark to the topic's last time."""
    last = read_table(run.spark, base_dir, "shipments").agg(F.unix_micros(F.max("rowtime"))).first()[0]
    if last is not None:
        end = F.timestamp_micros(F.lit(last + pd.Timedelta(lateness).value // 1000))
        run.spark.range(1).select(F.lit(-1).alias("msg_partition"), F.lit(-1).cast("long").alias("msg_offset"), end.alias("rowtime")) \
            .write.mode("append").parquet(os.path.join(run.topics_dir, "shipments"))


def stream_overdue_parcels(spark: SparkSession, base_dir: str, limit_minutes: int = 5, lateness: str = WEEK,
                           topics_dir: str | None = None, trigger: str | None = None):
    """The stored stream of alerts for overdue parcels, each appended once."""
    run = Run(spark, "stream_overdue_parcels", topics_dir, trigger)
    sink = run.path("OVERDUE_PARCELS")

    def wire(final: bool) -> None:
        if final and run.landing:
            _end_log(run, base_dir, lateness)
        alerts = overdue_parcels(run.stream("shipments", SHIPMENTS), limit_minutes, lateness)
        run.start(alerts.writeStream.outputMode("append").format("parquet").option("path", sink)
                  .option("checkpointLocation", run.path("checkpoint")))
    run.replay(base_dir, ["shipments"], wire)
    return run.result(lambda: spark.read.parquet(sink))


# What the stored stream holds in the end, in DuckDB.
OVERDUE_PARCELS_SQL = """
SELECT packet, underway_at, due_at
FROM (SELECT packet, min(rowtime) AS underway_at, min(rowtime) + INTERVAL 5 MINUTE AS due_at FROM shipments WHERE status = 'underway' GROUP BY packet) u
WHERE due_at < (SELECT max(rowtime) FROM shipments)
  AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.packet = u.packet AND status IN ('delivered', 'lost') AND s.rowtime <= due_at)"""
