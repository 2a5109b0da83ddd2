"""Point-in-time lookups between two live streams.

A fact may only be looked up once every change up to its time has arrived. One stateful query reads both streams and
keeps, for each key, the versions seen so far and the facts that came too early. The change stream's watermark tells how far it
is complete, and a timer set to the earliest waiting fact releases it when the watermark gets there: progress of the
changes alone is enough, no further fact has to arrive.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shopstream.operators.reduce import ship_by_value

MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class Lookup(StatefulProcessor):
    """Versions and waiting facts of one key. Times are in microseconds; a change without an image ends the version before it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getListState("versions", "time long, partition int, position long, image string")
        self.waiting = handle.getListState("waiting", "time long, fact string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        changes, facts = [], []
        for row in rows:
            if row.is_change:
                changes.append((row.time, row.partition, row.position, row.content))
            else:
                facts.append((row.time, row.content))
        if changes:
            self.versions.appendList(changes)
        yield from self._release(facts, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        facts = list(self.waiting.get())
        self.waiting.clear()
        yield from self._release(facts, timerValues.getCurrentWatermarkInMs())

    def _release(self, facts: list[tuple], complete_ms: int) -> Iterator[Row]:
        """Look up the facts whose time the changes have reached and let the others wait."""
        early = [fact for fact in facts if fact[0] > complete_ms * 1000]
        if early:
            self.waiting.appendList(early)
            wake = -(-min(fact[0] for fact in early) // 1000)
            timers = list(self.handle.listTimers())
            if not timers or wake < min(timers) or min(timers) <= complete_ms:
                self.handle.registerTimer(wake)
        if len(early) < len(facts):
            versions = sorted(self.versions.get(), key=lambda version: version[:3])
            times = [version[0] for version in versions]
            for time, fact in facts:
                if time <= complete_ms * 1000:
                    at = bisect_right(times, time)
                    yield Row(fact=fact, image=versions[at - 1][3] if at else None)

    def close(self) -> None:
        pass


def as_of_stream(facts: DataFrame, changes: DataFrame, fact_key: str, change_key: str, columns: list[str], lateness: str) -> DataFrame:
    """Each fact of a stream once, with ``columns`` of its key's version in force at its ``rowtime``, or nulls without one.

    ``changes`` holds ``change_key``, the log order, ``opens`` (false where a change deletes the row) and ``columns``; it may lag behind itself by
    ``lateness``. Facts are never too late. The state keeps every version of a key, and facts until they are released.
    """
    ship_by_value(Lookup)
    fact_type, image_type = facts.schema, changes.select(*columns).schema
    early = facts.select(F.col(fact_key).alias("key"), F.lit(False).alias("is_change"), F.unix_micros("rowtime").alias("time"),
                         F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("position"),
                         F.to_json(F.struct("*"), MICROS).alias("content"))
    versions = changes.withWatermark("rowtime", lateness).select(
        F.col(change_key).alias("key"), F.lit(True).alias("is_change"), F.unix_micros("rowtime").alias("time"),
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("position"),
        F.when(F.col("opens"), F.to_json(F.struct(*columns), MICROS)).alias("content"))
    # Only changes have a watermark, so it is theirs alone that releases facts and no fact is dropped as late.
    found = early.union(versions).groupBy("key").transformWithState(Lookup(), "fact string, image string", "Append", "EventTime")
    return (found.select(F.from_json("fact", fact_type, MICROS).alias("fact"), F.from_json("image", image_type, MICROS).alias("image"))
            .select("fact.*", *[F.col(f"image.{name}").alias(name) for name in columns]))
