"""A stored table that takes in a change stream batch by batch and can be read at any time.

Each batch is written as a run: the latest change of every key in it. When ``FANOUT`` runs of one level have gathered, they
are merged into a single run of the next. So a reader meets fewer than ``FANOUT`` runs a level, the number of levels grows
with the logarithm of the number of batches, and each change is rewritten once a level.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.tables import latest_per_key
from shopstream.schemas import LOG_ORDER
from shopstream.sources.store import CommitLog

FANOUT = 8


class MergedTable:
    """The latest change record of each key, by log order, in a folder of its own.

    Records of deleted keys are kept too, so that a late older change can't bring them back; ``read`` returns them for the caller to leave
    out. One writer may merge at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self.spark, self.folder, self.key, self.log = spark, folder, key, CommitLog(spark, folder)

    def _state(self) -> tuple[int, dict]:
        numbers = self.log.numbers()
        return (numbers[-1], self.log.read(numbers[-1])) if numbers else (0, {"batch": -1, "runs": []})

    def _write(self, rows: DataFrame, level: int) -> dict:
        data = f"run-{uuid.uuid4().hex}"
        latest_per_key(rows, self.key, LOG_ORDER, [c for c in rows.columns if c != self.key]).write.parquet(os.path.join(self.folder, data))
        return {"level": level, "data": data}

    def _read(self, runs: list[dict]) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.folder, run["data"]) for run in runs])

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Take in one batch of changes. A batch that was taken in before is left out, so a retried one does nothing twice."""
        number, state = self._state()
        if batch_id <= state["batch"]:
            return
        runs = [*state["runs"], self._write(changes, 0)]
        level = 0
        while len(full := [run for run in runs if run["level"] == level]) >= FANOUT:
            runs = [run for run in runs if run["level"] != level] + [self._write(self._read(full), level + 1)]
            level += 1
        self.log.add(number + 1, {"batch": batch_id, "runs": runs})

    def read(self) -> DataFrame:
        """The latest change record of every key as of the last batch taken in."""
        runs = self._state()[1]["runs"]
        if not runs:
            raise LookupError(f"no batch has been merged into {self.folder}")
        rows = self._read(runs)
        return latest_per_key(rows, self.key, LOG_ORDER, [c for c in rows.columns if c != self.key])
