"""Each record of a live topic once, with a state that doesn't grow with the topic.

A replayed load repeats records at their old positions, however long ago those were read. Offsets run on without large
gaps, so the positions seen so far are kept as intervals: a complete log of any length is one interval for each lane.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import TimestampType

from shopstream.operators.reduce import ship_by_value

LANES = 16
CHUNK_ROWS = 10_000


def covers(intervals: list[tuple[int, int]], number: int) -> bool:
    """Whether one of the sorted, closed ``intervals`` holds ``number``."""
    at = bisect_right(intervals, number, key=lambda interval: interval[0])
    return at > 0 and number <= intervals[at - 1][1]


def with_numbers(intervals: list[tuple[int, int]], numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Sorted intervals that also hold ``numbers``; neighbours are joined."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted([*intervals, *((number, number) for number in numbers)]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined


class FirstReads(StatefulProcessor):
    """Passes on the records of one lane whose positions weren't read before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.read = handle.getListState("read", "first long, last long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = read = sorted(tuple(interval) for interval in self.read.get())
        while chunk := list(islice(rows, CHUNK_ROWS)):
            new = {}
            for row in chunk:
                number = row.msg_offset // LANES
                if number not in new and not covers(read, number):
                    new[number] = row
            read = with_numbers(read, new)
            yield from new.values()
        if read != before:
            self.read.put(read)

    def close(self) -> None:
        pass


def distinct_log(stream: DataFrame) -> DataFrame:
    """The records of a whole topic stream without the copies at a position, however late those come.

    Consecutive offsets of a partition go to different lanes, so a large partition is shared by several tasks. Filter
    afterwards: positions that are left out would cut the intervals into pieces.
    """
    ship_by_value(FirstReads)
    times = [field.name for field in stream.schema if field.dataType == TimestampType()]
    # As numbers, times pass through Python unchanged in every time zone.
    plain = stream.withColumns({name: F.unix_micros(name) for name in times} | {"_lane": F.pmod("msg_offset", F.lit(LANES))})
    first = plain.groupBy("msg_partition", "_lane").transformWithState(FirstReads(), plain.schema, "Append", "None")
    return first.withColumns({name: F.timestamp_micros(name) for name in times}).drop("_lane")
