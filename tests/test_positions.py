"""Positions kept as intervals drop every copy of a record, across batches and restarts."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from shopstream.sources.topics import read_table
from shopstream.streaming.positions import covers, with_numbers


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 40))))
def test_intervals_hold_exactly_the_numbers_added(batches):
    intervals, added = [], set()
    for batch in batches:
        intervals = with_numbers(intervals, batch)
        added.update(batch)
    assert [number for number in range(-1, 42) if covers(intervals, number)] == sorted(added)
    assert len(intervals) == sum(number - 1 not in added for number in added)
