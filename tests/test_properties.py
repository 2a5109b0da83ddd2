"""Properties over generated inputs (rows made up by Hypothesis for the tests).

* the current table ignores row order and replayed copies;
* on clean payments (each purchase paid once, in full, after it is placed and
  within the window) the eager changelog ends at the outstanding amount.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.plans import tables
from shopstream.schemas import CUSTOMER_CDC

T0 = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

changes = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 50), st.sampled_from(["A", "B", "C", None])),
                   min_size=1, max_size=25)


def customer_rows(items):
    rows = []
    for i, (cid, t, city) in enumerate(items):
        payload = [None] * 12 if city is None else [cid, "F", "L", "e", "s", "1", "2", city, "FR", "x", "t", "src"]
        rows.append((f'{{"id": {cid}}}', "customers", i % 2, i, T0 + dt.timedelta(seconds=t), *payload))
    return rows


@SETTINGS
@given(items=changes, seed=st.randoms(use_true_random=False), copies=st.lists(st.integers(0, 24), max_size=6))
def test_current_table_ignores_order_and_copies(spark, items, seed, copies):
    rows = customer_rows(items)
    shuffled = rows + [rows[c % len(rows)] for c in copies]
    seed.shuffle(shuffled)
    a = {tuple(r) for r in tables.customer_table(spark.createDataFrame(rows, CUSTOMER_CDC)).collect()}
    b = {tuple(r) for r in tables.customer_table(spark.createDataFrame(shuffled, CUSTOMER_CDC)).collect()}
    assert a == b


purchase_plans = st.lists(st.tuples(st.integers(1, 10_000), st.integers(0, 100_000),
                                    st.one_of(st.none(), st.integers(0, 300_000))), min_size=1, max_size=15)
