"""Edge cases of the jobs on orders and visitors, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from shopstream.plans import orders, visitors
from shopstream.schemas import CUSTOMER_CDC, INTERACTIONS, PAYMENTS, PURCHASES, TOPIC_SCHEMAS
from shopstream.sources.store import stored_table
from shopstream.sources.topics import read_table

START = dt.datetime(2026, 3, 3, 23, 50, tzinfo=dt.timezone.utc)


def log(spark, schema, records):
    """A topic with the given ``(seconds after START, fields)``, each at its own position and each landed twice."""
    rows = [{name: None for name in schema.names} | {"msg_topic": "t", "msg_partition": 0, "msg_offset": i, "rowtime": START + dt.timedelta(seconds=s)} | fields
            for i, (s, fields) in enumerate(records)]
    return spark.createDataFrame([tuple(row[name] for name in schema.names) for row in rows * 2], schema)


def test_a_visit_ends_after_more_than_the_gap(spark):
    def view(email, second, book="a", event="view"):
        return second, {"customer_email": email, "event": event, "book_id": book}
    rows = log(spark, INTERACTIONS, [
        view("x@example.org", 0), view("x@example.org", 1800, "b"), view("x@example.org", 3600, "a", "order"), view("x@example.org", 5400.001, "c", "cart"),
        view("X@example.org", 100), view(None, 50), view("x@example.org", 0, "a", "unknown")])
    found = {(r.customer_email, round((r.visit_start - START.replace(tzinfo=None)).total_seconds(), 3)): (r.events, r.views, r.carts, r.orders, r.books)
             for r in visitors.visits(rows).collect()}
    assert found == {("x@example.org", 0): (4, 2, 0, 1, 2), ("x@example.org", 5400.001): (1, 0, 1, 0, 1), ("X@example.org", 0 + 100): (1, 1, 0, 0, 1)}
    assert visitors.visits(rows.limit(0)).count() == 0


def test_order_problems_at_their_limits(spark):
    def order(name, second, packet=None, total=100):
        return second, {"purchase_id": name, "packet": packet, "total_amount": total}

    def pay(name, second, amount):
        return second, {"reference_number": name, "amount": amount}
    purchases = log(spark, PURCHASES, [order("in time", 0), order("in time", 10, "P1"), order("late", 0), order("late", 10, "P2"), order("unpaid", 0),
                                       order("both", 0), order("both", 10, "P3"), order("gift", 5, "P4", 0)])
    payments = log(spark, PAYMENTS, [pay("in time", 10, 60), pay("in time", 3, 40), pay("late", 10.001, 100), pay("both", 11, 100), pay("both", 11, 100),
                                     pay("lost", 1, 7), pay(None, 1, 7)])
    found = {tuple(row) for row in orders.order_problems(purchases, payments).collect()}
    assert found == {("late", "shipped before paid", 100, 100), ("both", "shipped before paid", 100, 200), ("both", "overpaid", 100, 200),
                     ("lost", "unknown purchase", None, 7)}


def test_companions_count_a_purchase_once_and_break_ties_by_id(spark):
    carts = spark.createDataFrame([(["b", "a", "a", None],), (["a", "c"],), (["a", "b", "c"],), (["d"],), ([],), (None,)], "book_ids array<string>")
    found = {(r.book_id, r.position): (r.other_book_id, r.purchases_together, r.lift) for r in orders.companions(carts, 1).collect()}
    assert found == {("a", 1): ("b", 2, 2 * 6 / 6), ("b", 1): ("a", 2, 2 * 6 / 6), ("c", 1): ("a", 2, 2 * 6 / 6)}


def test_forgetting_spares_shared_addresses_and_is_done_after_one_run(spark, tables_dir):
    def customer(key, second, email=None):
        return second, {"msg_key": f'{{"id": {key}}}', "id": key if email else None, "email": email}
    cdc = log(spark, CUSTOMER_CDC, [customer(1, 0, "Old@example.org"), customer(1, 1, "new@example.org"), customer(1, 2), customer(2, 0, "shared@example.org"),
                                    customer(2, 1), customer(3, 0, "shared@example.org"), customer(4, 0, "back@example.org"), customer(4, 1), customer(4, 2, "again@example.org")])
    emails = ["old@example.org", "NEW@example.org", "shared@example.org", "back@example.org", " new@example.org", None]
    for name, rows in (("customer_cdc", cdc), ("interactions", log(spark, INTERACTIONS, [(0, {"customer_email": email, "event": "view"}) for email in emails]))):
        rows.write.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    kept = visitors.forget_deleted_customers(spark, tables_dir)
    assert [r.customer_email for r in kept.orderBy("msg_offset").collect()] == [None, None, *emails[2:]]
    feed = stored_table(spark, "customer_cdc_kept")
    assert sorted(r.msg_offset for r in feed.collect()) == [2, 4, 5, 6, 7, 8]

    again = os.path.join(tables_dir, "again")
    kept.write.parquet(os.path.join(again, "interactions.parquet"))
    feed.write.parquet(os.path.join(again, "customer_cdc.parquet"))
    assert sorted(map(str, visitors.forget_deleted_customers(spark, again).collect())) == sorted(map(str, kept.collect()))
    assert read_table(spark, again, "customer_cdc").schema.names == TOPIC_SCHEMAS["customer_cdc"].names
