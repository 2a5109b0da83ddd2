"""Edge cases of the shop's semantics on small rows built by each test.

Times are milliseconds after a whole hour; all rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions.columns import fallback_price, join_strings, price_to_cents
from shopstream.operators.cdc import regex_route
from shopstream.plans import activity, sales, shipping, tables
from shopstream.schemas import CUSTOMER_CDC, INTERACTIONS, PAYMENTS, PURCHASES, SHIPMENTS

HOUR = dt.datetime(2026, 3, 3, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return HOUR + dt.timedelta(milliseconds=ms)


def purchases_df(spark, rows):
    """rows: (purchase_id, total, placed_ms, packet) -> purchase records at distinct positions."""
    data = [(pid, "purchase", 0, i, pid, at(t), 7, ["b1"], packet, total)
            for i, (pid, total, t, packet) in enumerate(rows)]
    return spark.createDataFrame(data, PURCHASES)


def payments_df(spark, rows):
    """rows: (reference, amount, paid_ms)."""
    data = [(f"t{i}", "payment", 0, i, f"t{i}", at(t), ref, int(at(t).timestamp() * 1000), amount)
            for i, (ref, amount, t) in enumerate(rows)]
    return spark.createDataFrame(data, PAYMENTS)


@pytest.fixture
def outstanding_case(spark):
    purchases = purchases_df(spark, [
        ("p1", 1000, 0, None), ("p2", 2000, 10000, None), ("p3", 3000, 20000, None),
        ("p4", 4000, 30000, None), ("p5", 5000, 40000, None), ("p6", 6000, 50000, None),
        ("p7", 7000, 60000, None),
    ])
    pays = payments_df(spark, [
        ("p1", 1000, 5000), ("p3", 3000, 320000), ("p4", 4000, 330001), ("p5", 5000, 39000),
        ("p6", 2500, 55000), ("p7", 7000, 61000), ("p7", 7000, 62000), ("none", 900, 70000),
    ])
    return purchases, pays


def test_shipping_pairs_totals_and_truncated_mean(spark):
    rows = [("k1", 0, "underway"), ("k1", 4000, "delivered"), ("k2", 1000, "underway"), ("k2", 6000, "lost"),
            ("k3", 2000, "underway"), ("k3", 302000, "delivered"), ("k4", 3000, "underway"),
            ("k4", 303001, "delivered"), ("k5", 6001, "underway"), ("k5", 5000, "delivered"),
            ("k6", 7000, "delivered")]
    data = [(p, "shipping", 0, i, p, at(t), int(at(t).timestamp() * 1000), s) for i, (p, t, s) in enumerate(rows)]
    ships = spark.createDataFrame(data, SHIPMENTS)
    totals = shipping.totals_of(shipping.delivery_pairs(ships))
    assert tuple(totals.first()) == (302999, 3)
    avg = shipping.average_of(totals).first()
    assert avg.avg_ms == 100999


def test_mean_truncates_toward_zero(spark):
    totals = spark.createDataFrame([(-1001, 2)], "time_to_deliver bigint, count bigint")
    assert shipping.average_of(totals).first().avg_ms == -500
    empty = spark.createDataFrame([(0, 0)], "time_to_deliver bigint, count bigint")
    assert shipping.average_of(empty).first().avg_ms is None


def interactions_df(spark, rows):
    """rows: (ms, event, categories, book_id, title, price, email)."""
    data = [(f"k{i}", "interaction", 0, i, at(t), email, book, title, None, cats, price, ev)
            for i, (t, ev, cats, book, title, price, email) in enumerate(rows)]
    return spark.createDataFrame(data, INTERACTIONS)


def test_tumbling_windows_are_half_open(spark):
    df = interactions_df(spark, [(0, "view", "Poetry", "b", "T", 1, None), (29999, "view", "Poetry", "b", "T", 1, None),
                                 (30000, "view", "Poetry", "b", "T", 1, None), (1, "cart", "Poetry", "b", "T", 1, None)])
    counts = activity.category_counts(activity.views(df, ["rowtime", "categories"]))
    assert sorted(r.num_views for r in counts.collect()) == [1, 2]


def test_categories_are_whole_strings(spark):
    df = interactions_df(spark, [(0, "view", "Poets, Irish", "b", "T", 1, None), (1, "view", "None", "b", "T", 1, None),
                                 (2, "view", None, "b", "T", 1, None)])
    counts = activity.category_counts(activity.views(df, ["rowtime", "categories"]))
    assert sorted((r.categories or "<null>") for r in counts.collect()) == ["<null>", "None", "Poets, Irish"]


def test_books_sharing_a_title_merge(spark):
    views = spark.createDataFrame([(0, 1, "b1"), (0, 2, "b2")], "msg_partition int, msg_offset bigint, book_id string")
    books = spark.createDataFrame([("b1", "Same"), ("b2", "Same")], "book_id string, title string")
    rows = activity.title_counts(views, books).collect()
    assert [(r.title, r.num_views) for r in rows] == [("Same", 2)]


def test_big_purchases_threshold_is_strict(spark):
    df = purchases_df(spark, [("a", 30000, 0, None), ("b", 30001, 1, None)])
    assert [r.purchase_id for r in sales.big_purchases(df).collect()] == ["b"]


def customer_changes_df(spark, rows):
    """rows: (id, ms, city or None for a tombstone)."""
    data = []
    for i, (cid, t, city) in enumerate(rows):
        payload = [None] * 12 if city is None else [cid, "F", "L", "e@x", "s", "01", "02", city, "FR", "f",
                                                     "shop.inventory.customers", "src"]
        data.append((f'{{"id": {cid}}}', "shop.inventory.customers", 0, i, at(t), *payload))
    return spark.createDataFrame(data, CUSTOMER_CDC)


def test_latest_row_per_key_honours_deletes(spark):
    cdc = customer_changes_df(spark, [(1, 0, "A"), (1, 10, "B"), (2, 0, "A"), (2, 10, None),
                                      (3, 0, "A"), (3, 10, None), (3, 20, "C")])
    rows = {r.id: r.city for r in tables.customer_table(cdc).collect()}
    assert rows == {1: "B", 3: "C"}


def test_lookup_as_of_never_uses_an_older_version(spark):
    cdc = customer_changes_df(spark, [(1, 10, "A"), (1, 20, "B"), (1, 30, None)])
    facts = purchases_df(spark, [("f5", 1, 5, None), ("f10", 1, 10, None), ("f25", 1, 25, None),
                                 ("f35", 1, 35, None)]).withColumn("customer_id", F.lit(1).cast("bigint"))
    rows = {r.purchase_id: r.city for r in sales.purchases_with_customer(facts, cdc).collect()}
    assert rows == {"f5": None, "f10": "A", "f25": "B", "f35": None}


def test_upsert_equals_rebuild_and_is_idempotent(spark):
    cdc = customer_changes_df(spark, [(1, 0, "A"), (2, 0, "A"), (1, 3600_000, "B"), (2, 3600_000, None),
                                      (3, 3600_000, "C")])
    recs = tables.customer_records(cdc)
    cut = F.col("rowtime") < F.lit(at(1000))
    first = tables.customer_table_of(recs.where(cut))
    merged = tables.merge_customer_batch(first, recs.where(~cut))
    again = tables.merge_customer_batch(merged, recs.where(~cut))
    full = tables.customer_table(cdc)
    for df in (merged, again):
        assert df.exceptAll(full).count() == 0 and full.exceptAll(df).count() == 0


def test_regex_route_is_anchored(spark):
    df = spark.createDataFrame([("a.b",)], "msg_topic string")
    assert regex_route(df, "(.*)", "$1-raw").first().msg_topic == "a.b-raw"


def test_join_strings(spark):
    df = spark.createDataFrame([(["A", "B"],), ([],), (None,)], "a array<string>")
    assert [r.s for r in df.select(join_strings("a").alias("s")).collect()] == ["A, B", "", None]


def test_price_in_cents_uses_32_bit_floats(spark):
    df = spark.createDataFrame([(19.99,), (1.005,), (0.285,)], "a float")
    assert [r.c for r in df.select(price_to_cents("a").alias("c")).collect()] == [1999, 101, 29]


def test_fallback_price_from_first_character(spark):
    df = spark.createDataFrame([("Das Haus",), ("Über",)], "t string")
    assert [r.p for r in df.select(fallback_price("t").alias("p")).collect()] == [3400, 11000]


def test_carts_keep_order_and_repeats(spark):
    rows = [(0, "cart", None, "x", "X", 100, "v@x"), (1, "cart", None, "x", "X", 100, "v@x"),
            (2, "cart", None, "y", "Y", 250, "v@x"), (3, "order", None, "x", "X", 100, "v@x"),
            (4, "cart", None, "y", "Y", 250, "v@x")]
    df = interactions_df(spark, rows)
    bought = activity.checkouts_of(df).collect()
    assert [(r.book_ids, r.total_amount) for r in bought] == [(["x", "x", "y"], 450)]
    open_rows = activity.open_carts_of(df).collect()
    assert [(r.book_ids, r.item_count, r.cart_total) for r in open_rows] == [(["y"], 1, 250)]


def test_first_records_skip_copies_at_the_head(spark):
    from shopstream.sources.topics import first_records
    rows = [(0, "view", None, "b", "T", 1, None)] * 3 + [(1, "view", None, "b", "T", 1, None)] * 3 + \
        [(t, "view", None, "b", "T", 1, None) for t in range(2, 6)]
    df = interactions_df(spark, rows)
    # Give the three copies of each of the first two records one position each.
    df = df.withColumn("msg_offset", F.when(F.col("rowtime") == F.lit(at(0)), F.lit(100))
                       .when(F.col("rowtime") == F.lit(at(1)), F.lit(101)).otherwise(F.col("msg_offset")))
    df = df.withColumn("msg_key", F.concat(F.lit("k"), F.col("msg_offset").cast("string")))
    got = first_records(df, 5).collect()
    assert [r.msg_offset for r in got] == [100, 101, 6, 7, 8]


def test_time_helpers_ignore_the_session_time_zone(spark):
    from shopstream.functions.columns import utc_instant, utc_text
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.unix_millis(utc_instant("2026-03-05 00:00:00")).alias("ms"),
                                    utc_text(F.timestamp_millis(F.lit(1772668800000))).alias("text")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.ms == 1772668800000 and row.text == "2026-03-05 00:00:00"
