"""Generic operators against brute-force versions, round trips and plan checks."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstream.operators.cdc import apply_events, snapshot_diff
from shopstream.operators.reduce import keyed_fold, keyed_reduce
from shopstream.plans import activity, shipping, tables, topics
from shopstream.schemas import CATALOGUE_CDC, CUSTOMER_COLUMNS
from shopstream.sources.files import  read_avro, write_avro
from shopstream.sources.topics import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("group_rows", [2, 100_000])
def test_keyed_reduce_matches_group_by(spark, odd, group_rows):
    ships = read_table(spark, odd, "shipments")
    got = shipping.packet_summary(ships, group_rows)
    recs = ships.dropDuplicates(["msg_partition", "msg_offset"])
    want = recs.groupBy("packet").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"), F.max(F.col("status") == "delivered").alias("delivered"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_keyed_reduce_spreads_a_hot_key(spark):
    df = spark.range(5000).select(F.lit("hot").alias("k"), F.col("id"))
    out = keyed_reduce(df, ["k"], F.struct(F.col("id").alias("s")),
                       lambda a, b: F.struct((a["s"] + b["s"]).alias("s")), ["id"], group_rows=100)
    assert out.first().value.s == sum(range(5000))
    parts = df.union(spark.range(7).select(F.lit(None).alias("k"), "id"))
    both = keyed_reduce(parts, ["k"], F.col("id"), lambda a, b: a + b, ["id"], group_rows=100)
    assert {r.k: r.value for r in both.collect()} == {"hot": sum(range(5000)), None: 21}


def _sum_fold(key, batches):
    total = 0
    order = []
    for b in batches:
        total += int(b["v"].sum())
        order.extend(b["o"].tolist())
    yield {"k": key[0], "total": total, "ordered": order == sorted(order)}


def test_keyed_fold_sees_each_key_in_order(spark):
    rows = [(f"k{i % 5}", (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = keyed_fold(df, ["k"], ["o"], _sum_fold, "k string, total bigint, ordered boolean",
                     out_batch_rows=2).collect()
    want = defaultdict(int)
    for k, _, v in rows:
        want[k] += v
    assert {r.k: r.total for r in got} == dict(want)
    assert all(r.ordered for r in got)


def test_snapshot_diff_rebuilds_the_newer_snapshot(spark, odd):
    recs = tables.customer_records(read_table(spark, odd, "customer_cdc"))
    older = tables.customer_table_of(recs.where(F.col("rowtime") < F.lit("2026-03-04").cast("timestamp")))
    newer = tables.customer_table_of(recs)
    cols = ["id", *CUSTOMER_COLUMNS]
    events = snapshot_diff(older, newer, "id", CUSTOMER_COLUMNS)
    rebuilt = apply_events(older.select(cols), events, "id", CUSTOMER_COLUMNS)
    assert rebuilt.exceptAll(newer.select(cols)).count() == 0
    assert newer.select(cols).exceptAll(rebuilt).count() == 0
    assert events.where("op = 'u'").where("before <=> after").count() == 0


def test_avro_round_trip_is_lossless(spark, odd, tables_dir):
    df = read_table(spark, odd, "catalogue_cdc", CATALOGUE_CDC)
    path = os.path.join(tables_dir, "cdc.avro")
    write_avro(df, path)
    back = read_avro(spark, path, CATALOGUE_CDC)
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.where(F.col("after").isNull()).count() == df.where(F.col("after").isNull()).count()


def _python_catalogue(exports: pd.DataFrame):
    import numpy as np
    rows, rejects = [], 0
    for e in exports[exports["kind"] == "books"].itertuples():
        for item in json.loads(e.body):
            info = item.get("volumeInfo") or {}
            if item.get("id") is None or info.get("title") is None:
                rejects += 1
                continue
            amount = ((item.get("saleInfo") or {}).get("listPrice") or {}).get("amount")
            if amount is None:
                price = 50 * ord(info["title"][0])
            else:
                price = int(np.floor(float(np.float32(amount) * np.float32(100)) + 0.5))
            join = (lambda xs: None if xs is None else ", ".join(xs))
            rows.append((item["id"], info["title"], join(info.get("authors")), join(info.get("categories")),
                         price, e.file_name))
    return sorted(rows, key=repr), rejects


def test_published_topic_has_gapless_offsets(spark, odd):
    out = topics.topic_publish_payments_by_purchase(spark, odd, partitions=3)
    pdf = out.toPandas()
    distinct = read_table(spark, odd, "payments").dropDuplicates(["msg_partition", "msg_offset"]).count()
    assert len(pdf) == distinct
    assert pdf.groupby("msg_key")["msg_partition"].nunique().max() == 1
    for _, part in pdf.groupby("msg_partition"):
        part = part.sort_values("msg_offset")
        assert part["msg_offset"].tolist() == list(range(len(part)))
        assert part["rowtime"].is_monotonic_increasing


def test_quantiles_within_rank_error(spark, odd):
    pairs = shipping.shipping_pairs(spark, odd)
    values = sorted(r.time_to_deliver for r in pairs.collect())
    q = shipping.quantiles_of(pairs).first()
    n = len(values)
    for frac, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert v in values
        assert sum(x < v for x in values) <= frac * n + 0.01 * n
        assert sum(x <= v for x in values) >= frac * n - 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_is_the_same_for_any_bucket_size(spark, odd):
    from shopstream.operators.asof import as_of_join
    from shopstream.plans import sales
    from shopstream.sources.topics import distinct_records
    facts = distinct_records(read_table(spark, odd, "purchases"), ["rowtime", "purchase_id", "customer_id"])
    versions = sales.customer_versions(read_table(spark, odd, "customer_cdc"))
    results = []
    for micros in (86_400_000_000, 3_600_000_000, 60_000_000):
        joined = as_of_join(facts, versions, "customer_id", "key_id", "rowtime", ["city", "email"],
                            bucket_micros=micros)
        results.append(sorted(map(tuple, joined.select("msg_partition", "msg_offset", "city", "email").collect()),
                              key=repr))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == facts.count()


def test_avro_stream_reads_what_batch_wrote(spark, odd, tables_dir):
    from shopstream.sources.files import read_avro_stream
    df = read_table(spark, odd, "catalogue_cdc", CATALOGUE_CDC)
    src, out = os.path.join(tables_dir, "avro"), os.path.join(tables_dir, "out")
    write_avro(df, src)
    query = (read_avro_stream(spark, src, CATALOGUE_CDC, 1).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", os.path.join(tables_dir, "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    back = spark.read.schema(CATALOGUE_CDC).parquet(out)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_describe_lists_declared_columns(spark, odd):
    from shopstream.sources.topics import describe
    rows = describe(read_table(spark, odd, "payments")).collect()
    assert [r.column for r in rows][:3] == ["transaction_id", "msg_topic", "msg_partition"]
    assert {r.column: r.type for r in rows}["amount"] == "int"


def test_kafka_starting_offsets():
    from shopstream.sources.topics import kafka_starting_offsets
    assert kafka_starting_offsets("payment", "earliest") == "earliest"
    assert kafka_starting_offsets("payment", {1: 40, 0: 23}) == '{"payment": {"0": 23, "1": 40}}'


def test_declared_unique_positions_skip_the_dedup_shuffle(spark, odd, tables_dir):
    from shopstream.sources.topics import UNIQUE_POSITIONS_SETTING, distinct_records
    clean = os.path.join(tables_dir, "interactions.parquet")
    activity.dedupe_replayed_records(spark, odd).write.parquet(clean)
    counts = {}
    try:
        spark.conf.set(UNIQUE_POSITIONS_SETTING, "true")
        df = distinct_records(spark.read.parquet(clean), ["rowtime"])
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        counts["declared"] = activity.views_per_category(spark, tables_dir).count()
    finally:
        spark.conf.set(UNIQUE_POSITIONS_SETTING, "false")
    counts["deduplicated"] = activity.views_per_category(spark, odd).count()
    assert counts["declared"] == counts["deduplicated"]


def test_stamped_versions_read_back_as_shipped_purchases(spark, odd):
    from shopstream.plans import sales
    versions = sales.stamp_packets(spark, odd)
    shipped = versions.where("version = 'shipped'").collect()
    bought = {r.purchase_id for r in read_table(spark, odd, "purchases").where("packet is null").collect()}
    first: dict = {}
    for r in read_table(spark, odd, "packet_assignments").collect():
        if r.purchase_id in bought:
            first[r.purchase_id, r.packet] = min(first.get((r.purchase_id, r.packet), r.rowtime), r.rowtime)
    assert len(shipped) == len(first) > 0
    assert {(r.purchase_id, r.packet): r.rowtime for r in shipped} == first
    placed = read_table(spark, odd, "purchases").where("packet is null").dropDuplicates(["msg_partition", "msg_offset"])
    assert versions.where("version = 'placed'").count() == placed.count()


# Made-up export files, whole and damaged.
BOOK = '{"id": "a", "volumeInfo": {"title": "T", "authors": []}, "saleInfo": {"listPrice": {"amount": 1.005}}}'
EXPORTS = [
    ("books", f'[{BOOK}, {{"id": null, "volumeInfo": {{"title": "x"}}}}, {{"id": "b", "volumeInfo": {{}}}}, {{"id": "", "volumeInfo": {{"title": ""}}}}, 3, null, [1], "s", {BOOK}]',
     ["", "missing id", "missing title", "", "not an object", "not an object", "not an object", "not an object", ""]),
    ("books", " [ ] ", []), ("books", f"[{BOOK}", None), ("books", "", None), ("books", BOOK, None), ("books", f"[{BOOK}] x", None), ("books", f"[{BOOK}]]", None),
    ("books", f"[{BOOK}]}}", None), ("books", f"[{BOOK}], [{BOOK}]", None), ("books", "null", None), ("books", f"[{BOOK}] // end", None),
    ("customers", '[{"id": 7, "zip": "007", "first_name": " Ä "}, {"first_name": "x"}, {"id": null}]', ["", "missing id", "missing id"]),
    ("customers", '{"id": 7}', None), ("other", "[", []),
]
