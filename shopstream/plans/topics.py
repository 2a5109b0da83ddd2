"""Topic-level jobs: summaries, printing, replay, republishing and mirroring.

These replace the command-line tools of a log platform (topic listing,
describe, print, consumer offsets) with Spark jobs over the landed topics, and
implement the capture connector's outputs (flat book topic, raw mirror) as
ordinary DataFrame transforms.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.cdc import insert_static_field, insert_topic_field, regex_route, unwrap
from shopstream.operators.sequence import running_sum
from shopstream.plans import result_sql as _sql
from shopstream.schemas import CATALOGUE_CDC
from shopstream.session import run_dir
from shopstream.sources.files import read_avro, write_avro
from shopstream.sources.sinks import persist, write_table
from shopstream.sources.topics import (
    assign_partitions, committed_offsets_before, distinct_records, print_records, read_table, rekey,
    replay_from_offsets, topic_summary as summarize_topics,
)

TOPIC_TABLES = ["catalogue_cdc", "customer_cdc", "interactions", "purchases", "payments", "shipments"]
PAYMENT_PAYLOAD = ["transaction_id", "reference_number", "timestamp_ms", "amount"]


def topic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, distinct keys, partitions, time range and offsets of every landed topic."""
    return summarize_topics(*[read_table(spark, base_dir, t) for t in TOPIC_TABLES])


def topic_print(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment record as log time, key and JSON value."""
    return print_records(read_table(spark, base_dir, "payments"), PAYMENT_PAYLOAD)


def topic_replay_from_offsets(spark: SparkSession, base_dir: str, start="earliest") -> DataFrame:
    """Payments a consumer reads from ``start``: ``'earliest'`` replays everything, a
    partition-to-offset mapping starts each listed partition there."""
    return replay_from_offsets(read_table(spark, base_dir, "payments"), start)


def payments_after_commit(spark: SparkSession, base_dir: str, cut: str = "2026-03-05 00:00:00") -> DataFrame:
    """Payments left for a consumer that committed after reading every record logged before ``cut``."""
    committed = committed_offsets_before(read_table(spark, base_dir, "payments"), cut)
    return topic_replay_from_offsets(spark, base_dir, committed)


def publish_by_key(records: DataFrame, key: str, topic: str, partitions: int,
                   order: list[str], bucket_seconds: int = 60) -> DataFrame:
    """Re-key ``records`` and lay them out as a topic of ``partitions`` partitions.

    The partition is a hash of the key; offsets run 0, 1, 2, ... within each
    partition in ``order``, which names the source position as ``src_partition``
    and ``src_offset``. Offsets come from a bucketed running count, so no task
    has to number a whole partition.
    """
    staged = (rekey(records, key).withColumnRenamed("msg_partition", "src_partition")
              .withColumnRenamed("msg_offset", "src_offset"))
    staged = assign_partitions(staged, partitions).withColumn("msg_topic", F.lit(topic))
    numbered = running_sum(staged, ["msg_partition"], order, None, "_n", inclusive=True,
                           bucket_seconds=bucket_seconds)
    return numbered.withColumn("msg_offset", F.col("_n") - 1).drop("_n", "src_partition", "src_offset")


def topic_publish_payments_by_purchase(spark: SparkSession, base_dir: str, partitions: int = 8
                                       ) -> DataFrame:
    """Payments re-keyed by purchase reference, published to topic payment-by-purchase.

    The topic folder is written whole, partitioned by topic partition, as one
    job: a failed write leaves no committed output, so retrying it cannot
    duplicate records, and offsets are a function of the input alone.
    """
    payments = distinct_records(read_table(spark, base_dir, "payments"))
    out = publish_by_key(payments, "reference_number", "payment-by-purchase", partitions,
                         ["rowtime", "src_partition", "src_offset"])
    out = out.select("msg_topic", "msg_key", "msg_partition", "msg_offset", "rowtime", *PAYMENT_PAYLOAD)
    path = os.path.join(run_dir(spark, "payment-by-purchase"), "topic")
    write_table(out, path, partition_by=["msg_partition"])
    return spark.read.parquet(path).select(*out.columns)


def payment_flow_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch payments on their way to the next step and publish count, sum and time range.

    The records are written on unchanged; the metrics are collected by
    ``DataFrame.observe`` while that write runs, so watching costs no extra pass.
    """
    watch = Observation("payment_flow")
    records = distinct_records(read_table(spark, base_dir, "payments"))
    observed = records.observe(watch, F.count(F.lit(1)).alias("records"),
                               F.sum(F.col("amount").cast("bigint")).alias("amount_sum"),
                               F.min("rowtime").alias("first_time"), F.max("rowtime").alias("last_time"))
    write_table(observed, os.path.join(run_dir(spark, "payment_flow"), "payments"))
    m = watch.get
    return spark.createDataFrame(
        [(m.get("records"), m.get("amount_sum") or 0, m.get("first_time"), m.get("last_time"))],
        "records bigint, amount_sum bigint, first_time timestamp, last_time timestamp")


def avro_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every book change record as Avro files and read them back with the declared schema."""
    df = read_table(spark, base_dir, "catalogue_cdc", CATALOGUE_CDC)
    path = os.path.join(run_dir(spark, "avro_roundtrip"), "catalogue_cdc")
    write_avro(df, path)
    return read_avro(spark, path, CATALOGUE_CDC)


def book_changes_flat(cdc: DataFrame) -> DataFrame:
    """Unwrap (dropping deletes), then add the topic field, then the source field."""
    recs = distinct_records(cdc)
    flat = unwrap(recs, keep=["msg_partition", "msg_offset", "msg_key", "rowtime", "msg_topic"])
    flat = flat.transform(insert_topic_field).transform(insert_static_field)
    return flat.select("msg_partition", "msg_offset", "msg_key", "rowtime", "book_id", "title", "authors",
                       "categories", F.col("price").cast("bigint").alias("price"), "messagetopic",
                       "messagesource")


def book_changes_flattened(spark: SparkSession, base_dir: str) -> DataFrame:
    """The book change feed as flat current-row records, written to the book topic."""
    return persist(spark, book_changes_flat(read_table(spark, base_dir, "catalogue_cdc")), "book_changes")


def raw_mirror(cdc: DataFrame, pattern: str = "(.*)", replacement: str = "$1-raw") -> DataFrame:
    """Distinct nested change events with the topic renamed by the routing pattern."""
    recs = distinct_records(cdc)
    routed = regex_route(recs, pattern, replacement)
    return routed.select("msg_topic", "msg_partition", "msg_offset", "msg_key", "rowtime", "op", "ts_ms",
                         "before", "after")


def cdc_raw_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested book change events republished unchanged to the ``-raw`` topic."""
    return persist(spark, raw_mirror(read_table(spark, base_dir, "catalogue_cdc")), "book-raw")



# ---------------------------------------------------------------- result SQL (DuckDB)

TOPIC_SUMMARY_SQL = "SELECT msg_topic AS topic, count(*) AS records, count(DISTINCT msg_key) AS distinct_keys, " \
    "count(DISTINCT msg_partition) AS partitions, min(rowtime) AS first_time, max(rowtime) AS last_time, " \
    "min(msg_offset) AS min_offset, max(msg_offset) AS max_offset FROM (" + " UNION ".join(
        f"SELECT DISTINCT msg_topic, msg_partition, msg_offset, msg_key, rowtime FROM {t}"
        for t in TOPIC_TABLES) + ") GROUP BY msg_topic"

TOPIC_PRINT_SQL = f"""
SELECT msg_partition, msg_offset, {_sql.utc_text('rowtime', '%Y-%m-%d %H:%M:%S.%g')} AS time_text, msg_key,
       CAST(to_json({{'transaction_id': transaction_id, 'reference_number': reference_number,
                      'timestamp_ms': timestamp_ms, 'amount': amount}}) AS VARCHAR) AS value
FROM (SELECT DISTINCT * FROM payments)"""

REPLAY_FROM_COMMITTED_SQL = """
WITH starts AS (
  SELECT msg_partition, max(msg_offset) + 1 AS start_offset FROM payments
  WHERE rowtime < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY msg_partition
)
SELECT p.transaction_id, p.msg_topic, p.msg_partition, p.msg_offset, p.msg_key, p.rowtime,
       p.reference_number, p.timestamp_ms, p.amount
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN starts s ON p.msg_partition = s.msg_partition
WHERE s.start_offset IS NULL OR p.msg_offset >= s.start_offset"""

PAYMENT_FLOW_METRICS_SQL = """
SELECT count(*) AS records, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS amount_sum,
       min(rowtime) AS first_time, max(rowtime) AS last_time
FROM (SELECT DISTINCT * FROM payments)"""

BOOK_CHANGES_FLAT_SQL = """
SELECT msg_partition, msg_offset, msg_key, rowtime, after.book_id AS book_id, after.title AS title,
       after.authors AS authors, after.categories AS categories, CAST(after.price AS BIGINT) AS price,
       msg_topic AS messagetopic, 'CDC from the shop database' AS messagesource
FROM (SELECT DISTINCT * FROM catalogue_cdc) WHERE op IN ('r', 'c', 'u')"""

CDC_RAW_MIRROR_SQL = """
SELECT regexp_replace(msg_topic, '^(.*)$', '\\1-raw') AS msg_topic, msg_partition, msg_offset, msg_key,
       rowtime, op, ts_ms, before, after
FROM (SELECT DISTINCT * FROM catalogue_cdc)"""
