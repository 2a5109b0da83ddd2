"""Shipping jobs: delivery durations from parcel status records.

A ``delivered`` status pairs with each ``underway`` status of the same packet
whose record time is at most five minutes away, both ends included. ``lost``
never pairs. The duration is the difference of the two payload timestamps and
may be negative; a repeated status gives extra pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.intervals import FIVE_MINUTES_MS, interval_join
from shopstream.operators.reduce import keyed_reduce
from shopstream.plans import result_sql as _sql
from shopstream.sources.sinks import persist
from shopstream.sources.topics import distinct_records, read_table

SHIPPING_TOPIC = "shipping-times"


def status_records(shipments: DataFrame, status: str, prefix: str) -> DataFrame:
    """Distinct records of one status, with columns prefixed for the self-join."""
    recs = distinct_records(shipments.where(F.col("status") == status), ["packet", "rowtime", "timestamp_ms"])
    return recs.select(F.col("packet").alias(f"{prefix}_packet"), F.col("rowtime").alias(f"{prefix}_time"),
                       F.col("timestamp_ms").alias(f"{prefix}_ms"))


def pairs_of(underway: DataFrame, delivered: DataFrame, window_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Delivered records paired with underway records of their packet within the window."""
    joined = interval_join(delivered, underway, "delivered_packet", "underway_packet", "delivered_time",
                           "underway_time", window_ms)
    return joined.select(F.col("delivered_packet").alias("packet"), "underway_time", "delivered_time",
                         (F.col("delivered_ms") - F.col("underway_ms")).cast("bigint").alias("time_to_deliver"),
                         F.lit(1).alias("count"))


def delivery_pairs(shipments: DataFrame, window_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Split the status stream in two (one scan, two pushed-down filters) and pair them."""
    return pairs_of(status_records(shipments, "underway", "underway"),
                    status_records(shipments, "delivered", "delivered"), window_ms)


def shipping_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (underway, delivered) pair of a packet within five minutes."""
    return delivery_pairs(read_table(spark, base_dir, "shipments"))


def totals_of(pairs: DataFrame) -> DataFrame:
    """Sum of durations and number of pairs; both 0 without pairs."""
    return pairs.agg(F.coalesce(F.sum("time_to_deliver"), F.lit(0)).cast("bigint").alias("time_to_deliver"),
                     F.count(F.lit(1)).cast("bigint").alias("count"))


def shipping_time_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ShippingTime value, published to topic shipping-times."""
    return persist(spark, totals_of(shipping_pairs(spark, base_dir)), SHIPPING_TOPIC)


def average_of(totals: DataFrame) -> DataFrame:
    """Mean duration by integer division truncated toward zero; null without pairs."""
    return totals.select(F.col("time_to_deliver").alias("total_ms"), F.col("count").alias("pairs"),
                         F.when(F.col("count") > 0, F.expr("time_to_deliver div count"))
                         .cast("bigint").alias("avg_ms"))


def avg_shipping_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivery time in milliseconds, as the shipping application reports it."""
    return average_of(totals_of(shipping_pairs(spark, base_dir)))


def quantiles_of(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the durations (Greenwald-Khanna sketches merged
    across tasks; rank error about 1/accuracy)."""
    q = F.percentile_approx("time_to_deliver", [0.5, 0.9, 0.99], accuracy)
    return pairs.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


def delivery_time_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery durations."""
    return quantiles_of(shipping_pairs(spark, base_dir))


def packet_summary(shipments: DataFrame, group_rows: int = 100_000) -> DataFrame:
    """Per packet, its status records combined with a user merge function:
    record count, first and last status time, and whether it was delivered."""
    recs = distinct_records(shipments, ["packet", "timestamp_ms", "status"])
    value = F.struct(F.lit(1).cast("bigint").alias("records"), F.col("timestamp_ms").alias("first_ms"),
                     F.col("timestamp_ms").alias("last_ms"),
                     (F.col("status") == "delivered").alias("delivered"))

    def merge(a, b):
        return F.struct((a["records"] + b["records"]).alias("records"),
                        F.least(a["first_ms"], b["first_ms"]).alias("first_ms"),
                        F.greatest(a["last_ms"], b["last_ms"]).alias("last_ms"),
                        (a["delivered"] | b["delivered"]).alias("delivered"))
    out = keyed_reduce(recs, ["packet"], value, merge, ["msg_partition", "msg_offset"], group_rows)
    return out.select("packet", "value.*")


def keyed_reduce_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed reduce over the shipping topic: one combined summary per packet."""
    return packet_summary(read_table(spark, base_dir, "shipments"))


# ---------------------------------------------------------------- result SQL (DuckDB)

SHIPPING_PAIRS_SQL = f"WITH {_sql.SHIPPING_PAIRS} SELECT * FROM shipping_pairs"

SHIPPING_TIME_TOTALS_SQL = f"""WITH {_sql.SHIPPING_PAIRS}
SELECT CAST(COALESCE(sum(time_to_deliver), 0) AS BIGINT) AS time_to_deliver,
       CAST(count(*) AS BIGINT) AS count
FROM shipping_pairs"""

AVG_SHIPPING_TIME_SQL = f"""WITH {_sql.SHIPPING_PAIRS},
totals AS (SELECT CAST(COALESCE(sum(time_to_deliver), 0) AS BIGINT) AS t, CAST(count(*) AS BIGINT) AS n
           FROM shipping_pairs)
SELECT t AS total_ms, n AS pairs,
       CASE WHEN n > 0 THEN CAST(sign(t) * (abs(t) // n) AS BIGINT) END AS avg_ms
FROM totals"""
