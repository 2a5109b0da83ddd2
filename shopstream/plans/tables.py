"""Current-state tables read from the shop's topics.

* the catalogue (book) table from the nested book change feed,
* the customer table from the flattened customer change feed,
* purchases, payments and parcels read as tables keyed by their ids.

Each is the latest record per key in log order ``(rowtime, msg_partition,
msg_offset)``; deletes and tombstones remove the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.columns import json_key_field, utc_instant
from shopstream.operators.cdc import insert_static_field, insert_topic_field, is_delete_or_tombstone
from shopstream.operators.tables import latest_per_key
from shopstream.plans.result_sql import BOOK_TABLE as _BOOK, CUSTOMER_TABLE as _CUST
from shopstream.schemas import CUSTOMER_COLUMNS, LOG_ORDER
from shopstream.sources.sinks import persist
from shopstream.sources.topics import distinct_records, read_table

BOOK_COLUMNS = ["book_id", "title", "authors", "categories", "price", "messagetopic",
                "messagesource", "updated_at"]
CUSTOMER_TABLE_COLUMNS = ["id", *CUSTOMER_COLUMNS, "messagetopic", "messagesource", "updated_at"]
CUSTOMER_PAYLOAD = ["id", *CUSTOMER_COLUMNS, "messagetopic", "messagesource"]


# ---------------------------------------------------------------- catalogue

def book_records(cdc: DataFrame) -> DataFrame:
    """Distinct book change records with the book id taken from the JSON key."""
    return (distinct_records(cdc, ["msg_key", "msg_topic", "rowtime", "op", "after"])
            .withColumn("key_book_id", json_key_field("msg_key", "bookId")))


def book_table(cdc: DataFrame) -> DataFrame:
    """The live catalogue: per book the last change record, unless it is a delete or tombstone."""
    latest = latest_per_key(book_records(cdc), "key_book_id", LOG_ORDER,
                            columns=["msg_topic", "rowtime", "op", "after"])
    live = latest.where(~is_delete_or_tombstone("op"))
    flat = live.select("msg_topic", "rowtime", "after.*")
    return (flat.transform(insert_topic_field).transform(insert_static_field)
            .select("book_id", "title", "authors", "categories",
                    F.col("price").cast("bigint").alias("price"),
                    "messagetopic", "messagesource", F.col("rowtime").alias("updated_at")))


def book_table_from_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current catalogue table, written as a new table version and returned."""
    return persist(spark, book_table(read_table(spark, base_dir, "catalogue_cdc")), "book")


# ---------------------------------------------------------------- customers

def customer_records(cdc: DataFrame) -> DataFrame:
    """Distinct customer change records re-keyed by the id in the JSON key.

    A tombstone carries only the envelope and key, so its payload is all null.
    """
    recs = distinct_records(cdc, ["msg_key", "rowtime", *CUSTOMER_PAYLOAD])
    tomb = F.coalesce(*[F.col(c).cast("string") for c in CUSTOMER_PAYLOAD]).isNull()
    return (recs.withColumn("key_id", json_key_field("msg_key", "id", "bigint"))
            .withColumn("is_tombstone", tomb))


def customer_table_of(records: DataFrame) -> DataFrame:
    """Current customer table from :func:`customer_records` rows."""
    latest = latest_per_key(records, "key_id", LOG_ORDER,
                            columns=["rowtime", "is_tombstone", *CUSTOMER_PAYLOAD[1:]])
    return (latest.where(~F.col("is_tombstone"))
            .select(F.col("key_id").alias("id"), *CUSTOMER_COLUMNS, "messagetopic", "messagesource",
                    F.col("rowtime").alias("updated_at")))


def customer_table(cdc: DataFrame) -> DataFrame:
    """The current customer table of a customer change feed."""
    return customer_table_of(customer_records(cdc))


def customer_table_from_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer table, written as a new table version and returned."""
    return persist(spark, customer_table(read_table(spark, base_dir, "customer_cdc")), "customer")


def merge_customer_batch(existing: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Upsert a batch of customer change records into a current customer table.

    Per id the batch's last record replaces the row, or removes it when it is a
    tombstone, unless the stored row is newer. Ids the batch does not touch keep
    their row. Re-applying the same batch changes nothing.
    """
    last = latest_per_key(batch_records, "key_id", LOG_ORDER,
                          columns=["rowtime", "is_tombstone", *CUSTOMER_PAYLOAD[1:]])
    changes = last.select(F.col("key_id").alias("id"), *CUSTOMER_COLUMNS, "messagetopic",
                          "messagesource", F.col("rowtime").alias("updated_at"),
                          "is_tombstone", F.lit(1).alias("_side"))
    stored = existing.select(*CUSTOMER_TABLE_COLUMNS, F.lit(False).alias("is_tombstone"),
                             F.lit(0).alias("_side"))
    merged = latest_per_key(stored.unionByName(changes), "id", ["updated_at", "_side"],
                            columns=[*CUSTOMER_TABLE_COLUMNS[1:], "is_tombstone"])
    return merged.where(~F.col("is_tombstone")).select(*CUSTOMER_TABLE_COLUMNS)


def customer_table_upsert(spark: SparkSession, base_dir: str, cut: str = "2026-03-05 00:00:00"
                          ) -> DataFrame:
    """Build the table from records before ``cut``, merge the later batch, store the new version."""
    records = customer_records(read_table(spark, base_dir, "customer_cdc"))
    before = F.col("rowtime") < utc_instant(cut)
    existing = persist(spark, customer_table_of(records.where(before)), "customer_v1")
    merged = merge_customer_batch(existing, records.where(~before))
    return persist(spark, merged, "customer_v2")


# ---------------------------------------------------------------- activity topics as tables

def purchase_table_of(purchases: DataFrame) -> DataFrame:
    """The latest version of every purchase."""
    latest = latest_per_key(distinct_records(purchases), "purchase_id", LOG_ORDER,
                            columns=["customer_id", "book_ids", "packet", "total_amount", "rowtime"])
    return latest.withColumn("total_amount", F.col("total_amount").cast("bigint"))


def purchase_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every purchase, with its packet once shipped."""
    return purchase_table_of(read_table(spark, base_dir, "purchases"))


def payment_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest record per payment transaction."""
    payments = distinct_records(read_table(spark, base_dir, "payments"))
    latest = latest_per_key(payments, "transaction_id", LOG_ORDER,
                            columns=["reference_number", "timestamp_ms", "amount", "rowtime"])
    return latest.withColumn("amount", F.col("amount").cast("bigint"))


def shipment_status_of(shipments: DataFrame) -> DataFrame:
    """The latest status record of every packet."""
    latest = latest_per_key(distinct_records(shipments), "packet", LOG_ORDER,
                            columns=["status", "timestamp_ms", "rowtime"])
    return latest.select("packet", "status", F.col("timestamp_ms").alias("status_ms"), "rowtime")


def shipment_status_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status of every packet."""
    return shipment_status_of(read_table(spark, base_dir, "shipments"))



# ---------------------------------------------------------------- result SQL (DuckDB)
# Plain-SQL statements of what the jobs above return, over the landed tables.

BOOK_TABLE_SQL = f"WITH {_BOOK} SELECT * FROM book_table"

CUSTOMER_TABLE_SQL = f"WITH {_CUST} SELECT * FROM customer_table"


def _latest_sql(table: str, key: str, columns: str) -> str:
    return f"""
SELECT {key}, {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
            ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM {table}))
WHERE rn = 1"""


PURCHASE_TABLE_SQL = _latest_sql(
    "purchases", "purchase_id",
    "customer_id, book_ids, packet, CAST(total_amount AS BIGINT) AS total_amount, rowtime")

PAYMENT_TABLE_SQL = _latest_sql(
    "payments", "transaction_id",
    "reference_number, timestamp_ms, CAST(amount AS BIGINT) AS amount, rowtime")

SHIPMENT_STATUS_LATEST_SQL = _latest_sql(
    "shipments", "packet", "status, timestamp_ms AS status_ms, rowtime")
