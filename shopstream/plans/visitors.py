"""Jobs on the shop's visitors: their visits, and forgetting those who left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.plans.result_sql import CUSTOMER_TABLE as _CUST
from shopstream.plans.tables import customer_records, customer_table_of
from shopstream.schemas import INTERACTIONS
from shopstream.sources.sinks import persist
from shopstream.sources.topics import distinct_records, read_table

VISIT_GAP_MINUTES = 30


def visits(interactions: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each visitor's visits: records of which none comes more than ``gap_minutes`` after the one before it.

    Records in one time slot as long as the gap always share a visit. So they are counted per visitor, slot and book first, and
    only slots are put in order: a visitor has a few of them a day, however many records they hold.
    """
    gap = gap_minutes * 60_000_000
    records = distinct_records(interactions, ["customer_email", "rowtime", "event", "book_id"]).where("customer_email IS NOT NULL")
    slot = F.expr(f"unix_micros(rowtime) DIV {gap}")
    seen = records.groupBy("customer_email", slot.alias("slot"), "book_id").agg(
        F.min("rowtime").alias("start"), F.max("rowtime").alias("end"), F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event") == event).alias(f"{event}s") for event in ("view", "cart", "order")])
    in_order = Window.partitionBy("customer_email").orderBy("slot")
    slots = seen.groupBy("customer_email", "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    opened = slots.withColumn("opens", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("start")))
    visit = opened.select("customer_email", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("visit_start"))
    return seen.join(visit, ["customer_email", "slot"]).groupBy("customer_email", "visit_start", "book_id").agg(
        F.max("end").alias("end"), *[F.sum(name).alias(name) for name in ("events", "views", "carts", "orders")]).groupBy(
        "customer_email", "visit_start").agg(F.max("end").alias("visit_end"), *[F.sum(name).alias(name) for name in ("events", "views", "carts", "orders")],
                                             F.count("book_id").alias("books"))


def visitor_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """How long visits last, what visitors do in them and which end in an order."""
    return visits(read_table(spark, base_dir, "interactions"), gap_minutes)


# ---------------------------------------------------------------- forgetting customers

def same_address(email: str) -> Column:
    """An address without regard to the case of A to Z; blanks and accents count."""
    return F.translate(email, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def forgotten(cdc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids of deleted customers, and all addresses they ever had that no present customer has had."""
    records = customer_records(cdc)
    present = customer_table_of(records).select(F.col("id").alias("key_id"), F.lit(True).alias("present"))
    known = records.groupBy("key_id", same_address("email").alias("address")).agg(F.lit(1)).select("key_id", "address").join(present, "key_id", "left")
    addresses = known.where("address IS NOT NULL").groupBy("address").agg(F.max("present").alias("present"))
    return known.where("present IS NULL").select("key_id").distinct(), addresses.where("present IS NULL").select("address")


def without_addresses(interactions: DataFrame, addresses: DataFrame) -> DataFrame:
    """The distinct interactions, with ``customer_email`` null where it is one of ``addresses``."""
    found = distinct_records(interactions).withColumn("_address", same_address("customer_email")).join(
        addresses.select(F.col("address").alias("_address"), F.lit(True).alias("_forget")), "_address", "left")
    kept = F.when(F.col("_forget").isNull(), F.col("customer_email")).alias("customer_email")
    return found.select(*[kept if name == "customer_email" else name for name in interactions.columns])


def forget_deleted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the interactions without the addresses of deleted customers, and the customer feed without their rows.

    Of a deleted customer the feed keeps only tombstones, so tables built from it stay the same. Both are stored as new versions
    of the tables ``interactions_kept`` and ``customer_cdc_kept``. The landed topics and earlier versions stay as they are: deleting
    those is left to the owner of the folders.
    """
    cdc = read_table(spark, base_dir, "customer_cdc")
    gone, addresses = forgotten(cdc)
    feed = customer_records(distinct_records(cdc)).join(gone.withColumn("_gone", F.lit(True)), "key_id", "left") \
        .where(F.col("_gone").isNull() | F.col("is_tombstone"))
    persist(spark, cdc.join(feed.select("msg_partition", "msg_offset"), ["msg_partition", "msg_offset"], "left_semi")
            .select(*cdc.columns).distinct(), "customer_cdc_kept")
    return persist(spark, without_addresses(read_table(spark, base_dir, "interactions"), addresses), "interactions_kept")


# ---------------------------------------------------------------- result SQL (DuckDB)

VISITOR_SESSIONS_SQL = """
WITH records AS (SELECT DISTINCT msg_partition, msg_offset, customer_email, rowtime, event, book_id FROM interactions WHERE customer_email IS NOT NULL),
marked AS (SELECT *, CASE WHEN epoch_us(rowtime) - epoch_us(lag(rowtime) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS opens
           FROM records WINDOW w AS (PARTITION BY customer_email ORDER BY rowtime, msg_partition, msg_offset)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY customer_email ORDER BY rowtime, msg_partition, msg_offset) AS visit FROM marked)
SELECT customer_email, min(rowtime) AS visit_start, max(rowtime) AS visit_end, count(*) AS events,
       count(*) FILTER (event = 'view') AS views, count(*) FILTER (event = 'cart') AS carts,
       count(*) FILTER (event = 'order') AS orders, count(DISTINCT book_id) AS books
FROM numbered GROUP BY customer_email, visit"""

_LOWER = "translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

FORGET_DELETED_CUSTOMERS_SQL = f"""
WITH {_CUST},
addresses AS (SELECT key_id IN (SELECT id FROM customer_table) AS present, {_LOWER} AS address FROM customer_records WHERE email IS NOT NULL)
SELECT {', '.join('''CASE WHEN low IN (SELECT address FROM addresses WHERE NOT present)
                       AND low NOT IN (SELECT address FROM addresses WHERE present) THEN NULL ELSE customer_email END AS customer_email'''
                  if name == 'customer_email' else name for name in INTERACTIONS.names)}
FROM (SELECT DISTINCT *, {_LOWER.replace('email', 'customer_email')} AS low FROM interactions)"""
