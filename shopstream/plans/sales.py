"""Purchase jobs: enrichment with customers, per-city counts, alerts, search documents.

``PURCHASE_ENRICHED`` is every purchase record (placed and shipped versions
alike, unless ``placed_only``) left-joined to the current customer table. The
as-of variants use the customer version in force at the purchase time instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.columns import epoch_millis, full_name
from shopstream.operators.asof import as_of_join, version_history
from shopstream.operators.cdc import insert_timestamp_field
from shopstream.operators.tables import latest_per_key
from shopstream.operators.windows import tumbling
from shopstream.plans import result_sql as _sql
from shopstream.plans.tables import (
    book_table, customer_records, customer_table, purchase_table_of, shipment_status_of,
)
from shopstream.schemas import CUSTOMER_COLUMNS, LOG_ORDER
from shopstream.sources.sinks import persist, write_bulk_index
from shopstream.sources.store import stored_table
from shopstream.sources.topics import distinct_records, read_table
from shopstream.session import run_dir

ENRICHED_COLUMNS = ["msg_partition", "msg_offset", "rowtime", "purchase_id", "total_amount",
                    "full_name", "email", "city", "country"]
BIG_PURCHASE_THRESHOLD = 30000
PURCHASE_INDEX = "purchase_enriched"
ENRICHED_TOPIC = "PURCHASE_ENRICHED"
CITY_COUNTS_TABLE = "PURCHASE_COUNT_BY_CITY_PER_30MIN"


def purchase_records(purchases: DataFrame, placed_only: bool = False) -> DataFrame:
    """Distinct purchase records; ``placed_only`` keeps those without a packet."""
    recs = distinct_records(purchases)
    if placed_only:
        recs = recs.where(F.col("packet").isNull())
    return recs.withColumn("total_amount", F.col("total_amount").cast("bigint"))


def enrich_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join purchase records to a current customer table by customer id."""
    c = customers.select(F.col("id").alias("_cid"), full_name().alias("full_name"),
                         "email", "city", "country")
    joined = purchases.join(c, purchases["customer_id"] == c["_cid"], "left")
    return joined.select(*ENRICHED_COLUMNS)


def enriched(spark: SparkSession, base_dir: str, placed_only: bool = False) -> DataFrame:
    """PURCHASE_ENRICHED rows from the landed purchase and customer change tables."""
    purchases = purchase_records(read_table(spark, base_dir, "purchases"), placed_only)
    return enrich_purchases(purchases, customer_table(read_table(spark, base_dir, "customer_cdc")))


def purchase_enrichment(spark: SparkSession, base_dir: str, placed_only: bool = False) -> DataFrame:
    """The PURCHASE_ENRICHED stream, written to its topic folder and returned."""
    return persist(spark, enriched(spark, base_dir, placed_only), ENRICHED_TOPIC)


def per_city_counts(rows: DataFrame) -> DataFrame:
    """Records per (30-minute window, city)."""
    return tumbling(rows, "30 minutes", ["city"], [F.count(F.lit(1)).alias("purchase_count")])


def purchases_per_city(spark: SparkSession, base_dir: str, placed_only: bool = False) -> DataFrame:
    """Enriched purchase records per city per 30 minutes, persisted as
    PURCHASE_COUNT_BY_CITY_PER_30MIN."""
    counts = per_city_counts(enriched(spark, base_dir, placed_only))
    return persist(spark, counts, CITY_COUNTS_TABLE)


def city_peak_half_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's busiest half hour (the earliest on ties), from the stored table PURCHASE_COUNT_BY_CITY_PER_30MIN."""
    purchases_per_city(spark, base_dir)
    best = F.struct(-F.col("purchase_count"), F.col("window_start"))
    return stored_table(spark, CITY_COUNTS_TABLE).groupBy("city").agg(
        F.min_by("window_start", best).alias("peak_start"), F.max("purchase_count").alias("peak_count"),
        F.sum("purchase_count").alias("total_count"))


def big_purchases(purchases: DataFrame, threshold: int = BIG_PURCHASE_THRESHOLD) -> DataFrame:
    """Purchase records with a total strictly above ``threshold`` cents."""
    recs = distinct_records(purchases).where(F.col("total_amount") > F.lit(threshold))
    return recs.select("msg_partition", "msg_offset", "rowtime", "purchase_id", "customer_id",
                       "book_ids", "packet", F.col("total_amount").cast("bigint").alias("total_amount"))


def big_purchase_alerts(spark: SparkSession, base_dir: str,
                        threshold: int = BIG_PURCHASE_THRESHOLD) -> DataFrame:
    """The BIG_PURCHASE alert stream, written to its topic folder and returned."""
    return persist(spark, big_purchases(read_table(spark, base_dir, "purchases"), threshold),
                   "BIG_PURCHASE")


# ---------------------------------------------------------------- point in time

def customer_versions(cdc: DataFrame) -> DataFrame:
    """Customer versions with validity intervals; tombstones close a version."""
    recs = customer_records(cdc)
    image = {c: F.col(c) for c in CUSTOMER_COLUMNS}
    return version_history(recs, "key_id", ~F.col("is_tombstone"), image)


def purchases_with_customer(purchases: DataFrame, cdc: DataFrame) -> DataFrame:
    """Each distinct purchase record with the customer version in force at its time."""
    facts = distinct_records(purchases, ["rowtime", "purchase_id", "customer_id"])
    cols = ["first_name", "last_name", "email", "city", "country"]
    joined = as_of_join(facts, customer_versions(cdc), "customer_id", "key_id", "rowtime", cols)
    return joined.select("msg_partition", "msg_offset", "rowtime", "purchase_id", "customer_id", *cols)


def purchases_with_customer_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase record with the customer row as it stood at the purchase time."""
    return purchases_with_customer(read_table(spark, base_dir, "purchases"),
                                   read_table(spark, base_dir, "customer_cdc"))


def purchases_per_city_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase records per city per 30 minutes, by the city in force at purchase time."""
    return per_city_counts(purchases_with_customer_as_of(spark, base_dir))


# ---------------------------------------------------------------- search documents

def enriched_documents(rows: DataFrame, id_col) -> DataFrame:
    """Search documents of PURCHASE_ENRICHED rows, stamped with their extraction time."""
    rows = insert_timestamp_field(rows, "EXTRACT_TS")
    doc = F.to_json(F.struct(
        F.col("purchase_id").alias("PURCHASEID"), F.col("total_amount").alias("TOTALAMOUNT"),
        F.col("full_name").alias("FULL_NAME"), F.col("email").alias("EMAIL"),
        F.col("city").alias("CITY"), F.col("country").alias("COUNTRY"),
        epoch_millis("EXTRACT_TS").alias("EXTRACT_TS")), {"ignoreNullFields": "false"})
    return rows.select(F.lit(PURCHASE_INDEX).alias("index_name"), id_col.alias("doc_id"),
                       F.col("EXTRACT_TS").alias("extract_ts"), doc.alias("doc"))


def index_documents(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Write documents as bulk index files and return them."""
    stored = persist(spark, docs, name)
    write_bulk_index(stored, os.path.join(run_dir(spark, name), "bulk"))
    return stored


def purchase_enriched_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per PURCHASE_ENRICHED record, id from topic, partition and offset."""
    doc_id = F.concat_ws("+", F.lit(ENRICHED_TOPIC), F.col("msg_partition").cast("string"),
                         F.col("msg_offset").cast("string"))
    return index_documents(spark, enriched_documents(enriched(spark, base_dir), doc_id),
                           "purchase_enriched_index")


def purchase_index_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per purchase id: the last PURCHASE_ENRICHED row of the purchase wins."""
    rows = enriched(spark, base_dir)
    last = latest_per_key(rows, "purchase_id", LOG_ORDER,
                          columns=[c for c in ENRICHED_COLUMNS if c != "purchase_id"])
    return index_documents(spark, enriched_documents(last, F.col("purchase_id")),
                           "purchase_index_keyed")


def title_sales_of(purchases: DataFrame, books: DataFrame) -> DataFrame:
    """Units sold and revenue at current catalogue prices per title, from placed carts.

    Every cart entry counts (repeats included). Entries are counted per book id
    before the catalogue join, so a best-selling book is one row in the join and
    the final aggregate; books absent from the catalogue fall in the null title.
    """
    placed = distinct_records(purchases.where(F.col("packet").isNull()), ["book_ids"])
    per_book = (placed.select(F.explode("book_ids").alias("book_id"))
                .groupBy("book_id").agg(F.count(F.lit(1)).alias("units")))
    b = books.select(F.col("book_id").alias("_bid"), "title", "price")
    joined = per_book.join(b, per_book["book_id"] == b["_bid"], "left")
    return joined.groupBy("title").agg(F.sum("units").cast("bigint").alias("units"),
                                       F.sum(F.col("units") * F.col("price")).cast("bigint").alias("revenue"))


def title_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold and revenue per catalogue title over all placed purchase records."""
    return title_sales_of(read_table(spark, base_dir, "purchases"),
                          book_table(read_table(spark, base_dir, "catalogue_cdc")))


# ---------------------------------------------------------------- purchase versions

def stamp_packets_of(purchases: DataFrame, packets: DataFrame) -> DataFrame:
    """New versions of placed purchases that have been assigned a packet.

    ``packets`` maps ``purchase_id`` to ``packet`` and ``assigned_at``. The
    result is the placed records unioned with one shipped version per
    assignment; reading it as a table gives each purchase's current state.
    """
    placed = distinct_records(purchases).where(F.col("packet").isNull())
    first_placed = placed.groupBy("purchase_id").agg(
        F.min_by(F.struct("customer_id", "book_ids", "total_amount", "msg_topic"),
                 F.struct(*LOG_ORDER)).alias("_p"))
    stamped = (first_placed.join(packets, "purchase_id")
               .select("purchase_id", F.col("_p.msg_topic").alias("msg_topic"),
                       F.col("_p.customer_id").alias("customer_id"),
                       F.col("_p.book_ids").alias("book_ids"), "packet",
                       F.col("_p.total_amount").alias("total_amount"),
                       F.col("assigned_at").alias("rowtime")))
    versions = placed.select("purchase_id", "msg_topic", "customer_id", "book_ids", "packet",
                             "total_amount", "rowtime", F.lit("placed").alias("version"))
    return versions.unionByName(stamped.withColumn("version", F.lit("shipped")))


def packets_assigned(assignments: DataFrame) -> DataFrame:
    """The packets that the shipping partner named for each purchase, with the time of the first record that did.

    Repeated records count once. A purchase can get a second packet later.
    """
    return assignments.groupBy("purchase_id", "packet").agg(F.min("rowtime").alias("assigned_at"))


def stamp_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a shipped version of each placed purchase for every packet assigned to it."""
    return stamp_packets_of(read_table(spark, base_dir, "purchases"), packets_assigned(read_table(spark, base_dir, "packet_assignments")))


def denormalized_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per purchase with its cart's books, total and latest shipment status.

    The cart is exploded with positions, joined to the catalogue (a left join on
    book id) and gathered back per purchase in cart order. Each purchase's cart is
    one output row, so the gather is bounded by the cart's own size.
    """
    purchases = purchase_table_of(read_table(spark, base_dir, "purchases"))
    books = book_table(read_table(spark, base_dir, "catalogue_cdc")).select(
        F.col("book_id").alias("_bid"), "title", "authors", "categories", "price")
    status = shipment_status_of(read_table(spark, base_dir, "shipments")).select(
        F.col("packet").alias("_pk"),
        F.struct("packet", F.col("status_ms").alias("timestamp_ms"), "status").alias("shipment"))
    items = purchases.select("purchase_id", F.posexplode_outer("book_ids").alias("pos", "book_id"))
    items = items.join(books, items["book_id"] == books["_bid"], "left")
    cart = (items.where(F.col("pos").isNotNull()).groupBy("purchase_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "pos", F.struct("book_id", "title", "authors", "categories", "price").alias("item")))).alias("_c")))
    out = (purchases.join(cart, "purchase_id", "left")
           .join(status, purchases["packet"] == status["_pk"], "left"))
    return out.select(
        "purchase_id", "total_amount", "packet",
        F.coalesce(F.transform("_c", lambda x: x["item"]),
                   F.array().cast("array<struct<book_id:string,title:string,authors:string,"
                                  "categories:string,price:bigint>>")).alias("shopping_cart"),
        "shipment")



# ---------------------------------------------------------------- result SQL (DuckDB)

_ENRICHED = f"""WITH {_sql.CUSTOMER_TABLE},
enriched AS (
  SELECT p.msg_partition, p.msg_offset, p.rowtime, p.purchase_id,
         CAST(p.total_amount AS BIGINT) AS total_amount,
         c.first_name || ' ' || c.last_name AS full_name, c.email, c.city, c.country
  FROM (SELECT DISTINCT msg_partition, msg_offset, rowtime, purchase_id, customer_id, total_amount
        FROM purchases) p
  LEFT JOIN customer_table c ON p.customer_id = c.id
)"""

PURCHASE_ENRICHED_SQL = _ENRICHED + " SELECT * FROM enriched"

PURCHASES_PER_CITY_SQL = _ENRICHED + f"""
SELECT window_start, {_sql.utc_text('window_start')} AS window_start_text, city, purchase_count
FROM (SELECT {_sql.window_start(1800000)} AS window_start, city, count(*) AS purchase_count
      FROM enriched GROUP BY ALL)"""

CITY_PEAK_HALF_HOURS_SQL = f"""WITH counts AS ({PURCHASES_PER_CITY_SQL})
SELECT city, arg_min(window_start, {{'n': -purchase_count, 'at': window_start}}) AS peak_start, max(purchase_count) AS peak_count,
       CAST(sum(purchase_count) AS BIGINT) AS total_count
FROM counts GROUP BY city"""

BIG_PURCHASES_SQL = """
SELECT msg_partition, msg_offset, rowtime, purchase_id, customer_id, book_ids, packet,
       CAST(total_amount AS BIGINT) AS total_amount
FROM (SELECT DISTINCT * FROM purchases) WHERE total_amount > 30000"""

PURCHASES_WITH_CUSTOMER_AS_OF_SQL = f"""WITH {_sql.PURCHASE_CUSTOMER_AS_OF}
SELECT msg_partition, msg_offset, rowtime, purchase_id, customer_id, first_name, last_name, email,
       city, country
FROM purchase_customer"""

PURCHASES_PER_CITY_AS_OF_SQL = f"""WITH {_sql.PURCHASE_CUSTOMER_AS_OF}
SELECT window_start, {_sql.utc_text('window_start')} AS window_start_text, city, purchase_count
FROM (SELECT {_sql.window_start(1800000)} AS window_start, city, count(*) AS purchase_count
      FROM purchase_customer GROUP BY ALL)"""

PURCHASE_ENRICHED_AS_OF_SQL = f"""WITH {_sql.PURCHASE_CUSTOMER_AS_OF}
SELECT msg_partition, msg_offset, rowtime, purchase_id, CAST(total_amount AS BIGINT) AS total_amount,
       first_name || ' ' || last_name AS full_name, email, city, country
FROM purchase_customer"""


def _documents_sql(rows: str, doc_id: str) -> str:
    return f"""
SELECT 'purchase_enriched' AS index_name, {doc_id} AS doc_id, rowtime AS extract_ts,
       CAST(to_json({{'PURCHASEID': purchase_id, 'TOTALAMOUNT': total_amount, 'FULL_NAME': full_name,
                      'EMAIL': email, 'CITY': city, 'COUNTRY': country,
                      'EXTRACT_TS': epoch_ms(rowtime)}}) AS VARCHAR) AS doc
FROM {rows}"""


PURCHASE_ENRICHED_INDEX_SQL = _ENRICHED + _documents_sql(
    "enriched", "'PURCHASE_ENRICHED+' || msg_partition || '+' || msg_offset")

PURCHASE_INDEX_KEYED_SQL = _ENRICHED + _documents_sql(
    """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id
                      ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn FROM enriched)
        WHERE rn = 1)""", "purchase_id")

DENORMALIZED_PURCHASES_SQL = f"""WITH {_sql.BOOK_TABLE},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id
                 ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn
                 FROM (SELECT DISTINCT * FROM purchases)) WHERE rn = 1
),
status AS (
  SELECT packet, timestamp_ms, status FROM (
    SELECT *, row_number() OVER (PARTITION BY packet
              ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM (SELECT DISTINCT * FROM shipments)) WHERE rn = 1
),
items AS (
  SELECT purchase_id, pos, book_id FROM (
    SELECT purchase_id, unnest(book_ids) AS book_id, unnest(generate_series(1, len(book_ids))) AS pos
    FROM latest)
),
carts AS (
  SELECT i.purchase_id,
         list({{'book_id': i.book_id, 'title': b.title, 'authors': b.authors,
               'categories': b.categories, 'price': b.price}} ORDER BY i.pos) AS shopping_cart
  FROM items i LEFT JOIN book_table b ON i.book_id = b.book_id
  GROUP BY i.purchase_id
)
SELECT l.purchase_id, CAST(l.total_amount AS BIGINT) AS total_amount, l.packet,
       COALESCE(c.shopping_cart, []) AS shopping_cart,
       CASE WHEN s.packet IS NOT NULL
            THEN {{'packet': s.packet, 'timestamp_ms': s.timestamp_ms, 'status': s.status}} END AS shipment
FROM latest l LEFT JOIN carts c ON l.purchase_id = c.purchase_id
LEFT JOIN status s ON l.packet = s.packet"""

TITLE_SALES_SQL = f"""WITH {_sql.BOOK_TABLE},
items AS (SELECT unnest(book_ids) AS book_id
          FROM (SELECT DISTINCT * FROM purchases) WHERE packet IS NULL)
SELECT b.title, count(*) AS units, CAST(sum(b.price) AS BIGINT) AS revenue
FROM items i LEFT JOIN book_table b ON i.book_id = b.book_id
GROUP BY b.title"""
