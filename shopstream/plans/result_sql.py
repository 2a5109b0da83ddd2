"""Shared pieces of the result SQL that states, in plain DuckDB SQL over the landed
tables, what each job returns. The statements themselves sit beside their jobs;
``tests/`` runs them and compares them with the Spark results.

The SQL is written the brute-force way (``row_number`` windows, all-pairs
filters), which is easy to check by eye and independent of the Spark plans.
"""

from __future__ import annotations


def distinct(table: str, columns: str = "*") -> str:
    """Distinct records of a landed topic (copies at one position are identical)."""
    return f"(SELECT DISTINCT {columns} FROM {table})"


def window_start(size_ms: int, col: str = "rowtime") -> str:
    """Epoch-aligned tumbling window start of ``col``."""
    return f"to_timestamp(floor(epoch_ms({col}) / {size_ms}) * {size_ms} / 1000.0)"


def utc_text(col: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """DuckDB text of a timestamp as UTC wall-clock time."""
    return f"strftime({col} AT TIME ZONE 'UTC', '{fmt}')"


CUSTOMER_RECORDS = """
customer_records AS (
  SELECT *, CAST(json_extract_string(msg_key, '$.id') AS BIGINT) AS key_id,
         COALESCE(CAST(id AS VARCHAR), first_name, last_name, email, street, number, zip, city,
                  country, gender, messagetopic, messagesource) IS NULL AS is_tombstone
  FROM (SELECT DISTINCT * FROM customer_cdc)
)"""

CUSTOMER_TABLE = CUSTOMER_RECORDS + """,
customer_table AS (
  SELECT key_id AS id, first_name, last_name, email, street, number, zip, city, country, gender,
         messagetopic, messagesource, rowtime AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY key_id
                  ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM customer_records)
  WHERE rn = 1 AND NOT is_tombstone
)"""

BOOK_RECORDS = """
book_records AS (
  SELECT *, json_extract_string(msg_key, '$.bookId') AS key_book_id
  FROM (SELECT DISTINCT msg_key, msg_topic, msg_partition, msg_offset, rowtime, op, after
        FROM catalogue_cdc)
)"""

BOOK_TABLE = BOOK_RECORDS + """,
book_table AS (
  SELECT after.book_id AS book_id, after.title AS title, after.authors AS authors,
         after.categories AS categories, CAST(after.price AS BIGINT) AS price,
         msg_topic AS messagetopic, 'CDC from the shop database' AS messagesource,
         rowtime AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY key_book_id
                  ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM book_records)
  WHERE rn = 1 AND op IN ('r', 'c', 'u')
)"""

# Each purchase record with the customer change record in force at its time.
PURCHASE_CUSTOMER_AS_OF = CUSTOMER_RECORDS + """,
purchase_facts AS (
  SELECT DISTINCT msg_partition, msg_offset, rowtime, purchase_id, customer_id, total_amount FROM purchases
),
purchase_customer AS (
  SELECT f.*, CASE WHEN r.is_tombstone THEN NULL ELSE r.first_name END AS first_name,
         CASE WHEN r.is_tombstone THEN NULL ELSE r.last_name END AS last_name,
         CASE WHEN r.is_tombstone THEN NULL ELSE r.email END AS email,
         CASE WHEN r.is_tombstone THEN NULL ELSE r.city END AS city,
         CASE WHEN r.is_tombstone THEN NULL ELSE r.country END AS country
  FROM purchase_facts f
  LEFT JOIN (
    SELECT f2.msg_partition AS fp, f2.msg_offset AS fo, c.*,
           row_number() OVER (PARTITION BY f2.msg_partition, f2.msg_offset
             ORDER BY c.rowtime DESC, c.msg_partition DESC, c.msg_offset DESC) AS rn
    FROM purchase_facts f2 JOIN customer_records c
      ON c.key_id = f2.customer_id AND c.rowtime <= f2.rowtime
  ) r ON r.fp = f.msg_partition AND r.fo = f.msg_offset AND r.rn = 1
)"""

# Each interaction with the book change record in force at its time.
INTERACTION_BOOK_AS_OF = BOOK_RECORDS + """,
interaction_facts AS (
  SELECT DISTINCT msg_partition, msg_offset, rowtime, book_id, event FROM interactions
),
interaction_book AS (
  SELECT f.*,
         CASE WHEN r.op IN ('r', 'c', 'u') THEN r.after.title END AS cat_title,
         CASE WHEN r.op IN ('r', 'c', 'u') THEN r.after.authors END AS cat_authors,
         CASE WHEN r.op IN ('r', 'c', 'u') THEN r.after.categories END AS cat_categories,
         CASE WHEN r.op IN ('r', 'c', 'u') THEN CAST(r.after.price AS BIGINT) END AS cat_price
  FROM interaction_facts f
  LEFT JOIN (
    SELECT f2.msg_partition AS fp, f2.msg_offset AS fo, b.op, b.after,
           row_number() OVER (PARTITION BY f2.msg_partition, f2.msg_offset
             ORDER BY b.rowtime DESC, b.msg_partition DESC, b.msg_offset DESC) AS rn
    FROM interaction_facts f2 JOIN book_records b
      ON b.key_book_id = f2.book_id AND b.rowtime <= f2.rowtime
  ) r ON r.fp = f.msg_partition AND r.fo = f.msg_offset AND r.rn = 1
)"""

# Placed purchase records and payment records, and their matching pairs within 5 minutes.
PAYMENT_MATCHING = """
placed AS (
  SELECT DISTINCT msg_partition AS purchase_partition, msg_offset AS purchase_offset, purchase_id,
         customer_id, book_ids, CAST(total_amount AS BIGINT) AS total_amount, rowtime AS purchase_time
  FROM purchases WHERE packet IS NULL
),
pays AS (
  SELECT DISTINCT msg_partition AS payment_partition, msg_offset AS payment_offset, transaction_id,
         reference_number, rowtime AS payment_time, CAST(amount AS BIGINT) AS amount
  FROM payments
),
pairs AS (
  SELECT * FROM placed p JOIN pays y
    ON y.reference_number = p.purchase_id
   AND abs(epoch_ms(y.payment_time) - epoch_ms(p.purchase_time)) <= 300000
)"""

# Underway and delivered statuses paired within 5 minutes.
SHIPPING_PAIRS = """
statuses AS (SELECT DISTINCT msg_partition, msg_offset, packet, rowtime, timestamp_ms, status FROM shipments),
shipping_pairs AS (
  SELECT d.packet, u.rowtime AS underway_time, d.rowtime AS delivered_time,
         CAST(d.timestamp_ms - u.timestamp_ms AS BIGINT) AS time_to_deliver, CAST(1 AS INTEGER) AS count
  FROM statuses d JOIN statuses u
    ON d.packet = u.packet AND d.status = 'delivered' AND u.status = 'underway'
   AND abs(epoch_ms(d.rowtime) - epoch_ms(u.rowtime)) <= 300000
)"""
