"""Interaction jobs: page-view metrics, the shop funnel, carts and checkouts.

Interactions are page views, cart additions and checkouts (``order``). One book
can hold a large share of all views and one visitor a large share of all
records, so every job here either aggregates before it shuffles or cuts a
visitor's time line into buckets (see :mod:`shopstream.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.columns import cart_total
from shopstream.operators.asof import as_of_join, version_history
from shopstream.operators.cdc import UPSERT_OPS
from shopstream.operators.sequence import running_sum
from shopstream.operators.windows import tumbling
from shopstream.plans import result_sql as _sql
from shopstream.plans.tables import book_records, book_table
from shopstream.schemas import INTERACTIONS, LOG_ORDER, POSITION
from shopstream.sources.sinks import persist
from shopstream.sources.topics import distinct_records, first_records, read_table

EVENTS = ["view", "cart", "order"]


def views(interactions: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct records whose event is exactly ``view``."""
    return distinct_records(interactions.where(F.col("event") == "view"), columns)


def category_counts(view_rows: DataFrame) -> DataFrame:
    """Views per (30-second window, categories string) from distinct view records."""
    return tumbling(view_rows, "30 seconds", ["categories"], [F.count(F.lit(1)).alias("num_views")])


def views_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per categories string per 30 seconds, persisted as pageviews_categories.

    The categories text is one group as a whole: it is never split on commas,
    ``None`` is a group of its own and so is null.
    """
    counts = category_counts(views(read_table(spark, base_dir, "interactions"), ["rowtime", "categories"]))
    return persist(spark, counts, "pageviews_categories")


def title_counts(view_rows: DataFrame, books: DataFrame) -> DataFrame:
    """Views per catalogue title: count per book first, then join the catalogue.

    Counting per book before the join shrinks the hot book's share to one row,
    so neither the join nor the final aggregate is skewed.
    """
    per_book = view_rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    titled = per_book.join(books.select(F.col("book_id").alias("_bid"), "title"),
                           per_book["book_id"] == F.col("_bid"), "left")
    return titled.groupBy("title").agg(F.sum("n").cast("bigint").alias("num_views"))


def views_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running view count per catalogue title, looking each view up in the current book table."""
    v = views(read_table(spark, base_dir, "interactions"), ["book_id"])
    return title_counts(v, book_table(read_table(spark, base_dir, "catalogue_cdc")))


def payment_sums(payments: DataFrame) -> DataFrame:
    """Sum of payment amounts per 5-second window of record time."""
    recs = distinct_records(payments, ["rowtime", "amount"])
    return tumbling(recs, "5 seconds", [], [F.sum(F.col("amount").cast("bigint")).alias("total_amount")])


def payments_per_5s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of all payments per 5 seconds of record time, persisted as TOTAL_PAYMENTS_BY_5SEC."""
    return persist(spark, payment_sums(read_table(spark, base_dir, "payments")), "TOTAL_PAYMENTS_BY_5SEC")


def funnel(interactions: DataFrame, size: str = "30 minutes") -> DataFrame:
    """Views, cart additions and checkouts side by side per tumbling window."""
    recs = distinct_records(interactions.where(F.col("event").isin(*EVENTS)), ["rowtime", "event"])

    def n(event: str) -> Column:
        return F.count(F.when(F.col("event") == event, F.lit(1))).alias(f"{event}s")
    return tumbling(recs, size, [], [n("view"), n("cart"), n("order")], with_text=False)


def interaction_funnel_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, cart additions and checkouts side by side per 30-minute window."""
    return funnel(read_table(spark, base_dir, "interactions"))


def category_funnel_of(interactions: DataFrame) -> DataFrame:
    """Views, cart additions and checkouts per categories string over all time.

    The categories text groups as a whole (never split on commas; ``None`` and
    null are groups of their own). Counting is one aggregate with map-side
    partial counts, so a hot category costs no more than any other.
    """
    recs = distinct_records(interactions.where(F.col("event").isin(*EVENTS)), ["categories", "event"])

    def n(event: str) -> Column:
        return F.count(F.when(F.col("event") == event, F.lit(1))).alias(f"{event}s")
    return recs.groupBy("categories").agg(n("view"), n("cart"), n("order"))


def category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop funnel per categories string: views, cart additions and checkouts."""
    return category_funnel_of(read_table(spark, base_dir, "interactions"))


# ---------------------------------------------------------------- carts

CART_COLUMNS = ["msg_key", "rowtime", "customer_email", "book_id", "price", "event"]


def cart_records(interactions: DataFrame) -> DataFrame:
    """Distinct cart and checkout records of identified visitors."""
    return distinct_records(
        interactions.where(F.col("customer_email").isNotNull() & F.col("event").isin("cart", "order")),
        CART_COLUMNS)


def with_segments(records: DataFrame) -> DataFrame:
    """Add ``segment``: the number of the visitor's checkouts strictly before each record."""
    is_order = (F.col("event") == "order").cast("bigint")
    return running_sum(records, ["customer_email"], LOG_ORDER, is_order, "segment", inclusive=False)


def cart_events(interactions: DataFrame) -> DataFrame:
    """Distinct cart and checkout records of identified visitors, with the number of
    the visitor's checkouts strictly before each record (its cart segment)."""
    return with_segments(cart_records(interactions))


def open_items(events: DataFrame) -> DataFrame:
    """The cart records after each visitor's last checkout, from segmented events."""
    orders = (events.groupBy("customer_email")
              .agg(F.sum((F.col("event") == "order").cast("bigint")).alias("_orders")))
    carts = events.where(F.col("event") == "cart").join(orders, "customer_email")
    return carts.where(F.col("segment") == F.col("_orders")).drop("_orders", "segment")


def _gather(cart_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the cart's book ids in log order (repeats kept), item count and value."""
    items = F.sort_array(F.collect_list(F.struct(*LOG_ORDER, "book_id", "price")))
    return (cart_rows.groupBy(*keys).agg(items.alias("_items"))
            .withColumn("book_ids", F.transform("_items", lambda x: x["book_id"]))
            .withColumn("item_count", F.size("_items").cast("bigint"))
            .withColumn("cart_total", cart_total(F.col("_items")["price"]))
            .drop("_items"))


def open_carts_of(interactions: DataFrame) -> DataFrame:
    """Cart additions after each visitor's last checkout, gathered in log order.

    The last checkout per visitor is a ``max`` aggregate (partial per task), so
    the hot visitor costs one row before the join.
    """
    recs = distinct_records(
        interactions.where(F.col("customer_email").isNotNull() & F.col("event").isin("cart", "order")),
        ["rowtime", "customer_email", "book_id", "price", "event"])
    last_order = (recs.where(F.col("event") == "order").groupBy("customer_email")
                  .agg(F.max(F.struct(*LOG_ORDER)).alias("_last")))
    carts = recs.where(F.col("event") == "cart").join(last_order, "customer_email", "left")
    open_rows = carts.where(F.col("_last").isNull() | (F.struct(*LOG_ORDER) > F.col("_last")))
    return _gather(open_rows, ["customer_email"]).select("customer_email", "book_ids", "item_count",
                                                          "cart_total")


def open_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's current cart: additions since the last checkout, in order, with repeats."""
    return open_carts_of(read_table(spark, base_dir, "interactions"))


def checkouts_from(events: DataFrame) -> DataFrame:
    """Purchases from segmented events: each checkout with the cart records of its segment."""
    carts = _gather(events.where(F.col("event") == "cart"), ["customer_email", "segment"])
    orders = events.where(F.col("event") == "order").select(
        F.col("msg_key").alias("order_key"), F.col("msg_partition").alias("order_partition"),
        F.col("msg_offset").alias("order_offset"), "customer_email",
        F.col("rowtime").alias("order_time"), "segment")
    return (orders.join(carts, ["customer_email", "segment"])
            .select("order_key", "order_partition", "order_offset", "customer_email", "order_time",
                    "book_ids", F.col("cart_total").alias("total_amount"),
                    F.lit(None).cast("string").alias("packet")))


def checkouts_of(interactions: DataFrame) -> DataFrame:
    """Purchases rebuilt from the checkouts of an interaction table."""
    return checkouts_from(cart_events(interactions))


def checkout_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases rebuilt from the interaction stream: each checkout turns the cart since
    the visitor's previous checkout into a purchase. Empty carts give none."""
    return checkouts_of(read_table(spark, base_dir, "interactions"))


# ---------------------------------------------------------------- catalogue attributes

def denormalize(bare: DataFrame, books: DataFrame) -> DataFrame:
    """Copy the current catalogue attributes of each event's book into the event."""
    b = books.select(F.col("book_id").alias("_bid"), "title", "authors", "categories", "price")
    joined = bare.join(b, bare["book_id"] == b["_bid"], "left")
    return joined.select("msg_partition", "msg_offset", "rowtime", "customer_email", "book_id",
                         "title", "authors", "categories", "price", "event")


def denormalize_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bare interaction events (position, time, visitor, book, event) with the current
    catalogue title, authors, categories and price of their book."""
    bare = distinct_records(read_table(spark, base_dir, "interactions"),
                            ["rowtime", "customer_email", "book_id", "event"])
    return denormalize(bare, book_table(read_table(spark, base_dir, "catalogue_cdc")))


def book_versions(cdc: DataFrame, tombstones_close: bool = True) -> DataFrame:
    """Catalogue versions with validity intervals from the book change feed.

    Upserts open a version; deletes close it. With ``tombstones_close`` the
    tombstone records take part in the order as well (they never open one).
    """
    recs = book_records(cdc)
    if not tombstones_close:
        recs = recs.where(F.col("op").isNotNull())
    image = {"title": F.col("after.title"), "authors": F.col("after.authors"),
             "categories": F.col("after.categories"), "price": F.col("after.price").cast("bigint")}
    return version_history(recs, "key_book_id", F.col("op").isin(*UPSERT_OPS), image)


def book_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue version of every book with its validity interval, stored as a table."""
    hist = book_versions(read_table(spark, base_dir, "catalogue_cdc"), tombstones_close=False)
    out = hist.select("msg_partition", "msg_offset", F.col("key_book_id").alias("book_id"),
                      "valid_from", "valid_to", "title", "authors", "categories", "price")
    return persist(spark, out, "book_version_history")


def with_book_as_of(interactions: DataFrame, cdc: DataFrame) -> DataFrame:
    """Each distinct interaction with its book's catalogue version in force at its time."""
    facts = distinct_records(interactions, ["rowtime", "book_id", "event"])
    versions = book_versions(cdc).select(
        "key_book_id", "valid_from", "valid_to", F.col("title").alias("cat_title"),
        F.col("authors").alias("cat_authors"), F.col("categories").alias("cat_categories"),
        F.col("price").alias("cat_price"))
    cols = ["cat_title", "cat_authors", "cat_categories", "cat_price"]
    joined = as_of_join(facts, versions, "book_id", "key_book_id", "rowtime", cols)
    return joined.select("msg_partition", "msg_offset", "rowtime", "book_id", "event", *cols)


def interactions_with_book_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each interaction with its book's catalogue row as it stood at the interaction time."""
    return with_book_as_of(read_table(spark, base_dir, "interactions"),
                           read_table(spark, base_dir, "catalogue_cdc"))


# ---------------------------------------------------------------- topic hygiene

def validation_reason() -> Column:
    """The first broken rule of an interaction record, or null when it is valid."""
    return (F.when(F.col("book_id").isNull(), "missing book_id")
            .when(F.col("title").isNull(), "missing title")
            .when(F.col("price").isNull(), "missing price")
            .when(F.col("event").isNull(), "missing event")
            .when(~F.col("event").isin(*EVENTS), "unknown event"))


def validate(interactions: DataFrame) -> DataFrame:
    """Distinct interaction records with ``reason`` (first broken rule) and ``is_valid``."""
    recs = distinct_records(interactions).withColumn("reason", validation_reason())
    return recs.withColumn("is_valid", F.col("reason").isNull())


def interaction_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag interaction records that break the declared schema; valid records pass on and
    invalid ones are quarantined with their reason."""
    checked = validate(read_table(spark, base_dir, "interactions", INTERACTIONS))
    flags = persist(spark, checked, "interactions_checked")
    persist(spark, flags.where(F.col("is_valid")).select(*INTERACTIONS.fieldNames()), "interactions_valid")
    persist(spark, flags.where(~F.col("is_valid")), "interactions_quarantine")
    return flags.select(*POSITION, "is_valid", "reason")


def dedupe_replayed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log position of the interaction topic exactly once, all columns unchanged."""
    df = read_table(spark, base_dir, "interactions")
    return distinct_records(df).select(*df.columns)


def first_interactions(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` interaction records in log-time order."""
    return first_records(read_table(spark, base_dir, "interactions"), n)



# ---------------------------------------------------------------- result SQL (DuckDB)

VIEWS_PER_CATEGORY_SQL = f"""
SELECT window_start, {_sql.utc_text('window_start')} AS window_start_text, categories, num_views
FROM (SELECT {_sql.window_start(30000)} AS window_start, categories, count(*) AS num_views
      FROM (SELECT DISTINCT * FROM interactions) WHERE event = 'view' GROUP BY ALL)"""

VIEWS_PER_TITLE_SQL = f"""WITH {_sql.BOOK_TABLE}
SELECT b.title, count(*) AS num_views
FROM (SELECT DISTINCT * FROM interactions) i LEFT JOIN book_table b ON i.book_id = b.book_id
WHERE i.event = 'view' GROUP BY b.title"""

VIEWS_PER_TITLE_AS_OF_SQL = f"""WITH {_sql.INTERACTION_BOOK_AS_OF}
SELECT cat_title AS title, count(*) AS num_views FROM interaction_book WHERE event = 'view'
GROUP BY cat_title"""

PAYMENTS_PER_5S_SQL = f"""
SELECT window_start, {_sql.utc_text('window_start')} AS window_start_text, total_amount
FROM (SELECT {_sql.window_start(5000)} AS window_start, CAST(sum(amount) AS BIGINT) AS total_amount
      FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL)"""

FUNNEL_SQL = f"""
SELECT {_sql.window_start(1800000)} AS window_start,
       count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'cart') AS carts,
       count(*) FILTER (WHERE event = 'order') AS orders
FROM (SELECT DISTINCT * FROM interactions) WHERE event IN ('view', 'cart', 'order') GROUP BY 1"""

_CART_SEGMENTS = """
cart_events AS (
  SELECT *, COALESCE(sum(CASE WHEN event = 'order' THEN 1 ELSE 0 END) OVER (
              PARTITION BY customer_email ORDER BY rowtime, msg_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment,
         sum(CASE WHEN event = 'order' THEN 1 ELSE 0 END) OVER (PARTITION BY customer_email) AS orders
  FROM (SELECT DISTINCT * FROM interactions)
  WHERE customer_email IS NOT NULL AND event IN ('cart', 'order')
)"""

OPEN_CARTS_SQL = f"""WITH {_CART_SEGMENTS}
SELECT customer_email, list(book_id ORDER BY rowtime, msg_partition, msg_offset) AS book_ids,
       count(*) AS item_count, CAST(sum(price) AS BIGINT) AS cart_total
FROM cart_events WHERE event = 'cart' AND segment = orders GROUP BY customer_email"""

CHECKOUT_PURCHASES_SQL = f"""WITH {_CART_SEGMENTS},
carts AS (
  SELECT customer_email, segment, list(book_id ORDER BY rowtime, msg_partition, msg_offset) AS book_ids,
         CAST(sum(price) AS BIGINT) AS total_amount
  FROM cart_events WHERE event = 'cart' GROUP BY customer_email, segment
)
SELECT o.msg_key AS order_key, o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       o.customer_email, o.rowtime AS order_time, c.book_ids, c.total_amount,
       CAST(NULL AS VARCHAR) AS packet
FROM cart_events o JOIN carts c ON o.customer_email = c.customer_email AND o.segment = c.segment
WHERE o.event = 'order'"""

DENORMALIZED_INTERACTIONS_SQL = f"""WITH {_sql.BOOK_TABLE}
SELECT i.msg_partition, i.msg_offset, i.rowtime, i.customer_email, i.book_id, b.title, b.authors,
       b.categories, b.price, i.event
FROM (SELECT DISTINCT msg_partition, msg_offset, rowtime, customer_email, book_id, event
      FROM interactions) i
LEFT JOIN book_table b ON i.book_id = b.book_id"""

INTERACTIONS_WITH_BOOK_AS_OF_SQL = f"""WITH {_sql.INTERACTION_BOOK_AS_OF}
SELECT msg_partition, msg_offset, rowtime, book_id, event, cat_title, cat_authors, cat_categories,
       cat_price
FROM interaction_book"""

BOOK_VERSION_HISTORY_SQL = f"""WITH {_sql.BOOK_RECORDS}
SELECT msg_partition, msg_offset, key_book_id AS book_id, rowtime AS valid_from, valid_to,
       after.title AS title, after.authors AS authors, after.categories AS categories,
       CAST(after.price AS BIGINT) AS price
FROM (SELECT *, lead(rowtime) OVER (PARTITION BY key_book_id
                ORDER BY rowtime, msg_partition, msg_offset) AS valid_to
      FROM book_records WHERE op IS NOT NULL)
WHERE op IN ('r', 'c', 'u')"""

INTERACTION_VALIDATION_SQL = """
SELECT msg_partition, msg_offset, reason IS NULL AS is_valid, reason
FROM (SELECT msg_partition, msg_offset,
             CASE WHEN book_id IS NULL THEN 'missing book_id'
                  WHEN title IS NULL THEN 'missing title'
                  WHEN price IS NULL THEN 'missing price'
                  WHEN event IS NULL THEN 'missing event'
                  WHEN event NOT IN ('view', 'cart', 'order') THEN 'unknown event' END AS reason
      FROM (SELECT DISTINCT * FROM interactions))"""

DEDUPED_INTERACTIONS_SQL = """
SELECT msg_key, msg_topic, msg_partition, msg_offset, rowtime, customer_email, book_id, title, authors,
       categories, price, event
FROM (SELECT DISTINCT * FROM interactions)"""

FIRST_INTERACTIONS_SQL = DEDUPED_INTERACTIONS_SQL + " ORDER BY rowtime, msg_partition, msg_offset LIMIT 5"

CATEGORY_FUNNEL_SQL = """
SELECT categories, count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'cart') AS carts, count(*) FILTER (WHERE event = 'order') AS orders
FROM (SELECT DISTINCT * FROM interactions) WHERE event IN ('view', 'cart', 'order') GROUP BY categories"""
