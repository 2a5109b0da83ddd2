"""Jobs that follow orders across topics: their steps, faults in payment and shipping, sales figures, books bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.plans.result_sql import CUSTOMER_TABLE as _CUST
from shopstream.plans.tables import PURCHASE_TABLE_SQL, customer_table, purchase_table_of
from shopstream.schemas import LOG_ORDER
from shopstream.sources.topics import distinct_records, read_table


def order_steps(purchases: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per purchase with the first time of each step and the furthest step reached.

    Earliest times don't change with copies of a record, so nothing is deduplicated: each topic is reduced to a row per
    key before its shuffle, and only those rows are joined.
    """
    placed = F.col("packet").isNull()
    orders = purchases.groupBy("purchase_id").agg(
        F.min(F.when(placed, F.col("rowtime"))).alias("placed_at"),
        F.max(F.when(~placed, F.struct(*LOG_ORDER, "packet")))["packet"].alias("packet"))
    paid = payments.groupBy(F.col("reference_number").alias("purchase_id")).agg(F.min("rowtime").alias("paid_at"))
    parcels = shipments.groupBy("packet").agg(*[
        F.min(F.when(F.col("status") == status, F.col("rowtime"))).alias(f"{status}_at") for status in ("underway", "delivered", "lost")])
    stage = F.coalesce(*[F.when(F.col(column).isNotNull(), F.lit(name)) for column, name in (
        ("delivered_at", "delivered"), ("lost_at", "lost"), ("underway_at", "underway"), ("packet", "shipped"), ("paid_at", "paid"))], F.lit("placed"))
    return orders.join(paid, "purchase_id", "left").join(parcels, "packet", "left").select(
        "purchase_id", "placed_at", "paid_at", "packet", "underway_at", "delivered_at", "lost_at", stage.alias("stage"))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's way from placing through payment and shipping to delivery or loss."""
    return order_steps(*[read_table(spark, base_dir, name) for name in ("purchases", "payments", "shipments")])


def order_problems(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders shipped before they were paid in full, orders paid too much, and payments for unknown orders.

    Payments keep their own side of the first join, where a key with very many of them can be split, and are summed per
    order before the second.
    """
    orders = purchases.groupBy("purchase_id").agg(
        F.max(F.struct(*LOG_ORDER, "total_amount"))["total_amount"].cast("long").alias("total_amount"),
        F.min(F.when(F.col("packet").isNotNull(), F.col("rowtime"))).alias("shipped_at"))
    records = distinct_records(payments, ["reference_number", "rowtime", "amount"]).where("reference_number IS NOT NULL")
    shipped = orders.where("shipped_at IS NOT NULL").select(F.col("purchase_id").alias("reference_number"), "shipped_at")
    paid = records.join(shipped, "reference_number", "left").groupBy(F.col("reference_number").alias("purchase_id")).agg(
        F.sum("amount").alias("paid"), F.sum(F.when(F.col("rowtime") <= F.col("shipped_at"), F.col("amount"))).alias("paid_by_then"))
    both = orders.withColumn("known", F.lit(True)).join(paid, "purchase_id", "full")
    total, amount = F.col("total_amount"), F.coalesce("paid", F.lit(0)).cast("long")
    problems = F.array_compact(F.array(
        F.when(F.col("shipped_at").isNotNull() & (F.coalesce("paid_by_then", F.lit(0)) < total), "shipped before paid"),
        F.when(amount > total, "overpaid"),
        F.when(F.col("known").isNull(), "unknown purchase")))
    return both.select("purchase_id", F.explode(problems).alias("problem"), "total_amount", amount.alias("paid_amount"))


def order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults in payment and shipping that someone has to look into."""
    return order_problems(read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "payments"))


def sales_by_place(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, revenue and buyers per day and over all days, for the whole shop, each country and each city.

    A purchase falls on the UTC day of its first record. Sales are summed per customer and day before customers are
    joined and subtotals formed, so a frequent buyer is one row a day there. ``level`` tells a subtotal from a group of
    purchases without a known place.
    """
    orders = purchases.groupBy("purchase_id").agg(
        F.min("rowtime").alias("first"), F.max(F.struct(*LOG_ORDER, "customer_id", "total_amount")).alias("last"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first") / 86400).cast("int"))
    per_buyer = orders.groupBy(day.alias("day"), F.col("last.customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("last.total_amount").alias("revenue"))
    places = customers.select(F.col("id").alias("customer_id"), "country", "city")
    columns = [F.col(name) for name in ("day", "country", "city")]
    sets = [days + place for days in ([], columns[:1]) for place in ([], columns[1:2], columns[1:])]
    level = F.when(F.grouping("city") == 0, "city").when(F.grouping("country") == 0, "country").otherwise("all")
    return per_buyer.join(places, "customer_id", "left").groupingSets(sets, *columns).agg(
        level.alias("level"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("customers")).select("level", "day", "country", "city", "purchases", "revenue", "customers")


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The figures behind the sales dashboard, with subtotals."""
    return sales_by_place(read_table(spark, base_dir, "purchases"), customer_table(read_table(spark, base_dir, "customer_cdc")))


def companions(carts: DataFrame, k: int = 5) -> DataFrame:
    """For each book the ``k`` other books that most purchases hold together with it; ties go to the smaller id.

    ``carts`` has one row per purchase with its ``book_ids``. Each pair of a cart's different books is counted once and
    mirrored after counting. Ranking drops all but the best ``k`` before rows are shuffled by book. ``lift`` tells how much
    more often two books meet than they would by chance.
    """
    books = carts.select(F.array_sort(F.array_distinct(F.array_compact("book_ids"))).alias("books"))
    holding = books.select(F.explode("books").alias("book_id")).groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    first = books.select("books", F.posexplode("books").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("books", F.col("at") + 2, F.size("books"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("purchases_together"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("book_id"), F.col("b").alias("other_book_id")),
                                          F.struct(F.col("b").alias("book_id"), F.col("a").alias("other_book_id")))).alias("pair"),
                        "purchases_together").select("pair.*", "purchases_together")
    best = Window.partitionBy("book_id").orderBy(F.desc("purchases_together"), "other_book_id")
    ranked = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    lift = F.col("purchases_together") * carts.agg(F.count(F.lit(1))).scalar() / (F.col("n") * F.col("other_n"))
    return (ranked.join(holding, "book_id").join(holding.select(F.col("book_id").alias("other_book_id"), F.col("n").alias("other_n")), "other_book_id")
            .select("book_id", "position", "other_book_id", "purchases_together", lift.alias("lift")))


def books_bought_together(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Recommendations for each book's page: what its buyers most often put into the same purchase."""
    return companions(purchase_table_of(read_table(spark, base_dir, "purchases")), k)


# ---------------------------------------------------------------- result SQL (DuckDB)

ORDER_LIFECYCLE_SQL = """
WITH steps AS (
  SELECT o.purchase_id,
    (SELECT min(rowtime) FROM purchases p WHERE p.purchase_id = o.purchase_id AND packet IS NULL) AS placed_at,
    (SELECT min(rowtime) FROM payments WHERE reference_number = o.purchase_id) AS paid_at, l.packet
  FROM (SELECT DISTINCT purchase_id FROM purchases) o
  LEFT JOIN (SELECT purchase_id, packet, row_number() OVER (PARTITION BY purchase_id
                    ORDER BY rowtime DESC, msg_partition DESC, msg_offset DESC) AS rn
             FROM purchases WHERE packet IS NOT NULL) l ON l.purchase_id = o.purchase_id AND l.rn = 1
), timed AS (
  SELECT *, (SELECT min(rowtime) FROM shipments s WHERE s.packet = steps.packet AND status = 'underway') AS underway_at,
    (SELECT min(rowtime) FROM shipments s WHERE s.packet = steps.packet AND status = 'delivered') AS delivered_at,
    (SELECT min(rowtime) FROM shipments s WHERE s.packet = steps.packet AND status = 'lost') AS lost_at
  FROM steps)
SELECT *, CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN lost_at IS NOT NULL THEN 'lost'
               WHEN underway_at IS NOT NULL THEN 'underway' WHEN packet IS NOT NULL THEN 'shipped'
               WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage
FROM timed"""

ORDER_AUDIT_SQL = f"""
WITH orders AS (SELECT purchase_id, total_amount FROM ({PURCHASE_TABLE_SQL})),
pays AS (SELECT DISTINCT msg_partition, msg_offset, reference_number, rowtime, amount FROM payments),
paid AS (SELECT reference_number, CAST(sum(amount) AS BIGINT) AS paid_amount FROM pays GROUP BY ALL),
shipped AS (SELECT purchase_id, min(rowtime) AS shipped_at FROM purchases WHERE packet IS NOT NULL GROUP BY ALL)
SELECT o.purchase_id, 'shipped before paid' AS problem, total_amount, COALESCE(paid_amount, 0) AS paid_amount
FROM orders o JOIN shipped s ON s.purchase_id = o.purchase_id LEFT JOIN paid ON reference_number = o.purchase_id
WHERE COALESCE((SELECT sum(amount) FROM pays WHERE reference_number = o.purchase_id AND rowtime <= s.shipped_at), 0) < total_amount
UNION ALL
SELECT purchase_id, 'overpaid', total_amount, paid_amount FROM orders JOIN paid ON reference_number = purchase_id WHERE paid_amount > total_amount
UNION ALL
SELECT reference_number, 'unknown purchase', NULL, paid_amount FROM paid WHERE reference_number NOT IN (SELECT purchase_id FROM purchases)"""

SALES_REPORT_SQL = f"""
WITH {_CUST},
sales AS (
  SELECT p.*, c.country, c.city, CAST((SELECT min(rowtime) FROM purchases r WHERE r.purchase_id = p.purchase_id) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ({PURCHASE_TABLE_SQL}) p LEFT JOIN customer_table c ON c.id = p.customer_id),
dated AS (SELECT * FROM sales UNION ALL SELECT * REPLACE (NULL AS day) FROM sales),
levels AS (SELECT 'city' AS level, * FROM dated
           UNION ALL SELECT 'country', * REPLACE (NULL AS city) FROM dated
           UNION ALL SELECT 'all', * REPLACE (NULL AS city, NULL AS country) FROM dated)
SELECT level, day, country, city, count(*) AS purchases, CAST(sum(total_amount) AS BIGINT) AS revenue, count(DISTINCT customer_id) AS customers
FROM levels GROUP BY level, day, country, city"""

BOOKS_BOUGHT_TOGETHER_SQL = f"""
WITH orders AS ({PURCHASE_TABLE_SQL}),
held AS (SELECT DISTINCT purchase_id, book_id FROM (SELECT purchase_id, unnest(book_ids) AS book_id FROM orders) WHERE book_id IS NOT NULL),
n AS (SELECT book_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.book_id, b.book_id AS other_book_id, count(*) AS purchases_together
          FROM held a JOIN held b ON a.purchase_id = b.purchase_id AND a.book_id <> b.book_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY purchases_together DESC, other_book_id) AS INTEGER) AS position FROM pairs)
SELECT r.book_id, position, other_book_id, purchases_together,
       purchases_together * (SELECT count(*) FROM orders) / (x.n * y.n) AS lift
FROM ranked r JOIN n x ON x.book_id = r.book_id JOIN n y ON y.book_id = other_book_id WHERE position <= 5"""
