"""Change-data-capture transforms: unwrap, stamp, route and diff.

Change events have ``before``/``after`` row images, an ``op`` code (``r`` snapshot
read, ``c`` insert, ``u`` update, ``d`` delete) and capture metadata; a delete is
followed by a tombstone whose fields are all null. Each transform is a
DataFrame-to-DataFrame function, so a connector's transform chain is
``df.transform(a).transform(b)...`` in its listed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.columns import CDC_SOURCE_TEXT, to_json_keep_nulls

UPSERT_OPS = ["r", "c", "u"]


def is_delete_or_tombstone(op: str = "op") -> Column:
    """True for deletes (``op = 'd'``) and tombstones (``op`` null)."""
    return F.col(op).isNull() | (F.col(op) == F.lit("d"))


def unwrap(df: DataFrame, image: str = "after", keep: list[str] | None = None,
           keep_deletes: bool = False) -> DataFrame:
    """Flatten events to the row after the change.

    Deletes and tombstones are dropped unless ``keep_deletes``; then they stay as
    rows with a null image, for a reader that turns them into deletions.
    ``keep`` names envelope columns to carry along.
    """
    keep = keep or []
    events = df if keep_deletes else df.where(F.col("op").isin(*UPSERT_OPS))
    return events.select(*keep, f"{image}.*")


def insert_topic_field(df: DataFrame, field: str = "messagetopic", topic: str = "msg_topic") -> DataFrame:
    """Copy the record's topic name into a payload field."""
    return df.withColumn(field, F.col(topic))


def insert_static_field(df: DataFrame, field: str = "messagesource",
                        value: str = CDC_SOURCE_TEXT) -> DataFrame:
    """Add a constant payload field."""
    return df.withColumn(field, F.lit(value))


def insert_timestamp_field(df: DataFrame, field: str = "EXTRACT_TS", ts: str = "rowtime") -> DataFrame:
    """Copy the record time into a payload field."""
    return df.withColumn(field, F.col(ts))


def regex_route(df: DataFrame, pattern: str, replacement: str, topic: str = "msg_topic") -> DataFrame:
    """Rename the topic when the whole name matches ``pattern``.

    The pattern is anchored, so ``(.*)`` to ``$1-raw`` turns ``a.b`` into
    ``a.b-raw`` once (an unanchored ``(.*)`` also matches the empty tail and
    would give ``a.b-raw-raw``). Names that do not match wholly are kept.
    """
    anchored = f"^(?:{pattern})$"
    renamed = F.regexp_replace(F.col(topic), anchored, replacement)
    return df.withColumn(topic, F.when(F.col(topic).rlike(anchored), renamed).otherwise(F.col(topic)))


def snapshot_diff(older: DataFrame, newer: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Change events that turn snapshot ``older`` into ``newer``.

    One row per key that differs: ``c`` only in the newer, ``d`` only in the older,
    ``u`` when any compared column differs (two nulls are equal). ``before`` and
    ``after`` hold the compared columns as structs, null where the row is absent.
    """
    o = older.select(F.col(key).alias("_k"), F.struct(*columns).alias("before"), F.lit(True).alias("_in_old"))
    n = newer.select(F.col(key).alias("_k"), F.struct(*columns).alias("after"), F.lit(True).alias("_in_new"))
    joined = o.join(n, "_k", "full_outer")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    op = (F.when(in_old & ~in_new, "d")
          .when(~in_old & in_new, "c")
          .when(~F.col("before").eqNullSafe(F.col("after")), "u"))
    events = joined.select(F.col("_k").alias(key), op.alias("op"),
                           F.when(in_old, F.col("before")).alias("before"),
                           F.when(in_new, F.col("after")).alias("after"))
    return events.where(F.col("op").isNotNull())


def apply_events(snapshot: DataFrame, events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply ``snapshot_diff`` events to a snapshot (used to check a diff rebuilds the newer table)."""
    untouched = snapshot.join(events.select(key), key, "left_anti").select(key, *columns)
    changed = events.where(F.col("op") != "d").select(key, *[F.col(f"after.{c}").alias(c) for c in columns])
    return untouched.unionByName(changed)


def as_insert_events(rows: DataFrame, key: str, key_field: str, topic: str) -> DataFrame:
    """Table rows as insert events for a change topic: each one's key, and its image with all columns as JSON.

    ``row_key`` is the key as text and ``msg_key`` the JSON object with the key under ``key_field``.
    """
    return rows.select(
        F.lit(topic).alias("msg_topic"), F.col(key).cast("string").alias("row_key"),
        to_json_keep_nulls(F.col(key).alias(key_field)).alias("msg_key"), F.lit("c").alias("op"),
        F.lit(None).cast("string").alias("before"), to_json_keep_nulls(*rows.columns).alias("after"))
