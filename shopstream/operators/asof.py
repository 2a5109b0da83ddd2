"""Point-in-time lookups: which version of a row was in force when a fact happened.

A change feed becomes a version history: each upsert opens a version that is
valid from its log time until the key's next change record of any kind, so a
delete (or tombstone) closes the version without opening one. Versions of a key
never overlap, and the lookup is an equi-join on the key and a time bucket with
a range condition on time. Facts of a hot key are split across tasks by AQE's
skew handling, and each fact meets only the versions of its own key that
overlap its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.sequence import next_time
from shopstream.schemas import LOG_ORDER


def version_history(changes: DataFrame, key: str, opens: Column, image: dict[str, Column],
                    order: list[str] | None = None, time_col: str = "rowtime",
                    bucket_seconds: int = 86400) -> DataFrame:
    """Versions with validity intervals ``[valid_from, valid_to)``.

    ``changes`` holds one row per distinct change record with ``key`` and the
    ordering columns. ``opens`` is true for records that open a version;
    ``image`` maps output column names to expressions over the record.
    ``valid_to`` is the time of the key's next record in ``order`` (null for the
    last). Two records with one time give the earlier an empty interval, so a
    lookup at that time sees the later one, as log order demands. The next
    record is found per (key, day) bucket (:func:`shopstream.operators.sequence.next_time`),
    so a key with a long change history is not sorted by one task.
    """
    order = order or LOG_ORDER
    staged = changes.select(
        key, *order, opens.alias("_opens"),
        *[expr.alias(name) for name, expr in image.items()],
    )
    staged = next_time(staged, [key], order, "valid_to", bucket_seconds)
    return (staged.where(F.col("_opens"))
            .withColumn("valid_from", F.col(time_col))
            .drop("_opens"))


DAY_MICROS = 86_400_000_000


def as_of_join(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
               fact_time: str, columns: list[str], bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Attach to each fact the version of its key in force at ``fact_time``.

    Left join: facts without a version in force (none yet, or deleted) keep their
    row with the version columns null. ``versions`` comes from
    :func:`version_history`.

    The join key is (key, time bucket), not the key alone, so a fact meets only
    the versions that overlap its bucket rather than every version of its key.
    A closed version is repeated for each bucket its interval touches; the open
    version of a key (at most one) only up to the key's last fact bucket, taken
    from a per-key aggregate of the facts.
    """
    def bucket(col):
        return F.floor(F.unix_micros(col) / F.lit(bucket_micros)).cast("bigint")

    f = facts.withColumn("_fb", bucket(F.col(fact_time)))
    last_bucket = f.groupBy(F.col(fact_key).alias("_vk")).agg(F.max("_fb").alias("_last"))
    v = versions.select(F.col(version_key).alias("_vk"), F.col("valid_from").alias("_vf"),
                        F.col("valid_to").alias("_vt"), *columns)
    closed = (v.where(F.col("_vt").isNotNull() & (F.col("_vt") > F.col("_vf")))
              .withColumn("_hi", bucket(F.col("_vt") - F.expr("INTERVAL 1 MICROSECOND"))))
    open_ = (v.where(F.col("_vt").isNull()).join(last_bucket, "_vk")
             .withColumnRenamed("_last", "_hi"))
    spans = closed.unionByName(open_).withColumn("_lo", bucket(F.col("_vf")))
    exploded = (spans.where(F.col("_hi") >= F.col("_lo"))
                .withColumn("_vb", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
                .drop("_lo", "_hi"))
    cond = ((f[fact_key] == exploded["_vk"]) & (f["_fb"] == exploded["_vb"])
            & (f[fact_time] >= exploded["_vf"]) & (exploded["_vt"].isNull() | (f[fact_time] < exploded["_vt"])))
    return f.join(exploded, cond, "left").drop("_vk", "_vf", "_vt", "_vb", "_fb")
