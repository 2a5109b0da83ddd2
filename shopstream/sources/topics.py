"""Topic tables: reading, replaying, inspecting and publishing keyed logs.

A landed topic is a table with one row per log record: payload columns plus the
envelope ``msg_topic, msg_partition, msg_offset, msg_key, rowtime``. A replayed
load can land a record twice at the same position; such copies are identical and
count once. Records at different positions are distinct even when they look alike
(producer retries).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.functions.columns import to_json_keep_nulls, utc_instant, utc_text
from shopstream.schemas import ENVELOPE, LOG_ORDER, POSITION, TOPIC_SCHEMAS
from shopstream.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    schema = schema or TOPIC_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_topic_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a file-backed topic folder with its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


UNIQUE_POSITIONS_SETTING = "shopstream.topics.uniquePositions"


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log position.

    Copies at one position are identical, so a plain ``distinct`` over the needed
    columns (which must include the position) removes them. It plans as a hash
    aggregate with map-side partial deduplication; positions are unique keys, so
    the shuffle is never skewed.

    When the topics were cleaned once upstream (for instance written by the
    replay-deduplication job), setting ``shopstream.topics.uniquePositions`` to
    ``true`` on the session declares every position unique and skips this
    shuffle in every job.
    """
    if columns is not None:
        missing = [c for c in POSITION if c not in columns]
        df = df.select(*missing, *columns)
    if df.sparkSession.conf.get(UNIQUE_POSITIONS_SETTING, "false").lower() == "true":
        return df
    return df.distinct()


def replay_from_offsets(df: DataFrame, start: str | Mapping[int, int] | DataFrame = "earliest"
                        ) -> DataFrame:
    """Records a consumer sees when it starts from ``start``.

    ``'earliest'`` gives every distinct record. A mapping (or a DataFrame with
    ``msg_partition, start_offset``) gives the records at or after their
    partition's start; partitions missing from it start at their lowest offset.
    The start table has one row per topic partition, so it is broadcast.
    """
    if isinstance(start, str):
        if start != "earliest":
            raise ValueError("start must be 'earliest' or a partition-to-offset map")
        return distinct_records(df)
    if isinstance(start, DataFrame):
        starts = start.select("msg_partition", "start_offset")
    else:
        spark = df.sparkSession
        starts = spark.createDataFrame(
            [(int(p), int(o)) for p, o in start.items()],
            "msg_partition int, start_offset bigint")
    joined = df.join(F.broadcast(starts), "msg_partition", "left")
    return distinct_records(joined
                            .where(F.col("start_offset").isNull() | (F.col("msg_offset") >= F.col("start_offset")))
                            .select(*df.columns))


def committed_offsets_before(df: DataFrame, cut: str) -> DataFrame:
    """Per partition, the position after the last record logged before ``cut``.

    This is what a consumer that read everything up to ``cut`` would have
    committed: ``1 + max(msg_offset)`` over records with ``rowtime < cut``.
    """
    return (df.where(F.col("rowtime") < utc_instant(cut))
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("start_offset")))


def topic_summary(*topics: DataFrame) -> DataFrame:
    """Records, distinct keys, partitions, time range and offsets per topic."""
    envelopes = None
    for df in topics:
        env = df.select(*ENVELOPE)
        envelopes = env if envelopes is None else envelopes.unionByName(env)
    records = envelopes.distinct()
    return (records.groupBy(F.col("msg_topic").alias("topic"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("msg_key").alias("distinct_keys"),
                 F.count_distinct("msg_partition").alias("partitions"),
                 F.min("rowtime").alias("first_time"),
                 F.max("rowtime").alias("last_time"),
                 F.min("msg_offset").alias("min_offset"),
                 F.max("msg_offset").alias("max_offset")))


def describe(df: DataFrame) -> DataFrame:
    """A topic's declared columns as rows (name, type, nullable), like describing a stream."""
    fields = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(fields, "column string, type string, nullable boolean")


def print_records(df: DataFrame, payload: list[str]) -> DataFrame:
    """Render records as log time, key and a JSON value that keeps nulls."""
    return (distinct_records(df, ["rowtime", "msg_key", *payload])
            .select("msg_partition", "msg_offset",
                    utc_text("rowtime", "yyyy-MM-dd HH:mm:ss.SSS").alias("time_text"),
                    "msg_key",
                    to_json_keep_nulls(*payload).alias("value")))


def _after(bound: tuple) -> Column:
    """Rows strictly after ``bound`` in log order (with a plain time filter that
    reaches the scan)."""
    t, p, o = bound
    same_time = F.col("rowtime") == F.lit(t)
    same_partition = F.col("msg_partition") == F.lit(p)
    later = (F.col("rowtime") > F.lit(t)) | (same_time & (
        (F.col("msg_partition") > F.lit(p)) | (same_partition & (F.col("msg_offset") > F.lit(o)))))
    return (F.col("rowtime") >= F.lit(t)) & later


def _not_after(bound: tuple) -> Column:
    """Rows at or before ``bound`` in log order (with a plain time filter that
    reaches the scan)."""
    t, p, o = bound
    same_time = F.col("rowtime") == F.lit(t)
    same_partition = F.col("msg_partition") == F.lit(p)
    earlier = (F.col("rowtime") < F.lit(t)) | (same_time & (
        (F.col("msg_partition") < F.lit(p)) | (same_partition & (F.col("msg_offset") <= F.lit(o)))))
    return (F.col("rowtime") <= F.lit(t)) & earlier


def first_records(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct records in log-time order (a quick look at a topic).

    Deduplicating a whole topic to show a few records would shuffle all of it.
    Instead, top-``k`` passes over the raw rows (each a ``TakeOrderedAndProject``:
    every task keeps its own best rows, no shuffle) find the log position of the
    ``n``-th distinct record; copies share their position, so each pass skips past
    the positions already found. Only the rows up to that position are then
    deduplicated and returned.
    """
    found: set[tuple] = set()
    bound = None
    while len(found) < n:
        candidates = df if bound is None else df.where(_after(bound))
        top = candidates.select(*LOG_ORDER).orderBy(*LOG_ORDER).limit(n - len(found)).collect()
        if not top:
            break
        found.update(tuple(r) for r in top)
        bound = max(found)
    if not found:
        return df.limit(0)
    upto = max(found)
    return distinct_records(df.where(_not_after(upto))).orderBy(*LOG_ORDER).limit(n).select(*df.columns)


def rekey(df: DataFrame, key: str | Column) -> DataFrame:
    """Replace the record key with a field (``PARTITION BY`` / ``selectKey``)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.withColumn("msg_key", key_col.cast("string"))


def assign_partitions(df: DataFrame, partitions: int, key: str = "msg_key") -> DataFrame:
    """Topic partition of each record: a hash of its key modulo the partition count."""
    return df.withColumn("msg_partition",
                         F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int"))


def slice_numbers(df: DataFrame, slices: int) -> DataFrame:
    """Add ``_slice``: which of ``slices`` consecutive offset ranges of its partition a
    record falls in. Partition bounds come from a small per-partition aggregate, computed at once and only once."""
    found = df.groupBy("msg_partition").agg(F.min("msg_offset").alias("_lo"), F.max("msg_offset").alias("_hi"))
    bounds = df.sparkSession.createDataFrame(found.collect(), found.schema)
    joined = df.join(F.broadcast(bounds), "msg_partition")
    pos = (F.col("msg_offset") - F.col("_lo")) * F.lit(slices) / (F.col("_hi") - F.col("_lo") + F.lit(1))
    return joined.withColumn("_slice", F.floor(pos).cast("int")).drop("_lo", "_hi")


FILE_RECORDS = 1_000_000


def land_as_log(df: DataFrame, path: str, slices: int = 4, first: int = 0, last: int | None = None,
                file_records: int = FILE_RECORDS) -> None:
    """Append a topic table to a file-backed topic folder in offset order.

    The records of each partition are cut into ``slices`` consecutive offset
    ranges, and ranges ``first`` to ``last`` are appended one after the other, so
    a streaming reader with ``maxFilesPerTrigger`` sees them as successive
    micro-batches in log order. Tasks share a range out by topic partition and by
    runs of ``file_records`` offsets, so a long log gives many files.
    """
    staged = slice_numbers(df, slices)
    last = slices - 1 if last is None else last
    run_of_offsets = F.floor(F.col("msg_offset") / F.lit(file_records))
    for i in range(first, last + 1):
        (staged.where(F.col("_slice") == i).drop("_slice")
         .repartition(F.col("msg_partition"), run_of_offsets).write.mode("append").parquet(path))


def kafka_starting_offsets(topic: str, start: str | Mapping[int, int] = "earliest") -> str:
    """The ``startingOffsets`` option for a Kafka reader: ``earliest``/``latest`` or,
    for a partition-to-offset map, its JSON form (``{"topic": {"0": 23}}``)."""
    if isinstance(start, str):
        return start
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(start.items())}})


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, schema: StructType,
                     start: str | Mapping[int, int] = "earliest", stream: bool = True) -> DataFrame:
    """Read a Kafka topic whose values are JSON records into the landed-topic layout.

    The record's topic, partition, offset, key and timestamp become the envelope
    columns and the value's fields, parsed with ``schema`` (envelope fields in it
    are ignored), become the payload. Needs Spark's Kafka connector on the
    classpath; file-backed topic folders are read with :func:`read_topic_stream`.
    """
    payload = StructType([f for f in schema.fields if f.name not in ENVELOPE])
    reader = (spark.readStream if stream else spark.read).format("kafka")
    raw = (reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", kafka_starting_offsets(topic, start)).load())
    return raw.select(
        F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("rowtime"),
        F.from_json(F.col("value").cast("string"), payload).alias("_v"),
    ).select(*ENVELOPE, "_v.*")
