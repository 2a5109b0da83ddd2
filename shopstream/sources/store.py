"""Tables and topics that are kept under their names for later jobs.

Rows go to a new folder first; a small numbered commit record then makes them current in one step. A write that fails
midway leaves no record, so readers go on seeing what was there before. A table's last record names its whole content. A
topic grows: each record adds one publish, whose offsets go on from the last, and names the sources that it took in, so
that publishing a source again adds nothing.

The store lies under the session's shared folder unless the setting ``shopstream.store.dir`` names another.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.operators.sequence import running_sum
from shopstream.session import shared_dir
from shopstream.sources.topics import assign_partitions

STORE_SETTING = "shopstream.store.dir"
TOPIC_COLUMNS = ["msg_topic", "msg_partition", "msg_offset", "msg_key", "rowtime", "value"]


def store_dir(spark: SparkSession) -> str:
    return spark.conf.get(STORE_SETTING, None) or os.path.join(shared_dir(spark), "shopstream", "store")


class CommitLog:
    """Numbered JSON records in a folder. Each is written under another name and renamed, and none is ever replaced."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.folder = self.hadoop.Path(os.path.join(folder, "_commits"))
        self.files = self.folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.context = self.hadoop.FileContext.getFileContext(self.files.makeQualified(self.folder).toUri(), spark._jsc.hadoopConfiguration())
        self.no_options = spark.sparkContext._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 0)

    def numbers(self) -> list[int]:
        if not self.files.exists(self.folder):
            return []
        names = [status.getPath().getName() for status in self.files.listStatus(self.folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and not name.startswith("."))

    def read(self, number: int) -> dict:
        stream = self.files.open(self.hadoop.Path(self.folder, f"{number:012d}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, number: int, record: dict) -> None:
        """Write record ``number``; an error if another writer was first."""
        written = self.hadoop.Path(self.folder, f".{uuid.uuid4().hex}")
        stream = self.files.create(written)
        stream.write(json.dumps(record).encode())
        stream.close()
        self.context.rename(self.files.makeQualified(written), self.files.makeQualified(self.hadoop.Path(self.folder, f"{number:012d}.json")), self.no_options)


def store_table(df: DataFrame, name: str, store: str | None = None) -> DataFrame:
    """Make the rows of ``df`` the content of table ``name`` and return them as stored. Earlier versions stay readable by number."""
    spark = df.sparkSession
    folder = os.path.join(store or store_dir(spark), "tables", name)
    data = f"data-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(folder, data))
    log = CommitLog(spark, folder)
    log.add(max(log.numbers(), default=0) + 1, {"data": data, "schema": df.schema.jsonValue()})
    return spark.read.schema(df.schema).parquet(os.path.join(folder, data))


def stored_table(spark: SparkSession, name: str, store: str | None = None, version: int | None = None) -> DataFrame:
    """The current rows of table ``name``, or those of an earlier ``version`` (1, 2, ...)."""
    folder = os.path.join(store or store_dir(spark), "tables", name)
    log = CommitLog(spark, folder)
    numbers = log.numbers()
    if not numbers or version not in (None, *numbers):
        raise LookupError(f"no table {name}" + (f" of version {version}" if numbers else "") + f" in {folder}")
    record = log.read(version or numbers[-1])
    return spark.read.schema(StructType.fromJson(record["schema"])).parquet(os.path.join(folder, record["data"]))


def publish(records: DataFrame, topic: str, source: str, order: list[str], bucket: Column, partitions: int = 8,
            store: str | None = None) -> None:
    """Append ``msg_key, value`` of ``records`` to topic ``topic``, except those of sources published before.

    ``source`` names the column that tells where a record comes from, such as a file's id: a source is published whole or not at
    all. A key's records share one of ``partitions`` partitions, where offsets run on without gaps in the order of ``order``. ``bucket``
    cuts that order into pieces, each small enough for one task, and may not fall along it.
    """
    spark = records.sparkSession
    folder = os.path.join(store or store_dir(spark), "topics", topic)
    log = CommitLog(spark, folder)
    numbers = log.numbers()
    if numbers:
        last = log.read(numbers[-1])
        if last["partitions"] != partitions:
            raise ValueError(f"topic {topic} has {last['partitions']} partitions, not {partitions}")
        published = spark.read.parquet(*[os.path.join(folder, log.read(number)["data"]) for number in numbers]).select(F.col("source").alias("_published"))
        records = records.join(published.distinct(), F.col(source) == F.col("_published"), "left_anti")
    starts = {int(partition): offset for partition, offset in (last["next"] if numbers else {}).items()}
    start = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("msg_partition")), F.lit(0)) if starts else F.lit(0)
    numbered = running_sum(assign_partitions(records, partitions), ["msg_partition"], order, None, "_n", bucket=bucket)
    data = f"data-{uuid.uuid4().hex}"
    numbered.select(F.lit(topic).alias("msg_topic"), "msg_partition", (start + F.col("_n") - 1).cast("long").alias("msg_offset"), "msg_key",
                    F.current_timestamp().alias("rowtime"), "value", F.col(source).alias("source")).write.parquet(os.path.join(folder, data))
    ends = spark.read.parquet(os.path.join(folder, data)).groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    if ends:
        log.add(max(numbers, default=0) + 1, {"data": data, "partitions": partitions, "next": starts | dict(map(tuple, ends))})


def stored_topic(spark: SparkSession, topic: str, store: str | None = None) -> DataFrame:
    """All published records of topic ``topic``."""
    folder = os.path.join(store or store_dir(spark), "topics", topic)
    log = CommitLog(spark, folder)
    folders = [os.path.join(folder, log.read(number)["data"]) for number in log.numbers()]
    if not folders:
        return spark.createDataFrame([], "msg_topic string, msg_partition int, msg_offset long, msg_key string, rowtime timestamp, value string")
    return spark.read.parquet(*folders).select(*TOPIC_COLUMNS)
