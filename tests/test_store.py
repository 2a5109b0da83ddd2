"""Named tables and topics: what a reader finds after writes that replace, grow or fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.sources import store


def _failing(spark):
    """Rows whose third partition fails while it is written."""
    return spark.range(0, 30, 1, 3).withColumn("text", F.when(F.col("id") > 25, F.raise_error(F.lit("made to fail"))).otherwise("x"))


def test_tables_are_replaced_in_one_step_and_keep_their_versions(spark, tables_dir):
    with pytest.raises(LookupError):
        store.stored_table(spark, "counts", tables_dir)
    first = store.store_table(spark.range(5).withColumn("text", F.lit("a")), "counts", tables_dir)
    with pytest.raises(Exception, match="made to fail"):
        store.store_table(_failing(spark), "counts", tables_dir)
    assert store.stored_table(spark, "counts", tables_dir).count() == 5
    store.store_table(store.stored_table(spark, "counts", tables_dir).where("id < 2"), "counts", tables_dir)
    assert store.stored_table(spark, "counts", tables_dir).count() == 2
    assert store.stored_table(spark, "counts", tables_dir, version=1).count() == first.count() == 5
    with pytest.raises(LookupError, match="version 9"):
        store.stored_table(spark, "counts", tables_dir, version=9)


def test_a_version_is_committed_by_one_writer_only(spark, tables_dir):
    log = store.CommitLog(spark, tables_dir)
    log.add(1, {"n": 1})
    with pytest.raises(Exception, match="exists"):
        log.add(1, {"n": 2})
    assert log.numbers() == [1] and log.read(1) == {"n": 1}


def test_a_failed_publish_leaves_nothing_and_offsets_run_on(spark, tables_dir):
    def records(first: int, last: int):
        rows = spark.range(first, last).select(F.concat(F.lit("k"), F.col("id") % 5).alias("msg_key"), F.col("id").cast("string").alias("value"), "id",
                                               F.floor(F.col("id") / 10).alias("file"))
        return rows

    def publish(df) -> None:
        store.publish(df, "t", "file", ["id"], F.col("file"), 2, tables_dir)

    assert store.stored_topic(spark, "t", tables_dir).count() == 0
    publish(records(0, 40))
    with pytest.raises(Exception, match="made to fail"):
        publish(records(40, 60).withColumn("value", F.when(F.col("id") == 55, F.raise_error(F.lit("made to fail"))).otherwise("x")))
    publish(records(20, 60))
    rows = store.stored_topic(spark, "t", tables_dir).orderBy("msg_partition", "msg_offset").collect()
    assert sorted(int(r.value) for r in rows) == list(range(60))
    for partition in range(2):
        part = [r for r in rows if r.msg_partition == partition]
        assert [r.msg_offset for r in part] == list(range(len(part)))
        assert [int(r.value) for r in part] == sorted(int(r.value) for r in part)
    with pytest.raises(ValueError, match="2 partitions"):
        store.publish(records(60, 70), "t", "file", ["id"], F.col("file"), 3, tables_dir)
