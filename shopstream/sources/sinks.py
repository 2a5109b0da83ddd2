"""Writing results: tables, append-only topic folders and search documents.

Writers refuse an existing path unless told otherwise. Jobs keep their results as named
tables (:mod:`shopstream.sources.store`) or write into folders that are new for their run, or owned by one
micro-batch id of the run, so a retried batch replaces only its own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.store import store_table


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
                ) -> None:
    """Write a Parquet table; an existing path is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name``, replacing its rows, and return them; later jobs find it with ``stored_table``."""
    return store_table(df, name)


def bulk_index_lines(docs: DataFrame, index_col: str = "index_name", id_col: str = "doc_id",
                     doc_col: str = "doc") -> DataFrame:
    """Bulk-API text for search documents: an ``index`` action line, then the document line.

    The document id is explicit, so indexing the same lines again replaces the
    documents instead of duplicating them.
    """
    action = F.to_json(F.struct(F.struct(F.col(index_col).alias("_index"),
                                         F.col(id_col).alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col(doc_col)).alias("value"))


#: Spark's text option "zstd" needs Hadoop's native library; this codec comes with Spark. Level 9 finds repeats up to 4 MB back.
ZSTANDARD = {"compression": "org.apache.parquet.hadoop.codec.ZstandardCodec", "parquet.compression.codec.zstd.level": "9"}


def write_bulk_index(docs: DataFrame, path: str, mode: str = "errorifexists", compress: bool = False) -> None:
    """Write documents as newline-delimited bulk index files; ``compress`` makes them Zstandard files (``.zstd``).

    Spark reads those as text with the option ``io.compression.codecs`` set to the codec's class.
    """
    bulk_index_lines(docs).write.mode(mode).options(**ZSTANDARD if compress else {}).text(path)
