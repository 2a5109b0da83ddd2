"""File and database sources: JSON array exports, Avro files and JDBC range reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's Avro data source: the short name works when the module is registered;
# otherwise its file-format class name selects the same source.
AVRO_FORMATS = ["avro", "org.apache.spark.sql.avro.AvroFileFormat"]


def json_array_items(files: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """The items of JSON array files, each judged by itself: ``keep``, ``item_no`` from 1 and ``item``, a variant.

    A body that isn't exactly one valid JSON array, such as one cut off or with text after the array, gives one row
    with ``item_no`` 0 and a null item. So does an object that repeats a name, unless the session sets
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    # The parser stops at the end of the first value. Closed in an array with a mark that the body can't
    # hold, its own digest, the body has to be the whole first element for the mark to be the second.
    mark = F.md5(F.col(body).cast("binary"))
    closed = files.select(*keep, mark.alias("_mark"), F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), mark, F.lit('"]'))).alias("_parsed"))
    whole = F.try_variant_get("_parsed", "$[1]", "string") == F.col("_mark")
    items = closed.select(*keep, F.when(whole, F.try_variant_get("_parsed", "$[0]", "array<variant>")).alias("_items"))
    rows = items.select(*keep, F.col("_items").isNull().alias("_damaged"), F.posexplode_outer("_items").alias("_at", "item"))
    return rows.where("_damaged or _at is not null").select(*keep, F.coalesce(F.col("_at") + 1, F.lit(0)).cast("long").alias("item_no"), "item")


def _with_avro(action):
    """Run ``action(format_name)`` with the first Avro format name Spark can resolve."""
    for fmt in AVRO_FORMATS:
        try:
            return action(fmt)
        except Exception as exc:
            if "Failed to find data source" in str(exc) or "DATA_SOURCE_NOT_FOUND" in str(exc):
                continue
            raise
    raise RuntimeError("no Avro data source on the classpath")


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Avro files to ``path``; an existing path is an error unless ``mode`` says otherwise."""
    _with_avro(lambda fmt: df.write.mode(mode).format(fmt).save(path))


def read_avro(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Avro files with a declared schema (names, types and nesting as declared)."""
    return _with_avro(lambda fmt: spark.read.format(fmt).schema(schema).load(path))


def read_avro_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Avro files as a stream with a declared schema."""
    def load(fmt: str) -> DataFrame:
        reader = spark.readStream.format(fmt).schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(path)
    return _with_avro(load)


def key_bounds(keys: DataFrame, column: str, ranges: int, sampled: int = 10_000) -> list:
    """Bounds that cut the keys into up to ``ranges`` ranges of about equal size, whatever their type and spread.

    They are quantiles of about ``sampled`` keys, chosen by hash. Few or equal keys give fewer ranges.
    """
    keys = keys.select(F.col(column).alias("key")).where("key is not null")
    share = min(1.0, sampled / max(keys.count(), 1))
    drawn = keys.where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < int((1 << 40) * share)).distinct().orderBy("key")
    values = [row.key for row in drawn.collect()]
    return sorted({values[len(values) * i // ranges] for i in range(1, ranges)} - set(values[:1])) if values else []


def read_key_ranges(table: DataFrame, column: str, bounds: list) -> DataFrame:
    """The table's rows, each once, read range by range; null keys belong to the first."""
    key = F.col(column)
    if not bounds:
        return table
    ranges = [key.isNull() | (key < F.lit(bounds[0])),
              *((key >= F.lit(low)) & (key < F.lit(high)) for low, high in zip(bounds, bounds[1:])), key >= F.lit(bounds[-1])]
    return reduce(DataFrame.unionByName, [table.where(condition) for condition in ranges])


def range_predicates(column: str, bounds: list) -> list[str]:
    """The ranges between ``bounds`` as SQL conditions, each key under exactly one; null keys belong to the first."""
    def literal(value) -> str:
        return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    if not bounds:
        return ["1 = 1"]
    return [f"({column} < {literal(bounds[0])} OR {column} IS NULL)",
            *(f"{column} >= {literal(low)} AND {column} < {literal(high)}" for low, high in zip(bounds, bounds[1:])),
            f"{column} >= {literal(bounds[-1])}"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, bounds: list,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel, one query for each range of a key between ``bounds``."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, bounds), properties=properties or {})
