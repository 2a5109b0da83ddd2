"""Vector compression: each part of a vector becomes the number of the nearest entry in that part's codebook.

Components are whole numbers, and everything computed from them is exact, so codes don't depend on how rows are split
among tasks or in which order sums are taken. Products run as float64 matrix products on limbs of the
numbers, short enough that no sum leaves the range where float64 is exact, and are put together as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.workers import ship_package
from shopstream.session import table_path

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Beyond this size the squared distances of a long vector may leave 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 4096


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as float64 limbs of ``bits`` bits, lowest first; the highest carries the sign."""
    parts = []
    while np.abs(numbers).max(initial=0) >> bits:
        parts.append((numbers & ((1 << bits) - 1)).astype(float))
        numbers = numbers >> bits
    return [*parts, numbers.astype(float)]


def exact_product(a: np.ndarray, b: np.ndarray, bits: int | None = None) -> np.ndarray:
    """``a @ b`` of int64 matrices, or stacks of them, exact as long as the result fits into 64 bits."""
    # Each sum of a.shape[-1] products of limbs stays below 2**53.
    bits = bits or (52 - int(a.shape[-1]).bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            total += (left @ right).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of each part, the first among equals, and its squared distance.

    ``parts`` has the axes part, row, position; ``codebooks`` part, entry, position.
    """
    distances = (codebooks ** 2).sum(2)[:, None, :] - 2 * exact_product(parts, codebooks.transpose(0, 2, 1))
    codes = distances.argmin(2)
    return codes, np.take_along_axis(distances, codes[..., None], 2)[..., 0] + (parts ** 2).sum(2)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in blocks, each with its vectors as whole numbers in the axes part, row, position."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(first, BLOCK_ROWS)
            vectors = np.floor(block.column("vector").flatten().to_numpy().reshape(len(block), -1).astype(float) * scale)
            if np.abs(vectors).max() > LARGEST:
                raise ValueError(f"a vector's component is beyond {LARGEST // scale}, too large for exact distances")
            yield block, vectors.astype(np.int64).reshape(len(block), parts, -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int, scale: int) -> np.ndarray:
    """Codebooks after ``rounds`` of assigning all vectors and moving each entry to the floored mean of its parts.

    Tasks send sums for each entry, so a round moves a few kilobytes from each task.
    """
    codebooks = first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for _, parts in _blocks(batches, len(codebooks), scale):
            codes, _ = nearest(parts, codebooks)
            for part, chosen in enumerate(codes):
                np.add.at(sums[part], chosen, parts[part])
                counts[part] += np.bincount(chosen, minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    width = first.shape[2]
    for _ in range(rounds):
        totals = (vectors.select("vector").mapInArrow(run, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
                  .agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width))).collect())
        codebooks = codebooks.copy()
        for part, entry, count, *total in totals:
            codebooks[part, entry] = np.array(total, np.int64) // count
    return codebooks


def compress_vectors(table: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, code, error`` and ``codebooks_sha256`` of every whole vector.

    Components become ``floor(scale * x)``. Codebooks begin with the vectors of the smallest ids (equal ids: of the
    smallest vectors) and are learned from all vectors. ``code`` holds the entry of each part in two hexadecimal digits, ``error``
    the squared distance to the entries. Rows are dropped if their vector is null, has a null or non-finite component, or
    differs in length from that of the smallest id; if that length doesn't divide into ``parts``, or a component is beyond
    32768 at the usual scale, an error is raised. An empty table gives no rows. Repeated rows each give theirs.
    """
    ship_package(table)
    x = F.col(column)
    vectors = table.select("vec_id", "label", x.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    order = F.col("vec_id").asc_nulls_last(), F.col("vector")
    width = len((vectors.orderBy(*order).first() or {"vector": range(parts)})["vector"])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == width)
    smallest = [row.vector for row in vectors.orderBy(*order).limit(entries).collect()]
    first = np.floor(np.array(smallest, float).reshape(-1, width) * scale).astype(np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    codebooks = learn_codebooks(vectors, first, rounds, scale) if smallest else first
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers in _blocks(batches, parts, scale):
            codes, distances = nearest(numbers, codebooks)
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), block.column("label"), pa.array([bytes(row).hex() for row in codes.T.astype(np.uint8)]), pa.array(distances.sum(0))],
                ["vec_id", "label", "code", "error"])

    schema = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return vectors.mapInArrow(run, schema).withColumn("codebooks_sha256", F.lit(digest))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings as codes, each with its own error and that of all vectors with its label."""
    codes = compress_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
