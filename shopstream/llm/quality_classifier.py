"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed document statistics. Its
covariance is shrunk towards its diagonal, so that few or alike documents still give a usable one.
A document's score is the difference of the two log-densities, each from the Mahalanobis distance by a
Cholesky factor computed once, taken to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import text_arrays as ta
from shopstream.llm.components import stored
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

SHRINKAGE = 0.1
THRESHOLD = 0.7
# Byte classes whose shares count: capitals, digits, sentence marks, symbols, white space, beyond ASCII.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#*$%&|<>{}=_^~\\[]/@+`", b" \t\n\v\f\r", bytes(range(128, 256)))
N_STATISTICS = len(CLASSES) + 6


def _logit(share: np.ndarray) -> np.ndarray:
    return np.log((share + 0.002) / (1.002 - share))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text: shares as log-odds, sizes as logarithms."""
    kinds = np.full(256, len(CLASSES), np.uint8)
    for i, members in enumerate(CLASSES):
        kinds[list(members)] = i
    result = np.zeros((len(column), N_STATISTICS))
    for block in ta.blocks(column):
        starts, ends, bounds = ta.words(block)
        size, n_words = np.diff(block.offsets), np.diff(bounds)
        text = np.repeat(np.arange(len(block)), size)
        n_kinds = len(CLASSES) + 1
        shares = np.bincount(text * n_kinds + kinds[block.data], minlength=len(block) * n_kinds).reshape(-1, n_kinds)[:, :-1] / np.maximum(size, 1)[:, None]
        owner, words = np.repeat(np.arange(len(block)), n_words), np.maximum(n_words, 1)
        hashes = ta.word_hashes(block, starts, ends)
        order = np.lexsort((hashes, owner))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=len(block))
        repeated = np.zeros(len(owner), bool)
        repeated[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        length = np.bincount(owner, ends - starts, len(block)) / words
        spread = np.sqrt(np.maximum(np.bincount(owner, (ends - starts) ** 2.0, len(block)) / words - length ** 2, 0))
        marked = np.bincount(owner, np.isin(block.data[ends - 1], np.frombuffer(CLASSES[3] + b"!", np.uint8)), len(block)) / words
        rows = [_logit(shares), np.log1p(n_words), np.log(distinct + 1) / np.log(n_words + 2), np.log1p(length), np.log1p(spread),
                _logit(np.bincount(owner, repeated, len(block)) / words), _logit(marked)]
        result[block.first: block.first + len(block)] = np.concatenate([row.reshape(len(block), -1) for row in rows], 1)
    return result


class Discriminant:
    """Two normal distributions with shrunk covariances, compared by log-density."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> None:
        """From each class's number of rows, sum of rows and sum of their outer products."""
        self.means, self.factors, self.constants = [], [], []
        for count, total, product in zip(counts, sums, products):
            mean = total / count
            covariance = product / count - np.outer(mean, mean)
            covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-3 * np.eye(len(mean))
            factor = np.linalg.cholesky(covariance)
            self.means.append(mean)
            self.factors.append(np.linalg.inv(factor))
            self.constants.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the second class."""
        first, second = (constant - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(1)
                         for mean, factor, constant in zip(self.means, self.factors, self.constants))
        return 1 / (1 + np.exp(np.clip(first - second, -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("statistics").to_pylist()), np.float64).reshape(-1, N_STATISTICS)
        labels = batch.column("quality").to_numpy()
        for label in np.unique(labels):
            own = rows[labels == label]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(label)]), pa.array([len(own)]), pa.array([np.concatenate([own.sum(0), (own.T @ own).ravel()]).tolist()])],
                ["quality", "n", "moments"])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Learns from all labelled documents that aren't held out: those whose id as text has a CRC-32 that leaves 2
    when divided by 4. Scores depend on the text alone; an empty or null text gets one as well. Without
    documents of both labels every score is the share of label 1, or 0.5 if there are none. A document with several
    labels counts for each; a null label doesn't count.
    """
    ship_package(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in statistics(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "statistics"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = stored(texts.mapInArrow(run, texts.select("doc_id").schema.add("statistics", "binary"))
                  .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))))
    known = rows.where("not held_out").join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int")), "doc_id")
    # A row of sums for each batch and label, added up here: at most two rows reach this process.
    sums = (known.select("statistics", "quality").mapInArrow(_moments, "quality long, n long, moments array<double>")
            .select("quality", "n", F.posexplode("moments")).groupBy("quality", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
            .groupBy("quality").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "total")))["total"].alias("moments"))
            .orderBy("quality").collect())
    if len(sums) == 2:
        moments = np.array([row.moments for row in sums])
        model = Discriminant(np.array([row.n for row in sums], float), moments[:, :N_STATISTICS],
                             moments[:, N_STATISTICS:].reshape(2, N_STATISTICS, N_STATISTICS))
    else:
        model = float(sums[0].quality) if sums else 0.5

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("statistics").to_pylist()), np.float64).reshape(-1, N_STATISTICS)
            scores = model.scores(rows) if isinstance(model, Discriminant) else np.full(len(rows), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)], ["doc_id", "held_out", "score"])

    scored = rows.select("doc_id", "held_out", "statistics").mapInArrow(judge, rows.select("doc_id", "held_out").schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the quality labels."""
    return score_quality(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "labels")))
