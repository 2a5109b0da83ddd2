"""Removal of passages that earlier documents already hold.

A window is a run of ``window`` consecutive words of one document. Every window gets a
Rabin-Karp hash; Spark groups the hashes and finds those that also start in a document
with a smaller id. The windows so found merge into maximal intervals, which are cut out.

Hashes of all windows would shuffle about as much data as ten times the words. Most windows
occur once, so a cheaper question comes first: each window names its smallest inner phrase
of ``PHRASE`` words (by hash). Equal windows name equal phrases, so a window whose phrase
occurs in no other document can't repeat and is never shuffled. Neighbouring windows mostly
name the same phrase, which leaves about one row for five words.

A phrase or window that very many documents share is combined within each Arrow batch
before the shuffle, so it gives one row for each batch, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm import text_arrays as ta
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

WINDOW = 13
PHRASE = 5

_FOUND = "key long, doc_id long, state byte"
# What a batch knows of a (key, document) row: nothing yet; repeated, but other batches must meet it; repeated.
_OPEN, _SURE, _APART = 0, 1, 2


def _least_phrases(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of a phrase inside it."""
    size = min(PHRASE, window)
    phrases = ta.rolling_hash(hashes, np.arange(len(hashes) - size + 1), np.arange(size, len(hashes) + 1))
    reach, least = 1, phrases
    while reach * 2 <= window - size + 1:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = window - size + 1 - reach
    return np.minimum(least[starts], least[starts + rest])


def _combined(keys: np.ndarray, docs: np.ndarray, any_other: bool) -> pa.RecordBatch:
    """One row for each (key, document) of a batch, with what the batch itself settles.

    Only a key's smallest document must meet the rows of other batches.
    """
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[fresh], docs[fresh]
    state = np.full(len(keys), _OPEN, np.int8)
    state[1:][keys[1:] == keys[:-1]] = _APART
    if any_other:
        state[:-1][(state[:-1] == _OPEN) & (state[1:] == _APART)] = _SURE
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs), pa.array(state)], ["key", "doc_id", "state"])


def _hashed(column: pa.Array, window: int) -> Iterator[tuple]:
    for block in ta.blocks(column):
        starts, ends, bounds = ta.words(block)
        first, text = ta.windows(bounds, window)
        if len(first):
            hashes = ta.word_hashes(block, starts, ends)
            yield block, first, text, hashes, _least_phrases(hashes, first, window)


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for block, _, text, _, least in _hashed(batch.column("text"), window):
                change = np.ones(len(text), bool)
                change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                keys.append(least[change])
                docs.append(ids[block.first + text[change]])
            yield _combined(np.concatenate(keys), np.concatenate(docs), any_other=True)
    return run


def _listed(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and each row's offsets into them."""
    column = batch.column(name)
    offsets = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), offsets.astype(np.int64)


def _among(values: np.ndarray, text: np.ndarray, keys: np.ndarray, offsets: np.ndarray, block: ta.Block) -> np.ndarray:
    """Whether each value is among the keys listed for its own text."""
    low, high = offsets[block.first], offsets[block.first + len(block)]
    owner = np.repeat(np.arange(len(block)), np.diff(offsets[block.first: block.first + len(block) + 1]))
    found = np.zeros(len(values), bool)
    listed = np.diff(offsets[block.first: block.first + len(block) + 1])[text] > 0
    tag = ta.mix(np.arange(1, len(block) + 1, dtype=np.uint64))
    found[listed] = np.isin(values[listed] ^ tag[text[listed]], keys[low:high] ^ tag[owner])
    return found


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("keys")))
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            phrases, offsets = _listed(batch, "keys")
            keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for block, first, text, hashes, least in _hashed(batch.column("text"), window):
                shared = _among(least, text, phrases, offsets, block)
                keys.append(ta.rolling_hash(hashes, first[shared], first[shared] + window))
                docs.append(ids[block.first + text[shared]])
            yield _combined(np.concatenate(keys), np.concatenate(docs), any_other=False)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, offsets = _listed(batch, "keys")
            kept, counts, removed = [], [], []
            for block in ta.blocks(batch.column("text")):
                starts, ends, bounds = ta.words(block)
                first, text = ta.windows(bounds, window)
                change = np.zeros(len(starts) + 1, np.int64)
                if len(first) and offsets[block.first + len(block)] > offsets[block.first]:
                    hashes = ta.rolling_hash(ta.word_hashes(block, starts, ends), first, first + window)
                    again = first[_among(hashes, text, found, offsets, block)]
                    np.add.at(change, again, 1)
                    np.add.at(change, again + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                counts += np.diff(bounds).tolist()
                removed += (total[bounds[1:]] - total[bounds[:-1]]).tolist()
                data = block.data.tobytes()
                for i in range(len(block)):
                    low, high = bounds[i], bounds[i + 1]
                    if total[high] == total[low]:
                        kept.append(data[block.offsets[i]: block.offsets[i + 1]])
                        continue
                    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[low:high], [True]]).astype(np.int8)))
                    kept.append(b"\n".join(data[starts[low + a]: ends[low + b - 1]] for a, b in edges.reshape(-1, 2)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in ("text", "keys")),
                 pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                [*(c for c in batch.schema.names if c not in ("text", "keys")), "text", "n_words", "n_removed"])
    return run


def _per_document(rows: DataFrame, repeated: Callable[[Column, Column], Column]) -> DataFrame:
    """The keys of each document that are repeated, by ``repeated(first document, last document)``."""
    # Rows that need not meet others are dealt by document as well, so that a key of very many
    # documents spreads. The same exclusive-or gives the key back, so only one number is shuffled.
    spread = lambda value: F.when(F.col("state") == _APART, value.bitwiseXOR(F.xxhash64("doc_id"))).otherwise(value)
    alike = Window.partitionBy("place")
    return (rows.select(spread(F.col("key")).alias("place"), "doc_id", "state")
            .select("place", "doc_id", "state", F.min("doc_id").over(alike).alias("first"), F.max("doc_id").over(alike).alias("last"))
            .where((F.col("state") != _OPEN) | repeated(F.col("first"), F.col("last")))
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(spread(F.col("place"))).alias("keys")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word covered by a window whose words also start in a document with a smaller id.

    Returns the input's columns, ``text`` without the removed words, and ``n_words`` and
    ``n_removed`` (input columns of these two names are replaced, all others kept). Windows are judged on the input, not on
    what is left of it. A text without removals stays as it is; elsewhere what is left keeps its own
    spacing and the gaps become line feeds. A null text has no words and becomes empty. Rows with
    equal ids never shorten one another; a row with a null id stays whole and shortens none.
    Texts of fewer than ``window`` words stay whole.
    """
    ship_package(docs)
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    # Packed, no input column clashes with those added here.
    others = F.struct(F.lit(0).alias("_"), *[c for c in columns if c not in ("doc_id", "text")]).alias("others")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), others)
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    phrases = _per_document(known.mapInArrow(_phrases(window), _FOUND), lambda first, last: first < last)
    # Both joins read the same shuffled texts, which are written once: same columns, same kind of join.
    with_keys = lambda keys: docs.join(keys, docs["doc_id"] == F.col("_doc"), "left").drop("_doc")
    candidates = with_keys(phrases).mapInArrow(_windows(window), _FOUND)
    found = _per_document(candidates, lambda first, last: first < F.col("doc_id"))
    schema = docs.select(*(c for c in docs.columns if c != "text"), "text").schema.add("n_words", "long").add("n_removed", "long")
    return with_keys(found).mapInArrow(_cut(window), schema).select(
        *[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns], "n_words", "n_removed")


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is left once repeated passages of 13 words or more are cut.

    One row per document: ``doc_id, n_words, n_removed`` and ``kept_sha256``, the digest of the kept
    words joined by single spaces.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    kept = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
