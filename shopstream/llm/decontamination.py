"""Finding and cutting benchmark items that documents quote, word for word or edited.

Texts are compared as words (runs of letters and digits, A-Z taken as a-z) under the edit
distance. The CGK embedding turns edit distance into Hamming distance: a pointer walks over the
words, and at each step a random bit that depends on the step and the word says whether it moves
on; the words under the pointer are the embedding. Two texts that differ by a few edits mostly
fall back into step, so their embeddings agree in most places.

Bit-sampling LSH compares a few sampled places of the embedding. A walk starts at every word of
every document, and at every word of every benchmark item from which it stays inside the item, so
an edited item is found through any stretch that was left alone. Several repetitions, each with its own
random bits and places, reach the recall aimed at. Short items have the fewest such stretches, so the
number of repetitions is measured on items cut to the least length of their class. Every candidate is
then checked by exact edit distance against an item-sized window.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import text_arrays as ta
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

EDITS = 0.2
RECALL = 0.95
SAMPLED = 8
# For items of at least so many words: steps of a walk, and the fewest words that it must pass, as
# common phrases fill shorter ones. Shorter items are not matched.
WALKS = {5: (5, 2), 10: (7, 3), 15: (9, 4)}
# Edited items on which the number of repetitions is measured, and the most repetitions.
TRIALS, MOST_REPETITIONS = 1000, 30
# Items are sent to every executor in tables of at most this many, about 50 MB each.
ITEMS_AT_ONCE = 20_000
SEED = 20_240_607


@dataclass
class Table:
    """The embeddings of one length class of items: sampled hash, item and word where the walk began."""

    steps: int
    keys: list[np.ndarray]
    places: list[np.ndarray]
    filters: list[np.ndarray]


def _sampled(words: np.ndarray, steps: int, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled places of the walk that starts at each word, as one hash, and the walk's last word."""
    random = np.random.default_rng([SEED, steps, repetition])
    # The last step is always sampled: walks that got far tell most.
    places = {steps - 1, *random.choice(steps - 1, min(SAMPLED, steps) - 1, replace=False).tolist()}
    seed = random.integers(1 << 63, dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(steps, np.uint64)])
    moves = ta.mix(padded ^ seed)
    at = np.arange(len(words), dtype=np.int32)
    key = np.full(len(words), seed)
    for step in range(steps):
        if step in places:
            key = (key ^ padded[at]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        if step < steps - 1:
            at += ((moves >> np.uint64(step)) & np.uint64(1)).astype(np.int8)[at]
    return key, at


def _item_walks(words: np.ndarray, steps: int, passed: int, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the walks that stay inside an item and pass at least ``passed`` words."""
    keys, last = _sampled(words, steps, repetition)
    starts = np.flatnonzero((last < len(words)) & (last - np.arange(len(words)) >= passed - 1))
    return keys[starts], starts


def _hashes(texts: pa.Array) -> Iterator[tuple[ta.Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for block in ta.blocks(texts):
        starts, ends, bounds = ta.words(block, ta.ALPHANUMERIC)
        yield block, starts, ends, bounds, ta.word_hashes(block, starts, ends, fold_case=True)


def allowed(n_words: int, edits: float = EDITS) -> int:
    """The most edits with which an item of so many words still counts as quoted."""
    return int(edits * n_words)


def _edited(words: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    out = words.tolist()
    for kind in random.integers(3, size=count):
        at = int(random.integers(len(out)))
        out[at:at + (kind != 0)] = [] if kind == 1 else [int(random.integers(1 << 63))]
    return np.array(out, np.uint64)


def _repetitions(items: list[np.ndarray], shortest: int, steps: int, passed: int, edits: float, recall: float) -> int:
    """How many repetitions find ``recall`` of the items, cut to ``shortest`` words, after as many edits as are allowed."""
    random = np.random.default_rng(SEED)
    whole = [items[i % len(items)][:shortest] for i in range(TRIALS)]
    # Rounded up: no longer item of the class may have a greater share of its words edited.
    missed = [(words, _edited(words, math.ceil(edits * shortest), random)) for words in whole]
    for repetition in range(MOST_REPETITIONS):
        missed = [(words, changed) for words, changed in missed if not np.isin(
            _item_walks(words, steps, passed, repetition)[0], _sampled(changed, steps, repetition)[0]).any()]
        if repetition and len(missed) <= (1 - recall) * TRIALS:
            return repetition + 1
    warnings.warn(f"{MOST_REPETITIONS} repetitions find {1 - len(missed) / TRIALS:.1%} of edited items of {shortest} words, not {recall:.1%}")
    return MOST_REPETITIONS


def _tables(items: list[np.ndarray], edits: float, recall: float) -> list[Table]:
    tables = []
    for (low, (steps, passed)), high in zip(WALKS.items(), (*list(WALKS)[1:], 1 << 62)):
        chosen = [i for i, words in enumerate(items) if low <= len(words) < high]
        if not chosen:
            continue
        table = Table(steps, [], [], [])
        for repetition in range(_repetitions([items[i] for i in chosen], low, steps, passed, edits, recall)):
            walks = [_item_walks(items[i], steps, passed, repetition) for i in chosen]
            places = np.concatenate([np.stack([np.full(len(starts), i), starts], 1) for i, (_, starts) in zip(chosen, walks)])
            keys = np.concatenate([keys for keys, _ in walks])
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << 20, bool)
            present[keys >> np.uint64(44)] = True
            table.keys.append(keys[order])
            table.places.append(places[order])
            table.filters.append(present)
        tables.append(table)
    return tables


def _candidates(words: np.ndarray, bounds: np.ndarray, tables: list[Table]) -> np.ndarray:
    """Rows ``item, text, first word``: where an item may begin, by any repetition.

    The text is the one that holds the whole walk. An item whose first words are missing may begin before it.
    """
    rows = [np.zeros((0, 3), np.int64)]
    for table in tables:
        for repetition, (keys, places, present) in enumerate(zip(table.keys, table.places, table.filters)):
            sampled, last = _sampled(words, table.steps, repetition)
            at = np.flatnonzero(present[sampled >> np.uint64(44)])
            at = at[last[at] < bounds[np.searchsorted(bounds, at, "right")]]
            low, high = np.searchsorted(keys, sampled[at]), np.searchsorted(keys, sampled[at], "right")
            count = high - low
            at = np.repeat(at, count)
            hit = places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))]
            rows.append(np.stack([hit[:, 0], np.searchsorted(bounds, at, "right") - 1, at - hit[:, 1]], 1))
    return np.unique(np.concatenate(rows), axis=0)


def best_match(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """The stretch of ``text`` nearest to ``item``: edit distance, first word and end (exclusive).

    Myers' bit-parallel algorithm, with one bit for each word of the item.
    """
    def ends(pattern: list[int], text: list[int]) -> list[int]:
        masks: dict[int, int] = {}
        for i, word in enumerate(pattern):
            masks[word] = masks.get(word, 0) | 1 << i
        every, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
        plus, minus, distance, out = every, 0, len(pattern), []
        for word in text:
            same = masks.get(word, 0)
            across = (((same & plus) + plus) ^ plus) | same | minus
            up, down = minus | ~(across | plus) & every, plus & across
            distance += bool(up & top) - bool(down & top)
            up, down = up << 1, down << 1
            plus, minus = (down | ~((same | minus) | up)) & every, up & (same | minus) & every
            out.append(distance)
        return out

    forward = ends(item, text)
    distance = min(forward)
    end = forward.index(distance) + 1
    backward = ends(item[::-1], text[:end][::-1])
    return distance, end - 1 - backward.index(min(backward)), end


def _item_tables(benchmark: DataFrame, edits: float, recall: float) -> Iterator[Broadcast]:
    """Item ids, their words and their embeddings, broadcast in tables of bounded size."""
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    while group := list(islice(rows, ITEMS_AT_ONCE)):
        items = [words[bounds[i]:bounds[i + 1]] for block, _, _, bounds, words in _hashes(pa.array([row[1] for row in group]))
                 for i in range(len(block))]
        if tables := _tables(items, edits, recall):
            yield context.broadcast(([row[0] for row in group], items, tables))


def _matches(texts: pa.Array, items: list[np.ndarray], tables: list[Table], edits: float) -> Iterator[tuple]:
    """``row, item, distance, first byte, end byte`` of every quotation, each place once."""
    lists: dict[int, list[int]] = {}
    for block, starts, ends, bounds, words in _hashes(texts):
        done: dict[tuple[int, int], int] = {}
        for item, row, begin in _candidates(words, bounds, tables).tolist():
            slack = allowed(len(items[item]), edits)
            low, high = max(begin - slack, bounds[row], done.get((row, item), 0)), min(begin + len(items[item]) + slack, bounds[row + 1])
            if high - low < len(items[item]) - slack:
                continue
            pattern = lists.setdefault(item, items[item].tolist())
            distance, first, end = best_match(pattern, words[low:high].tolist())
            if distance <= slack:
                done[row, item] = low + end
                yield (block.first + row, item, distance,
                       int(starts[low + first] - block.offsets[row]), int(ends[low + end - 1] - block.offsets[row]))


FOUND = "array<struct<item: long, distance: int, start: int, end: int>>"
_FOUND = pa.list_(pa.struct([("item", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _with_quotations(docs: DataFrame, benchmark: DataFrame, edits: float, recall: float) -> DataFrame:
    """``text, others, found``: the documents, their other columns packed, with the places where they quote items.

    All tables of items are probed in one pass over the documents, each by a worker of its own, and on the whole texts.
    """
    ship_package(docs)
    rows = docs.select(F.col("text").cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("others"),
                       F.array().cast(FOUND).alias("found"))
    schema = rows.schema
    for shared in _item_tables(benchmark, edits, recall):
        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, items, tables = shared.value
            for batch in batches:
                found: dict[int, list] = {}
                for row, item, distance, start, end in _matches(batch.column("text"), items, tables, edits):
                    found.setdefault(row, []).append({"item": ids[item], "distance": distance, "start": start, "end": end})
                if found:
                    listed = batch.column("found").to_pylist()
                    for row, places in found.items():
                        listed[row] = listed[row] + places
                    batch = batch.set_column(batch.schema.get_field_index("found"), "found", pa.array(listed, _FOUND))
                yield batch

        rows = rows.mapInArrow(run, schema)
    return rows


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = RECALL) -> DataFrame:
    """Every place where a document quotes a benchmark item with at most ``edits`` edits a word.

    One row each: ``doc_id, item_id, distance`` (edited words), ``start`` and ``end`` (bytes of the
    UTF-8 text) and ``passage``. Capital A-Z, punctuation and spacing make no difference. Items of
    fewer than five words, or null, are never matched: single phrases prove nothing. A null
    text quotes nothing. Repeated documents each give their rows; equal items give a row each.
    """
    found = _with_quotations(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark, edits, recall)
    passage = F.substring(F.col("text").cast("binary"), F.col("place.start") + 1, F.col("place.end") - F.col("place.start")).cast("string")
    return found.select("text", "others", F.explode("found").alias("place")).select(
        "others.doc_id", F.col("place.item").alias("item_id"), "place.distance", "place.start", "place.end", passage.alias("passage"))


def remove_benchmark_items(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = RECALL) -> DataFrame:
    """The documents, all rows and columns, with every quoted benchmark item cut out of ``text``.

    What counts as quoted is said at ``benchmark_matches``. All items are looked for in the whole text before any is
    cut. Other texts stay as they are, nulls included.
    """
    rows = _with_quotations(docs, benchmark, edits, recall)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch.column("text"), batch.column("found")
            quoting = np.flatnonzero(pc.list_value_length(places).to_numpy(zero_copy_only=False))
            if len(quoting):
                texts = texts.to_pylist()
                for row in quoting.tolist():
                    data, kept, at = texts[row].encode(), [], 0
                    for start, end in sorted((place["start"], place["end"]) for place in places[row].as_py()):
                        kept.append(data[at:start])
                        at = max(at, end)
                    texts[row] = b"".join([*kept, data[at:]]).decode()
                texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([texts, batch.column("others")], ["text", "others"])

    return rows.mapInArrow(cut, rows.select("text", "others").schema).select(
        *["text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def quoted_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every quotation of a benchmark item in the documents, up to one edit in five words."""
    return benchmark_matches(spark.read.parquet(table_path(sf_dir, "documents")),
                             spark.read.parquet(table_path(sf_dir, "benchmark")))
