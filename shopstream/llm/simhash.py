"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Fingerprints are compared exactly: numpy exclusive-or and bit counts over tiles of
fingerprints sorted by population count, skipping pairs of tiles whose population counts
differ by more than the radius.

Which fingerprints meet is decided without loss: two fingerprints that differ in at most
``radius`` bits agree in at least one of ``radius + 1`` bands of bits, so only those that agree
in a band are compared. A band value that many fingerprints hold is split into parts, and each
pair of parts is compared by itself. Exact copies count as one fingerprint throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import text_arrays as ta
from shopstream.llm.components import connected_components, stored
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 1024
PART = 8192


def _spaced(block: ta.Block) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The block's words in lower case (A-Z only) with one space after each, and their positions."""
    starts, ends, bounds = ta.words(block)
    keep = ta.NOT_SPACE[block.data]
    size = ends - starts
    place = np.cumsum(size + 1) - size - 1
    out = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    spot = np.ones(len(out), bool)
    spot[place + size] = False
    out[spot] = ta.LOWER[block.data[keep]]
    return out.tobytes(), place, place + size, bounds


def fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of each text: the majority of its shingles' XXH64 bits."""
    result = np.zeros(len(column), np.uint64)
    for block in ta.blocks(column):
        data, starts, ends, bounds = _spaced(block)
        n_words = np.diff(bounds)
        first, text = ta.windows(bounds, shingle)
        last = first + shingle - 1
        short = np.flatnonzero((n_words > 0) & (n_words < shingle))
        first, last = np.concatenate([first, bounds[short]]), np.concatenate([last, bounds[short + 1] - 1])
        text = np.concatenate([text, short])
        if not len(text):
            continue
        order = np.argsort(text, kind="stable")
        first, last, text = first[order], last[order], text[order]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(data[s:e], SEED) for s, e in zip(starts[first].tolist(), ends[last].tolist())),
                             np.uint64, len(text))
        at = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, at, axis=0, dtype=np.int32)
        result[block.first + text[at]] = np.packbits(2 * ones > np.diff(np.append(at, len(text)))[:, None], axis=1).view(">u8").ravel()
    return result


def linked(values: np.ndarray, radius: int, part: np.ndarray | None = None) -> np.ndarray:
    """For each fingerprint, the position of a smaller one of its component (itself if none).

    Links join fingerprints that differ in at most ``radius`` bits; with ``part``, only links
    between two different parts count.
    """
    weight = np.bitwise_count(values)
    order = np.argsort(weight, kind="stable")
    values, weight = values[order], weight[order].astype(np.int16)
    part = None if part is None else part[order]
    label = np.arange(len(values))
    for i in range(0, len(values), TILE):
        high = weight[min(i + TILE, len(values)) - 1]
        for j in range(i, len(values), TILE):
            if weight[j] - high > radius:
                break
            near = np.bitwise_count(values[i:i + TILE, None] ^ values[None, j:j + TILE]) <= radius
            if part is not None:
                near &= part[i:i + TILE, None] != part[None, j:j + TILE]
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            while len(a):
                one, two = label[a], label[b]
                apart = one != two
                a, b, one, two = a[apart], b[apart], one[apart], two[apart]
                np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
                while (label[label] != label).any():
                    label = label[label]
    result = np.empty_like(order)
    result[order] = order[label]
    return result


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]).astype(np.int64)
            flat = members.flatten()
            values = flat.field("fingerprint").to_numpy().view(np.uint64)
            nodes, parts = flat.field("node").to_numpy(), flat.field("part").to_numpy()
            ones, twos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for low, high, crossed in zip(offsets[:-1], offsets[1:], batch.column("crossed").to_pylist()):
                root = linked(values[low:high], radius, parts[low:high] if crossed else None)
                moved = np.flatnonzero(root != np.arange(high - low))
                ones.append(nodes[low + moved])
                twos.append(nodes[low + root[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ones)), pa.array(np.concatenate(twos))], ["a", "b"])
    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits into their components.

    ``prints`` holds each ``fingerprint`` (long) once, with the ``node`` that stands for it. Groups of
    close fingerprints give a tree of links, not all their pairs.
    """
    ship_package(prints)
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    bands = F.array(*(F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fingerprint", low)
                               .bitwiseAND((1 << (high - low)) - 1).alias("value"))
                      for k, (low, high) in enumerate(zip(edges, edges[1:]))))
    rows = prints.select("fingerprint", "node", F.inline(bands))
    # At most as many rows as the bands have values, whatever the size of the input.
    crowded = (rows.groupBy("band", "value").count().where(F.col("count") > PART)
               .select("band", "value", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    rows = (rows.join(F.broadcast(crowded), ["band", "value"], "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    tiles = (rows.groupBy("band", "value", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
             .agg(F.collect_list(F.struct("fingerprint", "node", "part")).alias("members"))
             .where(F.size("members") > 1).select("members", (F.col("p") != F.col("q")).alias("crossed")))
    return tiles.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Texts are lower-cased (A-Z), split at white space and cut into runs of ``shingle`` words, repeats
    included; fewer words form one run. Documents link at ``radius`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable. A null text or one without words has fingerprint
    zero, which links like any other. Rows with equal ids share a component if any of their texts
    link; a row with a null id has a null component unless other documents have its fingerprint or link to it.
    """
    ship_package(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(run, "doc_id long, fingerprint long"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(fingerprint_links(nodes.where("node is not null"), radius))
    labels = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id stays.

    Rows with a null id stay; of rows with equal ids all stay or none.
    """
    groups = near_duplicates(docs, shingle, radius)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))
