"""Spelling variants: each word's near words, the form that it varies, and the root of its chain of forms.

Words one letter apart are found by trying edits. A Bloom filter of all words, cut by word length and sent to every
executor, rejects nearly all edits that are no words; only the rest are shuffled and joined with the vocabulary, and an
exact comparison removes those that passed by chance. A word's hash is a polynomial of its letters, so the hash of an edit costs
one step however long the word is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import text_arrays
from shopstream.llm.components import stored
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What words consist of after A-Z became a-z. All are Latin-1, so a word has one byte a letter.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
SHORTEST, LEAST_COUNT, FORM_RATIO = 6, 5, 5
# A filter has a shard for each word length; longer words share the last.
SHARDS, BITS_PER_WORD, FILTER_BYTES = 40, 16, 64 << 20
_BLOCK_POSITIONS = 1 << 14


def dropped_letters(doc_id: Column, word: Column, every: int = 199) -> Column:
    """The word, without one of its letters if the CRC-32 of ``<doc_id>:<word>`` is a multiple of ``every``.

    This plants the same misspellings wherever it runs. A null id counts as empty.
    """
    code = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (code % F.length(word)).cast("int")
    return F.when(code % every == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of all texts that have at least six letters and occur five times, with planted misspellings."""
    # Shorter runs of letters can't become words, so the pattern passes over them.
    run = F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{SHORTEST},}})"), F.lit(1))).alias("run")
    return (docs.select("doc_id", run).select(dropped_letters(F.col("doc_id"), F.translate("run", UPPER, LOWER)).alias("word"))
            .where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words' letters, each letter's share of its word's hash, and each word's start and length."""
    encoded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(word) for word in encoded], np.int64)
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(encoded), np.uint8)
    within = np.arange(len(letters)) - np.repeat(starts, lengths)
    return letters, text_arrays._BYTE_CODES[letters] * text_arrays.powers(int(lengths.max(initial=0)) + 1)[0][within], starts, lengths


def _keys(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return text_arrays.mix(hashes + lengths.astype(np.uint64))


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit key of each word."""
    letters, shares, starts, lengths = _letters(words)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shares, dtype=np.uint64)])
    return _keys(sums[starts + lengths] - sums[starts], lengths)


def edited_keys(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of edits of the words, in blocks: each one's word number, length and key.

    Edits are every letter left out, once for a run of equal letters, and every letter replaced by a later one of the alphabet. Of two
    words one edit apart, exactly one meets the other this way.
    """
    letters, shares, starts, lengths = _letters(words)
    if not len(letters):
        return
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shares, dtype=np.uint64)])
    whole = sums[starts + lengths] - sums[starts]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    power, inverse = text_arrays.powers(int(lengths.max()) + 1)
    for first in range(0, len(letters), _BLOCK_POSITIONS):
        at = np.arange(first, min(first + _BLOCK_POSITIONS, len(letters)))
        word, own = owner[at], letters[at]
        repeated = (at > starts[word]) & (own == letters[at - 1])
        before, after = sums[at] - sums[starts[word]], (sums[(starts + lengths)[word]] - sums[at + 1]) * inverse[1]
        yield word[~repeated], lengths[word[~repeated]] - 1, _keys(before + after, lengths[word] - 1)[~repeated]
        row, letter = np.nonzero(ALPHABET > own[:, None])
        step = (text_arrays._BYTE_CODES[ALPHABET[letter]] - text_arrays._BYTE_CODES[own[row]]) * power[at[row] - starts[word[row]]]
        yield word[row], lengths[word[row]], _keys(whole[word[row]] + step, lengths[word[row]])


class WordFilter:
    """A Bloom filter in blocks of 64 bits, with a range of blocks for each word length.

    A key sets four bits of one block: 24 of its bits choose them, the others the block.
    """

    def __init__(self, sizes: dict[int, int], filter_bytes: int) -> None:
        share = min(BITS_PER_WORD, 8 * filter_bytes / max(sum(sizes.values()), 1))
        self.blocks = np.array([max(1, int(sizes.get(shard, 0) * share / 64)) for shard in range(SHARDS + 1)], np.int64)
        self.starts = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(self.blocks.sum(), np.uint64)

    def fill(self, keyed: DataFrame) -> None:
        """Set the bits of all words (``word, key``), put together by Spark block by block."""
        key, shard = F.col("key"), F.least(F.length("word"), F.lit(SHARDS))
        at = F.element_at(F.lit(self.starts.tolist()), shard + 1) + F.shiftrightunsigned(key, 24) % F.element_at(F.lit(self.blocks.tolist()), shard + 1)
        chosen = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
        bits = chosen[0].bitwiseOR(chosen[1]).bitwiseOR(chosen[2]).bitwiseOR(chosen[3])
        filled = keyed.select(at.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits[filled.column("block").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shard = np.minimum(lengths, SHARDS)
        block = self.bits[self.starts[shard] + (keys >> np.uint64(24)).astype(np.int64) % self.blocks[shard]]
        found = np.ones(len(keys), bool)
        for i in range(4):
            found &= (block >> ((keys >> np.uint64(6 * i)) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``word, near, near_n``: all ordered pairs of words that one inserted, deleted or replaced letter sets apart.

    The filter takes two bytes a word up to ``filter_bytes``. With more words it lets more edits pass, which makes the join
    larger but the result no different.
    """
    ship_package(vocabulary)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(word_keys(batch.column("word")).view(np.int64))], ["word", "n", "key"])

    keyed = stored(vocabulary.select("word", "n").mapInArrow(add_keys, "word string, n long, key long"))
    sizes = keyed.groupBy(F.least(F.length("word"), F.lit(SHARDS)).alias("shard")).count().collect()
    words = WordFilter({row.shard: row["count"] for row in sizes}, filter_bytes)
    words.fill(keyed)
    shared = keyed.sparkSession.sparkContext.broadcast(words)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("key").to_numpy()
            for word, lengths, keys in edited_keys(batch.column("word")):
                found = shared.value.may_hold(keys, lengths)
                yield pa.RecordBatch.from_arrays([pa.array(own[word[found]]), pa.array(keys[found].view(np.int64))], ["key", "near_key"])

    edits = keyed.select("word", "key").mapInArrow(probe, "key long, near_key long")
    pairs = (edits.join(keyed.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_key")
             .join(keyed, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct())
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of each word that has a form (``word, form``), following forms to the last.

    Each round doubles the length of the chains followed. Forms must not go in circles.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def group_variants(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of a vocabulary ``word, n`` in which each word stands once.

    A word's form is its near word with the largest count, the first in code-point order among equals, if that count is at least
    five times its own. ``root`` follows forms to the last and is the word itself if it has no form. ``n_near`` counts near words.
    An empty vocabulary gives no rows. Words hold letters from a to z and the Latin-1 letters only.
    """
    best = F.struct(-F.col("near_n"), F.col("near"))
    near = near_words(vocabulary, filter_bytes).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by("near", best).alias("form"), F.max("near_n").alias("form_n"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    words = stored(vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")))
    return words.join(roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_word_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of all documents with the forms that they vary. Null texts have no words."""
    return group_variants(stored(count_words(spark.read.parquet(table_path(sf_dir, "documents")))))
