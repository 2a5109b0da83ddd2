"""Counting the tokens of a byte-pair vocabulary without building the tokens.

Texts are split into pre-tokens as the vocabulary file says. All distinct pre-tokens of a batch are
held as one ragged numpy array of symbols; each round finds every pre-token's lowest-ranked
pair and merges it in all of them at once, until no pair has a rank. The symbols that are left
are the tokens. Very long pre-tokens, such as encoded data, are merged one by one from a queue.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.workers import ship_package
from shopstream.session import table_path

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
# Pre-tokens of more bytes are merged one by one, as each round passes over all symbols.
LONG_WORD = 512
_NO_RANK = np.iinfo(np.int64).max
# Symbols merged at once; longer batches of pre-tokens are taken in parts.
_SYMBOLS = 1 << 21


def _printable_bytes() -> list[str]:
    """Byte-level vocabularies write each byte as a printable character: itself or one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


class PairVocabulary:
    """A ``tokenizers`` JSON file with a byte-level BPE model whose words end in a suffix."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, vocabulary = settings["model"], settings["model"]["vocab"]
        steps = settings["normalizer"]["normalizers"]
        splitter = settings["pre_tokenizer"]["pretokenizers"][0]
        if [step["type"] for step in steps] != ["NFC", "Replace", "Lowercase"] or not splitter["invert"]:
            raise ValueError(f"{path}: only NFC, blank and lower-case normalisation with an inverted split is supported")
        self.pattern = regex.compile(splitter["pattern"]["Regex"])
        special = [token["content"] for token in settings["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        suffix = model["end_of_word_suffix"] or ""
        shown = _printable_bytes()
        self.inner = np.array([vocabulary[c] for c in shown], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in shown], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text and the number of special tokens in it."""
        if self.special and (parts := self.special.split(text))[1:]:
            found = [self.pre_tokens(part)[0] for part in parts]
            return [token for tokens in found for token in tokens], len(parts) - 1
        # Lower-cased letter by letter: a final sigma is not told apart. Blanks only separate.
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(text.lower()), 0

    def count(self, words: pa.Array) -> np.ndarray:
        """The number of tokens of each pre-token."""
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
        if (long := lengths > LONG_WORD).any():
            counts = np.zeros(len(words), np.int64)
            counts[~long] = self.count(words.filter(pa.array(~long)))
            counts[long] = [self._count_long(word.encode()) for word in words.filter(pa.array(long)).to_pylist()]
            return counts
        cuts = np.searchsorted(np.cumsum(lengths), np.arange(_SYMBOLS, lengths.sum() + _SYMBOLS, _SYMBOLS)) + 1
        parts = np.unique(np.concatenate([[0], np.minimum(cuts, len(words))]))
        return np.concatenate([np.zeros(0, np.int64), *(self._count(words[a:b], lengths[a:b]) for a, b in zip(parts, parts[1:]))])

    def _count_long(self, word: bytes) -> int:
        """The number of tokens of one long pre-token, whose pairs wait in a queue by rank and place.

        Merging a pair only touches its neighbours, so the time grows little faster than the word.
        """
        symbols = self.inner[np.frombuffer(word, np.uint8)]
        symbols[-1] = self.last[word[-1]]
        symbols, size = symbols.tolist(), len(word)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank = lambda a, b: self.rank_of.get(symbols[a] << 32 | symbols[b], -1)
        queue = [found << 40 | i for i in range(size - 1) if (found := rank(i, i + 1)) >= 0]
        heapq.heapify(queue)
        left = size
        while queue:
            best, i = divmod(heapq.heappop(queue), 1 << 40)
            j = following[i]
            if symbols[i] < 0 or j == size or rank(i, j) != best:
                continue  # One of the two has been merged since.
            symbols[i], symbols[j], left = int(self.merged[best]), -1, left - 1
            following[i] = j = following[j]
            if j < size:
                before[j] = i
                if (found := rank(i, j)) >= 0:
                    heapq.heappush(queue, found << 40 | i)
            if before[i] >= 0 and (found := rank(before[i], i)) >= 0:
                heapq.heappush(queue, found << 40 | before[i])
        return left

    def _count(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        counts = np.zeros(len(lengths), np.int64)
        while len(symbols):
            # The rank of each symbol with its right neighbour in the same pre-token.
            pair = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], _NO_RANK), _NO_RANK)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            done = best == _NO_RANK
            counts[word[starts[done]]] = size[done]
            merge = (rank == np.repeat(best, size)) & (rank != _NO_RANK)
            # Of overlapping equal pairs (aaa) every second one counts, from the left.
            run = np.flatnonzero(merge & np.concatenate([[False], merge[:-1]]))
            for i in run:
                merge[i] = not merge[i - 1]
            symbols[merge] = self.merged[rank[merge]]
            keep = ~np.concatenate([[False], merge[:-1]]) & ~np.repeat(done, size)
            symbols, word = symbols[keep], word[keep]
        return counts


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PairVocabulary:
    return PairVocabulary(path)


def count_tokens(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``) of every document.

    ``folder`` holds the vocabulary file on every machine; by default it is what ``TOKENIZER_DIR``
    names there. Counts are those of the ``tokenizers`` library without added begin and end tokens;
    special tokens written out in a text count as one. A null text counts as empty.
    """
    ship_package(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        for batch in batches:
            texts, total, first = pc.fill_null(batch.column("text"), ""), np.zeros(len(batch), np.int64), 0
            size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + (1 << 22), "right")))
                found = [model.pre_tokens(text) for text in texts[first:last].to_pylist()]
                words = pa.array([word for tokens, _ in found for word in tokens], pa.string()).dictionary_encode()
                tokens = model.count(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
                bounds = np.concatenate([[0], np.cumsum([len(tokens) for tokens, _ in found])])
                total[first:last] = np.diff(np.concatenate([[0], np.cumsum(tokens)])[bounds]) + [n for _, n in found]
                first = last
            n_bytes = np.diff(np.concatenate([[0], size])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_bytes), pa.array(total)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = texts.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long")
    return texts.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document in the 49,000-token word vocabulary, and which exceed 2,048."""
    return count_tokens(spark.read.parquet(table_path(sf_dir, "documents")))
