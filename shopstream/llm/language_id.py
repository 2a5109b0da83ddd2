"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows of fixed length, forwards and backwards, and gives
every byte a probability for each language. A document's probabilities are the mean over all its
bytes. The network is small and trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import text_arrays as ta
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 64
# The network learns from at most about this many documents of each language, and windows of each.
SAMPLE = 400
SAMPLE_WINDOWS = 12
STEPS, BATCH, RATE = 300, 256, 0.02
SEED = 7
_ROWS = 4096


class ByteTagger:
    """Weights by direction (0 forwards, 1 backwards) and gate (0 update, 1 reset, 2 candidate)."""

    def __init__(self, languages: list[str], random: np.random.Generator, hidden: int = HIDDEN) -> None:
        self.languages = languages
        normal = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {"inputs": normal(2, 3, 256, hidden), "state": normal(2, 3, hidden, hidden),
                        "output": normal(2, hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, data: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """States after each byte; ``data`` has a row for each place and a column for each window."""
        inputs, weights = self.weights["inputs"][direction], self.weights["state"][direction]
        state = np.zeros((data.shape[1], weights.shape[-1]), np.float32)
        states = np.empty((*data.shape, weights.shape[-1]), np.float32)
        for t in range(len(data)) if direction == 0 else range(len(data) - 1, -1, -1):
            seen, carried = np.take(inputs, data[t], axis=1), np.matmul(state, weights)
            gates = seen[:2]
            gates += carried[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate = carried[2] * gates[1]
            candidate += seen[2]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((t, state, gates, candidate, carried[2]))
            state = state - candidate
            state *= gates[0]
            state += candidate
            states[t] = state
        return states

    def probabilities(self, data: np.ndarray, keep: tuple[list, list] = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each byte's probabilities, and the states of both directions."""
        ahead, behind = self._read(data, 0, keep[0]), self._read(data, 1, keep[1])
        # A row for each language, so that each step works on whole rows of memory.
        scores = self.weights["bias"][:, None] + sum(
            weights.T @ states.reshape(-1, weights.shape[0]).T for weights, states in zip(self.weights["output"], (ahead, behind)))
        np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
        scores /= scores.sum(0)
        return np.moveaxis(scores.reshape(-1, *data.shape), 0, -1), ahead, behind

    def gradients(self, data: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, through time in both directions."""
        keep: tuple[list, list] = ([], [])
        error, *states = self.probabilities(data, keep)
        error[:, np.arange(data.shape[1]), targets] -= 1
        error /= data.size
        result = {name: np.zeros_like(weights) for name, weights in self.weights.items()}
        result["bias"] = error.sum((0, 1))
        seen = np.zeros((data.size, 256), np.float32)
        seen[np.arange(data.size), data.ravel()] = 1
        for direction in (0, 1):
            weights = self.weights["state"][direction]
            result["output"][direction] = np.tensordot(states[direction], error, ((0, 1), (0, 1)))
            from_output = error @ self.weights["output"][direction].T
            into = np.zeros((3, *data.shape, weights.shape[-1]), np.float32)
            back = np.zeros_like(from_output[0])
            for t, state, (update, reset), candidate, carried in reversed(keep[direction]):
                back = back + from_output[t]
                inner = back * (1 - update) * (1 - candidate ** 2)
                gates = np.stack([back * (state - candidate) * update * (1 - update), inner * carried * reset * (1 - reset), inner * reset])
                into[0, t], into[1, t], into[2, t] = gates[0], gates[1], inner
                result["state"][direction] += np.matmul(state.T, gates)
                back = back * update + np.matmul(gates, weights.transpose(0, 2, 1)).sum(0)
            result["inputs"][direction] = np.matmul(seen.T, into.reshape(3, data.size, -1))
        return result


def train(texts: list[bytes], languages: list[str], steps: int = STEPS) -> ByteTagger:
    """Fit a network to texts and their languages, with Adam on random windows."""
    random = np.random.default_rng(SEED)
    names = sorted(set(languages))
    windows, targets = [], []
    for text, language in zip(texts, languages):
        count = min(SAMPLE_WINDOWS, max(1, len(text) // WINDOW))
        for start in random.integers(max(1, len(text) - WINDOW + 1), size=count).tolist():
            windows.append(text[start:start + WINDOW].ljust(WINDOW))
            targets.append(names.index(language))
    data = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    targets = np.array(targets)
    by_language = [np.flatnonzero(targets == i) for i in range(len(names))]
    model = ByteTagger(names, random)
    first = {name: np.zeros_like(weights) for name, weights in model.weights.items()}
    second = {name: np.zeros_like(weights) for name, weights in model.weights.items()}
    for step in range(1, steps + 1):
        # Every language has the same share of a batch, however rare it is.
        rows = np.concatenate([random.choice(own, -(-BATCH // len(names))) for own in by_language])
        rate = RATE * (1 - 0.9 * step / steps)
        for name, gradient in model.gradients(data[rows].T, targets[rows]).items():
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.99 * second[name] + 0.01 * gradient ** 2
            model.weights[name] -= (rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def document_probabilities(model: ByteTagger, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the mean probabilities over its bytes, and the share of bytes labelled with each language."""
    pooled, labelled = np.zeros((2, len(column), len(model.languages)))
    for block in ta.blocks(column):
        size = np.diff(block.offsets)
        count = -(-size // WINDOW)
        text = np.repeat(np.arange(len(block)), count)
        start = block.offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        padded = np.concatenate([block.data, np.full(WINDOW, 0x20, np.uint8)])
        for low in range(0, len(text), _ROWS):
            owner, at = text[low:low + _ROWS], start[low:low + _ROWS] + np.arange(WINDOW)[:, None]
            inside = at < block.offsets[owner + 1]
            scores, _, _ = model.probabilities(np.where(inside, padded[at], 0x20))
            scores = np.moveaxis(scores, -1, 0) * inside
            best = (scores == scores.max(0)) & inside
            for i in range(len(model.languages)):
                pooled[block.first: block.first + len(block), i] += np.bincount(owner, scores[i].sum(0), len(block))
                labelled[block.first: block.first + len(block), i] += np.bincount(owner, best[i].sum(0), len(block))
        pooled[block.first: block.first + len(block)] /= np.maximum(size, 1)[:, None]
        labelled[block.first: block.first + len(block)] /= np.maximum(size, 1)[:, None]
    return pooled, labelled


def _sample(docs: DataFrame) -> list:
    """About ``SAMPLE`` labelled documents of each language, cut to the length that training can use."""
    counts = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for lang, count in counts.items() for x in (lang, min(1.0, SAMPLE / count))))[F.col("lang")]
    # With the id in the hash, copies of a text are drawn one by one.
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(1_000_003)) < share * 1_000_003)
    at = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 4000, F.lit(1)))
    return drawn.select(F.substring("text", at.cast("int"), F.lit(4000)).alias("text"), "lang").collect()


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` (its pooled probability) and ``share`` (of bytes labelled so).

    Learns from documents with a language that aren't held out: those whose id as text has a CRC-32 that
    leaves 2 when divided by 4. Predictions depend on the text alone. A null text, or one without a letter,
    is ``und`` with score 0, and so is every text if there is nothing to learn from.
    """
    ship_package(docs)
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"),
                       F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    sample = _sample(rows.where(~F.col("held_out") & F.col("lang").isNotNull() & letter))
    model = train([row.text.encode() for row in sample], [row.lang for row in sample]) if sample else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("letter").to_numpy(zero_copy_only=False)
            names, scores, shares = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch))
            if model:
                pooled, labelled = document_probabilities(model, batch.column("text"))
                best = pooled.argmax(1)
                names[known] = np.array(model.languages, object)[best[known]]
                scores[known] = np.minimum(pooled[np.arange(len(batch)), best], 1)[known]
                shares[known] = labelled[np.arange(len(batch)), best][known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores), pa.array(shares)],
                ["doc_id", "held_out", "lang_pred", "score", "share"])

    schema = rows.select("doc_id", "held_out").schema.add("lang_pred", "string").add("score", "double").add("share", "double")
    return rows.select("doc_id", "held_out", letter.alias("letter"), "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    return identify_languages(spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text", "lang"))
