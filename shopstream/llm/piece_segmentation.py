"""SentencePiece encoding with the best segmentations of a text, and decoding.

The pieces of a vocabulary that fit a text form a lattice. A forward Viterbi pass gives the best
score up to every position. Those scores are exact heuristics for an A-star search that walks
back from the end, so it yields complete segmentations in order of their score and never
expands one that it doesn't need.

No piece reaches across a word start (the mark for a blank only begins pieces) or a line feed, so a
text's lattice is a chain of small ones. A word is searched when it is first met, side by side with
others in numpy arrays, and the text's own best segmentations are put together from those of its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import text_arrays as ta
from shopstream.llm.workers import ship_package
from shopstream.session import table_path

VOCABULARY = "piece_bpe_32k.model"
N_BEST = 2
BLANK = "▁"
_BLOCK_BYTES = 1 << 21
# Characters of the words whose lattices are searched side by side, and of those remembered by a task.
_SEARCHED_CHARS = 1 << 17
_KNOWN_CHARS = 1 << 21


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every span, one span after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Lattice:
    """The pieces that fit into each of many words: edges between nodes, one node before each character and one at the end.

    ``ways`` holds the best edges into every node, best first (-1: no more).
    """

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    best: np.ndarray
    ways: np.ndarray


@dataclass
class Segmentations:
    """By rank, from the best on: each word's score (minus infinity if there are no more) and its piece ids."""

    scores: np.ndarray
    ids: list[np.ndarray]
    bounds: list[np.ndarray]

    def pieces(self, word: int, rank: int = 0) -> list[int]:
        return self.ids[rank][self.bounds[rank][word]: self.bounds[rank][word + 1]].tolist()


class PieceVocabulary:
    """Pieces with their scores as stored in a SentencePiece model with byte fallback."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes, self.text, fitting = {}, [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                self.text.append(piece.replace(BLANK, " ").encode())
                for end in range(1, len(piece)):
                    fitting.setdefault(piece[:end], (-1, 0.0))
                fitting[piece] = (i, model.get_score(i))
        if len(self.bytes) < 256 or any("\n" in piece or BLANK in piece.lstrip(BLANK) for piece in fitting):
            raise ValueError(f"{path}: needs byte pieces, and blanks at the start of pieces only")
        # A character without a piece is spelled in bytes, which costs more than any piece.
        self.unknown = min(score for i, score in fitting.values() if i >= 0 and score > -1e8) - 10
        # Pieces and their beginnings form a tree; a key is a node of it and the character that comes next.
        node = {"": 0} | {text: i for i, text in enumerate(fitting, 1)}
        keys = np.array([node[text[:-1]] << 21 | ord(text[-1]) for text in fitting])
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], order + 1
        self.piece_at = np.array([-1, *(i for i, _ in fitting.values())])
        self.score_at = np.array([0.0, *(score for _, score in fitting.values())])
        self.sizes = np.array([len(text) for text in self.text])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.text), np.uint8)

    def _fitting(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """First character, length, piece and score of every piece that fits, the longest first.

        ``left`` counts the characters from each one to the end of its word. Piece -1 is a character spelled in bytes.
        """
        at, node, length, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0, []
        spelled = np.ones(len(chars), bool)
        while len(at):
            keys = node << 21 | chars[at + length]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            at, node, length = at[known], self.nodes[place[known]], length + 1
            whole = self.piece_at[node] >= 0
            found.append((at[whole], np.full(whole.sum(), length), self.piece_at[node[whole]], self.score_at[node[whole]]))
            if length == 1:
                spelled[at[whole]] = False
            more = left[at] > length
            at, node = at[more], node[more]
        spelled = np.flatnonzero(spelled)
        found.insert(0, (spelled, np.ones(len(spelled), np.int64), np.full(len(spelled), -1), np.full(len(spelled), self.unknown)))
        return tuple(np.concatenate(column) for column in zip(*found[::-1]))

    def _lattice(self, chars: np.ndarray, sizes: np.ndarray, n: int) -> Lattice:
        """All words' lattices with the best score up to every node (Viterbi), one character further at each step."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        at, length, piece, score = self._fitting(chars, last[word] - word - np.arange(len(chars)))
        start = at + word[at]
        end, depth = start + length, start + length - first[word[at]]
        order = np.argsort(depth * (len(chars) + len(sizes) + 1) + end, kind="stable")
        start, end, depth, piece, score = start[order], end[order], depth[order], piece[order], score[order]
        groups = np.flatnonzero(np.diff(end, prepend=-1))
        edges = np.append(groups, len(end))
        best = np.zeros(len(chars) + len(sizes))
        steps = np.searchsorted(depth[groups], np.arange(1, sizes.max(initial=0) + 2)).tolist()
        for a, b in zip(steps, steps[1:]):
            here = slice(edges[a], edges[b])
            best[end[groups[a:b]]] = np.maximum.reduceat(best[start[here]] + score[here], groups[a:b] - edges[a])
        through, ways = best[start] + score, np.full((n, len(best)), -1)
        for way in ways if len(groups) else ():
            top = np.repeat(np.maximum.reduceat(through, groups), np.diff(edges))
            # Of equal scores the longest last piece counts: it comes first, so it is written last.
            equal = np.flatnonzero((through == top) & (top > -np.inf))[::-1]
            way[end[equal]] = equal
            through[way[way >= 0]] = -np.inf
        return Lattice(first, last, start, piece, score, best, ways)

    def n_best(self, words: list[str], n: int = N_BEST) -> Segmentations:
        """The ``n`` best segmentations of each word, fewer if there are no more.

        All words are searched at once: in each round, every word takes its best open entry and follows the
        best way back to its start. The next-best pieces passed over on that way open entries.
        """
        chars, sizes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), np.array([len(w) for w in words], np.int64)
        net = self._lattice(chars, sizes, n)
        scores, heads = np.full((n, len(words)), -np.inf), np.full((n, len(words)), -1)
        # Pieces taken, each with the number of the one that follows it in its word (-1: none).
        taken, following, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        # Open entries: score of the whole word, word, piece, the one that follows it, score from the piece on.
        entries = [np.zeros(0), *np.zeros((3, 0), np.int64), np.zeros(0)]
        word, at, after, behind = np.arange(len(words)), net.last, np.full(len(words), -1), np.zeros(len(words))
        scores[:1] = net.best[net.last]
        for rank in range(n):
            opened = [entries]
            while True:
                done = at == net.first[word]
                heads[rank, word[done]] = after[done]
                word, at, after, behind = (column[~done] for column in (word, at, after, behind))
                if not len(word):
                    break
                # With so many results still wanted, no more of a node's other edges can be part of them.
                for way in net.ways[1:n - rank]:
                    edge = way[at]
                    there = edge >= 0
                    edge = edge[there]
                    score = behind[there] + net.score[edge]
                    opened.append([net.best[net.start[edge]] + score, word[there], edge, after[there], score])
                chosen = net.ways[0][at]
                taken.append(chosen)
                following.append(after)
                after, count = count + np.arange(len(chosen)), count + len(chosen)
                at, behind = net.start[chosen], behind + net.score[chosen]
            if rank + 1 < n:
                entries = [np.concatenate(column) for column in zip(*opened)]
                order = np.lexsort((-entries[0], entries[1]))
                entries = [column[order] for column in entries]
                leading = np.diff(entries[1], prepend=-1) > 0
                score, word, edge, after, behind = (column[leading] for column in entries)
                entries = [column[~leading] for column in entries]
                scores[rank + 1, word] = score
                taken.append(edge)
                following.append(after)
                after, count, at = count + np.arange(len(edge)), count + len(edge), net.start[edge]
        taken, following = np.concatenate(taken), np.concatenate(following)
        ids, bounds = zip(*(self._spelled(net, chars, taken, following, head) for head in heads))
        return Segmentations(scores, list(ids), list(bounds))

    def _spelled(self, net: Lattice, chars: np.ndarray, taken: np.ndarray, following: np.ndarray,
                 head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word's pieces from ``head`` on, and each word's bounds in them."""
        word = np.flatnonzero(head >= 0)
        at, words, edges = head[word], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(word):
            words.append(word)
            edges.append(taken[at])
            at = following[at]
            word, at = word[at >= 0], at[at >= 0]
        words, edges = np.concatenate(words), np.concatenate(edges)
        order = np.argsort(words, kind="stable")
        words, edges = words[order], edges[order]
        ids, sizes = net.piece[edges], np.ones(len(edges), np.int64)
        in_bytes = np.flatnonzero(ids < 0)
        if len(in_bytes):
            spelled = [[self.bytes[b] for b in chr(c).encode()] for c in chars[net.start[edges[in_bytes]] - words[in_bytes]].tolist()]
            sizes[in_bytes] = [len(s) for s in spelled]
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = [i for s in spelled for i in s]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(words, sizes, len(head)).astype(np.int64))])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ids: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""
        sizes = self.sizes[ids]
        places = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[_spans(self.starts[ids], sizes)].tobytes()
        edges = places[bounds].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


class KnownWords:
    """The segmentations of the words met so far. When they have many characters in all, they are forgotten."""

    def __init__(self, model: PieceVocabulary, n: int) -> None:
        self.model, self.n = model, n
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.n_chars, self.found = 0, self.model.n_best([], self.n)

    def find(self, words: list[str]) -> tuple[np.ndarray, Segmentations]:
        """Each word's number in the segmentations, which hold until the next call."""
        new = [word for word in words if word not in self.places]
        if self.places and self.n_chars + sum(map(len, new)) > _KNOWN_CHARS:
            self._forget()
            new = words
        found, first = [self.found], 0
        ends = np.cumsum([len(word) for word in new])
        while first < len(new):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _SEARCHED_CHARS, "right")))
            found.append(self.model.n_best(new[first:last], self.n))
            first = last
        if new:
            self.found = _joined(found)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.n_chars += int(ends[-1])
        return np.array([self.places[word] for word in words], np.int64), self.found


def _joined(parts: list[Segmentations]) -> Segmentations:
    """The segmentations of the words of all parts, one part after another."""
    ids, bounds = [], []
    for rank in range(len(parts[0].ids)):
        starts = np.cumsum([0, *(len(part.ids[rank]) for part in parts)])
        ids.append(np.concatenate([part.ids[rank] for part in parts]))
        bounds.append(np.concatenate([[0], *(part.bounds[rank][1:] + start for part, start in zip(parts, starts))]))
    return Segmentations(np.concatenate([part.scores for part in parts], axis=1), ids, bounds)


def _others(gaps: list[tuple[float, int, int]], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The next-best ways to choose: loss, and (word, choice) where it differs from the best.

    ``gaps`` holds the loss of each other choice at the words where a change costs least.
    """
    ways: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
    for word in dict.fromkeys(word for _, word, _ in gaps):
        more = [(loss + gap, [*changes, (word, choice)]) for loss, changes in ways for gap, at, choice in gaps if at == word]
        ways = nsmallest(n, ways + more, key=lambda way: way[0])
    return ways[1:]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words that chain up to the texts, each with the blanks before it, and each text's bounds in them.

    Blanks before a line feed or the end, and line feeds, are words of their own.
    """
    marked = pc.replace_substring(texts.cast(pa.large_string()), " ", BLANK)
    before, between = pa.scalar(BLANK, pa.large_string()), pa.scalar("", pa.large_string())
    marked = pc.if_else(pc.equal(pc.binary_length(marked), 0), marked, pc.binary_join_element_wise(before, marked, between))
    data, offsets = ta.utf8(marked)
    first, second, third = BLANK.encode()
    blank, feed = np.zeros(len(data), bool), data == ord("\n")
    at = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
    for i in range(3):
        blank[at + i] = True
    begins = np.ones(len(data), bool)
    begins[1:] = (blank[1:] & ~blank[:-1]) | (feed[1:] != feed[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.searchsorted(starts, offsets)


def _encoded(texts: pa.Array, known: KnownWords) -> tuple[np.ndarray, np.ndarray, np.ndarray, list, list[str]]:
    """Ids of all texts, each text's bounds, score and other segmentations, and the decoded texts."""
    words, bounds = _words(texts)
    words, n = words.dictionary_encode(), known.n
    numbers, found = known.find(words.dictionary.to_pylist())
    index = numbers[words.indices.to_numpy(zero_copy_only=False)]
    sizes = np.diff(found.bounds[0])[index]
    places = np.concatenate([[0], np.cumsum(sizes)])
    ids = found.ids[0][_spans(found.bounds[0][index], sizes)]
    scores = np.concatenate([[0.0], np.cumsum(found.scores[0][index])])
    # How much each other choice for a word loses; infinite if there is none.
    lost = found.scores[0] - found.scores[1:]
    others = []
    for low, high in zip(bounds.tolist(), bounds[1:].tolist()):
        near = range(0)
        if n > 1:
            losses = lost[0][index[low:high]]
            near = np.argpartition(losses, n - 2)[: n - 1].tolist() if n <= len(losses) else range(len(losses))
        gaps = [(loss, w, choice) for w in near for choice, loss in enumerate(lost[:, index[low + w]].tolist(), 1) if loss < np.inf]
        others.append([
            {"loss": loss, "changes": [
                {"at": int(places[low + w] - places[low]), "n_replaced": int(sizes[low + w]), "ids": found.pieces(index[low + w], c)}
                for w, c in sorted(changes)]}
            for loss, changes in _others(gaps, n)])
    return ids, places[bounds], scores[bounds[1:]] - scores[bounds[:-1]], others, known.model.decode(ids, places[bounds])


def encode(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY, n: int = N_BEST) -> DataFrame:
    """The ``n`` best segmentations of every document into pieces.

    Returns ``doc_id``, ``ids`` (the best), ``n_pieces``, ``score`` (the sum of the pieces' scores), ``exact``
    (decoding gives the text back) and ``others``: for each of the next-best segmentations, in order, how much lower it
    scores (``loss``) and where it differs (``changes``: at position ``at``, ``n_replaced`` ids give way to
    ``ids``). Equal scores keep a fixed order. ``folder`` holds the vocabulary file on every machine; by default
    it is what ``TOKENIZER_DIR`` names there. A null or empty text has no pieces. Only a text that holds the
    mark for a blank itself (U+2581) isn't given back exactly.
    """
    ship_package(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)), n)
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            size, first = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)), 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + _BLOCK_BYTES, "right")))
                texts = column[first:last]
                ids, bounds, scores, others, decoded = _encoded(texts, known)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:last], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(np.diff(bounds).astype(np.int32)), pa.array(scores), pa.array([a == b for a, b in zip(texts.to_pylist(), decoded)], pa.bool_()),
                    pa.array(others, kinds)], ["doc_id", "ids", "n_pieces", "score", "exact", "others"])
                first = last

    kinds = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct(
        [("at", pa.int32()), ("n_replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_pieces int, score double, exact boolean, "
              "others array<struct<loss: double, changes: array<struct<at: int, n_replaced: int, ids: array<int>>>>>")
    return texts.mapInArrow(run, schema)


def decode(rows: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` spell; null or no ids give an empty text."""
    ship_package(rows)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        for batch in batches:
            column = batch.column("ids")
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False))])
            texts = model.decode(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), bounds.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = rows.select("doc_id", "ids")
    return rows.mapInArrow(run, rows.select("doc_id").schema.add("text", "string"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two best segmentations of every document in the 32,000-piece vocabulary."""
    return encode(spark.read.parquet(table_path(sf_dir, "documents")))
