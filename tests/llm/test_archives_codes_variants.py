"""Web archives, vector codes and spelling variants against brute force. All rows here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shopstream.llm import spelling_variants, vector_codes, warc

LONG = "<p>" + "räksmörgås \r\n\r\nWARC/1.1\r\n" * 20 + "</p>"


def _pages() -> list[tuple]:
    draw = random.Random(3)
    pages = [(i, f"https://a.example/{i}", draw.choice([LONG, LONG + "x", "short", "", None, "y" * 99, "y" * 100, "z" * draw.randint(1, 5000)]), "p")
             for i in draw.sample(range(-50, 900), 300)]
    return pages + [(1000, "https://a.example/with space\nand line", LONG, None), (1001, None, LONG, None), (1002, "", "v" * 3_000_000, None),
                    (1003, "u", "repeated row " * 20, None), (1003, "u", "repeated row " * 20, None), (None, "u", LONG, None)]


def _check_archive(rows: list, pages: list[tuple]) -> None:
    first: dict[str, int] = {}
    for i, _, page, _ in pages:
        if i is not None:
            first[page or ""] = min(i, first.get(page or "", i))
    want = []
    for i, _, page, _ in pages:
        payload = (page or "").encode()
        revisit = len(payload) >= 100 and i is not None and i > first[page]
        want.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first[page] if revisit else None))
    got = [(row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archives_give_back_every_page(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", (50_000, 100_000))
    pages = spark.createDataFrame(_pages(), "page_id long, url string, html string, payload string").repartition(4)
    for name in ("one", "two"):
        warc.write_archive(pages.repartition(3 if name == "two" else 5), os.path.join(tables_dir, name), file_bytes=3000)
    rows = warc.read_archive(spark, os.path.join(tables_dir, "one")).collect()
    _check_archive(rows, _pages())
    html = {i: (page or "").encode() for i, _, page, _ in _pages()}
    assert all(row.payload == (None if row.record_type == "revisit" else bytearray(html[row.page_id])) for row in rows)
    # The same files in every run, whatever the input's partitions; many shards, and more than one file in some.
    files = {name: {file: open(os.path.join(tables_dir, name, file), "rb").read() for file in sorted(os.listdir(os.path.join(tables_dir, name))) if file.endswith("gz")}
             for name in ("one", "two")}
    assert files["one"] == files["two"] and len(files["one"]) > 10
    assert len({file.split("-")[1] for file in files["one"]}) > 3 and any(file.endswith("0001.warc.gz") for file in files["one"])
    assert all(gzip.decompress(file).startswith(b"WARC/1.1\r\n") for file in files["one"].values())
    assert not os.listdir(os.path.join(tables_dir, "one", "_temporary"))


def test_an_archive_needs_its_manifest_and_whole_payloads(spark, tables_dir):
    folder = os.path.join(tables_dir, "archive")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warc.read_archive(spark, folder)
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(spark, folder).count() == 0
    import io
    record = warc.record_bytes(1, "u", b"payload", hashlib.sha256(b"other").hexdigest(), None)
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(record)))


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Codes and errors by loops over Python integers."""
    kept = sorted((i, [int(np.floor(4096 * x)) for x in vector]) for i, vector, _ in rows if vector and all(x is not None and np.isfinite(x) for x in vector))
    width = len(kept[0][1]) // parts
    cut = lambda vector, part: vector[part * width:(part + 1) * width]
    books = [[cut(vector, part) for _, vector in kept[:entries]] for part in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign(vector: list[int]) -> list[tuple[int, int]]:
        return [min((distance(cut(vector, part), entry), k) for k, entry in enumerate(book)) for part, book in enumerate(books)]

    for _ in range(rounds):
        chosen = [assign(vector) for _, vector in kept]
        books = [[[sum(column) // len(column) for column in zip(*members)] if (members := [cut(v, part) for (_, v), c in zip(kept, chosen) if c[part][1] == k]) else entry
                  for k, entry in enumerate(book)] for part, book in enumerate(books)]
    codes = {}
    for i, vector in kept:
        found = assign(vector)
        codes[i] = "".join(f"{k:02x}" for _, k in found), sum(error for error, _ in found)
    return codes, [x for book in books for entry in book for x in entry]


def test_vector_codes_match_plain_integers(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(200, 16)).round(2)
    vectors[20:60] = vectors[5]  # Ties, also among the first entries.
    vectors[3] = vectors[5]
    vectors[70:80] *= 5000
    rows = [(int(i), vector.tolist(), int(i) % 3 or None) for i, vector in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 15 + [float("nan")], 1), (-1, [float("-inf")] + [0.0] * 15, 1), (-2, [None] + [0.0] * 15, None), (-3, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", vector_codes.F.lit("x"))
    got = vector_codes.compress_vectors(table.repartition(5), parts=4).collect()
    codes, numbers = _plain_codes(rows, 4, 16, 6)
    assert {row.vec_id: (row.code, row.error) for row in got} == codes and len(got) == len(codes)
    assert {row.codebooks_sha256 for row in got} == {hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()}
    few = vector_codes.compress_vectors(table.where("vec_id between 0 and 4 or embedding is null"), parts=4).collect()
    assert {row.vec_id: row.error for row in few} == dict.fromkeys(range(5), 0)
    assert vector_codes.compress_vectors(table.where("embedding is null")).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(table, parts=5)


def test_limbs_give_exact_products():
    draw = np.random.default_rng(6)
    for largest in (3, 4096, 1 << 22, 1 << 27):
        a, b = draw.integers(-largest, largest, (7, 30), endpoint=True), draw.integers(-largest, largest, (30, 5), endpoint=True)
        for bits in (None, 5, 11):
            assert (vector_codes.exact_product(a, b, bits) == a @ b).all()
    assert len(vector_codes.limbs(np.array([1 << 27, -(1 << 27)]), 11)) == 3


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _word_forms(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {word: (form[word], root(word), counts[word], len(near[word]), counts.get(form[word])) for word in counts}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_word_forms_match_all_pairs(spark, filter_bytes):
    draw = random.Random(8)
    counts = {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 130, "aaaaaaab": 700, "aaaaaaabb": 4000, "ÿaaaaaa": 25, "Éaaaaaa": 25, "zzzzzzzz": 9}
    while len(counts) < 500:
        word = list(draw.choice(sorted(counts)))
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(word))
            word[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "é", "à", "Ö"])
        if len(word) >= 6:
            counts["".join(word)] = draw.choice([5, 6, 30, 31, 160, 1000])
    long = "ab" * 30_000
    counts |= {long: 5, long[:999] + long[1000:]: 99, long[:-1] + "c": 99}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), filter_bytes).collect()
    want = _word_forms({word: n for word, n in counts.items() if len(word) < 1000})
    assert {row.word: tuple(row)[1:] for row in got if len(row.word) < 1000} == {word: (a, b, *rest) for word, (a, b, *rest) in want.items()}
    assert {row.word: (row.form, row.n_near) for row in got}[long] == (min(word for word in counts if counts[word] == 99 and len(word) > 1000), 2)
    assert len(got) == len(counts)


def test_words_are_counted_with_planted_misspellings(spark):
    texts = [(i, f"{'Löwenzahn' * 1} LÖWENZAHN ÄPFEL-Baumschule x{'abcdef' * (i % 3 + 1)}Ānaïveté" if i % 7 else None) for i in range(400)]
    texts += [(5000, ""), (None, "Baumschule " * 3), (5001, "Baumschule " * 100_000)]
    counts: Counter = Counter()
    import re
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if code % 199 == 0:
                run = run[:code % len(run)] + run[code % len(run) + 1:]
            counts[run] += len(run) >= 6
    got = spelling_variants.count_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row.word: row.n for row in got.collect()} == {word: n for word, n in counts.items() if n >= 5}
    assert spelling_variants.group_variants(got.limit(0)).count() == 0
