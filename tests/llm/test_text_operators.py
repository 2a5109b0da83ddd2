"""The text operators against brute force on small rows. All texts here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from shopstream.llm import (components, decontamination, language_id, main_text, piece_segmentation, quality_classifier,
                            quality_rules, rank_bpe, simhash, substring_dedup, url_filter)

SYLLABLES = "the ra no ing ka lo mi dor est van qu ü é".split()


def _texts() -> list[tuple]:
    draw = random.Random(5)
    word = lambda: "".join(draw.choices(SYLLABLES, k=draw.randint(1, 3)))
    texts = [" ".join(word() for _ in range(draw.randint(0, 90))) for _ in range(40)]
    passage = " ".join(word() for _ in range(20))
    texts += [f"{texts[3]}\n{passage} end", f"start {passage}", texts[5], texts[5], texts[7] + " x", "", " \t\n", "one", None,
              "a b c " * 30, "word " * 2000 + passage, "A\x0bb\x1cc d  e", "#" * 300]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators add themselves.
    return spark.createDataFrame([(i, text, "x", 1) for i, text in _texts()], "doc_id long, text string, kept string, n_words int").repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_are_cut(docs):
    first: dict[tuple, int] = {}
    for i, text in _texts():
        words = _words(text)
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), i)
    got = {row.doc_id: row for row in substring_dedup.remove_repeated_passages(docs).collect()}
    assert len(got) == len(_texts())
    for i, text in _texts():
        words, gone = _words(text), set()
        for at in range(len(words) - 12):
            if first[tuple(words[at:at + 13])] < i:
                gone |= set(range(at, at + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert _words(got[i].text) == [word for at, word in enumerate(words) if at not in gone]


def test_near_duplicates_match_all_pairs(docs):
    xxhash = pytest.importorskip("xxhash")
    prints = {}
    for i, text in _texts():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_tiles_find_every_link_also_between_parts():
    draw = np.random.default_rng(1)
    centres = draw.integers(1 << 63, size=40, dtype=np.uint64)
    values = np.unique(centres[draw.integers(40, size=3000)] ^ (np.uint64(1) << draw.integers(64, size=3000, dtype=np.uint64)))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    root = simhash.linked(values, 2)
    assert all(len(set(root[row])) == 1 for row in near) and len(set(root)) == 40
    part = np.arange(len(values)) % 2
    crossed = simhash.linked(values, 2, part)
    assert all(crossed[i] == crossed[j] for i, j in np.argwhere(near & (part[:, None] != part[None]))[:5000])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_edited_benchmark_items_are_found_and_cut(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(SYLLABLES, k=4))
    items = [[word() for _ in range(draw.randint(14, 50))] for _ in range(60)]
    rows = []
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(len(item) // 8):
            changed[draw.randrange(len(changed))] = word()
        rows.append((i, " ".join([word() for _ in range(30)] + changed + [word() for _ in range(30)])))
    clean = [(1000 + i, " ".join(word() for _ in range(80))) for i in range(60)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, ", ".join(item).replace("t", "T")) for i, item in enumerate(items)]
                                      + [(99, None), (98, "the")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert all(doc == item for doc, item in found)
    assert len(found) >= 0.95 * len(items)
    left = {row.doc_id: row.text for row in decontamination.remove_benchmark_items(docs, benchmark).collect()}
    assert all(left[i] == text for i, text in clean)
    assert all(len(left[i].split()) <= 75 for i, _ in found)


@pytest.mark.parametrize("length", [5, 9, 10, 14, 15, 19, 20, 40])
def test_edited_items_of_every_length_are_found(length):
    draw = np.random.default_rng(length)
    word = lambda: "w%x" % draw.integers(1 << 40)
    items = [[word() for _ in range(length)] for _ in range(300)]
    texts = []
    for item in items:
        changed = list(item)
        for at in draw.choice(length, decontamination.allowed(length), replace=False):
            changed[at] = word()
        texts.append(" ".join([word() for _ in range(12)] + changed + [word() for _ in range(12)]))
    # Long items in the same benchmark, which are easy to find, must not lower the effort for short ones.
    longer = [[word() for _ in range(60)] for _ in range(300)]
    hashes = [words for *_, bounds, all_words in decontamination._hashes(pa.array([" ".join(item) for item in items + longer]))
              for words in np.split(all_words, bounds[1:-1])]
    tables = decontamination._tables(hashes, decontamination.EDITS, decontamination.RECALL)
    found = {row for row, item, *_ in decontamination._matches(pa.array(texts), hashes, tables, decontamination.EDITS) if row == item}
    assert len(found) >= 0.93 * len(items)


def test_items_without_their_first_words_are_found_beside_any_text():
    item = [f"w{i}" for i in range(30)]
    (*_, hashes), = decontamination._hashes(pa.array([" ".join(item)]))
    tables = decontamination._tables([hashes], decontamination.EDITS, decontamination.RECALL)
    quote = " ".join(item[5:] + ["and", "more"])
    for texts in ([quote], ["", "a", "b", "", quote], ["a", None, quote, "b"], ["a b c d e f g h", quote], [" ".join(item[:5]), quote]):
        found = list(decontamination._matches(pa.array(texts), [hashes], tables, decontamination.EDITS))
        assert found == [(texts.index(quote), 0, 5, 0, len(quote) - len(" and more"))]


def test_quality_counts(docs):
    for row in quality_rules.measure(docs).collect():
        text = dict(_texts())[row.doc_id] or ""
        words = _words(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + d for k, window in enumerate(windows) if windows.count(window) > 1 for d in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_each_common_word_has_its_own_share(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("ka lo mi dor van".split(), k=4))
    usual = quality_rules.COMMON_WORDS["en"]
    prose = draw.choices([*usual, None], [*usual.values(), 1000 - sum(usual.values())], k=400)
    texts = [" ".join(x or word() for x in prose), " ".join("the" if i % 3 == 0 else word() for i in range(400))]
    rows = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.kept for row in rows} == {0: True, 1: False}
    for row in rows:
        distances = []
        for usual in quality_rules.COMMON_WORDS.values():
            shares = [texts[row.doc_id].split().count(x) / 400 for x in usual]
            p, q = np.array([*shares, 1 - sum(shares)]), np.array([*usual.values(), 1000 - sum(usual.values())]) / 1000
            middle = (p + q) / 2
            distances.append(math.sqrt((np.sum(p[p > 0] * np.log2((p / middle)[p > 0])) + np.sum(q * np.log2(q / middle))) / 2))
        assert row.word_distance == pytest.approx(min(distances))


def test_prose_in_other_alphabets_is_kept(spark):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(150)) for letters in ("абвгдежиклмно", "αβγδεζηθικλμν", "abcdefghijklm")]
    rows = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.kept for row in rows} == {0: True, 1: True, 2: False}


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], rank_bpe.VOCABULARY)
    texts = [text or "" for _, text in _texts()] + ["ΑΣ don't <|endoftext|>aaaaaaa", "日本語 ½ 🙂🙂", "!!!!!! ===== \x00"]
    model = rank_bpe.vocabulary(path)
    for text, encoded in zip(texts, tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        words, special = model.pre_tokens(text)
        assert model.count(pa.array(words, pa.string())).sum() + special == len(encoded.ids)


def test_piece_segmentations_are_the_best_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_segmentation.VOCABULARY)
    model, library = piece_segmentation.vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(library.get_piece_size()) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
    fitting = {library.id_to_piece(i): library.get_score(i) for i in plain}

    def every(word: str) -> list[float]:
        if not word:
            return [0.0]
        hits = [(end, fitting[word[:end]]) for end in range(1, len(word) + 1) if word[:end] in fitting]
        if not any(end == 1 for end, _ in hits):
            hits.append((1, model.unknown))
        return [score + rest for end, score in hits for rest in every(word[end:])]

    words = ["▁therein", "▁aé日x", "ooooo", "▁", "\n\n", "ሴ"]
    found = model.n_best(words, 5)
    for i, word in enumerate(words):
        scores = found.scores[:, i]
        assert scores[scores > -math.inf].tolist() == pytest.approx(sorted(every(word), reverse=True)[:5])
    rows = piece_segmentation.encode(docs)
    assert all(row.exact for row in rows.collect())
    assert {row.doc_id: row.text for row in piece_segmentation.decode(rows).collect()} == {i: text or "" for i, text in _texts()}



def test_words_are_searched_in_small_lots_and_once_while_remembered(monkeypatch):
    """Made-up words; a small limit makes the words be forgotten between some calls."""
    model = piece_segmentation.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], piece_segmentation.VOCABULARY))
    search, lots = model.n_best, []
    monkeypatch.setattr(model, "n_best", lambda words, n: lots.append(words) or search(words, n))
    monkeypatch.setattr(piece_segmentation, "_SEARCHED_CHARS", 40)
    monkeypatch.setattr(piece_segmentation, "_KNOWN_CHARS", 200)
    known = piece_segmentation.KnownWords(model, 3)
    for call in range(12):
        words = [f"▁wor{i}ds" for i in range(call * 4, call * 4 + 12)] + ["▁" + "long" * 30] * (call == 7)
        numbers, found = known.find(words)
        want = search(words, 3)
        for i, number in enumerate(numbers):
            assert found.scores[:, number].tolist() == want.scores[:, i].tolist()
            assert [found.pieces(number, rank) for rank in range(3)] == [want.pieces(i, rank) for rank in range(3)]
    assert all(len(lot) <= 1 or sum(map(len, lot)) <= 40 for lot in lots)
    assert sum(map(len, lots)) < 12 * 12

def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://EXAMPLE.com/en/a?b", "https://www.example.com/en/", "http://a.www.example.com/en/x", "http://x.net/es/1", "http://x.net/de/",
            "http://notexample.com/en/", "http://a.com", "http://casino-win.example.org", None, "no url", "http://h?q=/en/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.RULES, url_filter.blocked_sites())
    rows = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in got.collect()}
    assert rows == {
        0: ("example.com", "/en/a", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"), 3: ("x.net", "/es/1", "net/es/", "block"),
        4: ("x.net", "/de/", None, "allow"), 5: ("notexample.com", "/en/", "com/", "allow"), 6: ("a.com", "", None, "allow"),
        7: ("casino-win.example.org", "", None, "block"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("h", "", None, "allow")}


def test_blocked_sites_come_from_a_file(spark, tmp_path):
    (tmp_path / "sites.txt").write_text("# made up for this test\nBad-Site.net\n\nhost.org/Ads/\n")
    urls = ["http://www.bad-site.net", "http://host.org/Ads/1", "http://host.org/", "http://casino-win.example.org/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = url_filter.page_url_verdicts(spark, str(tmp_path), str(tmp_path / "sites.txt")).collect()
    assert {row.page_id: row.verdict for row in got} == {0: "block", 1: "block", 2: "allow", 3: "allow"}


def test_frames_named_after_side_parts_keep_their_article():
    long = "some words of an ordinary sentence that goes on for a while " * 3
    aside = f"<div class=sidebar><p>{long}</div><div class='post-comments'><p>{long}</div>"
    for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<article class='post comments-open'>", "</article>"),
                       ("<main><article class=has-comments>", "</article></main>"), ("<div id=main class='no-sidebar'>", "</div>")):
        assert main_text.main_texts([f"{start}<p>{long}</p>{aside}{end}"]) == [long.strip()]
    comment = f"<article class=comment><p>{long}</article>"
    assert main_text.main_texts([f"<article><p>{long}</p>{comment}</article>"]) == [long.strip()]


def test_main_text_of_pages():
    long = "some words of an ordinary sentence that goes on for a while " * 3
    pages = [None, "", f"<nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1><p>x <b>y</b>z<br>{long}<p>Short.</article><footer>f</footer>",
             f"<div id=menu>m</div><div class='post'><p>{long}</div><div class=comments><p>{long}</div><script>if (a < b) '</p>'</script>",
             "<p>cut off <a href='"]
    assert main_text.main_texts(pages)[:4] == ["", "", f"A & b\nx yz {long.strip()}\nShort.", long.strip()]


def test_copies_of_a_text_are_drawn_one_by_one(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "concat('text ', id % 20) AS text", "'en' AS lang")
    drawn = language_id._sample(docs)
    assert 300 < len(drawn) < 500 and len({row.text for row in drawn}) == 20


def test_models_learn_from_known_documents(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(240):
        kind = i % 2
        words = ["".join(draw.choices(("der und ich sch ung" if kind else "the of ing and wh").split(), k=2)) for _ in range(60)]
        rows.append((i, (" ### " if i % 3 == 0 else " ").join(words), ("de", "en")[1 - kind] if i % 7 else None))
        labels.append((i, int(i % 3 != 0)))
    rows += [(900, None, "en"), (901, "123 !!", "en"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    said = {row.doc_id: row for row in language_id.identify_languages(docs).collect()}
    assert sum(said[i].lang_pred == ("en", "de")[i % 2] for i in range(240)) >= 235
    assert [said[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    scored = quality_classifier.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    held = [row for row in scored if row.held_out and row.doc_id < 240]
    assert len(scored) == 243 and sum(row.predicted == int(row.doc_id % 3 != 0) for row in held) >= 0.95 * len(held)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for result in (substring_dedup.remove_repeated_passages(docs), simhash.near_duplicates(docs), quality_rules.measure(docs),
                   rank_bpe.count_tokens(docs), piece_segmentation.encode(docs), language_id.identify_languages(docs),
                   quality_classifier.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))):
        assert result.count() == 0


def _paragraph(words: int) -> str:
    return f"<p>{' '.join(f'w{i}' for i in range(words))}</p>"


LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>k{i}</a></li>" for i in range(5)) + "</ul>"


@pytest.mark.parametrize("page, words", [
    (f"<article>{_paragraph(26)}</article><nav>{LINKS}</nav>", 26), (f"<article>{_paragraph(65)}</article><nav>{LINKS}</nav>", 65),
    (f"<article>{_paragraph(60) * 3}</article><nav>{LINKS}</nav>", 180), (f"<div>{_paragraph(65)}</div>{LINKS}", 65),
    (f"<article>{_paragraph(65)}</article><footer>{_paragraph(27)}</footer>{LINKS}", 65),
    (f"<article>{_paragraph(65)}{LINKS}{_paragraph(65) * 2}</article><nav>{LINKS}</nav>", 195), (f"<article>{_paragraph(3)}</article>", 3),
    (f"<nav>{LINKS}</nav><article><h1><a href='/'>A linked headline of seven plain words</a></h1>{_paragraph(40)}</article>", 47),
])
def test_articles_keep_their_paragraphs_whatever_stands_beside_them(page, words):
    assert len(main_text.main_texts([page])[0].split()) == words


def test_named_parts_decide_for_plain_text():
    """In elements named as the article all plain text is kept, in those named as side parts none is."""
    import itertools
    rows = np.array(list(itertools.product((1, 2), (1, 3, 8, 20, 90), (0, 0.3), (0, 1, 9, 90), (0, 1), (0, 1, 9, 90), (0, 1))), float)
    assert (main_text.block_classifier().decide(rows) == (rows[:, 0] == 1)).all()


def test_articles_are_found_without_telling_names(data_root):
    """With names taken away and every part a div, word counts and link densities still find the articles."""
    import pyarrow.parquet as pq
    pages = [page for page in pq.read_table(os.path.join(data_root, "sf0.01", "pages.parquet")).column("html").to_pylist() if page]
    bare = [re.sub(r"<(/?)(?:article|main|nav|footer|aside|header|form)\b[^>]*", r"<\1div", re.sub(r"\s(?:class|id|role)=(\"[^\"]*\"|'[^']*'|[^\s>]+)", "", page)) for page in pages]
    same, given, found = 0, 0, 0
    for named, unnamed in zip(main_text.main_texts(pages), main_text.main_texts(bare)):
        named, unnamed = set(named.split("\n")), set(unnamed.split("\n"))
        size = lambda blocks: sum(len(block.split()) for block in blocks)
        same, given, found = same + size(named & unnamed), given + size(named), found + size(unnamed)
    assert same > 0.95 * given and same > 0.95 * found


def test_very_long_words_are_counted_like_the_library(spark):
    """Words that are merged one by one give the library's counts; one of a million letters takes seconds."""
    import time

    import tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, rank_bpe.VOCABULARY)
    library, draw = tokenizers.Tokenizer.from_file(path), random.Random(4)
    texts = ["a" * 5000, "ab" * 3001 + " end", *("".join(draw.choices("etaoinshr" if i % 2 else "éthe中文数据", k=draw.randint(500, 4000))) for i in range(12))]
    got = rank_bpe.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), folder).collect()
    assert {row.doc_id: row.n_tokens for row in got} == {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}
    start = time.monotonic()
    rank_bpe.vocabulary(path).count(pa.array(["".join(draw.choices("etaoinshr", k=1_000_000))]))
    assert time.monotonic() - start < 60


def test_hosts_of_very_many_labels_are_judged(spark):
    import resource
    rows = [(1, "http://" + "a." * 100_000 + "example.com/en/x"), (2, "http://" + "a." * 100_000 + "com"), (3, "http://www.example.com/en/"), (4, "http://" + "b" * 100_000)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), url_filter.RULES, ["example.org/"]).collect()
    assert {row.page_id: row.rule for row in got} == {1: "example.com/en/", 2: None, 3: "www.example.com/en/", 4: None}
    assert resource.getrusage(resource.RUSAGE_CHILDREN).ru_maxrss < 4 << 20


def test_items_are_found_alike_in_tables_of_any_size(spark, monkeypatch):
    """Quotations that overlap are found and cut in the same way whether items are sent at once or one at a time."""
    words = [f"v{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(words[5 * i:5 * i + 20])) for i in range(8)], "item_id int, text string").coalesce(1)
    docs = spark.createDataFrame([(1, "before " + " ".join(words) + " after"), (2, " ".join(words[:24])), (3, None), (4, "nothing")], "doc_id int, text string")
    results = []
    for size in (1, 3, 20_000):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", size)
        results.append((sorted(map(str, decontamination.benchmark_matches(docs, items).collect())), sorted(map(str, decontamination.remove_benchmark_items(docs, items).collect()))))
    assert results[0] == results[1] == results[2] and len(results[0][0]) >= 8
