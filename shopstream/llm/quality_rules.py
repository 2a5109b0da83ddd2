"""Quality rules on whole texts, in Spark's own functions only.

Besides plain length and repetition rules, a document is judged by how its characters and its
common words are distributed: its histograms are compared with those of ordinary prose in each
language by the Jensen-Shannon distance. Junk such as symbol noise, capitals throughout or bare
lists lies far from every language. Short texts have rough histograms, so each comparison needs a
minimum length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Shortest texts whose histograms are compared.
MIN_CHARS = 200
MIN_COMMON_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28

# Every character is spelled out: Java tests such a set with one look-up, but ranges one by one.
BLANKS = r"\x20\x09\x0A\x0B\x0C\x0D"
SPACE = f"[{BLANKS}]+"
# Character classes, with the share of each in running prose.
CHARACTER_CLASSES = {"ABCDEFGHIJKLMNOPQRSTUVWXYZ": 0.03, "0123456789": 0.01, "#*$%&|<>{}=_^~\\\\\\[\\]": 0.001, "!": 0.002}
# The most frequent words of each language, with how many of 1,000 words each makes up in good texts.
COMMON_WORDS = {
    "en": dict(the=50.3, of=26.2, a=12.7, to=15.5, it=7.2, that=8.5, was=6.2, on=6.0, are=4.2, by=4.3, at=3.8, be=4.5, this=4.1)
          | {"and": 21.2, "in": 10.8, "is": 9.6, "for": 7.1, "with": 5.4, "as": 4.8, "from": 3.3},
    "de": dict(der=50.0, die=26.1, und=21.1, den=13.4, von=10.6, zu=9.1, das=8.8, mit=7.4, sich=7.0, des=5.9, auf=5.9, für=5.5, ist=4.7,
               im=4.5, dem=4.3, nicht=3.8, ein=4.1, eine=4.2, als=3.2) | {"in": 15.4},
    "fr": dict(de=50.8, la=27.3, le=20.0, et=15.5, les=12.9, des=11.1, en=9.8, un=8.8, du=7.1, une=6.6, que=6.0, est=5.8, pour=5.9,
               qui=4.6, dans=4.7, par=4.0, sur=4.0, au=4.0, pas=4.0),
    "es": dict(de=50.8, la=26.4, que=20.2, el=15.1, en=13.2, y=10.5, los=9.8, se=8.4, las=7.3, por=6.3, un=6.2, para=4.4, con=5.2,
               no=5.1, una=4.6, su=4.3, es=3.8, al=4.1) | {"del": 7.0},
}
# The letters of these languages. A text with more than this percentage of others is in none of them.
ALPHABET = "a-zA-ZäöüßÄÖÜàâæçéèêëîïôœùûÿÀÂÆÇÉÈÊËÎÏÔŒÙÛŸñáíóúÑÁÍÓÚªº"
MAX_OTHER_LETTERS_PERCENT = 2
EVERY_COMMON_WORD = sorted({word for words in COMMON_WORDS.values() for word in words})


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def jensen_shannon(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from a fixed one; both sum to 1."""
    def part(p: Column, q: float) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + (q * F.log2(F.lit(q) / middle) if q else 0.0)
    total = sum((part(p, q) for p, q in zip(shares[1:], reference[1:])), part(shares[0], reference[0]))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _code(word: str) -> str:
    return chr(33 + EVERY_COMMON_WORD.index(word))


def _word_distance(codes: Column, n_words: Column, usual: dict[str, float]) -> Column:
    """Jensen-Shannon distance of a text's words from a language's, with a bin for each common word and one for the rest.

    ``codes`` has one character for each common word in the text: characters are counted faster than words.
    """
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + q * F.log2(2 * q / (p + q))
    share = lambda others: (F.length(codes) - F.length(others)) / n_words
    bins = F.array(*(F.struct(F.lit(_code(word)).alias("code"), F.lit(per_mille / 1000).alias("usual")) for word, per_mille in usual.items()))
    words = F.aggregate(bins, F.lit(0.0), lambda total, x: total + _let(
        share(F.replace(codes, x["code"], F.lit(""))), lambda p: part(p, x["usual"])))
    rest = _let(1 - share(F.translate(codes, "".join(map(_code, usual)), "")), lambda p: part(p, F.lit(1 - sum(usual.values()) / 1000)))
    return F.sqrt(F.greatest((words + rest) / 2, F.lit(0.0)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the same text."""
    def covered(hashes: Column, bits: Column, mask: Column) -> Column:
        # A window's hash and, in as many low bits as it needs, its position: numbers sort fast.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))

        def position_if_repeated(sorted_windows: Column) -> Callable[[Column, Column], Column]:
            same = lambda x, y: F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0
            return lambda x, i: same(x, F.get(sorted_windows, i - 1)) | same(x, F.get(sorted_windows, i + 1))

        again = _let(placed, lambda s: F.filter(s, position_if_repeated(s)))
        return _let(F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask))), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)).cast("long")),
            F.lit(0).cast("long"), lambda total, x: total + x))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
        _let((F.floor(F.log2(F.size(h))) + 1).cast("int"), lambda bits: _let(
            F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, lambda mask: covered(h, bits, mask)))))


def measure(docs: DataFrame) -> DataFrame:
    """The documents with their counts and verdicts.

    Added: ``n_words`` (runs of anything but white space), ``word_chars`` (characters in them),
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more), ``base_failed`` (under
    50 words, or over half of them repeated), ``character_distance`` and ``word_distance`` (from the
    nearest language; null below the minimum lengths) and ``kept``. Input columns of these names are
    replaced. A null text counts as empty and is not kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    rows = docs.drop(*added).select(
        "*", F.length(text).alias("_length"), F.array_remove(F.split(text, SPACE), "").alias("_words"),
        # White space and the characters of a class; in prose that leaves little to count in.
        F.regexp_replace(text, f"[^{BLANKS}{''.join(CHARACTER_CLASSES)}]+", "").alias("_spaced"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    rows = rows.select("*", F.regexp_replace("_spaced", SPACE, "").alias("_marks"),
                       F.array_join(F.transform(
                           F.filter("_words", lambda word: word.isin(*EVERY_COMMON_WORD)),
                           lambda word: F.char(F.array_position(F.lit(EVERY_COMMON_WORD), word) + 32)), "").alias("_common"))
    count = lambda chars: (F.length("_marks") - F.length(F.regexp_replace("_marks", f"[{chars}]+", ""))).cast("long")
    rows = rows.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        (F.col("_length") - F.length("_spaced") + F.length("_marks")).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), _repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.array(*(count(c) for c in CHARACTER_CLASSES)).alias("_classes"))
    classes = [F.col("_classes")[i] / F.col("word_chars") for i in range(len(CHARACTER_CLASSES))]
    ordinary = list(CHARACTER_CLASSES.values())
    characters = jensen_shannon([*classes, 1 - sum(classes[1:], classes[0])], [*ordinary, 1 - sum(ordinary)])
    common = [_word_distance(F.col("_common"), F.col("n_words"), usual) for usual in COMMON_WORDS.values()]
    rows = rows.select(
        "*", ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        F.when(F.col("word_chars") >= MIN_CHARS, characters).alias("character_distance"),
        F.when(F.col("n_words") >= MIN_COMMON_WORDS, F.least(*common)).alias("word_distance"))
    far = (F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False))
           | F.when(F.col("word_distance") > MAX_WORD_DISTANCE, 100 * F.length(F.regexp_replace(text, f"[\\P{{L}}{ALPHABET}]+", ""))
                    <= MAX_OTHER_LETTERS_PERCENT * F.col("word_chars")).otherwise(F.lit(False)))
    rows = rows.withColumn("kept", ~F.col("base_failed") & ~far)
    # A generator of one row: a filter on the verdict stays above it. Moved below, as the optimizer
    # would, it would repeat all the work once for every use of a count.
    return rows.select(*(rows[name] for name in docs.columns if name not in added), F.inline(F.array(F.struct(*added))))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows whose text passes the rules, with the input's columns."""
    return measure(docs.select(F.struct("*").alias("row"), "text")).where("kept").select("row.*")


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return measure(spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text"))
