"""URL filtering by rules and blocked sites, looked up in a sorted digest array.

Entries are host and path prefix, as in ``example.com/en/``. Their 64-bit xxHash keys lie sorted in a
file that every executor maps into memory, so tables of millions of entries cost little more
than the pages that look-ups touch. A URL is probed under its host and every parent domain, with every
prefix length that entries use, by one vectorised binary search for a whole batch. Equal keys are confirmed
against the stored string, so a collision never decides.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.workers import ship_package
from shopstream.session import table_path

ALLOW, BLOCK = "allow", "block"
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
# Names of site owners whose sites are blocked where no rule speaks, under each of these domains.
BLOCKED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
DOMAINS = ("example.com", "example.net", "example.org")


def blocked_sites() -> list[str]:
    return [f"{site}.{domain}/" for site in BLOCKED_SITES for domain in DOMAINS]


def read_sites(spark: SparkSession, path: str) -> Iterator[str]:
    """The entries of a text file, or a folder of them, with a host or a host and path prefix on each line.

    Hosts are lower-cased; blank lines and lines that begin with ``#`` are left out.
    """
    for row in spark.read.text(path).toLocalIterator():
        host, _, prefix = row.value.strip().partition("/")
        if host and not host.startswith("#"):
            yield f"{host.lower()}/{prefix}"


class DigestTable:
    """A file of sorted 64-bit keys with their strings, mapped into memory.

    Layout, in 64-bit words: number of entries, then the keys, then the strings' offsets
    (one more than entries); then the strings' bytes.
    """

    def __init__(self, path: str) -> None:
        whole = np.memmap(path, np.uint8, "r")
        size = int(whole[:8].view(np.uint64)[0])
        self.keys = whole[8: 8 + 8 * size].view(np.uint64)
        self.offsets = whole[8 + 8 * size: 16 + 16 * size].view(np.int64)
        self.strings = whole[16 + 16 * size:]

    @staticmethod
    def write(entries: Iterable[str], path: str) -> None:
        keyed = sorted((xxhash.xxh64_intdigest(entry.encode()), entry.encode()) for entry in set(entries))
        with open(path, "wb") as file:
            file.write(np.array([len(keyed)], np.uint64).tobytes())
            file.write(np.array([key for key, _ in keyed], np.uint64).tobytes())
            file.write(np.cumsum([0, *(len(entry) for _, entry in keyed)], dtype=np.int64).tobytes())
            file.write(b"".join(entry for _, entry in keyed))

    def contains(self, probes: list[bytes]) -> np.ndarray:
        """Whether each probe is an entry."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        low = np.searchsorted(self.keys, keys)
        found = np.zeros(len(probes), bool)
        for i in np.flatnonzero(np.searchsorted(self.keys, keys, "right") > low):
            at = low[i]
            while at < len(self.keys) and self.keys[at] == keys[i] and not found[i]:
                found[i] = self.strings[self.offsets[at]: self.offsets[at + 1]].tobytes() == probes[i]
                at += 1
        return found


@lru_cache(maxsize=8)
def _opened(name: str) -> DigestTable:
    return DigestTable(SparkFiles.get(name))


def _shared(spark: SparkSession, entries: Iterable[str]) -> tuple[str, list[int], int]:
    """Send a table of entries to all executors: its file name, the lengths of the entries' paths, and of the longest host."""
    entries = list(entries)
    file, path = tempfile.mkstemp(suffix=".digests", dir=os.path.realpath(tempfile.gettempdir()))
    os.close(file)
    DigestTable.write(entries, path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path), sorted({len(entry) - entry.index("/") for entry in entries}, reverse=True), max((entry.index("/") for entry in entries), default=0)


def longest_entries(hosts: list[str], paths: list[str], table: DigestTable, lengths: list[int], longest: int) -> list[str | None]:
    """For each URL the longest entry that fits: its host or a parent of it, and a start of its path.

    ``longest`` is the length of the longest host of an entry; longer ones aren't probed.
    """
    probes, owners = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        if len(host) > longest:
            host = host[len(host) - longest - 1:].partition(".")[2]
        while host:
            for length in lengths:
                if length <= len(path):
                    probes.append((host + path[:length]).encode())
                    owners.append(i)
            host = host.partition(".")[2]
    best: list[str | None] = [None] * len(hosts)
    for k in np.flatnonzero(table.contains(probes)):
        entry = probes[k].decode()
        if len(entry) > len(best[owners[k]] or ""):
            best[owners[k]] = entry
    return best


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str]) -> DataFrame:
    """The pages with ``host, path, rule`` and ``verdict``; input columns of these names are replaced.

    ``host`` is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; ``path``
    goes on up to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``. The longest rule whose host
    is the URL's or a parent domain, and whose path starts the URL's, gives the verdict. Where no rule
    fits, ``rule`` is null and a URL is blocked if an entry of ``blocked`` fits, else allowed.
    """
    ship_package(pages)
    spark = pages.sparkSession
    rule_file, blocked_file = _shared(spark, rules), _shared(spark, blocked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            chosen = longest_entries(hosts, paths, _opened(rule_file[0]), *rule_file[1:])
            listed = longest_entries(hosts, [path or "/" for path in paths],
                                     _opened(blocked_file[0]), *blocked_file[1:])
            verdicts = [rules[rule] if rule else BLOCK if entry else ALLOW for rule, entry in zip(chosen, listed)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chosen, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring_index(
        url.substr(F.instr(url, "://") + 3, F.length(url)), "?", 1), "#", 1)).otherwise("")
    host = F.substring_index(after, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.drop("host", "path", "rule", "verdict").select("*", lower.alias("host"), after.substr(F.length(host) + 1, F.length(after)).alias("path"))
    return parts.mapInArrow(run, parts.select("*").schema.add("rule", "string").add("verdict", "string"))


def page_url_verdicts(spark: SparkSession, sf_dir: str, sites: str | None = None) -> DataFrame:
    """Which pages may be used, judged by their URL.

    ``sites``, or else the environment variable ``BLOCKED_SITES``, names a file of blocked sites as ``read_sites``
    takes it. Without either, a short built-in list of examples holds.
    """
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    sites = sites or os.environ.get("BLOCKED_SITES")
    return judge_urls(pages, RULES, read_sites(spark, sites) if sites else blocked_sites()).drop("url")
