"""Web archives: pages as WARC records in sorted, compressed files, and back.

Pages are cut into shards, ranges of page ids of about equal size, whose bounds depend on the rows alone. A task
sorts its shard and writes one compressed member for each record, beginning a new file when one is full. Every
header and digest is made anew from the payload. A file is written under a temporary name and then renamed; the
manifest, written last, lists the files of a whole archive. A task that runs twice makes the same files again, and an
archive whose writing failed has no manifest and can't be read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import stored
from shopstream.llm.workers import ship_package
from shopstream.session import run_dir, table_path

FILE_BYTES = 256 << 20
REVISIT_BYTES = 100
# Payload bytes of a shard: enough for about a thousand shards, within these bounds.
SHARDS, SHARD_BYTES = 1000, (16 << 20, 4 << 30)
SAMPLED_PAGES = 20_000
DATE = "2000-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, first_id long, last_id long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
           "payload binary")


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as Spark names it, and the folder's path there."""
    folder = re.sub(r"^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload or, if ``refers_to`` names another page, a revisit without it."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id, digest), "WARC-Date": date,
        # A line break would end the header.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda found: quote(found[0]), url),
        "WARC-Profile": _SAME_PAYLOAD if revisit else None, "WARC-Refers-To": record_id(refers_to, digest) if revisit else None,
        "Page-Id": page_id, "Refers-To-Page-Id": refers_to, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value not in (None, ""))
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _ShardFiles:
    """The files of one shard, each under a temporary name until it is whole."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.system, self.path = _opened(folder)
        self.shard, self.file_bytes, self.part, self.file = shard, file_bytes, 0, None

    def add(self, page_id: int | None, record: bytes) -> Iterator[tuple]:
        """Add a record; gives the manifest's row of the file that it fills."""
        if self.file is None:
            self.name = f"pages-{self.shard:06d}-{self.part:04d}.warc.gz"
            self.temporary = f"{self.path}/_temporary/{self.name}.{uuid.uuid4().hex}"
            self.system.create_dir(f"{self.path}/_temporary", recursive=True)
            self.file = self.system.open_output_stream(self.temporary, compression=None)
            self.records, self.bytes, self.first = 0, 0, page_id
        member = gzip.compress(record, 6, mtime=0)
        self.file.write(member)
        self.records, self.bytes, self.last = self.records + 1, self.bytes + len(member), page_id
        if self.bytes >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.file is not None:
            self.file.close()
            self.system.move(self.temporary, f"{self.path}/{self.name}")
            yield self.name, self.records, self.bytes, self.first, self.last
            self.file, self.part = None, self.part + 1


def shard_bounds(sizes: DataFrame) -> np.ndarray:
    """The smallest page id of every shard but the first, from ``page_id, bytes`` of all pages.

    Shards are balanced over a sample of about ``SAMPLED_PAGES`` ids, chosen by their hashes and so the same in every run.
    """
    sizes = sizes.where("page_id is not null")
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = -(-total // min(max(total // SHARDS, SHARD_BYTES[0]), SHARD_BYTES[1]))
    if shards < 2:
        return np.zeros(0, np.int64)
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < int((1 << 40) * min(1, SAMPLED_PAGES / rows))
    sample = sizes.where(drawn).groupBy("page_id").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values("page_id")
    if sample.empty:
        return np.zeros(0, np.int64)
    up_to = sample["bytes"].to_numpy().cumsum()
    return np.unique(sample["page_id"].to_numpy()[np.searchsorted(up_to, up_to[-1] * np.arange(1, shards) / shards)])


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE) -> None:
    """Write ``page_id, url, html`` as WARC records to a new folder; other columns are left out.

    The payload is the html in UTF-8, empty for null. Of the pages with one payload of 100 bytes or more, that with the smallest id is a
    response and the others revisit it; shorter payloads are always responses. Rows that also share their id are of one
    kind. A page without an id is a response. A file ends with the record that takes it to ``file_bytes``, so a record of any length is kept whole.
    """
    ship_package(pages)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    hashed = pages.select("*", F.sha2("payload", 256).alias("digest"))
    bounds = shard_bounds(pages.select("page_id", F.octet_length("payload").alias("bytes")))

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.where(page_id.isna(), 0, np.searchsorted(bounds, page_id.fillna(0).astype("int64"), "right")))

    # Payloads move once, to their shard. Which of them repeat is found on digests alone and sent there as notes.
    digests = hashed.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    repeated = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"))
    notes = digests.join(repeated, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")
    rows = (hashed.unionByName(notes, allowMissingColumns=True).withColumn("shard", shard_of("page_id"))
            .repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "digest", "url"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, noted, done = None, {}, []
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("shard", "page_id", "url", "digest", "payload", "refers_to"))):
                shard, page_id, url, digest, payload, refers_to = (value.as_py() for value in row)
                if refers_to is not None:
                    noted = {key: value for key, value in noted.items() if key[0] == page_id} | {(page_id, digest): refers_to}
                    continue
                if files is None or files.shard != shard:
                    done += files.close() if files else ()
                    files = _ShardFiles(folder, shard, file_bytes)
                done += files.add(page_id, record_bytes(page_id, url, payload, digest, noted.get((page_id, digest)), date))
        done += files.close() if files else ()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "first_id", "last_id"), row)) for row in done], schema=pa.schema(
            [("file", pa.string()), *((name, pa.int64()) for name in ("records", "bytes", "first_id", "last_id"))]))

    rows.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")


def read_records(file) -> Iterator[dict]:
    """The response and revisit records of an open, uncompressed WARC stream, their digests checked."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
        number = {name: int(headers[name]) if name in headers else None for name in ("page-id", "refers-to-page-id")}
        yield {"page_id": number["page-id"], "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
               "payload_bytes": int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1]), "payload_digest": digest,
               "refers_to": number["refers-to-page-id"], "payload": None if revisit else payload}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of an archive that ``write_archive`` finished; ``payload`` is null for revisits, and left out without ``payloads``."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    ship_package(files)
    schema = spark.createDataFrame([], RECORDS).drop(*(() if payloads else ("payload",))).schema
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in RECORDS.split(", ")) if name in schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for record in read_records(file):
                        rows.append(record)
                        size += 1000 + len(record["payload"] or b"") * payloads
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all web pages in the shared folder and list the records as the archive holds them."""
    folder = run_dir(spark, "page_archive")
    write_archive(spark.read.parquet(table_path(sf_dir, "pages")), folder)
    return read_archive(spark, folder, payloads=False)
