"""WARC archives of web pages, with a two-level capture index.

Every capture gets a key: its URL with the host reversed, so that the pages of a domain lie together,
then the page number. The captures are sorted by key and written as compressed blocks of lines. A
sparse directory names the first key of each block. A lookup finds the block by binary search in
the directory, reads that block's range of bytes, and finds the capture by binary search in it.
The capture names the range of bytes that holds its record in an archive.

Archives and index lie in one folder that all executors reach, through any file system that pyarrow
knows. Each attempt of a task writes files of its own; only those of attempts that succeeded are
named in the index, so lost executors leave at most files that nothing reads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.texts import map_batches, opened, stored
from pawprint.workspace import fresh_folder

#: Lines in a block of the index.
BLOCK_LINES = 2_000
#: Longest key; a longer URL is cut and its digest added.
KEY_BYTES = 400
PAGE_URI = "urn:page:"
EMPTY_TIME = "1970-01-01T00:00:00Z"

CAPTURES = "key string, page_id long, archive string, offset long, length long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")


def digest_of(payload: bytes) -> str:
    """The bare base32 SHA-1 that archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def capture_key(url: str | None, page_id: int | None) -> str:
    """``com,example,www)/path?query 0000000000000000042``: pages of a domain sort next to each other."""
    url = " ".join((url or "").split())
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
        found = f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # not a URL: it is its own key
        found = url
    found = found.replace(" ", "%20")
    raw = found.encode("utf-8", "replace")
    if len(raw) > KEY_BYTES:
        found = raw[:KEY_BYTES].decode("utf-8", "ignore") + "#" + hashlib.sha1(raw).hexdigest()
    return f"{found} {'-' if page_id is None else format(page_id + 2**63, '020d')}"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           is_revisit: bool) -> bytes:
    """One compressed WARC record; a revisit has the HTTP header of its page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda page: f"<{PAGE_URI}{'' if page is None else page}>"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {EMPTY_TIME}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if is_revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {name(refers_to)}"]
    block = http if is_revisit else http + payload
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode("utf-8", "replace")
    packer = zlib.compressobj(6, wbits=31)  # a gzip member of its own, so that it can be read alone
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> tuple:
    """The RECORDS columns of a compressed record. A response's digest and size come from its payload."""
    whole = zlib.decompress(data, wbits=31)
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.match(rf"<{PAGE_URI}(-?\d+)>", fields.get(name, ""))) else None
    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), size,
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, page("WARC-Refers-To"), None)
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), len(payload), digest_of(payload), kind, None, payload


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of the rows whose payloads are equal and have ``least_bytes`` or more, one with the largest
    page_id is written in full; the others revisit it. Returns CAPTURES, one row per record.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))

    def digests(batch: pa.RecordBatch) -> dict:
        payloads = batch.column("payload").to_pylist()
        return {"page_id": batch.column("page_id"), "digest": [digest_of(p) for p in payloads],
                "size": [len(p) for p in payloads], "url_key": batch.column("url_key")}

    url_key = F.xxhash64("url")
    small = map_batches(rows.select("page_id", "payload", url_key.alias("url_key")), digests,
                        "page_id long, digest string, size long, url_key long")
    firsts = stored(small.where(F.col("size") >= least_bytes).groupBy("digest")
                    .agg(F.count("*").alias("n"), F.max(F.struct("page_id", "url_key")).alias("first"))
                    .where("n > 1").select("digest", "first"), "page-firsts")
    hashed = map_batches(rows, lambda b: {"digest": [digest_of(p) for p in b.column("payload").to_pylist()]},
                         "digest string", keep=True)
    known = hashed.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.col("first.page_id").alias("refers_to"),
        F.col("first").isNotNull().alias("shared"),
        F.coalesce(F.col("page_id").eqNullSafe(F.col("first.page_id")) & (url_key == F.col("first.url_key")),
                   F.lit(False)).alias("is_first"))
    schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()),
                        ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = opened(folder)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                found = []
                for page_id, url, payload, digest, refers_to, shared, is_first in zip(
                        *(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None:
                        fs.create_dir(root, recursive=True)
                        out = fs.open_output_stream(f"{root}/{name}", compression=None)
                    data = record(page_id, url, payload, digest, refers_to, shared and not is_first)
                    out.write(data)
                    found.append((capture_key(url, page_id), page_id, name, offset, len(data)))
                    offset += len(data)
                yield _batch(found, schema)
        finally:
            if out is not None:
                out.close()

    return stored(known.mapInArrow(write, CAPTURES), "captures")


class CaptureIndex:
    """Captures sorted by key in compressed blocks, found through a sparse directory of first keys."""

    def __init__(self, spark: SparkSession, folder: str, shards: list[tuple[str, str]]) -> None:
        self.spark, self.folder = spark, folder
        #: First key and file of each shard, in order: one entry per task that wrote the index.
        self.shards = sorted(shards)

    @staticmethod
    def write(captures: DataFrame, folder: str) -> CaptureIndex:
        """Sorts ``captures`` (CAPTURES) into index files in ``folder``.

        Each file ends with the directory of its blocks. Only the first key of each file comes to
        Spark's driver; there are as many as shuffle partitions.
        """
        columns = ["key", "page_id", "archive", "offset", "length"]
        places = ["key", "archive", "offset"]

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = opened(folder)
            name, directory, lines, offset, out = f"index-{uuid.uuid4().hex}.gz", [], [], 0, None

            def flush() -> None:
                nonlocal offset, lines
                data = zlib.compress("\n".join(lines).encode("utf-8", "replace"), 6)
                out.write(data)
                directory.append(f"{lines[0].split(chr(9))[0]}\t{offset}\t{len(data)}")
                offset, lines = offset + len(data), []

            for batch in batches:
                for key, page_id, archive, at, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None:
                        fs.create_dir(root, recursive=True)
                        out = fs.open_output_stream(f"{root}/{name}", compression=None)
                    lines.append(f"{key}\t{'' if page_id is None else page_id}\t{archive}\t{at}\t{length}")
                    if len(lines) == BLOCK_LINES:
                        flush()
            if out is not None:
                if lines:
                    flush()
                data = zlib.compress("\n".join(directory).encode("utf-8", "replace"), 6)
                out.write(data + len(data).to_bytes(8, "little"))
                out.close()
                first = directory[0].split("\t")[0]
                yield pa.RecordBatch.from_pydict({"first_key": [first], "file": [name]})

        ordered = captures.select(*columns).repartitionByRange(*places).sortWithinPartitions(*places)
        shards = ordered.mapInArrow(blocks, "first_key string, file string").collect()
        return CaptureIndex(captures.sparkSession, folder, [(r["first_key"], r["file"]) for r in shards])

    def find(self, wanted: DataFrame) -> DataFrame:
        """The captures (CAPTURES) of each row of ``wanted`` (page_id, url), one row per record with that key.

        Rows are put in the order of the index first, so each task reads each of its blocks once.
        """
        folder, shards = self.folder, self.shards
        schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()),
                            ("offset", pa.int64()), ("length", pa.int64())])
        keyed = map_batches(wanted.select("page_id", "url").distinct(), lambda b: {"key": [
            capture_key(u, p) for u, p in zip(b.column("url").to_pylist(), b.column("page_id").to_pylist(), strict=True)]},
            "key string").distinct()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = opened(folder)
            firsts = [key for key, _ in shards]
            blocks = _Blocks(fs, root)
            for batch in batches:
                found = []
                for key in batch.column("key").to_pylist():
                    # Captures with equal keys may go on in the next block or shard.
                    for shard in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                        found += blocks.captures(shards[shard][1], key)
                yield _batch(found, schema)

        return keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(search, CAPTURES)


class _Blocks:
    """Reads an index file's directory and blocks by their ranges of bytes, and keeps the last of each."""

    def __init__(self, fs, root: str) -> None:
        self._fs, self._root, self._name, self._at = fs, root, None, None

    def _open(self, name: str) -> None:
        if name == self._name:
            return
        self._file, self._name, self._at = self._fs.open_input_file(f"{self._root}/{name}"), name, None
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        lines = zlib.decompress(self._file.read_at(length, size - 8 - length)).decode().split("\n")
        self._directory = [line.split("\t") for line in lines]
        self._firsts = [key for key, *_ in self._directory]

    def captures(self, name: str, key: str) -> list[tuple]:
        self._open(name)
        found = []
        for at in range(max(bisect_left(self._firsts, key) - 1, 0), bisect_right(self._firsts, key)):
            if at != self._at:
                _, offset, length = self._directory[at]
                text = zlib.decompress(self._file.read_at(int(length), int(offset))).decode()
                self._lines, self._at = [line.split("\t") for line in text.split("\n")], at
                self._keys = [line[0] for line in self._lines]
            for line in self._lines[bisect_left(self._keys, key):bisect_right(self._keys, key)]:
                found.append((key, int(line[1]) if line[1] else None, line[2], int(line[3]), int(line[4])))
        return found


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records (RECORDS) at the places that ``captures`` name, read by ranges of bytes."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = opened(folder)
        name, file = None, None
        for batch in batches:
            for lo in range(0, len(batch), 500):
                found = []
                for archive, offset, length in zip(*(c.to_pylist() for c in batch.slice(lo, 500).columns), strict=True):
                    if archive != name:
                        file, name = fs.open_input_file(f"{root}/{archive}"), archive
                    found.append(parsed(file.read_at(length, offset)))
                yield _batch(found, schema)

    places = captures.select("archive", "offset", "length")
    return (places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(read, RECORDS))


def archive_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives with an index, then looks every page up and reads it back.

    ``folder`` must be new and reached by all executors; by default it lies in the shared checkpoint
    folder. Returns RECORDS, one row per row of ``pages``; revisits have no payload but the size and digest
    of the page they refer to. A null html is an empty payload. Repeated rows are records each; of equal
    rows, each is a response if one is. An empty table gives an empty result; other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "archives")
    captures = write_archives(pages, folder, least_bytes)
    index = CaptureIndex.write(captures, folder)
    return read_records(index.find(pages), folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of ``folder`` as its record in the archives says."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
