"""WARC archives: writing, mending archives that are one long gzip stream, and reading by offset.

Crawlers and copying tools at times leave a whole archive as a single gzip stream, in which no record can be reached
without inflating all before it. ``normalise`` inflates such a file once, as a stream, writes every record as a gzip member
of its own, and beside the file an index of where each record starts.

Files are written and read by the executors through pyarrow's file systems, so a folder may be a URI of any store
it knows (file, hdfs, s3, gs) or a plain path that all machines share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import batches, new_path, rows, stored, table

FILE_BYTES = 64 << 20  # inflated bytes after which a new archive is begun
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"  # for pages that carry no time of capture


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = UNKNOWN_DATE) -> bytes:
    """One WARC record: the page's response, or a revisit of the page that had the same payload first."""
    block = HTTP + payload if refers_to is None else HTTP
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="%:/?#[]@!$&'()*+,;=~")), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of each record of a gzipped archive, whatever its members are. Holds one record at a time."""
    with gzip.GzipFile(fileobj=source) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            head = line
            while (line := stream.readline()).strip():
                head += line
            fields = headers(head)
            yield fields, head + b"\r\n" + stream.read(int(fields["content-length"])) + b"\r\n\r\n"


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Rewrite an archive with one gzip member for each record, and index them. Returns the number of records.

    A line of the index is a JSON object with the record's id, URL, type, offset and length in the new archive.
    """
    at = count = 0
    for fields, whole in records(source):
        packed = gzip.compress(whole, 6, mtime=0)
        target.write(packed)
        entry = {"id": fields["warc-record-id"], "url": fields.get("warc-target-uri"), "type": fields["warc-type"], "offset": at, "length": len(packed)}
        index.write(json.dumps(entry).encode() + b"\n")
        at, count = at + len(packed), count + 1
    return count


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as archives of one gzip stream each; returns their names (``name``).

    A task that runs again writes files of other names; only those of the run that counted are returned.
    """
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _opened(folder)
        files.create_dir(top, recursive=True)
        context, part, stream, packer, size = TaskContext.get(), 0, None, None, 0
        for batch in source:
            for page, url, html, refers_to in rows(batch, 32):
                if stream is None:
                    name = f"pages-{context.partitionId():05d}-{part:03d}-{context.taskAttemptId()}.warc.gz"
                    stream, packer, size = files.open_output_stream(f"{top}/{name}", compression=None), zlib.compressobj(6, zlib.DEFLATED, 31), 0
                whole = record(page, url, (html or "").encode("utf-8", "surrogatepass"), refers_to)
                stream.write(packer.compress(whole))
                size += len(whole)
                if size >= FILE_BYTES:
                    stream.write(packer.flush())
                    stream.close()
                    stream, part = None, part + 1
                    yield pa.RecordBatch.from_pydict({"name": [name]})
        if stream is not None:
            stream.write(packer.flush())
            stream.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})
    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "name string")


def normalise_archives(names: DataFrame, source_folder: str, folder: str) -> DataFrame:
    """Normalise the named archives of one folder into another, each with its index beside it (``.index``).

    Returns the new ``name`` and its number of ``records``. One task handles one archive at a time.
    """
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, old), (_, new) = _opened(source_folder), _opened(folder)
        files.create_dir(new, recursive=True)
        for batch in source:
            for (name,) in rows(batch):
                done = f"{name.removesuffix('.warc.gz')}-{TaskContext.get().taskAttemptId()}.warc.gz"
                with files.open_input_stream(f"{old}/{name}", compression=None) as a, files.open_output_stream(f"{new}/{done}", compression=None) as b, files.open_output_stream(f"{new}/{done}.index") as c:
                    count = normalise(a, b, c)
                yield pa.RecordBatch.from_arrays([pa.array([done]), pa.array([count], pa.int64())], names=["name", "records"])
    return names.select("name").mapInArrow(run, "name string, records long")


def read_archives(names: DataFrame, folder: str) -> DataFrame:
    """Every record of the named archives, found by its index entry.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to, url and payload. A response's size and digest
    are taken from its payload; a revisit has none, so its headers tell.
    """
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _opened(folder)

        def found():
            for batch in source:
                for (name,) in rows(batch):
                    with files.open_input_stream(f"{top}/{name}.index") as lines, files.open_input_file(f"{top}/{name}") as archive:
                        for line in gathered(lines):
                            entry = json.loads(line)
                            archive.seek(entry["offset"])
                            head, _, rest = gzip.decompress(archive.read(entry["length"])).partition(b"\r\n\r\n")
                            h = headers(head)
                            page = int(h["warc-record-id"][10:-1])
                            if entry["type"] == "revisit":
                                yield page, int(h["warc-payload-length"]), h["warc-payload-digest"][5:], "revisit", int(h["warc-refers-to"][10:-1]), h["warc-target-uri"], None
                            else:
                                payload = rest[: int(h["content-length"])].partition(b"\r\n\r\n")[2]
                                yield page, len(payload), digest(payload), entry["type"], None, h["warc-target-uri"], payload
        yield from batches(pa.schema(fields), found(), 256)
    return names.select("name").mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


def gathered(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """Lines of a stream that is read a piece at a time."""
    rest = b""
    while piece := stream.read(size):
        *lines, rest = (rest + piece).split(b"\n")
        yield from lines
    if rest:
        yield rest


def first_captures(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the smallest page_id of the same payload, null for that page itself.

    Digests are compared first, so pages move through the cluster once. Null html counts as empty; rows without a page_id
    are left out. Rows that share a page_id are each written; the payload decides what they refer to.
    """
    def digested(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page", pa.int64()), ("digest", pa.string())])
        for batch in source:
            yield from batches(schema, ((page, digest((html or "").encode("utf-8", "surrogatepass"))) for page, html in rows(batch)))

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").where("page_id is not null")
    digests = stored(pages.select("page_id", "html").mapInArrow(digested, "page long, digest string"), "digests")
    first = digests.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(first, "digest").where("page <> first").select("page", F.col("first").alias("refers_to")).distinct()
    return pages.join(again, pages.page_id == again.page, "left").select("page_id", "url", "html", "refers_to")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, normalise those, and list their records as they are read back."""
    folder = new_path(spark, "archives")
    written = stored(write_archives(first_captures(table(spark, root, "pages")), f"{folder}/streams"), "names")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mended = stored(normalise_archives(written.repartition(tasks, "name"), f"{folder}/streams", f"{folder}/records"), "names")
    return read_archives(mended.repartition(tasks, "name"), f"{folder}/records").drop("payload")
