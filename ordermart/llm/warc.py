"""Web archives: writing pages as WARC records, indexing them, and reading selected ones.

The index has one row for each record: archive file, offset, length, URL and payload
digest. Reading sorts the wanted rows by place and fetches neighbouring records with
one byte-range request. A page whose payload another record already holds becomes a
revisit record, which refers to that one instead of repeating the payload.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table, stored
from ordermart.sources.tables import shared_root

#: Payloads below this many bytes are always stored.
LEAST_SHARED_BYTES = 100
#: Size at which a task begins a new archive.
ARCHIVE_BYTES = 1 << 30
#: Records closer than this are fetched together, up to this much at a time.
GAP_BYTES, REQUEST_BYTES = 1 << 16, 1 << 23
#: Archived bytes that one task reads, at most about.
TASK_BYTES = 1 << 27

INDEX = "page_id long, url string, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address; a plain path or ``file:/path`` is local. Spark's names for S3 stand for it too."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    if re.match(r"^[A-Za-z][\w+.-]*://", uri):
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")


def payload_digest(text: str) -> Column:
    """Lower-case hex SHA-256 digest of a text column's UTF-8 bytes; missing texts count as empty."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "utf-8"), 256)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with the record. A revisit keeps the HTTP headers, which tell the payload's size."""
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda c: f'%{ord(c[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join(lines).encode("utf-8", "surrogatepass")
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index.

    Of pages with equal payloads of at least `LEAST_SHARED_BYTES` bytes, the one with the
    smallest page_id is stored and the others become revisits; rows that repeat its
    page_id are stored too, as are rows without a page_id. A missing html is an empty
    payload, a missing url an empty one. Tasks write files of their own names, so a
    repeated task leaves an unused file but no wrong record.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("payload_digest", payload_digest("html"))
    large = F.octet_length(F.encode("html", "utf-8")) >= LEAST_SHARED_BYTES
    copies = pages.where(large).groupBy("payload_digest").agg(F.min("page_id").alias("first_page"), F.count("page_id").alias("pages"))
    shared = stored(copies.where("pages > 1").drop("pages"))
    refers_to = F.when(large & (F.col("page_id") != F.col("first_page")), F.col("first_page"))
    marked = pages.join(shared, "payload_digest", "left").withColumn("refers_to", refers_to).drop("first_page")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _storage(folder)
        system.create_dir(root, recursive=True)
        name, out, offset = "", None, 0
        try:
            for batch in batches:
                rows = []
                for page, first, url, html, digest in zip(batch["page_id"], batch["refers_to"], batch["url"], batch["html"], batch["payload_digest"], strict=True):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    page, first = (None if pd.isna(value) else int(value) for value in (page, first))
                    record = _record(page, url, html.encode("utf-8", "surrogatepass"), digest, first)
                    out.write(record)
                    rows.append((page, url, digest, "response" if first is None else "revisit", first, name, offset, len(record)))
                    offset += len(record)
                frame = pd.DataFrame(rows, columns=["page_id", "url", "payload_digest", "record_type", "refers_to", "archive", "offset", "length"], dtype=object)
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
        finally:
            if out is not None:
                out.close()

    # As text, since pandas rounds large numbers in columns with missing ones.
    numbers = [F.col(name).cast("string").alias(name) for name in ("page_id", "refers_to")]
    return stored(marked.select("url", "html", "payload_digest", *numbers).mapInPandas(write, INDEX))


def _parse(member: bytes) -> tuple:
    """page_id, url, type, refers_to, payload size, payload digest and payload of a record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page, first = (re.search(r"page:(-?\d+)>", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return page and int(page[1]), fields["WARC-Target-URI"], fields["WARC-Type"], first and int(first[1]), size, digest, payload


def _requests(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of rows, sorted by place, that one request fetches."""
    begin = 0
    places = list(zip(rows["archive"], rows["offset"], rows["length"], strict=True))
    for at in range(1, len(places) + 1):
        if at < len(places):
            (archive, offset, length), (last, last_offset, last_length) = places[at], places[at - 1]
            if archive == last and offset - last_offset - last_length <= GAP_BYTES and offset + length - places[begin][1] <= REQUEST_BYTES:
                continue
        yield rows.iloc[begin:at]
        begin = at


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` (archive, offset, length) point to.

    A revisit has no payload of its own; its size and digest are those of the page it
    refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _storage(folder)
        for batch in batches:
            for run in _requests(batch):
                start = int(run["offset"].iloc[0])
                with system.open_input_file(f"{root}/{run['archive'].iloc[0]}") as file:
                    data = file.read_at(int(run["offset"].iloc[-1] + run["length"].iloc[-1]) - start, start)
                found = [_parse(data[offset - start : offset - start + length]) for offset, length in zip(run["offset"], run["length"], strict=True)]
                frame = pd.DataFrame(found, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"], dtype=object)
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    places = index.select("archive", "offset", "length")
    # Index rows are small: the number of tasks must follow the bytes that they point to.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` and describe every record as read back, digests taken anew from stored payloads."""
    archives = f"{shared_root(spark)}/archives/{uuid.uuid4().hex}"
    records = read_records(write_archives(read_table(spark, folder, "pages"), archives), archives)
    is_stored = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(is_stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(is_stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
