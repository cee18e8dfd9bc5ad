"""Web archives (WARC 1.1): writing pages as records and putting segmented records together again.

A page's payload is sent as chunked HTTP.  A block longer than ``SEGMENT`` bytes is cut into a first record and
``continuation`` records, which name the first record's id and their number; the last one states the total length.
Reading groups the records by that id, orders them by number, checks numbers and length, and undoes the chunking.
Pages with equal payloads are stored once: the one with the largest id is the ``response``, the others ``revisit`` it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.session import new_table_path
from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

#: Bytes in a record's block and in an HTTP chunk, and records in a file, at most.
SEGMENT, CHUNK, FILE_RECORDS = 32_768, 8_192, 20_000

END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """HTTP chunked transfer coding."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer coding; a ValueError tells of a damaged body."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk without an end")
        parts.append(body[end + 2:at])
        at += 2


def header(**fields) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines)).encode() + END


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, name: str, date: str,
                 segment: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that follow each."""
    common = {"WARC_Date": date, "WARC_Target_URI": re.sub(r"[\x00-\x20\x7f]", "%20", url or "urn:page:none")}
    first = common | {"WARC_Record_ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, name)}>", "Page_ID": page_id,
                      "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}",
                      "Content_Type": "application/http;msgtype=response"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + END
        yield header(WARC_Type="revisit", **first, Refers_To_Page=refers_to, Content_Length=len(block),
                     WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest") + block
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked" + END + chunked(payload)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    yield header(WARC_Type="response", **first, WARC_Segment_Number=1 if parts[1:] else None,
                 Content_Length=len(parts[0])) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        yield header(WARC_Type="continuation", **common, WARC_Record_ID=f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{name}/{number}')}>",
                     WARC_Segment_Origin_ID=first["WARC_Record_ID"], WARC_Segment_Number=number,
                     WARC_Segment_Total_Length=len(block) if number == len(parts) else None,
                     Content_Length=len(part)) + part


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT, least_bytes: int = 0) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives into the new folder ``path``.

    Payloads of at least ``least_bytes`` bytes that are equal are stored once.  A null page is empty.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    origins = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("origin"), F.min("page_id").alias("least")).where("least < origin").drop("least")
    origins = store(pages.sparkSession, origins, "payload-origins")  # its size is then known when pages are joined to it
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = f"{path}/{TaskContext.get().partitionId()}", 0
        for batch in batches:
            for at in range(0, len(batch), 200):
                out = []
                for row in batch.slice(at, 200).to_pylist():
                    n += 1
                    refers_to = None if row["origin"] == row["page_id"] else row["origin"]
                    out += page_records(row["page_id"], row["url"], row["html"].encode(), refers_to, f"{task}/{n}", date, segment)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    records = rows.join(origins, "digest", "left").select("page_id", "url", "html", "origin").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option(
        "compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)
    return path


def archive_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in small letters) and block of each record of an archive."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := archive.readline().strip()):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``, segments put together.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for a revisit), ``payload_bytes``,
    ``payload_digest`` and ``problem``, which is null unless segments are missing or damaged.
    """
    fields = "origin string, number int, total long, type string, page_id long, url string, refers_to long, digest string, block binary"

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("type", pa.string()),
                            ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()),
                            ("block", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, block in archive_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    rows.append(dict(zip(schema.names, (
                        head.get("warc-segment-origin-id", head["warc-record-id"]), number(head.get("warc-segment-number", "1")),
                        number(head.get("warc-segment-total-length")), head["warc-type"], number(head.get("page-id")),
                        head.get("warc-target-uri"), number(head.get("refers-to-page")),
                        head.get("warc-payload-digest", "").removeprefix("sha1:"), block))))
                    size += len(block)
                    if size > 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("problem", pa.string())])
        for batch in batches:
            for at in range(0, len(batch), 200):
                yield pa.RecordBatch.from_pylist([reassembled(row["parts"]) for row in batch.slice(at, 200).to_pylist()], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    parts = F.sort_array(F.collect_list(F.struct("number", "total", "type", "page_id", "url", "refers_to", "digest", "block")))
    return files.mapInArrow(parse, fields).groupBy("origin").agg(parts.alias("parts")).select("parts").mapInArrow(
        join, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
              "payload_digest string, problem string")


def reassembled(parts: list[dict]) -> dict:
    """One page from its records in the order of their numbers."""
    first, block = parts[0], b"".join(part["block"] for part in parts)
    page = {"page_id": first["page_id"], "url": first["url"], "record_type": first["type"], "refers_to": first["refers_to"]}
    head, _, body = block.partition(END)
    if first["type"] == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        return page | {"payload_bytes": int(size[1]) if size else None, "payload_digest": first["digest"]}
    if [part["number"] for part in parts] != list(range(1, len(parts) + 1)) or len(parts) > 1 and parts[-1]["total"] is None:
        return page | {"problem": "segments are missing or repeated"}
    if len(parts) > 1 and parts[-1]["total"] != len(block):
        return page | {"problem": "the segments' total length is wrong"}
    try:
        payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
    except ValueError:
        return page | {"problem": "the chunked body is damaged"}
    digest = payload_digest(payload)
    problem = "the payload differs from its digest" if first["digest"] not in ("", digest) else None
    return page | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest, "problem": problem}


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and read them back: id, size and digest of the payload, record type, page referred to."""
    path = write_archives(read_table(spark, data_dir, "pages"), new_table_path(spark, "warc"))
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
