"""Web archives in WARC form, compressed with Zstandard and a dictionary of their own.

Every partition becomes one archive: a skippable frame holding the dictionary,
then one Zstandard frame per record, so that a reader can start at any record.
Spark's text sink writes the frames, which gives archives the usual commit
protocol on any file system Spark knows. The sink puts a separator after every
row; here it is an empty skippable frame, which decompressors pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_texts
from basketry.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 1 << 20  # texts at the start of a partition from which its dictionary is trained
OUTPUT_BYTES = 8 << 20
MIN_REVISIT_BYTES = 100
RECORD = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def mark_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to pages.

    Of pages with equal payloads of at least ``min_bytes``, the smallest key is
    archived in full and ``refers_to`` of the others names it; else it is null.
    """
    shared = F.when(F.octet_length(payload) >= min_bytes, F.col("payload_digest"))
    pages = pages.withColumn("payload_digest", F.sha2(payload, 256)).withColumn("_shared", shared)
    first = pages.where("_shared is not null").groupBy("_shared").agg(F.min(key).alias("_first"))
    earlier = F.when(F.col("_first") != F.col(key), F.col("_first"))
    return pages.join(first, "_shared", "left").withColumn("refers_to", earlier).drop("_shared", "_first")


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples; empty when they are too few or too alike to train one."""
    if len(samples) < 8:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(row, date: str) -> bytes:
    revisit = not pd.isna(row.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    block = http if revisit else http + row.payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row.record_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in row.uri or ""),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{row.refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one archive per partition of ``records`` to the new folder ``path``.

    Columns: ``record_id``, ``uri``, ``payload`` (binary), ``payload_digest``
    (SHA-256 in hex) and ``refers_to`` (the id of the record that holds the same
    payload, or null). A null id or URI is written as empty, and an empty
    id is read as null. Equal ids are allowed.
    """
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = None
        for batch in batches:
            rows = [_record(row, date) for row in batch.itertuples()]
            if compressor is None and rows:
                size, samples = 0, []
                for row in rows:
                    samples.append(row[:SAMPLE_BYTES // 8])
                    size += len(samples[-1])
                    if size > SAMPLE_BYTES:
                        break
                trained = _dictionary(samples)
                known = zstandard.ZstdCompressionDict(trained) if trained else None
                compressor = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
                yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained]})
            yield pd.DataFrame({"frame": [compressor.compress(row) for row in rows]})

    columns = [F.col(c).cast("string") for c in ("record_id", "uri", "payload_digest", "refers_to")]
    packed = records.select(*columns, "payload").mapInPandas(frames, "frame binary")
    packed.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path)


def _frame_end(data: memoryview, at: int) -> int:
    """Offset after the Zstandard frame that starts at ``at``, found from its block headers."""
    head = data[at:at + 18]
    checksum = zstandard.get_frame_parameters(head).has_checksum
    at += zstandard.frame_header_size(head)
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("archive ends inside a frame")
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * checksum


def read_frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary in its first frame."""
    view, at, known = memoryview(data), 0, None
    while at < len(view):
        if at + 8 > len(view):
            raise ValueError("archive ends inside a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 != 0x184D2A50:
            end = _frame_end(view, at)
            yield zstandard.ZstdDecompressor(dict_data=known).decompress(view[at:end])
            at = end
            continue
        if magic == DICTIONARY_MAGIC and at == 0 and size:
            content = bytes(view[8:8 + size])
            if content[:4] == zstandard.FRAME_HEADER:
                content = zstandard.ZstdDecompressor().decompress(content)
            known = zstandard.ZstdCompressionDict(content)
        at += 8 + size


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """Fields of one record in the order of ``RECORD``; raises ValueError if a header, length or digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} has {len(rest) - 4} bytes, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    kind, digest, length = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:"), int(_fields(http)["content-length"])
    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields.get('warc-record-id')} doesn't match its length or digest")
    name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") or None if key in fields else None
    return name("warc-record-id"), kind, fields["warc-target-uri"], name("warc-refers-to"), digest, length, payload if kind == "response" else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in folder ``path``.

    ``payload_bytes`` is the length of the whole payload, also for revisits,
    whose ``payload`` is null. A damaged record stops the read with an error.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for frame in read_frames(data):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size > OUTPUT_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(records, RECORD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records.

    One row per page: its id, payload length and SHA-256, record type and, for a
    revisit, the page that holds the payload. A null page has an empty payload.
    """
    pages = read_texts(spark, data_dir, "pages")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = mark_revisits(pages.select("page_id", "url", payload.alias("payload")), "page_id", "payload")
    path = scratch_path(spark, "archives")
    write_archives(pages.withColumnsRenamed({"page_id": "record_id", "url": "uri"}), path)
    number: Column = F.col("record_id").cast("long")
    return read_archives(spark, path).select(
        number.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "uri")
