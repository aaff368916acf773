"""Archives of web pages as Zstandard-compressed WARC files.

Each archive trains a dictionary on its own records, carries it in a leading
skippable frame and holds every record as a frame of its own, so a reader can
fetch one record without the others.  A page whose content equals an earlier
one's becomes a revisit record without the content.

Files are written through Spark's text writer, which commits output of whole
tasks only and reaches any store Spark does.  Its line separator here is an
empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, shared_folder, table

#: An empty skippable frame: magic number and a length of zero.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
DICTIONARY_BYTES = 64_000
#: Bytes of content per archive, about; a task holds one archive in memory.
ARCHIVE_BYTES = 16_000_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; of a revisit only the headers tell the content's length and digest."""
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _compressed(records: list[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then a frame for each record."""
    import zstandard

    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few or too short records to learn from
        trained = zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = trained.as_bytes()
    yield DICTIONARY_MAGIC + struct.pack("<I", len(data)) + data
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained)
    for x in records:
        yield packer.compress(x)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to new archives in the folder ``path``.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it; repeated ids are all
    responses.  Null content counts as empty, and a null URL gives no target header.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    size = F.length("payload")
    pages = pages.withColumn("content", F.when(size >= min_revisit_bytes, F.sha2("payload", 256)))
    # Only content that occurs more than once is looked up, so most pages need no shuffle for it.
    first = saved(pages.where("content is not null").groupBy("content").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    total = pages.agg(F.sum(size)).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for row in batch.to_pylist():
                revisit = row["refers_to"] is not None and row["refers_to"] != row["page_id"]
                records.append(record(row["page_id"], row["url"], row["payload"], row["refers_to"], revisit, date))
        if records:
            for frame in _compressed(records):
                yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["value"])

    (pages.join(first, "content", "left").select("page_id", "url", "payload", "refers_to")
     .repartition(int(total // archive_bytes) + 1)
     .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR).text(path))


def _frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive, unpacked one after another."""
    import zstandard

    at, unpacker = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = data[at:at + 4], struct.unpack_from("<I", data, at + 4)[0]
        if 0x50 <= magic[0] <= 0x5F and magic[1:] == b"\x2a\x4d\x18":
            if magic == DICTIONARY_MAGIC:
                own = data[at + 8:at + 8 + size]
                kind = zstandard.DICT_TYPE_FULLDICT if own[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own, dict_type=kind))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:  # in small steps: what follows the frame is copied
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data[at:at + 4096]))
            at += 4096
        at = min(at, len(data)) - len(frame.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """Read archives back: one row per record.

    Returns ``page_id``, ``url`` (percent-encoded), ``payload`` (null for revisits, and without ``content``),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.  The
    length and digest of a response are taken from its content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows, held = [], 0
                for text in _frames(data.as_py()):
                    rows.append(_parsed(text) | ({} if content else {"payload": None}))
                    held += len(text)
                    if held > 2_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def _parsed(text: bytes) -> dict:
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    row = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"]}
    if row["record_type"] == "revisit":
        return row | {"payload": None, "payload_bytes": int(fields["Payload-Length"]),
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": number("WARC-Refers-To")}
    payload = block.partition(b"\r\n\r\n")[2]
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1_base32(payload), "refers_to": None}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    path = shared_folder(spark)
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path, content=False).drop("payload", "url")
