"""Web archives (WARC 1.1) with one gzip member per record.

Crawlers often hand over archives that are one gzip stream from end to end, where no record can be
read without inflating all before it.  ``normalise_archives`` inflates each such stream once, writes
every record as a member of its own, and keeps an index of their offsets beside the archive, from
which ``read_archives`` reads single records.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import open_shared, partitions, stored
from courtlens.session import run_dir, ship_package

SHORTEST_REVISIT = 100  # bytes; shorter payloads are always written out
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"  # the page table has no fetch time
_GZIP = 31  # zlib's window setting for gzip streams
_CHUNK = 1 << 20


def _record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _page_of(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(key: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit has the HTTP header of its response but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(key), "WARC-Date": _DATE,
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def records(read: Callable[[int], bytes]) -> Iterator[tuple[bytes, bytes]]:
    """The header and the whole bytes of each record in one gzip stream, inflated once as it is read."""
    inflate, data = zlib.decompressobj(_GZIP), bytearray()
    ended = False

    def more() -> bool:
        nonlocal inflate, ended
        packed = inflate.unused_data if inflate.eof else b""
        packed = packed or read(_CHUNK)
        if inflate.eof and packed:
            inflate = zlib.decompressobj(_GZIP)  # archives of several members are read as well
        ended = not packed
        data.extend(inflate.decompress(packed) if packed else b"")
        return not ended

    while True:
        while (end := data.find(b"\r\n\r\n")) < 0 and more():
            pass
        if end < 0:
            return
        head = bytes(data[:end])
        size = end + 4 + int(fields_of(head)["content-length"]) + 4
        while len(data) < size and more():
            pass
        yield head, bytes(data[:size])
        del data[:size]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, the payload's ``digest`` and ``size``, and, where an equal
    payload belongs to a smaller page id, that id as ``refers_to``.

    Only ids and digests meet in the joins; a digest that many pages share has one row per page there.
    """
    # Names that no extra column can clash with, and NULL pages as empty payloads.
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sized = pages.select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"), F.octet_length("html").alias("size"))
    keyed = sized.where((F.col("size") >= SHORTEST_REVISIT) & F.col("page_id").isNotNull()).drop("size")
    shared = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = keyed.join(shared, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    own = pages.withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    return own.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "size", "refers_to")


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages of ``mark_revisits`` as archives of one gzip stream each; returns their paths."""
    ship_package(pages.sparkSession)
    folder = folder or run_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        batch = next(batches, None)
        if batch is None:
            return
        with open_shared(path, write=True) as file, gzip.GzipFile("", "wb", 1, file, 0) as stream:
            while batch is not None:
                for key, url, page, digest, size, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    stream.write(record(key, url, page.encode(), digest, size, refers_to, refers_to is not None))
                    count += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    return stored(pages.mapInArrow(write, "path string, records long"), "warc-list")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive of column ``path`` with a gzip member per record and a ``.index`` file of
    JSON lines beside it (record id, offset, length); returns the new paths.  The input stays."""
    spark = archives.sparkSession
    ship_package(spark)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{source.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.warc.gz"
                offset, index = 0, []
                with open_shared(source) as packed, open_shared(path, write=True) as out:
                    for head, whole in records(packed.read):
                        member = gzip.compress(whole, 1, mtime=0)
                        out.write(member)
                        index.append(json.dumps({"id": fields_of(head)["warc-record-id"], "offset": offset, "length": len(member)}))
                        offset += len(member)
                with open_shared(f"{path}.index", write=True) as out:
                    out.write("\n".join(index).encode())
                yield pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

    return stored(archives.select("path").repartition(partitions(spark)).mapInArrow(normalise, "path string, records long"), "warc-list")


def read_record(archive, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of one member."""
    archive.seek(offset)
    whole = gzip.decompress(archive.read(length))
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = fields_of(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, fields_of(http), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found by their indexes: page id, URL, type, payload (NULL
    for revisits), the payload's size and digest, and the page a revisit refers to."""
    spark = archives.sparkSession
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_shared(f"{path}.index") as file:
                    index = [json.loads(line) for line in file.read().splitlines()]
                with open_shared(path) as file:
                    for start in range(0, len(index), 500):
                        yield pa.RecordBatch.from_pylist([_row(*read_record(file, e["offset"], e["length"])) for e in index[start:start + 500]], _ROWS)

    return archives.select("path").repartition(partitions(spark)).mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


_ROWS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def _row(fields: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if not revisit and sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return {"page_id": _page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload": None if revisit else payload, "payload_bytes": int(http["content-length"]), "payload_digest": digest,
            "refers_to": _page_of(fields["warc-refers-to"]) if revisit else None}
