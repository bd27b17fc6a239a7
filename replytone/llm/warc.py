"""Web pages as WARC archives: a sharded, repeatable writer and a streaming reader.

Pages are sorted by id into ranges, one task each. A task writes gzip-compressed WARC/1.1
files and starts a new one once a file has reached its size. Files get temporary names
first; a manifest of the files of successful tasks then decides which of them are renamed
into the archive. A task that is repeated after a failure leaves a stray temporary file
at worst. Equal pages give equal files.

A page whose payload is already in the archive becomes a revisit record, which names the
record that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replytone.llm.text_arrays import slices

FILE_BYTES = 256 << 20
# Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 18
_ID = "urn:page:"

MANIFEST = "name string, temporary string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One gzip member that holds one WARC record."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in fields.items() if v is not None],
             "WARC-Block-Digest: " + _digest(hashlib.sha1(block).digest()), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _header_value(text: str | None) -> str | None:
    """A URL as a header value: characters that would break the line are percent-encoded."""
    if text is None:
        return None
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def page_record(page: dict, copy: int, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """The record of one page; ``copy`` counts earlier rows with the same id and payload."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    name = "" if page["page_id"] is None else page["page_id"]
    fields = {
        "WARC-Record-ID": f"<{_ID}{name}{f':{copy}' if copy else ''}>", "WARC-Date": date,
        "WARC-Target-URI": _header_value(page["url"]),
        "WARC-Payload-Digest": _digest(hashlib.sha1(payload).digest()),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{_ID}{'' if refers_to is None else refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response"}
    return _record("revisit" if revisit else "response", fields, http if revisit else http + payload)


def _sorted_pages(pages: DataFrame) -> DataFrame:
    """Pages in ranges of their ids. A page to be a revisit comes right after a row that says so.

    Only digests travel to find equal payloads; the pages themselves are moved once.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.sha1(payload).alias("digest"), F.lit(None).cast("long").alias("refers_to"),
                         F.lit(1).alias("is_page"), "url", "html")
    found = pages.where(F.octet_length(F.coalesce(F.col("html"), F.lit(""))) >= MIN_REVISIT_BYTES).select(
        "page_id", "digest")
    stored = found.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    revisits = found.join(stored, "digest").where(
        "page_id < stored OR (page_id IS NULL AND stored IS NOT NULL)").distinct()
    notes = revisits.select("page_id", "digest", F.col("stored").alias("refers_to"), F.lit(0).alias("is_page"),
                            F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    return (notes.unionByName(pages).repartitionByRange("page_id", "digest")
            .sortWithinPartitions("page_id", "digest", "is_page", "url"))


def write(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
          date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to a new archive in ``folder``.

    ``folder`` is a URI that all executors can write to and that holds no archive yet. A null
    ``html`` is an empty payload. Returns the manifest: a row per file, also kept in
    ``folder/manifest``. An empty table gives an empty archive.
    """
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/temporary")
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        out, done, last, copy, note = None, [], None, 0, None

        def close():
            out.close()
            done[-1]["bytes"] = size

        size = 0
        for batch in slices(batches, "html"):
            for page in batch.to_pylist():
                key = page["page_id"], page["digest"]
                if not page["is_page"]:
                    note = key, page["refers_to"]
                    continue
                copy = copy + 1 if key == last else 0
                last = key
                if note and note[0] == key:
                    revisit, target = True, note[1]
                else:
                    revisit = copy > 0 and len((page["html"] or "").encode()) >= MIN_REVISIT_BYTES
                    target = page["page_id"]
                if out is None:
                    name = f"pages-{part:06d}-{len(done):04d}.warc.gz"
                    done.append({"name": name, "temporary": f"{attempt}-{name}", "records": 0})
                    out = store.open_output_stream(f"{root}/temporary/{attempt}-{name}", compression=None)
                    size = out.write(_record("warcinfo", {
                        "WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": date, "WARC-Filename": name,
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                size += out.write(page_record(page, copy, target, revisit, date))
                done[-1]["records"] += 1
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([
                ("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                source, target = f"{root}/temporary/{file['temporary']}", f"{root}/{file['name']}"
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, target)
                elif store.get_file_info(target).size != file["bytes"]:  # not renamed by an earlier attempt
                    raise FileNotFoundError(source)
            yield batch

    spark = pages.sparkSession
    _sorted_pages(pages).mapInArrow(write_files, MANIFEST).write.parquet(f"{folder}/written")
    spark.read.schema(MANIFEST).parquet(f"{folder}/written").mapInArrow(rename, MANIFEST).write.parquet(
        f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The uncompressed gzip members of a stream, one at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(_READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(_READ_BYTES)
    if parts:
        raise EOFError("the archive ends within a record")


def _page_of(uri: str | None) -> int | None:
    name = uri.strip("<>").removeprefix(_ID).split(":")[0] if uri else ""
    return int(name) if name else None


def parse(record: bytes) -> dict | None:
    """A page record's fields and payload; None for records of other kinds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    digest = fields["WARC-Payload-Digest"]
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or _digest(hashlib.sha1(payload).digest()) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
            "payload_bytes": length, "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "payload": None if revisit else payload}


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of the archive in ``folder``; a revisit's payload is null.

    Payloads are checked against their digests. Each file is read as a stream by one task.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in members(stream):
                        if row := parse(record):
                            rows.append(row)
                            size += len(record)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # Spark would merge partitions by the size of the names, so it is told how many there are.
    return files.select("name").repartition(max(1, files.count()), "name").mapInArrow(run, RECORDS)
