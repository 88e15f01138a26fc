"""WARC records in ZIP-packaged archives: written by tasks, read back by byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import materialize, text_pieces
from chatcost.session import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD_ID = "urn:page:"


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path for a folder or file named by a URI or an absolute path."""
    return pyarrow.fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{RECORD_ID}{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(raw: bytes) -> dict:
    """Fields, HTTP fields and payload of one uncompressed record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), "payload": payload}


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write one record for each page into ZIP archives under ``folder``; one row (path, records) for each archive.

    Of pages with equal html, the one with the largest page_id is stored, and the others refer to it.
    An archive holds compressed records and their index as stored members. Only archives in the result count: what a failed
    or repeated task left behind is not in it.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    stored = materialize(pages.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored"), "repeated-payloads")
    known = pages.join(stored, "digest", "left").select("page_id", "url", "html", F.expr("nullif(stored, page_id)").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(records: list[bytes], index: list[dict]) -> pa.RecordBatch:
        out, at = io.BytesIO(), 0
        for entry, record in zip(index, records):
            entry |= {"offset": at, "length": len(record), "filename": DATA}
            at += len(record)
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as z:
            with z.open(DATA, "w", force_zip64=True) as member:
                for record in records:
                    member.write(record)
            z.writestr(INDEX, "".join(f"{quote(e['url'] or '-', safe='/:')} {re.sub('[^0-9]', '', date)} {json.dumps(e)}\n" for e in index))
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        files, inner = open_folder(path)
        files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        with files.open_output_stream(inner) as stream:
            stream.write(out.getbuffer())
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(records)], pa.int64())], names=["path", "records"])

    def write(batches):
        records, index, size = [], [], 0
        for batch in text_pieces(batches, "html"):
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload = text.encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                records.append(warc_record(page_id, url, payload, digest, refers_to, date))
                index.append({"url": url, "digest": f"sha1:{digest}"})
                size += len(records[-1])
                if size >= archive_bytes:
                    yield save(records, index)
                    records, index, size = [], [], 0
        if records:
            yield save(records, index)

    return materialize(known.mapInArrow(write, "path string, records long"), "archives")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member's bytes, from the (ZIP64) central directory at the end of the file."""
    size = file.size()
    tail = file.read_at(min(size, 65_557 + 20), max(size - 65_557 - 20, 0))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory: not a ZIP file")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the 64-bit values stand for those fields that are all ones, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = (header + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def record_ranges(archives: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """Runs of neighbouring records of about ``range_bytes``: path, start, lengths."""
    def locate(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = open_folder(path)
                with files.open_input_file(inner) as file:
                    members = stored_members(file)
                    start, size = members[INDEX]
                    entries = [json.loads(line.split(" ", 2)[2]) for line in file.read_at(size, start).decode().splitlines()]
                runs, total = [], range_bytes
                for e in entries:
                    if total >= range_bytes:
                        runs.append((members[e["filename"]][0] + e["offset"], []))
                        total = 0
                    runs[-1][1].append(e["length"])
                    total += e["length"]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(runs)), pa.array([s for s, _ in runs], pa.int64()), pa.array([n for _, n in runs], pa.list_(pa.int64()))], names=["path", "start", "lengths"])

    return archives.select("path").mapInArrow(locate, "path string, start long, lengths array<long>")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record: page_id, url, record_type, refers_to, payload_bytes, payload_digest, and payload if asked for.

    Only directories, indexes and the records' own bytes are read. A stored payload is checked against its digest;
    size and digest of a revisit are those of the full payload it stands for, and its payload is null.
    """
    def number(value):
        value = (value or "").strip("<>").removeprefix(RECORD_ID)
        return int(value) if value not in ("", "None") else None

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *["payload"] * payloads]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), *[pa.binary()] * payloads]

    def read(batches):
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                files, inner = open_folder(path)
                with files.open_input_file(inner) as file:
                    raw = file.read_at(sum(lengths), start)
                rows, at = [], 0
                for n in lengths:
                    record = parse_record(gzip.decompress(raw[at:at + n]))
                    at += n
                    fields, payload = record["fields"], record["payload"]
                    digest, stored = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
                    if stored and payload_digest(payload) != digest:
                        raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
                                 int(record["http"]["Content-Length"]), digest, *[payload if stored else None] * payloads))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    fields = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * payloads
    ranges = record_ranges(archives)
    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(read, fields)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to new archives in the shared work folder and read them back: one row for each page.

    Null html is an empty payload and null urls are left out of the record. Repeated rows are
    written each; rows that share both page_id and payload are all stored.
    """
    folder = new_work_dir(pages.sparkSession, "web-archives")
    found = read_archives(write_archives(pages, folder), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
