"""Web archives: writing, normalising and reading WARC files.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and lists the members' offsets in an index
file beside the archive, so that single records can be fetched.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from optiscore.session import materialize, new_work_dir

ARCHIVE_BYTES = 1 << 30     # of records before a new archive is begun
READ_BYTES = 1 << 20


def storage_uri(path: str) -> str:
    """A path that Spark reads, as Arrow's file systems name it."""
    scheme, colon, rest = path.partition("://")
    return f"s3{colon}{rest}" if scheme in ("s3a", "s3n") else path


def _storage(path: str):
    """File system and path within it, for any folder that executors share."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(storage_uri(path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, page_id, url: str | None, date: str, payload: bytes, size: int, payload_digest: str,
           refers_to=None) -> bytes:
    """One WARC record with its HTTP response; revisits carry the headers alone."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or "about:blank"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes, dict[str, str], bytes]:
    """Headers, block, HTTP headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, block, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def page_of(uri: str | None) -> int | None:
    """Page number in a record's identifier."""
    number = (uri or "").removeprefix("<urn:x-page:").rstrip(">")
    return int(number) if number else None


def records_in(stream) -> iter:
    """Records of an archive compressed as one stream or as many members.

    The stream is inflated once, piece by piece; at most one record and one piece
    are held.
    """
    inflate, waiting = zlib.decompressobj(31), bytearray()
    need = None
    while chunk := stream.read(READ_BYTES):
        while chunk:
            waiting += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        while True:
            if need is None:
                end = waiting.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"\r\nContent-Length: (\d+)", waiting[:end])
                need = end + 4 + int(length[1]) + 4
            if len(waiting) < need:
                break
            yield bytes(waiting[:need])
            del waiting[:need]
            need = None


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write page_id, url and html as archives of one gzip stream each.

    Returns archive, position (of the record in it), page_id, payload_bytes and
    payload_digest.  Every attempt of a task writes files of its own name, so a
    repeated task leaves the returned archives whole.
    """
    def run(batches):
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        name, out, packed, rows, size = None, None, None, [], 0

        def finished():
            out.write(packed.flush())
            out.close()
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("page_id", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            for page_id, url, html in zip(*(c for c in batch.columns)):
                if out is None:
                    name, rows, size = f"{uuid.uuid4().hex}.warc.gz", [], 0
                    out, packed = storage.open_output_stream(posixpath.join(root, name), compression=None), \
                        zlib.compressobj(1, zlib.DEFLATED, 31)
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                found = digest(payload)
                data = record("response", page_id.as_py(), url.as_py(), date, payload, len(payload), found)
                out.write(packed.compress(data))
                rows.append({"archive": name, "position": len(rows), "page_id": page_id.as_py(),
                             "payload_bytes": len(payload), "payload_digest": found})
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "archive string, position long, page_id long, payload_bytes long, payload_digest string")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record, and index it.

    ``archives`` has a row per archive: its name and ``revisits``, an array of
    (position, refers_to) for the records whose payload another record holds;
    these are written as revisits.  Beside archive x lies x.idx, a JSON line per
    record with its offset, length and page.  Returns archive and records.
    """
    def run(batches):
        storage, root = _storage(source)
        _, out_root = _storage(target)
        storage.create_dir(out_root, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                refers = {r["position"]: r["refers_to"] for r in row["revisits"] or []}
                name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with storage.open_input_stream(posixpath.join(root, row["archive"]), compression=None) as stream, \
                        storage.open_output_stream(posixpath.join(out_root, name), compression=None) as out:
                    for position, data in enumerate(records_in(stream)):
                        headers, _, http, payload = parse(data)
                        page = page_of(headers["WARC-Record-ID"])
                        if position in refers:
                            data = record("revisit", page, headers["WARC-Target-URI"], headers["WARC-Date"], b"",
                                          int(http["Content-Length"]),
                                          headers["WARC-Payload-Digest"].removeprefix("sha1:"), refers[position])
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = pack.compress(data) + pack.flush()
                        out.write(member)
                        index.append(json.dumps({"offset": offset, "length": len(member), "page_id": page}))
                        offset += len(member)
                with storage.open_output_stream(posixpath.join(out_root, name + ".idx"), compression=None) as out:
                    out.write("".join(x + "\n" for x in index).encode())
                yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([len(index)], pa.int64())})

    return archives.select("archive", "revisits").mapInArrow(run, "archive string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of normalised archives, each fetched by its place in the index.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and
    html (null for revisits).  Digests of responses are computed from what was
    read.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("html", pa.string())])

    def read(file, entry):
        file.seek(entry["offset"])
        headers, _, http, payload = parse(zlib.decompress(file.read(entry["length"]), 31))
        response = headers["WARC-Type"] == "response"
        return {"page_id": page_of(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
                "payload_bytes": len(payload) if response else int(http["Content-Length"]),
                "payload_digest": digest(payload) if response
                else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "record_type": headers["WARC-Type"], "refers_to": page_of(headers.get("WARC-Refers-To")),
                "html": payload.decode("utf-8", "surrogatepass") if response else None}

    def run(batches):
        storage, root = _storage(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                path = posixpath.join(root, name)
                with storage.open_input_stream(path + ".idx", compression=None) as index:
                    entries = [json.loads(x) for x in index.read().splitlines()]
                with storage.open_input_file(path) as file:
                    for at in range(0, len(entries), 256):
                        rows = [read(file, entry) for entry in entries[at:at + 256]]
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("archive").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string,"
             " refers_to long, html string")


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive pages and read them back.

    Of records with equal payloads of ``min_bytes`` or more, the one with the
    smallest page_id is a response and the others revisit it.  A null html counts
    as empty, a null url is written as about:blank, and a page without an id never
    stands for others.  Repeated rows of one page are all responses.  Only
    identifiers and digests are shuffled, never a payload.
    """
    spark = pages.sparkSession
    raw, final = new_work_dir(spark, "crawl"), new_work_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = materialize(write_archives(pages, raw, date), "records")
    firsts = (written.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = (written.join(firsts, "payload_digest")
               .where("page_id is null and refers_to is not null or page_id > refers_to")
               .groupBy("archive").agg(F.collect_list(F.struct("position", "refers_to")).alias("revisits")))
    names = written.select("archive").distinct()
    # Few archives have a task each; many are shared out among as many tasks as a shuffle has.
    n_tasks = max(1, min(names.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    jobs = names.join(repeats, "archive", "left").repartition(n_tasks)
    done = materialize(normalise_archives(jobs, raw, final), "normalised")
    return read_archives(done.repartition(n_tasks), final)
