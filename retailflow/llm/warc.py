"""Web archives with an index that is written along with them.

Each task writes its records to archive files of its own and returns one index
row for each: file, offset, length, URL and digest.  A record is a gzip member
of its own, so one can be read without those before it; offset and length are
those of the compressed bytes.  Reading starts from the
index: the wanted rows are sorted by place, neighbouring byte ranges become
one read, and each record is parsed from its range.  A task that runs again
writes new files, and only the files of finished tasks are in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored
from retailflow.sources.sinks import job_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, offset long, length long, url string, digest string, payload_bytes long, record_type string, refers_to long"
#: An archive file is closed once it has this many bytes.
FILE_BYTES = 256 << 20
#: Effort of the compression.
LEVEL = 4
#: Ranges with smaller gaps are read at once, up to this many bytes.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, sha1: str, when: str) -> bytes:
    """A response record, or a revisit that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c for c in url or "" if c > " " and c != "\x7f")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {when}",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{sha1}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Page, URL, type, digest, size and payload of a record; a revisit has no payload of its own."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(x.split(": ", 1) for x in lines)
    block = rest[: int(fields["Content-Length"])]
    if not version.startswith("WARC/") or len(block) != int(fields["Content-Length"]) or rest[len(block) :] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda x: int(x.strip("<>").rsplit(":", 1)[1])
    kind = fields["WARC-Type"]
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload": payload if kind == "response" else None,
        "refers_to": page(fields["WARC-Refers-To"]) if kind == "revisit" else None,
    }


def _open(path: str, write: bool = False):
    from pyarrow import fs

    system, at = fs.FileSystem.from_uri(path)
    if write:
        system.create_dir(at.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(at, compression=None) if write else system.open_input_file(at)


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
) -> DataFrame:
    """Write a record for each page and return the stored index.

    Null payloads count as empty.  Of pages with equal payloads of at least
    ``least_bytes`` bytes the one with the smallest id is written in full, the
    others as revisits.  Rows without an id are left out, repeated rows written
    once.  ``folder`` is any location that Arrow's file systems reach; by
    default it is a new one in the shared folder.
    """
    spark = pages.sparkSession
    ready(spark)
    folder = folder or f"{job_dir(spark, 'warc')}/archives"
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    source = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")
    )
    # Ids and digests alone are compared; a page id that occurs twice keeps its first digest.
    keys = stored(
        source.groupBy("page_id").agg(F.min(F.struct(F.sha1("payload").alias("sha1"), F.length("payload").alias("n"), "url")).alias("k"), F.count(F.lit(1)).alias("rows"))
        .select("page_id", "k.sha1", "k.n", "k.url", "rows"),
        "warc-digests",
    )
    first = keys.where(F.col("n") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = keys.where(F.col("n") >= least_bytes).join(first, "sha1").where(F.col("page_id") != F.col("first")).select("page_id", "first")
    if not keys.where("rows > 1").isEmpty():
        kept = keys.select("page_id", "sha1", F.col("url").alias("kept_url"))
        source = (
            source.withColumn("sha1", F.sha1("payload"))
            .join(kept, ["page_id", "sha1"])
            .where(F.col("url").eqNullSafe(F.col("kept_url")))
            .select("page_id", "url", "payload")
            .dropDuplicates(["page_id"])
        )

    def write(batches):
        out, path, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page, url, body, refers in zip(batch["page_id"], batch["url"], batch["payload"], batch["first"]):
                    if out is None or offset >= FILE_BYTES:
                        if out:
                            out.close()
                        path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        out = _open(path, write=True)
                    refers = None if pd.isna(refers) else int(refers)
                    sha1 = digest(body)
                    raw = gzip.compress(record(page, url, body, refers, sha1, when), LEVEL, mtime=0)
                    out.write(raw)
                    rows.append((page, path, offset, len(raw), url, sha1, len(body), "response" if refers is None else "revisit", refers))
                    offset += len(raw)
                index = pd.DataFrame(rows, columns=[x.split()[0] for x in INDEX.split(", ")])
                yield index.astype({"refers_to": "Int64"})
        finally:
            if out:
                out.close()

    return stored(source.join(revisits, "page_id", "left").select("page_id", "url", "payload", "first").mapInPandas(write, INDEX), "warc-index")


def read_ranges(places) -> "list":
    """Raw records for ``(path, offset, length)`` rows sorted by place, few reads at a time."""
    places = list(places)
    i = 0
    while i < len(places):
        path, start, length = places[i]
        end, j = start + length, i + 1
        while j < len(places) and places[j][0] == path and places[j][1] - end <= GAP_BYTES and places[j][1] + places[j][2] - start <= READ_BYTES:
            end, j = max(end, places[j][1] + places[j][2]), j + 1
        with _open(path) as file:
            file.seek(start)
            data = file.read(end - start)
        for _, a, n in places[i:j]:
            yield data[a - start : a - start + n]
        i = j


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name, read from their byte ranges:
    ``page_id, url, record_type, digest, payload_bytes, payload, refers_to``.

    The digest of a response is taken from the payload read; one that differs
    from the record's own fails the job.
    """
    ready(index.sparkSession)
    columns = ["page_id", "url", "record_type", "digest", "payload_bytes", "payload", "refers_to"]

    def read(batches):
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch[a : a + 500]
                rows = []
                for raw in read_ranges(zip(part["path"], part["offset"].astype(int), part["length"].astype(int))):
                    row = parse(gzip.decompress(raw))
                    if row["payload"] is not None and (digest(row["payload"]) != row["digest"] or len(row["payload"]) != row["payload_bytes"]):
                        raise ValueError(f"page {row['page_id']}: the payload doesn't match its digest")
                    rows.append(row)
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    spread = F.floor(F.col("offset") / F.lit(16 << 20))
    return (
        index.select("path", "offset", "length")
        .repartition("path", spread)
        .sortWithinPartitions("path", "offset")
        .mapInPandas(read, "page_id long, url string, record_type string, digest string, payload_bytes long, payload binary, refers_to long")
    )
