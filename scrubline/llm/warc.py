"""Web archives (WARC) with an index, and reading selected records back.

Pages are written as gzip members, one per record, into archive files; the
index says where each record lies.  A page whose payload equals that of an
earlier page is written as a revisit, without the payload.  Reading takes
rows of the index, sorts them by place and fetches neighbouring records with
one read each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table
from scrubline.sources.workspace import new_run_folder, stored

#: An archive file is closed once it is this long.
ARCHIVE_BYTES = 256 << 20
#: Records this close are fetched by one read, and no read of several records is longer than the second.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
#: Compressed bytes of records that one task reads.
TASK_BYTES = 8 << 20

INDEX_SCHEMA = "archive string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """A compressed WARC record and its payload's digest.  With ``refers_to`` it is a revisit of that page."""
    digest = payload_digest(payload)
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _page_name(page_id)),
        ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is None:
        block = http + payload
    else:
        block = http
        headers += [
            ("WARC-Refers-To", _page_name(refers_to)),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    headers.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0), digest


def parse_record(data: bytes) -> dict:
    """A record's page, url, type, reference, payload (None for a revisit), payload size and digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload": payload if whole else None, "payload_bytes": size, "payload_digest": digest,
    }


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` as WARC files into ``folder`` and return their index.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload and a null url is left out.  Of pages with equal payloads of at
    least ``least_bytes`` bytes, the one with the smallest ``page_id`` is
    written whole and the others revisit it; rows that repeat that very page
    are written whole, too.  ``folder`` is shared storage that pyarrow can
    open.  A task that is run again writes new files, and the index names only
    those of the run that counted.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("same", F.sha1(F.col("html").cast("binary")))
    first = keyed.where(F.octet_length("html") >= least_bytes).groupBy("same").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("times")
    ).where("times > 1").select("same", "first")
    # Stored, so that Spark knows its size and moves no payloads if it is small.
    marked = keyed.join(stored(first, "warc"), "same", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, out, at = "", None, 0
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None:
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    data, digest = record_bytes(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], date)
                    out.write(data)
                    rows.append((f"{folder}/{name}", at, len(data), page["url"], digest, page["page_id"]))
                    at += len(data)
                    if at >= archive_bytes:
                        out.close()
                        out = None
                yield _batch(rows, INDEX_SCHEMA)
        finally:
            if out is not None:
                out.close()

    index = os.path.join(folder, "index")
    marked.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return spark.read.parquet(index)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    columns = [c.split() for c in schema.split(", ")]
    values = list(zip(*rows, strict=True)) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays(
        [pa.array(v, kinds[kind]) for v, (_, kind) in zip(values, columns, strict=True)], [name for name, _ in columns]
    )


def _ranges(entries: Iterator[dict]) -> Iterator[tuple[str, list[dict]]]:
    """Sorted index rows grouped into ranges that one read fetches."""
    archive, group = "", []
    for e in entries:
        if group and (
            e["archive"] != archive
            or e["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP_BYTES
            or e["offset"] + e["length"] - group[0]["offset"] > READ_BYTES
        ):
            yield archive, group
            group = []
        archive = e["archive"]
        group.append(e)
    if group:
        yield archive, group


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that rows of an index point to.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and, if wanted,
    ``payload``, which is null for a revisit.  Every payload is checked
    against its digest.
    """
    schema = RECORD_SCHEMA + ", payload binary" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = "", None
        for archive, group in _ranges(e for b in batches for e in b.to_pylist()):
            if archive != opened:
                store, path = _open(archive)
                opened, file = archive, store.open_input_file(path)
            start = group[0]["offset"]
            data = file.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
            records = [parse_record(data[e["offset"] - start:e["offset"] - start + e["length"]]) for e in group]
            yield _batch([tuple(r[n] for n in names) for r in records], schema)

    places = index.select("archive", "offset", "length")
    # Rows of the index are small, so the number of tasks comes from the records they point to.
    tasks = places.agg(F.ceil(F.coalesce(F.sum("length"), F.lit(0)) / TASK_BYTES)).first()[0]
    return places.repartitionByRange(max(1, tasks), "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every stored page and read all records back."""
    folder = new_run_folder(spark, "warc")
    return read_records(write_archives(read_table(spark, base, "pages"), folder), with_payload=False)
