"""Web pages as WARC archives: sorted, sharded and the same bytes for the same pages.

Records are sorted by page and dealt to shards by the sizes of the pages alone.  A shard's records are
compressed one by one into files that roll over at a compressed size.  Tasks write under temporary
names; only the files of tasks that succeeded reach the manifest, and those get their final names.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, in_order, read_table, scratch_path, shared_file, written

FILE_BYTES = 256 << 20
SHARD_BYTES = 128 << 20
LEAST_REVISIT = 100
DATE = "2025-01-01T00:00:00Z"

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record with its length and digests made anew; a revisit has no payload of its own."""
    digest = hashlib.sha256(payload).hexdigest()
    head = HTTP_HEAD % len(payload)
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page, digest)),
        ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", "%20", url or "")),
        ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
        ("X-Page-ID", "" if page is None else str(page)), ("X-Payload-Length", str(len(payload))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)), ("X-Refers-To-Page", str(refers_to))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """A gzip member without time or name, so that equal records give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def revisits(pages: DataFrame) -> DataFrame:
    """The pages whose payload of at least 100 bytes a page with a smaller id has, and the least such id."""
    digests = pages.where((F.octet_length("html") >= LEAST_REVISIT) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest")
    )
    groups = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    return digests.join(groups.where("refers_to < last"), "digest").where("page_id > refers_to").select("page_id", "refers_to", "digest")


def write_archives(pages: DataFrame, folder: str, date: str = DATE, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page, in rising order of ``page_id``, and return the manifest.

    The manifest lists ``path``, ``records`` and ``bytes`` of every file.  A null html is an empty
    payload.  Pages without an id come first and are always responses; so are the rows that repeat the
    id of a response.  Without pages there are no files.
    """
    arrow_batches(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    # The notes about revisits travel with the pages and stand before them, so that pages are dealt only once.
    notes = revisits(rows).select("page_id", F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to").distinct()
    marked = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
    ordered = in_order(marked, "page_id", F.coalesce(F.octet_length("html"), F.lit(0)), SHARD_BYTES)
    ordered = ordered.sortWithinPartitions(F.col("page_id").asc_nulls_first(), F.col("refers_to").desc_nulls_last(), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, attempt, number = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        file, size, records, noted = None, 0, 0, {}
        done = []
        for batch in batches:
            for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if refers_to is not None:
                    noted = {key: value for key, value in noted.items() if key[0] == page} | {(page, url): refers_to}
                    continue
                payload = (html or "").encode()
                target = noted.get((page, hashlib.sha256(payload).hexdigest())) if noted else None
                if file is None:
                    name = f"pages-{shard:06}-{number:04}.warc.gz"
                    file, size, records = shared_file(f"{folder}/_{attempt}-{name}", "wb"), 0, 0
                data = compressed(record(page, url, payload, target, date))
                file.write(data)
                size, records = size + len(data), records + 1
                if size >= file_bytes:
                    file.close()
                    done.append({"written": f"_{attempt}-{name}", "name": name, "records": records, "bytes": size})
                    file, number = None, number + 1
        if file is not None:
            file.close()
            done.append({"written": f"_{attempt}-{name}", "name": name, "records": records, "bytes": size})
        if done:
            yield pa.RecordBatch.from_pylist(done)

    def name_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{root}/{row['written']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row['written']}", f"{root}/{row['name']}")
                yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{row['name']}", "records": row["records"], "bytes": row["bytes"]}])

    finished = written(ordered.mapInArrow(write, "written string, name string, records long, bytes long"), "finished-archives")
    return written(finished.mapInArrow(name_files, "path string, records long, bytes long"), "archive-manifest")


def records_of(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, one at a time."""
    data, unpacker, out = b"", zlib.decompressobj(31), []
    while data or (data := file.read(1 << 18)):
        out.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = b"".join(out).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]
            unpacker, out = zlib.decompressobj(31), []


def read_archives(manifest: DataFrame) -> DataFrame:
    """Per record of the archives: page, payload size and digest, type, and the page a revisit refers to.

    Digests of responses are computed from the payloads read; a differing header stops the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with shared_file(path, "rb") as file:
                    for fields, block in records_of(file):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        payload = block.partition(b"\r\n\r\n")[2]
                        if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append((fields["X-Page-ID"], fields["X-Payload-Length"], digest, fields["WARC-Type"], fields.get("X-Refers-To-Page", "")))
                number = lambda values: pa.array([int(value) if value else None for value in values], pa.int64())
                pages, sizes, digests, types, targets = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [number(pages), number(sizes), pa.array(digests), pa.array(types), number(targets)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    files = max(1, manifest.count())
    return manifest.select("path").repartition(files, "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page in the shared folder and read the archives back."""
    return read_archives(write_archives(read_table(spark, base_dir, "pages"), scratch_path(spark, "archives")))
