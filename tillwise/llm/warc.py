"""Web pages written to WARC archives and read back.

The same pages always give the same files.  Records are sorted by a hash of
their id and cut into shards at fixed points of the hash's range, which needs no
sampling and keeps shards even however skewed hosts or ids are.  A shard rolls
to a new file when the compressed size reaches a limit.  Headers, digests and
record ids come from the page alone.

Pages with the same payload are stored once: one is a ``response`` record, the
others are ``revisit`` records that point at it.

A task writes each file under a temporary name and renames it when it is whole.
The manifest, written last, lists the files that count, so what a lost or
repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slices

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-page:"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items()), "", ""]).encode()


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: str, url: str | None, payload: bytes, date: str, original: tuple[str, str | None] | None = None) -> bytes:
    """One uncompressed record: a response, or with ``original`` (id and URL) a revisit of that page's payload."""
    uri = lambda page, address: quote(address, safe=":/?#[]@!$&'()*+,;=%~") if address else ID_PREFIX + quote(page, safe="")
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields: dict[str, object] = {
        "WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{ID_PREFIX}{quote(page_id, safe='')}>",
        "WARC-Date": date, "WARC-Target-URI": uri(page_id, url), "WARC-Payload-Digest": _digest(payload)}
    if original:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{ID_PREFIX}{quote(original[0], safe='')}>",
                   "WARC-Refers-To-Target-URI": uri(*original)}
    else:
        block += payload
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, digest, original_id, original_url`` for each page whose payload another page stores."""
    large = (pages.where(F.octet_length("payload") >= min_bytes)
             .select("page_id", "url", F.sha1("payload").alias("digest")))
    originals = (large.groupBy("digest")
                 .agg(F.max("page_id").alias("original_id"), F.max_by("url", "page_id").alias("original_url"), F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1).drop("copies"))
    return (large.join(originals, "digest").where(~F.col("page_id").eqNullSafe(F.col("original_id")))
            .select("page_id", "digest", "original_id", "original_url"))


class _RollingFile:
    """Gzip members written to numbered files, each renamed when it is whole."""

    def __init__(self, folder: str, name: str, max_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.max_bytes = name, max_bytes
        self.files: list[dict] = []
        self.out = None

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.{self.name}-{uuid.uuid4().hex}.tmp"
            self.out, self.bytes, self.records = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.bytes += len(member)
        self.records += 1
        if self.bytes >= self.max_bytes:
            self.close()

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        self.out = None
        file = f"{self.name}-{len(self.files):05d}.warc.gz"
        if self.store.get_file_info(f"{self.folder}/{file}").type == fs.FileType.NotFound:
            self.store.move(self.temporary, f"{self.folder}/{file}")
        else:  # an earlier attempt of this task has finished the same file
            self.store.delete_file(self.temporary)
        self.files.append({"file": file, "records": self.records, "bytes": self.bytes})


def write_warc(pages: DataFrame, folder: str, shards: int | None = None, max_file_bytes: int = 1 << 30,
               min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to ``folder`` and return the manifest: ``file, records, bytes``.

    ``folder`` must be new, and every executor must reach it under this path or
    URI.  ``shards`` defaults to the session's number of shuffle partitions.

    * The payload is the HTML in UTF-8; a null is an empty payload.
    * Of equal payloads of ``min_revisit_bytes`` or more, the page with the
      largest id holds the response; shorter ones are all responses.
    * A page without a URL gets its record id as target.  A null id is written as
      an empty one.
    * Rows that repeat an id each get a record; those that also repeat the
      payload are alike.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    text = lambda column: F.col(column).cast("string").alias(column)
    # A revisit travels as a row of its own that sorts just before its page, so payloads are shuffled only once.
    marks = _revisits(pages, min_revisit_bytes).select("page_id", text("original_id"), "original_url", "digest")
    rows = pages.unionByName(marks, allowMissingColumns=True).withColumn("hash", F.xxhash64("page_id"))
    sorted_rows = (rows.repartitionById(shards, F.shiftright(F.shiftrightunsigned("hash", 33) * shards, 31).cast("int"))
                   .sortWithinPartitions(F.shiftrightunsigned("hash", 1), "hash", "page_id", F.col("payload").isNotNull(), "digest", "url", "payload")
                   .select(text("page_id"), "url", "payload", "original_id", "original_url", "digest"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        out = _RollingFile(folder, f"pages-{TaskContext.get().partitionId():06d}", max_file_bytes)
        originals: dict[tuple, tuple] = {}
        for batch in slices(batches):
            for row in batch.to_pylist():
                if row["payload"] is None:
                    if not any(key[0] == row["page_id"] for key in originals):
                        originals.clear()
                    originals[row["page_id"], row["digest"]] = (row["original_id"], row["original_url"])
                    continue
                original = originals and originals.get((row["page_id"], hashlib.sha1(row["payload"]).hexdigest())) or None
                out.write(warc_record(row["page_id"] or "", row["url"], row["payload"], date, original))
        out.close()
        yield pa.RecordBatch.from_pylist(out.files, pa.schema({"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}))

    manifest = f"{folder}/manifest"
    sorted_rows.mapInArrow(write, "file string, records long, bytes long").write.parquet(manifest)
    return spark.read.schema("file string, records long, bytes long").parquet(manifest)


def _inflated(source) -> Iterator[bytes]:
    """The contents of each gzip member, one record each."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := source.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict[str, object]:
    """The fields of one record as ``read_warc`` returns them; raises if a digest doesn't match."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    stored = fields["WARC-Type"] == "response"
    if _digest(block) != fields["WARC-Block-Digest"] or stored and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
    page = lambda name: unquote(fields[name][len(ID_PREFIX) + 1:-1]) or None if name in fields else None
    return {"page_id": page("WARC-Record-ID"), "target_uri": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "refers_to": page("WARC-Refers-To"), "payload": payload if stored else None}


def read_warc(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that ``manifest`` lists.

    Returns ``page_id, target_uri, record_type, payload_bytes, payload_digest``
    (SHA-1 in hex), ``refers_to`` and, unless left out, ``payload`` (null for
    revisits).  Ids are strings.  A file is read record by record.
    """
    schema = ("page_id string, target_uri string, record_type string, payload_bytes long, payload_digest string, refers_to string"
              + ", payload binary" * payloads)
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in schema.split(", "))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows: list[dict] = []
                with store.open_input_stream(f"{root}/{file}", compression=None) as source:
                    for record in _inflated(source):
                        rows.append(parse_record(record))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)
