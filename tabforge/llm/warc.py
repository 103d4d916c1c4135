"""Web archives: writing pages as WARC records, normalising whole-file gzip and reading by offset.

Spark writes each partition as one gzip stream, which can only be read from its start. The normaliser
inflates such a file once, as a stream, and rewrites every record as a gzip member of its own, with a
sidecar index of offsets, so that any record can then be read alone.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.storage import broadcast_if_small, saved
from tabforge.session import fresh_path

SMALLEST_REVISIT = 100
READ_BYTES = 1 << 20
LEVEL = 5
HELD_BYTES = 32 << 20  # payloads read before they are passed on
_GZIP = 16 + zlib.MAX_WBITS
_LINE = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}{_LINE}"
_INDEX = "archive string, offset long, length long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location that Spark names."""
    scheme, colon, path = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path if colon else uri).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> str:
    """Write a record for every row, in gzip files of a new folder under the work folder; returns it.

    The payload is the html in UTF-8 (NULL: empty). Of equal payloads of SMALLEST_REVISIT bytes or more,
    the smallest id (NULL last) is a response and the others are revisits that refer to it without
    payload; smaller ones are all responses, as are repeated rows of one id.
    """
    pages = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("order"),
                         F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    digest = F.sha2(F.col("html").cast("binary"), 256)
    large = pages.where(F.octet_length("html") >= SMALLEST_REVISIT)
    copies = saved(large.groupBy(digest.alias("digest")).agg(F.min("order").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first"), "payload-copies")
    rows = (pages.withColumn("digest", digest).join(broadcast_if_small(copies), "digest", "left")
            .withColumn("revisit", F.col("first").isNotNull() & ~F.col("order").eqNullSafe(F.col("first"))))
    content = F.concat(F.lit(_HTTP), F.when(F.col("revisit"), "").otherwise(F.col("html")))
    fields = F.concat_ws(
        _LINE, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content)))
    folder = fresh_path(pages.sparkSession, "llm", "archives")
    (rows.select(F.concat(fields, F.lit(_LINE * 2), content).alias("value"))
     .write.option("compression", "gzip").option("lineSep", _LINE * 2).text(folder))
    return folder


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with their closing blank lines, of an inflated archive."""
    held, need = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while held:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = parse_fields(bytes(held[:end]))
                need = end + 4 + int(fields["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends inside a record")


def parse_fields(head: bytes) -> dict[str, str]:
    """Named fields of a record's head, names in lower case."""
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in head.decode().split(_LINE)[1:])}


def _inflated(stream) -> Iterator[bytes]:
    """Inflate a file of one or more gzip members."""
    inflater = zlib.decompressobj(_GZIP)
    while data := stream.read(READ_BYTES):
        while data:
            yield inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(_GZIP)


def normalise_archives(spark, folder: str) -> DataFrame:
    """Rewrite every gzip file of ``folder`` with one member a record, into a new folder.

    Returns the offset index (archive, offset, length), read from the sidecar file that stands beside
    each archive. Files are written under another name and then renamed, so a task that runs again
    leaves whole files.
    """
    target = fresh_path(spark, "llm", "records")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, source = open_store(path)
            _, out = open_store(target)
            store.create_dir(out, recursive=True)
            name = source.rsplit("/", 1)[-1].split(".")[0]
            partial, offset = f"{out}/_{name}-{uuid.uuid4().hex}", 0
            with (store.open_input_stream(source, compression=None) as stream,
                  store.open_output_stream(f"{partial}.warc", compression=None) as archive,
                  store.open_output_stream(f"{partial}.index", compression=None) as index):
                for record in split_records(_inflated(stream)):
                    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP)
                    member = packer.compress(record) + packer.flush()
                    archive.write(member)
                    index.write(json.dumps({"archive": f"{target}/{name}.warc.gz", "offset": offset, "length": len(member)}).encode() + b"\n")
                    offset += len(member)
            store.move(f"{partial}.warc", f"{out}/{name}.warc.gz")
            store.move(f"{partial}.index", f"{out}/{name}.index.json")
            yield pd.DataFrame({"archive": [name], "bytes": [offset]})

    archives = files.count()
    written = files.repartition(max(1, archives), "path").mapInPandas(rewrite, "archive string, bytes long").agg(F.count("*")).first()[0]
    if not written:
        return spark.createDataFrame([], _INDEX)
    return spark.read.schema(_INDEX).option("pathGlobFilter", "*.index.json").json(target)


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record at its offset: (record_id, uri, record_type, refers_to, payload_bytes,
    payload_digest, payload). Ids are strings, '' if the page had none; the payload of a revisit is
    NULL. A response whose payload does not have the digest in its head raises an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(),) * 4 + (pa.int64(), pa.string(), pa.binary()))],
                ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

        opened, source = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != opened:
                    store, path = open_store(archive)
                    opened, source = archive, store.open_input_file(path)
                source.seek(offset)
                head, _, content = zlib.decompress(source.read(length), _GZIP).partition(b"\r\n\r\n")
                fields = parse_fields(head)
                payload = content[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]
                digest = fields["warc-payload-digest"].partition(":")[2]
                response = fields["warc-type"] == "response"
                if response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"record at {offset} of {archive} is damaged")
                refers = fields.get("warc-refers-to")
                rows.append((fields["warc-record-id"][len("<urn:page:"):-1], fields.get("warc-target-uri"), fields["warc-type"],
                             refers and refers[len("<urn:page:"):-1], int(fields["warc-payload-length"]), digest,
                             payload if response else None))
                held += len(payload)
                if held > HELD_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)

    return index.select("archive", "offset", "length").mapInArrow(
        read, "record_id string, uri string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")
