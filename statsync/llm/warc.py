"""Write crawled pages as WARC archives that compress each record with a shared dictionary.

An archive (``.warc.zst``) begins with a skippable frame that holds a Zstandard dictionary built
from all records of that archive. Each record is a frame of its own, so readers can jump to it.
Records with the same payload are stored once; the others are revisits that refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.session import new_work_dir
from statsync.sources.tables import read_table

#: Skippable frame that holds the dictionary of an archive, and the first bytes of a compressed one.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
#: A dictionary holds a hundredth of the records, up to DICTIONARY_BYTES; below LEAST_DICTIONARY an archive has none.
DICTIONARY_BYTES, LEAST_DICTIONARY = 112_640, 512
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:record"


def _record_id(key: str | None) -> str:
    return f"<{ID}>" if key is None else f"<{ID}:{quote(key, safe='')}>"


def _key(record_id: str | None) -> str | None:
    name = (record_id or "").strip("<>")[len(ID):]
    return unquote(name[1:]) if name else None


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "\r\n"]).encode() + block + b"\r\n\r\n"


def page_record(key: str | None, uri: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """A response, or a revisit of the record of ``first`` unless that is None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None
    return _record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        # White space and control characters would end the field.
        "WARC-Target-URI": _record_id(key)[1:-1] if uri is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(first) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }, http if revisit else http + payload)


def write_archive(out, records: list[bytes], level: int = 3) -> None:
    """Write one archive: the dictionary, then a frame for each record."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 100)
    dictionary = None
    if size >= LEAST_DICTIONARY and len(records) > 10:
        # Fixed segment sizes take one pass over the records; the default tries several.
        dictionary = zstandard.train_dictionary(size, records, k=256, d=8)
        held = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of an open archive, one at a time."""
    head, dictionary = source.read(8), None
    if int.from_bytes(head[:4], "little") == DICTIONARY_FRAME:
        held = source.read(int.from_bytes(head[4:], "little"))
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(held) if held.startswith(ZSTD_FRAME) else held)
    else:
        source.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   least_bytes: int = 100, archive_bytes: int = 32 << 20) -> None:
    """Write a record for each row of ``pages`` into archives below the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, that with the smallest key is the response and the others
    revisit it. Rows that repeat the smallest key are responses too, as are all if no row has a key. A null payload
    is empty. An archive holds about ``archive_bytes`` of records before compression. Its name is listed
    in ``path``/index once its task has ended, so what a lost executor left behind is never read.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    known = rows.join(shared, "digest", "left").select(
        F.col("key").cast("string"), "uri", "payload", "digest", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)

        def archive(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                write_archive(out, records)
            return pa.record_batch([[name], [len(records)]], ["archive", "records"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                record = page_record(*(value.as_py() for value in row), date)
                held.append(record)
                size += len(record)
                if size >= archive_bytes:
                    yield archive(held)
                    held, size = [], 0
        if held:
            yield archive(held)

    known.mapInArrow(write, "archive string, records long").write.parquet(f"{path}/index")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The pages in the archives below ``path``.

    Columns: key (as text), uri, record_type, refers_to (key of the response that a revisit stands for),
    payload_bytes and payload_digest of the full payload, and payload (null in revisits). Digests of
    responses are compared with their payloads; the job fails where they differ.
    """
    index = spark.read.parquet(f"{path}/index")
    schema = pa.schema([("key", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())][:7 if with_payload else 6])

    def pages_of(name: str, source) -> Iterator[tuple]:
        for fields, block in read_archive(source):
            head, _, payload = block.partition(b"\r\n\r\n")
            digest, kind = fields["warc-payload-digest"].partition(":")[2], fields["warc-type"]
            if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{name}: payload of {fields['warc-record-id']} was changed")
            uri = fields["warc-target-uri"]
            yield (_key(fields["warc-record-id"]), None if uri.startswith(ID) else uri, kind, _key(fields.get("warc-refers-to")),
                   int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1]), digest, payload if kind == "response" else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_file(f"{folder}/{name}") as source:
                    for row in pages_of(name, source):
                        held.append(row[:len(schema)])
                        size += 200 + (len(row[6] or b"") if with_payload else 0)
                        if size >= 8 << 20:
                            yield pa.record_batch(list(zip(*held)), schema)
                            held, size = [], 0
                if held:
                    yield pa.record_batch(list(zip(*held)), schema)

    kinds = "key string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    return index.select("archive").repartition(max(index.count(), 1)).mapInArrow(read, kinds + (", payload binary" if with_payload else ""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    found = read_archives(spark, path, with_payload=False)
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
