"""Web archives in which every record is compressed alone, with a dictionary they share.

Pages of one crawl have much in common, but a record must be readable without the ones
before it. So each archive begins with a Zstandard dictionary made from archived pages, in a
frame that ordinary decompressors skip, and each record is a frame of its own that refers
to it. Pages with equal content are stored once; later ones are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _header(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit record without the payload if ``refers_to`` names another page."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f<>]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"{RECORD_ID}{page_id}"
    return _header("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": REVISIT if refers_to is not None else None,
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one; no entries at the end of the stream."""
    fields = {}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(": ")
        fields[name] = value
    return fields


def read_records(raw) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record header, HTTP header and payload of every record of an open archive file."""
    magic, size = struct.unpack("<II", raw.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    content = raw.read(size)
    entries = zstandard.ZstdCompressionDict(content) if content else None
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=entries).stream_reader(raw, read_across_frames=True), 1 << 20)
    while fields := _fields(plain):
        block = io.BytesIO(plain.read(int(fields["Content-Length"])))
        http = _fields(block)
        payload = block.read()
        if plain.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} doesn't end where it should")
        yield fields, http, payload


def train_dictionary(pages: DataFrame, n_samples: int = 500, size: int = 65536,
                     id_col: str = "page_id", html_col: str = "html") -> bytes:
    """Dictionary from at most ``n_samples`` pages, chosen by a hash of their id, of which up to 16 kB each are used."""
    ids = pages.where(F.length(html_col) > 0).select(F.col(id_col).alias("id"))
    chosen = ids.distinct().orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(n_samples)
    texts = pages.select(F.col(id_col).alias("id"), F.substring(html_col, 1, 16384).alias("html")).join(F.broadcast(chosen), "id")
    sample = texts.groupBy("id").agg(F.max("html").alias("html")).orderBy("id").collect()
    try:
        return zstandard.train_dictionary(size, [r["html"].encode() for r in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few pages to find what recurs
        return b""


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 3,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> str:
    """Writes every page into compressed archives below ``folder`` and returns the path of their list.

    ``folder`` must be one that all executors reach. Of pages with equal content of at least
    ``min_revisit_bytes`` bytes the one with the smallest id is stored, as a response; the others
    refer to it. A null page counts as empty, a null address is replaced by one made from the id.
    Pages without an id are all stored and have none when read back; rows that repeat the id of a stored page are stored too. Other columns are left out.
    Each task attempt writes a file of its own name; only files of completed tasks are in the list.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string"), "url", "html", F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"))
    entries = spark.sparkContext.broadcast(train_dictionary(pages, id_col=id_col, html_col=html_col))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open_folder(folder)
        out, path, n = None, f"{base}/{uuid.uuid4().hex}.warc.zst", 0
        content = entries.value
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content) if content else None)
        for batch in batches:
            if out is None and batch.num_rows:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(path)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for page, url, html, refers_to in zip(*batch.columns):
                out.write(compressor.compress(record(page.as_py() or "", url.as_py(), html.as_py().encode(), refers_to.as_py(), date)))
            n += batch.num_rows
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path.rpartition("/")[2]], "n_records": [n]})

    done = f"{folder}/archives"
    rows.mapInArrow(write, "file string, n_records long").write.parquet(done)
    return done


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that `write_archives` put below ``folder``.

    Columns ``page_id`` (string), ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``
    (of the full payload, for revisits too), ``refers_to`` (the id of the stored page, null for
    responses), and ``payload`` (null for revisits, or if not asked for). A payload that doesn't
    match its digest stops the job.
    """
    archives = spark.read.parquet(f"{folder}/archives")
    schema = ("page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary")
    names = [f.split()[0] for f in schema.split(", ")]

    def row(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        page, other = (fields[k].strip("<>").removeprefix(RECORD_ID) if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
        return (page or None, fields["WARC-Target-URI"], kind, int(http["Content-Length"]), digest, other,
                payload if with_payload and kind == "response" else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open_folder(folder)
        types = [pa.string()] * 3 + [pa.int64(), pa.string(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{base}/{name}") as raw:
                    rows: list[tuple] = []
                    for found in read_records(raw):
                        rows.append(row(*found))
                        if len(rows) == 1000:
                            yield batch_of(rows)
                            rows = []
                    if rows:
                        yield batch_of(rows)

    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, schema)
