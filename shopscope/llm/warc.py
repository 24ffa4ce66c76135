"""Web archives: WARC records, each in a Zstandard frame, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary.  Every
record follows in a frame of its own, so a reader can start at any record.
Records whose payload another record holds already are ``revisit`` records
without a payload.

Archives are written by Spark's text writer, one row per frame, which makes
them safe against lost executors.  The line ends that it puts between rows are
empty skippable frames, which every Zstandard reader passes over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")  # an empty skippable frame
MIN_SHARED_BYTES = 100  # shorter payloads are stored each time
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 500_000  # of a partition's first payloads, from which its dictionary is trained
LEVEL = 3
WINDOW = 1 << 16
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORD = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
          "refers_to long, problem string")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit record without a payload."""
    block = b"" if refers_to is not None else HTTP_HEAD % len(payload) + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": size,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record as in ``RECORD``; raises ValueError if its headers or lengths are wrong."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines if ": " in line)
    if not mark or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC header")
    if missing := [f for f in REQUIRED if f not in fields]:
        raise ValueError(f"missing header {missing[0]}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("record length differs from its header")
    payload, kind = None, fields["WARC-Type"]
    digest, length = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"), int(fields.get("WARC-Payload-Length", -1))
    if kind == "response":
        payload = rest[:size].partition(b"\r\n\r\n")[2]
        if length not in (-1, len(payload)):
            raise ValueError("payload length differs from its header")
        if digest != hashlib.sha256(payload).hexdigest():
            raise ValueError("payload digest differs from its header")
    ids = [fields.get(f, "").removeprefix("<urn:page:").removesuffix(">") for f in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(x) if x else None for x in ids)
    return {"page_id": page_id, "url": fields.get("WARC-Target-URI"), "record_type": kind, "payload": payload,
            "payload_bytes": length if payload is None else len(payload), "payload_digest": digest, "refers_to": refers_to}


def frames(data: bytes) -> Iterator[bytes]:
    """Decoded content of each frame of an archive, which may begin with a dictionary."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY_FRAME:
                content = data[8:8 + size]
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("archive ends within a record")
            window = data[at:at + WINDOW]
            parts.append(frame.decompress(window))
            at += len(window) - len(frame.unused_data)
        yield b"".join(parts)


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Dictionary trained on a few payloads; None if there are too few to learn from."""
    samples, total = [], 0
    for payload in payloads:
        if total < SAMPLE_BYTES and payload:
            samples.append(payload[:8192])
            total += len(samples[-1])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8) if len(samples) >= 16 else None
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Of rows with equal html of at least ``MIN_SHARED_BYTES`` bytes, the one
    with the smallest page_id holds it and the others refer to it.  A null html
    is an empty payload.  Rows that repeat a page_id with the same html hold it
    each; a row without a page_id refers to one that has it, or else holds it.
    Each partition becomes one archive.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    # Grouping by two columns and joining on one lets Spark split a payload that many pages share.
    first = (rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest", "size")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1).select("digest", "first"))
    ready = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
    ready = ready.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = None
        for batch in batches:
            if not len(batch):
                continue
            out = []
            if compressor is None:
                known = _dictionary([p for p in batch["payload"] if p is not None])
                compressor = zstandard.ZstdCompressor(LEVEL, dict_data=known, write_checksum=True)
                if known:
                    out.append(struct.pack("<II", DICTIONARY_FRAME, len(known)) + known.as_bytes())
            for row in batch.itertuples(index=False):
                ids = [None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to)]
                out.append(compressor.compress(record(ids[0], row.url, row.payload or b"", row.digest, row.size, ids[1], date)))
            yield pd.DataFrame({"frame": out})

    framed = ready.select("page_id", "url", "payload", "digest", "size", "refers_to").mapInPandas(archive, "frame binary")
    framed.select(F.col("frame").cast("string")).write.option("lineSep", FRAME_END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, one row each, with the columns of ``RECORD``.

    Headers, lengths and digests are checked.  ``problem`` says what is wrong
    with a record and is null for a good one; what follows a damaged frame in
    its archive is lost.  Payloads of revisit records are null.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]

        def table(rows: list[dict]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns, dtype="object").astype({c: "Int64" for c in ("page_id", "payload_bytes", "refers_to")})

        for batch in batches:
            for content in batch["content"]:
                rows = []
                try:
                    for data in frames(content):
                        try:
                            rows.append(parse_record(data))
                        except ValueError as error:
                            rows.append({"problem": str(error)})
                        if len(rows) >= 500:
                            yield table(rows)
                            rows = []
                except (ValueError, zstandard.ZstdError) as error:
                    rows.append({"problem": f"damaged archive: {error}"})
                yield table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)
