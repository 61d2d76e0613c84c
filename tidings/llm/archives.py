"""Web archives whose records are compressed one by one with a shared dictionary.

An archive is a series of Zstandard frames. The first is a skippable frame that
holds the dictionary; each of the others holds one WARC record, so a reader can
start at any of them. Spark's text writer stores the frames, which works on every
file system that Spark writes to and survives lost tasks. It must end each line:
the line end is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table
from tidings.session import new_run_dir

#: Start of the skippable frame that holds the dictionary, and of the empty one that ends a line.
DICTIONARY_FRAME, EMPTY_FRAME = b"\x5D\x2A\x4D\x18", "P*M\x18\x00\x00\x00\x00"
#: Frames in an archive, its dictionary included.
FRAMES = 1000
#: Records that the dictionary is built from, the bytes used of each, and its size.
SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16_384, 65_536
#: Payloads from this size on are stored once.
LEAST_SHARED = 1000
HEADERS = ("WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page}>\r\n{target}{refers}"
           "WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
           "Content-Type: application/http; msgtype=response\r\nContent-Length: {length}\r\n\r\n")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def warc_record(page: int | None, url: str | None, payload: bytes, length: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One record; a revisit names the record that holds its payload instead of repeating it."""
    target = "" if url is None else "WARC-Target-URI: " + re.sub(
        r"[\x00-\x20\x7F]", lambda found: f"%{ord(found[0]):02X}", url) + "\r\n"
    refers = "" if refers_to is None else f"WARC-Refers-To: <urn:page:{refers_to}>\r\n{PROFILE}"
    block = HTTP.format(length).encode() + (payload if refers_to is None else b"")
    head = HEADERS.format(kind="response" if refers_to is None else "revisit", page="" if page is None else page,
                          target=target, refers=refers, date=date, digest=digest, length=len(block))
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by :func:`warc_record`."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(found) if (found := fields.get(name, "")[10:-1]) else None
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"][5:], "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; a common header where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return warc_record(0, "https://www.", b"<!DOCTYPE html><html><head>", 0, "", None, "1970-01-01T00:00:00Z")


def _frames(batches: Iterable[pa.RecordBatch], dictionary: bytes, date: str, frames_each: int) -> Iterator[pa.RecordBatch]:
    """Compressed records, with the dictionary before the first of every archive."""
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    opening = DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary
    written = 0
    for batch in batches:
        frames = []
        for row in zip(*(batch.column(name).to_pylist() for name in ("page_id", "url", "payload", "refers_to"))):
            page, url, payload, refers_to = row
            if written % frames_each == 0:
                frames.append(opening)
                written += 1
            digest = hashlib.sha1(payload).hexdigest()
            frames.append(packer.compress(warc_record(page, url, payload, len(payload), digest, refers_to, date)))
            written += 1
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", frames_each: int = FRAMES) -> None:
    """Write a WARC record for every row of ``pages`` into new archives under ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the HTML in UTF-8; null counts as empty. Of equal payloads of
    ``LEAST_SHARED`` bytes or more, the record with the largest ``page_id`` holds
    it and the others refer to that one; repeated rows of that ``page_id`` all
    hold it. ``date`` is when the pages were captured, ``frames_each`` the number
    of frames in an archive.
    """
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    payloads = payloads.withColumn("digest", F.when(F.length("payload") >= LEAST_SHARED, F.sha1("payload")))
    holders = (payloads.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1 and holder is not null").drop("n"))
    records = payloads.join(holders, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("refers_to"))
    chosen = payloads.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id")).limit(SAMPLE)
    sample = (payloads.select("page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"))
              .join(F.broadcast(chosen), "page_id", "left_semi").limit(SAMPLE).collect())
    dictionary = build_dictionary([warc_record(row.page_id, row.url, bytes(row.payload), len(row.payload),
                                               hashlib.sha1(row.payload).hexdigest(), None, date) for row in sample])
    (records.mapInArrow(partial(_frames, dictionary=dictionary, date=date, frames_each=frames_each), "frame binary")
     .select(F.col("frame").cast("string").alias("frame"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", frames_each).text(path))


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_buffer().to_pybytes()
            size = struct.unpack_from("<I", data, 4)[0]
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
            rest, records = memoryview(data)[8 + size:], []
            while len(rest):
                if rest[:4] == EMPTY_FRAME[:4].encode():
                    rest = rest[8 + struct.unpack_from("<I", rest, 4)[0]:]
                    continue
                frame = reader.decompressobj()
                records.append(parse_record(frame.decompress(rest)))
                rest = rest[len(rest) - len(frame.unused_data):]
            for low in range(0, len(records), 100):
                yield pa.RecordBatch.from_pylist(records[low:low + 100], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; revisits have a null ``payload``."""
    return (spark.read.format("binaryFile").load(path).where("length > 0").select("content")
            .mapInArrow(_records, PAGE))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    path = new_run_dir(spark, "archives")
    write_archives(corpus_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")
