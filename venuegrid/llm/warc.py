"""Web archives: write captures as WARC records, read them back and assemble transactions.

A capture is a response (or a revisit, when an earlier page has the same
payload), the request that led to it and a metadata record. The latter two name
the first through ``WARC-Concurrent-To``; reading joins them again into one
nested row per capture.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuegrid.llm.frames import table
from venuegrid.session import materialize, new_run_folder

CAPTURES_PER_FILE = 2000
"""One task reads an archive file: packed as a whole, but record by record once unpacked."""
BATCH_BYTES = 4 << 20
PACKED_BYTES = 1 << 16
"""Bytes of a gzipped file that are unpacked at a time."""
GZIP = b"\x1f\x8b"
BREAK = "\r\n"
LENGTH = re.compile(r"^content-length:\s*(\d+)", re.I | re.M)
RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "head string, payload_bytes long, payload_digest string, payload binary"
)
"""``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) are those of the full payload, for revisits as declared."""


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, twenty bits at a time."""
    digits = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.lpad(F.conv(F.substring(F.sha1(payload), i * 5 + 1, F.lit(5)), 16, 32), 4, "0"),
    )
    return F.translate(F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, extra: list[Column], content_type: str, block: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = [F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), *extra]
    fields += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *fields), F.lit(2 * BREAK), block)


def write_archives(df: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", smallest_revisit: int = 0) -> None:
    """Write one transaction per row to gzipped WARC files in the new folder ``path``.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest key is the response and the others revisit it. A null
    payload counts as empty. Line breaks in addresses are escaped.
    """
    address = F.replace(F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(key).alias("rank"), address.alias("url"), F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": sha1_base32(F.col("payload")), "bytes": F.octet_length("payload")})
    uuid = lambda role: F.regexp_replace(
        F.md5(F.concat_ws("|", F.lit(role), F.coalesce("key", F.lit("")), "url", "digest")),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>",
    )
    rows = rows.withColumn("id", uuid("response"))
    first = F.min(F.struct(F.col("rank").isNull().alias("last"), "rank", "id")).alias("first")
    firsts = rows.where(F.col("bytes") >= smallest_revisit).groupBy("digest").agg(first)
    rows = rows.join(firsts, "digest", "left")
    original = F.col("first.id")
    revisit = (F.col("bytes") >= smallest_revisit) & (original != F.col("id"))
    target = F.concat(F.lit("WARC-Target-URI: "), "url")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), "id")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("bytes").cast("string"), F.lit(2 * BREAK))
    place = F.regexp_extract("url", r"^[^:]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1)
    answer = _record(
        F.when(revisit, "revisit").otherwise("response"),
        F.col("id"),
        [
            date, target, F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
            F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), original)),
            F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ],
        "application/http;msgtype=response",
        F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))),
    )
    question = F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(f" HTTP/1.1{BREAK}Host: "), host, F.lit(2 * BREAK))
    request = _record("request", uuid("request"), [date, target, concurrent], "application/http;msgtype=request", question)
    about = F.concat(F.lit("key: "), F.coalesce("key", F.lit("")), F.lit(BREAK))
    metadata = _record("metadata", uuid("metadata"), [date, target, concurrent], "application/warc-fields", about)
    (
        rows.select(F.concat_ws(2 * BREAK, answer, request, metadata).alias("value"))
        .write.option("lineSep", 2 * BREAK)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", CAPTURES_PER_FILE)
        .text(path)
    )


def _unpacked(content: bytes) -> Iterator[bytes]:
    """The content of an archive file in pieces; gzipped ones may have a member per record."""
    if content[:2] != GZIP:
        yield content
    at, view = 0, memoryview(content)
    while view[at : at + 2] == GZIP:
        member = zlib.decompressobj(31)
        while not member.eof and at < len(view):
            packed = view[at : at + PACKED_BYTES]
            yield member.decompress(packed)
            at += len(packed) - len(member.unused_data)


def parse(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, in the order of ``RECORDS``. One record at a time is unpacked."""
    pieces, held = _unpacked(content), bytearray()

    def find(mark: bytes) -> int:
        start = 0
        while (at := held.find(mark, start)) < 0:
            start = max(0, len(held) - len(mark) + 1)
            if (piece := next(pieces, None)) is None:
                return -1
            held.extend(piece)
        return at

    while (at := find(b"WARC/")) >= 0:
        del held[:at]
        end = find(b"\r\n\r\n")
        if end < 0:
            raise ValueError("an archive ends within the head of a record")
        lines = held[:end].decode("utf-8", "replace").split(BREAK)[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        stop = start + int(fields.get("content-length", 0))
        while len(held) < stop and (piece := next(pieces, None)) is not None:
            held.extend(piece)
        cut = start
        if fields.get("content-type", "").startswith("application/http"):
            cut = held.find(b"\r\n\r\n", start, stop)
            cut = stop if cut < 0 else cut + 4
        head, block = held[start:cut].decode("utf-8", "replace"), bytes(held[cut:stop])
        length, digest = len(block), b32encode(sha1(block).digest()).decode()
        if fields.get("warc-type") == "revisit":
            declared = LENGTH.search(head)
            length = int(declared[1]) if declared else None
            digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
        yield (*[fields.get(n) for n in names], head, length, digest, block)
        del held[:stop]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all WARC files under ``path``, plain or gzipped.

    HTTP headers are split off as ``head``. Without ``payloads`` only the text
    of metadata records is returned, for jobs that need no page contents.
    """
    kind = to_arrow_schema(StructType.fromDDL(RECORDS))

    def batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records, strict=True), kind, strict=True)], schema=kind)

    def run(batches):
        for files in batches:
            for content in files.column("content"):
                held, size = [], 0
                for record in parse(content.as_py()):
                    kept = record[-1] if payloads or record[1] == "metadata" else None
                    held.append((*record[:-1], kept))
                    size += len(kept or b"") + 500
                    if size > BATCH_BYTES:
                        yield batch(held)
                        held, size = [], 0
                if held:
                    yield batch(held)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its own fields and the structs ``request`` and ``metadata``.

    Records of a transaction name each other through ``concurrent_to``, directly
    or through one record between them. A capture without request or metadata
    has null there. The records are read several times; store them first if that is costly.
    """
    named = records.where("concurrent_to is not null").select(F.col("record_id").alias("_id"), F.col("concurrent_to").alias("_next"))
    records = records.withColumn("_named", F.coalesce("concurrent_to", "record_id"))
    records = records.join(named.dropDuplicates(["_id"]), F.col("_named") == F.col("_id"), "left")
    records = records.withColumn("transaction", F.coalesce("_next", "_named")).drop("_id", "_next", "_named", "concurrent_to")
    captures = records.where(F.col("type").isin("response", "revisit"))
    for kind in ("request", "metadata"):
        other = records.where(F.col("type") == kind).select(
            "transaction", F.struct("record_id", "head", F.col("payload").cast("string").alias("content")).alias(kind)
        )
        captures = captures.join(other.dropDuplicates(["transaction"]), "transaction", "left")
    return captures.drop("transaction")


def archive_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and tell how each page was stored."""
    path = new_run_folder(spark, "archives")
    pages = table(spark, raw_dir, "pages")
    write_archives(pages, path)
    key = F.regexp_extract("metadata.content", r"key: ([^\r]*)", 1).try_cast(pages.schema["page_id"].dataType)
    records = materialize(read_archives(spark, path, payloads=False), purpose="records")
    captures = assemble(records).withColumn("page_id", key)
    originals = captures.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"))
    return captures.join(originals.dropDuplicates(["refers_to"]), "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("original").alias("refers_to")
    )
