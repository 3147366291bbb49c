"""Web archives (WARC 1.1) in which repeated payloads are kept once.

Headers with the payload's digest are shuffled to find, for each repeated
payload, the record that keeps it.  The others are written as revisit records,
which name that record and hold no payload.  Each record is a gzip member of its
own, so that readers can start at any of them.
"""

from __future__ import annotations

import gzip
import io
from typing import BinaryIO, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
# Name of the records of pages without an id.
NAMELESS = "<urn:page:none>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A file ends before the record that would take it over so many packed bytes.
FILE_BYTES = 64 << 20
# From this size on, a gzip member no longer ends with a zero byte.
LONG_RECORD = 1 << 24
RECORDS_PER_BATCH = 500
BYTES_PER_BATCH = 16 << 20
# A payload is copied once for so many of its revisits, which one task then fills in.
REVISITS_PER_COPY = 1000


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` (SHA-1 in hex) and ``refers_to``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` keeps the payload; ``refers_to`` names it on the
    others and is NULL on all other pages.  A NULL payload counts as empty.  Where
    no page has an id, none can be referred to, and each keeps its payload.
    """
    pages = pages.withColumns({
        "payload_bytes": F.coalesce(F.octet_length("html"), F.lit(0)).cast("long"),
        "payload_digest": F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))})
    repeated = (pages.where(F.col("payload_bytes") >= least_bytes)
                .groupBy("payload_digest")
                .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_pages"))
                .where("_pages > 1"))
    return (pages.join(repeated, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_kept")), F.col("_kept")))
            .drop("_kept", "_pages"))


def _record(written: str) -> Column:
    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(LINE))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}"), field("Content-Type", "text/html; charset=utf-8"),
                    field("Content-Length", F.col("payload_bytes").cast("string")), F.lit(LINE))
    # A header is one line of visible characters.
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    payload = F.when(revisit, "").otherwise(F.coalesce(F.col("html"), F.lit("")))
    size = F.octet_length(http) + F.octet_length(payload)
    name = F.coalesce(F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")), F.lit(NAMELESS))
    kept = F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name), field("WARC-Date", written), field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(field("WARC-Profile", PROFILE), field("WARC-Refers-To", kept))).otherwise(""),
        field("Content-Type", "application/http;msgtype=response"),
        field("Content-Length", size.cast("string")), F.lit(LINE), http, payload)


def write_archives(pages: DataFrame, folder: str, written: str, least_bytes: int = 1000,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    ``written`` is the records' date, such as ``2024-05-01T00:00:00Z``.  NULL
    texts are written as empty ones, repeated rows as records of their own, and
    an empty table as no record.  A NULL ``page_id`` is read back as NULL.  Other
    columns are not read.  No file has more than ``file_bytes``, but for a larger
    record, which has a file to itself.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = size = 0
        for batch in batches:
            numbers, members = [], []
            for record in batch.column(0):
                member = _member(record.as_py())
                if size and size + len(member) > file_bytes:
                    number, size = number + 1, 0
                size += len(member)
                numbers.append(number)
                # The writer ends each row with the zero byte left out here.
                members.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(members, pa.binary())],
                                             ["file", "member"])

    (resolve_revisits(pages.select("page_id", "url", "html"), least_bytes)
     .select(_record(written).cast("binary").alias("record")).mapInArrow(pack, "file long, member binary")
     .select("file", F.col("member").cast("string"))
     .write.partitionBy("file").option("lineSep", "\0").text(folder))


def _member(record: bytes) -> bytes:
    """The record as a gzip member; an empty one follows where the last byte could be other than zero."""
    packed = gzip.compress(record + LINE.encode() * 2, 6, mtime=0)
    return packed + gzip.compress(b"", mtime=0) if len(record) >= LONG_RECORD - 4 else packed


def _headers(lines: BinaryIO) -> dict[str, str]:
    """The fields of a header, whose last line is empty."""
    return dict(line.decode().removesuffix(LINE).split(": ", 1) for line in iter(lines.readline, LINE.encode()))


def parse_records(archive: BinaryIO) -> Iterator[dict]:
    """Records of an uncompressed archive, read one by one by their lengths alone."""
    while archive.readline():
        fields = _headers(archive)
        body = io.BytesIO(archive.read(int(fields["Content-Length"])))
        body.readline()
        http = _headers(body)
        yield {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
               "record_type": fields["WARC-Type"],
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "payload_bytes": int(http["Content-Length"]),
               "refers_to": _page(fields.get("WARC-Refers-To")), "payload": body.read()}
        archive.read(len(LINE * 2))


def _page(name: str | None) -> int | None:
    return int(name.removeprefix("<urn:page:").removesuffix(">")) if name and name != NAMELESS else None


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that ``write_archives`` left in ``folder``.

    ``payload`` is empty for revisit records; their length and digest are those
    of the payload they refer to; ``with_payloads`` looks it up.  An archive is
    unpacked as it is read, so a task holds its packed bytes and one batch of records.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    for record in parse_records(archive):
                        rows.append(record)
                        held += len(record["payload"])
                        if len(rows) == RECORDS_PER_BATCH or held >= BYTES_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        records, "page_id long, url string, record_type string, payload_digest string, "
                 "payload_bytes long, refers_to long, payload binary"))


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` of ``read_archives`` with each revisit's payload taken from its response.

    Revisits join the responses by payload digest.  One whose response is not
    among the records has a NULL payload.  All rows stay, repeated ones too.  The
    records are read several times.
    """
    responses, revisits = (records.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    copies = revisits.groupBy("payload_digest").agg(
        F.floor(1 + F.count(F.lit(1)) / REVISITS_PER_COPY).alias("copies"))
    kept = (responses.select("payload_digest", "payload").join(copies, "payload_digest")
            .dropDuplicates(["payload_digest"])
            .select("payload_digest", "payload", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    found = (revisits.drop("payload").join(copies, "payload_digest")
             .withColumn("copy", 1 + F.pmod(F.xxhash64("page_id", "url"), "copies"))
             .join(kept, ["payload_digest", "copy"], "left").drop("copy", "copies"))
    return responses.unionByName(found)
