"""Web archives (WARC 1.1): write captures as linked records, read them back, join them again.

A capture is three records: the response, or a revisit when an equal payload is archived
already, and a request and a metadata record that name it in WARC-Concurrent-To.  Archives are
written and read by Spark's text files, whose line separator is the end of a record, so they
can lie wherever Spark can write.  They are gzip files, which Spark reads from start to end in
one task; a payload that holds the separator itself is put together again by Content-Length.

Defined results: a null payload is archived as an empty one; a null address is left out; a
null id comes back as null; rows that share an id and payload are archived one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import work_dir

MIN_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1"
# Separator on reading: the end of a record and the start of the next one's version line.
NEXT_RECORD = f"{RECORD_END}WARC/1."

_RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, "
           "target_uri string, date string, fields map<string,string>, payload binary")


def _record_id(kind: str, *parts: Column) -> Column:
    digest = F.md5(F.concat_ws("/", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, date: str, block: Column, content_type: str,
            **headers: Column) -> Column:
    """Text of one record; headers whose value is null are left out."""
    named = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id,
             "WARC-Date": F.lit(date), "Content-Type": F.lit(content_type),
             "Content-Length": F.octet_length(block).cast("string")}
    named |= {"WARC-" + k.replace("_", "-"): v for k, v in headers.items()}
    lines = [F.concat(F.lit(f"{k}: "), v) for k, v in named.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines), F.lit(RECORD_END), block)


def write_captures(pages: DataFrame, path: str, date: str, key: str = "page_id", uri: str = "url",
                   payload: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive every page as a capture below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes the response and the others revisit it.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    found = pages.select(F.col(key).alias("id"), F.regexp_replace(F.col(uri), r"[\r\n]+", "%0A").alias("uri"),
                         body.alias("body"), F.sha2(body, 256).alias("digest"))
    narrow = found.where(F.octet_length("body") >= min_revisit_bytes).select("id", "digest")
    firsts = narrow.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .where("first < last").select("digest", "first")
    revisits = narrow.join(firsts, "digest").where("id > first").select("id", "first").distinct()
    known = found.join(revisits, "id", "left")

    record_id = _record_id("capture", F.col("id"), F.col("digest"))
    is_revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), F.lit(RECORD_END))
    host = F.regexp_extract("uri", "^[a-z]+://([^/]+)", 1)
    response = _record(
        F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")), record_id, date,
        F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("body"))),
        "application/http;msgtype=response", Target_URI=F.col("uri"),
        Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        Refers_To=F.when(is_revisit, _record_id("capture", F.col("first"), F.col("digest"))),
        Profile=F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    request = _record(
        "request", _record_id("request", F.col("id"), F.col("digest")), date,
        F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "),
                 F.coalesce(host, F.lit("")), F.lit(RECORD_END)),
        "application/http;msgtype=request", Target_URI=F.col("uri"), Concurrent_To=record_id)
    metadata = _record(
        "metadata", _record_id("metadata", F.col("id"), F.col("digest")), date,
        F.concat(F.lit("captureId: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n")),
        "application/warc-fields", Target_URI=F.col("uri"), Concurrent_To=record_id)
    known.select(F.explode(F.array(response, request, metadata)).alias("value")) \
        .write.text(path, compression="gzip", lineSep=RECORD_END)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace").strip()
            for k, _, v in pairs}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the stretches of text between separators, whole by Content-Length."""
    schema = pa.schema([(n, pa.string()) for n in ("record_type", "record_id", "concurrent_to", "refers_to",
                                                   "target_uri", "date")]
                       + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    glue, end = NEXT_RECORD.encode(), RECORD_END.encode()
    open_record = None
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            if open_record is not None:
                text = open_record + glue + text
            head, _, block = text.partition(end)
            header = _fields(head)
            size = int(header.get("content-length", 0))
            open_record = text if len(block) < size else None
            if open_record is not None:
                continue
            block, fields = block[:size], {}
            if header.get("content-type", "").startswith("application/http"):
                block = block.partition(end)[2]
            elif header.get("content-type") == "application/warc-fields":
                fields = _fields(block)
            rows.append((*[header.get(n) for n in ("warc-type", "warc-record-id", "warc-concurrent-to",
                                                   "warc-refers-to", "warc-target-uri", "warc-date")],
                         list(fields.items()), block))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
    if open_record is not None:
        raise ValueError("an archive ends inside a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives below ``path``."""
    lines = spark.read.text(path, lineSep=NEXT_RECORD)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (or revisit), ``request`` and ``metadata`` fields.

    Requests and metadata find their response through the identifier in WARC-Concurrent-To;
    columns besides the standard ones stay inside the records' structs.
    """
    whole = F.struct(*records.columns)
    others = (records.where("record_type in ('request', 'metadata') and concurrent_to is not null")
              .groupBy(F.col("concurrent_to").alias("_id"))
              .agg(F.any_value(F.when(F.col("record_type") == "request", whole), True).alias("request"),
                   F.any_value(F.when(F.col("record_type") == "metadata", F.col("fields")), True).alias("metadata")))
    return (records.where("record_type in ('response', 'revisit')")
            .select(F.col("record_id").alias("_id"), whole.alias("response"))
            .join(others, "_id", "left").select("response", "request", "metadata"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture that a revisit refers to, without its request."""
    originals = captures.where("response.record_type = 'response'").select(
        F.col("response.record_id").alias("_id"), F.struct("response", "metadata").alias("original")) \
        .dropDuplicates(["_id"])
    return captures.join(originals, captures["response.refers_to"] == originals["_id"], "left").drop("_id")


def archive_pages(spark: SparkSession, sf_dir: str, date: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` in a new folder, read the archive, and describe the captures."""
    path = f"{work_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_captures(spark.read.parquet(f"{sf_dir}/pages.parquet"), path, date)
    records = read_records(spark, path).withColumns({
        "bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)}).drop("payload").checkpoint()
    captures = resolve_revisits(assemble_captures(records))
    full = F.coalesce("original.response", "response")
    return captures.select(
        F.col("metadata")["captureid"].try_cast("long").alias("page_id"), full["bytes"].alias("payload_bytes"),
        full["digest"].alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.col("original.metadata")["captureid"].try_cast("long").alias("refers_to"))
