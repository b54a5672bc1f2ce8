"""Web captures to and from WARC archives.

A capture is a transaction of several records: the request, the response (or a revisit, where
an equal payload is archived already) and metadata.  Records of one capture may lie anywhere;
they name each other in ``WARC-Concurrent-To``.  Archives are written and read by Spark's
text source with the record separator as line separator, so they can lie in any store that
Spark reaches, and records stream through the tasks one by one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "type string, record_id string, concurrent_to string, target_uri string, date string, content_type string, "
    "payload_digest string, refers_to_uri string, payload_bytes long, http_header string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, fields: dict, body: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", **fields, "Content-Length": len(body)}
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in head.items() if v is not None)
    return VERSION + lines.encode() + b"\r\n" + body


def write_captures(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, date: str, least_bytes: int = 0) -> None:
    """Write a request, a metadata and a response or revisit record for each page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id
    is the response (every row with that id, should it repeat; null comes last) and the others
    revisit it.  A text payload is written in UTF-8, a null one is empty.  The page's id is in
    the metadata record, as ``page-id``.  ``date`` is the time of the captures, ISO 8601.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("order", F.struct(F.col("id").isNull().alias("no_id"), "id"))
    first = rows.groupBy("digest").agg(F.min(F.struct("order", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(first, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        (F.col("n").isNull() | F.col("order").eqNullSafe(F.col("first.order")) | (F.octet_length("payload") < least_bytes)).alias("whole"),
        F.col("first.url").alias("first_url"),
    )

    def records(batches):
        for batch in batches:
            out = []
            for page_id, url, body, whole, first_url in zip(*(c.to_pylist() for c in batch.columns)):
                capture, digest = str(uuid.uuid4()), f"sha1:{payload_digest(body)}"
                common = {"WARC-Date": date, "WARC-Target-URI": url}
                together = common | {"WARC-Concurrent-To": f"<urn:uuid:{capture}>"}
                header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
                if whole:
                    out.append(_record("response", capture, common | http, header + body))
                else:
                    same = {"WARC-Profile": REVISIT, "WARC-Refers-To-Target-URI": first_url}
                    out.append(_record("revisit", capture, common | http | same, header))
                path_only = "/" + (url or "").partition("://")[2].partition("/")[2]
                asked = f"GET {' '.join(path_only.split())} HTTP/1.1\r\n\r\n".encode()
                out.append(_record("request", str(uuid.uuid4()), together | {"Content-Type": "application/http; msgtype=request"}, asked))
                notes = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
                out.append(_record("metadata", str(uuid.uuid4()), together | {"Content-Type": "application/warc-fields"}, notes))
                if sum(map(len, out)) > 1 << 22:
                    yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})
                    out = []
            if out:
                yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})

    # A record ends with two line ends, which the writer adds.
    texts = marked.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    texts.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives, with their HTTP headers parted from the payload.

    The archive is cut where a version line stands.  A payload may hold such a line too: the
    record's Content-Length tells, and the pieces are joined again.  A record that is shorter
    than its length says is an error.
    """
    pieces = spark.read.option("lineSep", VERSION.decode()).text(path)
    pieces = pieces.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"))

    def parse(batches):
        held, file, out, size = b"", None, [], 0
        for batch in batches:
            for piece, name in zip(batch.column(0), batch.column(1).to_pylist()):
                piece = piece.as_py()
                if held and name != file:
                    raise ValueError(f"a record at the end of {file} is cut off")
                held = held + VERSION + piece if held else piece
                file = name
                if not held:
                    continue
                row = _parsed(held)
                if row:
                    held = b""
                    out.append(row)
                    size += len(row["payload"])
                if size > 1 << 22 or len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, _SCHEMA)
                    out, size = [], 0
        if held:
            raise ValueError(f"a record at the end of {file} is cut off")
        if out:
            yield pa.RecordBatch.from_pylist(out, _SCHEMA)

    return pieces.mapInArrow(parse, RECORDS)


_SCHEMA = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORDS.split(", ")])


def _parsed(record: bytes) -> dict | None:
    """The fields of a record without its version line; None if more of it must follow."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    length = int(fields["content-length"])
    if len(body) < length:
        return None
    body, http = body[:length], b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, body = body.partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = fields.get("warc-type")
    return {
        "type": kind,
        "record_id": fields.get("warc-record-id"),
        "concurrent_to": fields.get("warc-concurrent-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "content_type": fields.get("content-type"),
        "payload_digest": payload_digest(body) if kind == "response" else digest,
        "refers_to_uri": fields.get("warc-refers-to-target-uri"),
        "payload_bytes": len(body),
        "http_header": http.decode("utf-8", "replace"),
        "payload": body,
    }


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture_id``, ``target_uri``, ``date``, ``response``,
    ``request`` and ``metadata``, the last three nested.

    Requests and metadata join the record that they name as concurrent to theirs.  A capture
    without one has null there; of several, the one with the smallest record id is taken.
    """
    body = [F.col(c) for c in ("record_id", "content_type", "http_header", "payload")]
    response = F.struct("type", "payload_digest", "payload_bytes", "refers_to_uri", *body)
    main = records.where("type IN ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), "target_uri", "date", response.alias("response")
    )
    of_kind = lambda kind: F.min_by(F.when(F.col("type") == kind, F.struct(*body)), F.when(F.col("type") == kind, F.col("record_id")))
    rest = (
        records.where("type IN ('request', 'metadata') AND concurrent_to IS NOT NULL")
        .groupBy(F.col("concurrent_to").alias("capture_id"))
        .agg(of_kind("request").alias("request"), of_kind("metadata").alias("metadata"))
    )
    return main.join(rest, "capture_id", "left")
