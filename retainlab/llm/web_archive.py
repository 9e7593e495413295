"""Web pages in WARC 1.1 files: writing with segments and revisits, and reassembly.

Archives are text files whose lines end with the blank lines that close a WARC
record, so Spark's text sink writes them to any store it knows.  A payload is
framed as an HTTP response in chunked transfer coding.  Blocks above
``SEGMENT`` characters are cut into a first record and continuation records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.session import ship_library

#: Most characters of a record's block, most records of a file: a file is read as one row.
SEGMENT = 16_384
RECORDS_PER_FILE = 2_000
_CHUNK = 8_192
_END = "\r\n\r\n"
_SALTS = 32
_PAGES = ("response", "revisit", "continuation")


def _id(page_id: int | None, row: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{row:x}>"


def _page(record_id: str | None) -> int | None:
    """The page behind a record id of this module; ids of other archives name none."""
    own = re.match(r"<urn:page:(-?\d+):", record_id or "")
    return int(own[1]) if own else None


def _chunked(payload: str) -> str:
    parts = (payload[i:i + _CHUNK] for i in range(0, len(payload), _CHUNK))
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def dechunk(body: bytes) -> bytes:
    """The payload inside a body in chunked transfer coding; chunk extensions are ignored."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        chunk = body[line + 2:line + 2 + size]
        if len(chunk) < size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter than its size says")
        out.append(chunk)
        at = line + 4 + size


def _record(kind: str, record_id: str, block: str, **headers: object) -> str:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}",
             *(f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None),
             f"Content-Length: {len(block.encode())}"]
    return "\r\n".join(lines) + "\r\n\r\n" + block


def records_of_page(page_id: int | None, row: int, url: str | None, payload: str, digest: str, size: int,
                    date: str, original: str | None) -> Iterator[str]:
    """The page's records: a revisit, or a response with its continuations."""
    own, uri = _id(page_id, row), re.sub(r"\s", "%20", url or "about:blank")
    common = {"WARC_Date": date, "WARC_Target_URI": uri}
    if original:
        yield _record("revisit", own, f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n", **common,
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      WARC_Payload_Digest=f"sha1:{digest}", WARC_Refers_To=original,
                      Content_Type="application/http;msgtype=response")
        return
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    yield _record("response", own, parts[0], **common, WARC_Payload_Digest=f"sha1:{digest}",
                  WARC_Segment_Number=1 if len(parts) > 1 else None, Content_Type="application/http;msgtype=response")
    for number, part in enumerate(parts[1:], 2):
        last = number == len(parts)
        yield _record("continuation", f"{own[:-1]}:{number}>", part, **common, WARC_Segment_Origin_ID=own,
                      WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block.encode()) if last else None)


def write_archives(pages: DataFrame, path: str, date: str, revisit_from: int = 1000) -> None:
    """Write every row of ``pages`` (page_id, url, html) to archives below ``path``.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one with
    the largest ``page_id`` keeps the payload and the others become revisits of
    it; among repeated rows with that id, one keeps it.  A null html is an empty
    payload.  Rows with one payload may be a large share of all, so they are
    spread over salted keys before they meet the payload's original.
    """
    ship_library(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
        "row": F.monotonically_increasing_id(), "digest": F.sha1(F.encode("html", "UTF-8")), "size": F.octet_length("html").cast("long"),
        "salt": F.pmod(F.xxhash64("page_id", "url"), F.lit(_SALTS)).cast("int")})
    originals = (rows.filter(F.col("size") >= revisit_from).groupBy("digest")
                 .agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count("*").alias("copies"))
                 .filter("copies > 1").select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    rows = rows.join(originals, ["digest", "salt"], "left").select(
        "page_id", "row", "url", "html", "digest", "size", "kept")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out: list[str] = []
                for r in part.to_pylist():
                    kept = r["kept"]
                    original = _id(kept["page_id"], kept["row"]) if kept and kept["row"] != r["row"] else None
                    out.extend(records_of_page(r["page_id"], r["row"], r["url"], r["html"], r["digest"], r["size"], date, original))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    (rows.mapInArrow(records, "value string").write.option("lineSep", _END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed archive, WARC 1.0 or 1.1."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head].decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        end = head + 4 + int(headers["content-length"])
        if lines[0] not in ("WARC/1.0", "WARC/1.1") or archive[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"no whole WARC record at byte {at}")
        yield headers, archive[head + 4:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, from this module's archives or others.

    ``page_id`` is null for records of other archives, which ``record_id`` and ``url`` name.  Files
    may have one gzip member or one for each record.  Only responses and revisits are pages.
    ``payload`` is the decoded payload, null for a revisit; ``payload_bytes`` and
    ``payload_digest`` (SHA-1, hex) are those of the full payload either way;
    ``refers_to`` is the page that a revisit points to.  Only pages in several
    segments are shuffled: their records are grouped by the first one's id, put
    in order and joined.  A missing segment or a wrong total length is an error.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "origin string, number int, total long, kind string, refers_to string, payload_digest string, url string, block binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows = []
                for h, block in parse_records(gzip.decompress(content.as_py())):
                    if h["warc-type"] not in _PAGES:
                        continue
                    number, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
                    rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]), number and int(number), total and int(total),
                                 h["warc-type"], h.get("warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 h.get("warc-target-uri", "").strip("<>"), block))
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id", "url"]
        types = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out = []
                for r in part.to_pylist():
                    head, _, body = r["block"].partition(b"\r\n\r\n")
                    if r["kind"] == "revisit":
                        size = re.search(rb"(?i)\nContent-Length: *(\d+)", head)
                        found = (None, size and int(size[1]), r["payload_digest"], "revisit", _page(r["refers_to"]))
                    else:
                        payload = dechunk(body) if re.search(rb"(?i)\nTransfer-Encoding: *chunked", head) else body
                        found = (payload, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
                    out.append((_page(r["origin"]), *found, r["origin"], r["url"]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    records = files.mapInArrow(parse, schema)
    segments = records.filter("number is not null").groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"), F.max(F.when(F.col("number") == 1, F.col("url"))).alias("url"))
    joined = segments.select("origin", "url", F.size("parts").alias("count"), F.element_at("parts", -1)["number"].alias("last"), "total",
                             F.aggregate("parts", F.lit(b""), lambda block, part: F.concat(block, part["block"])).alias("block"))
    whole = (joined.withColumn("block", F.when((F.col("count") == F.col("last")) & (F.octet_length("block") == F.col("total")), F.col("block"))
                               .otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "origin"))))
             .select("origin", F.lit("response").alias("kind"), F.lit(None).cast("string").alias("refers_to"),
                     F.lit(None).cast("string").alias("payload_digest"), "url", "block"))
    single = records.filter("number is null").select(*whole.columns)
    return single.unionByName(whole).mapInArrow(
        decode, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                "record_id string, url string")
