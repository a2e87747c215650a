"""Web archives (WARC): writing pages as records and reading whole records back.

A page's HTTP response is stored with chunked framing. Blocks over a size limit are written as several
records: the first carries segment number 1, the others name it as their origin, and the last gives the
total length. The reader groups continuation records by origin, orders them by segment number, checks
the total length and removes the chunked framing.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import keep, table
from tessera.session import fresh_path

_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC headers give it."""
    hexed = F.sha1(payload)
    chars = []
    for i in range(8):  # five hex digits are four characters of base 32
        bits = F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 10).cast("int")
        chars += [F.substring(F.lit(_ALPHABET), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*chars)


def _cuts(data: bytes, size: int) -> list[bytes]:
    """Parts of about ``size`` bytes that never part a character."""
    parts, start = [], 0
    while start < len(data):
        end = min(len(data), start + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        parts.append(data[start:end])
        start = end
    return parts


def _record(headers: dict[str, object], block: bytes) -> str:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n{block.decode()}"


def page_records(page_id, url: str | None, html: str, digest: str, origin, block_size: int, chunk_size: int) -> list[str]:
    """The records of one page: a revisit of ``origin``, or a response in one or more segments."""
    name = f"<urn:page:{'' if page_id is None else page_id}:{uuid.uuid4()}>"
    headers = {"WARC-Type": "revisit" if origin is not None else "response", "WARC-Record-ID": name,
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s+", "%20", url) if url else None,
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if origin is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        size = len(html.encode())
        return [_record(headers | {"WARC-Refers-To": f"<urn:page:{origin}>", "WARC-Profile": profile},
                        _HEAD + b"Content-Length: %d\r\n\r\n" % size)]
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cuts(html.encode(), chunk_size))
    block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"
    parts = _cuts(block, block_size)
    if len(parts) == 1:
        return [_record(headers, block)]
    out = [_record(headers | {"WARC-Segment-Number": 1}, parts[0])]
    for i, part in enumerate(parts[1:], 2):
        out.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": headers["WARC-Date"],
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": i,
            "WARC-Segment-Total-Length": len(block) if i == len(parts) else None}, part))
    return out


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, block_size: int = 16_384,
                   chunk_size: int = 4096, pages_per_file: int = 50_000) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` into compressed archives under ``path``.

    Among equal payloads of at least ``min_bytes`` bytes, the row with the largest page_id is the
    response and the others revisit it; repeated rows of that largest page_id are responses too. A
    null html is an empty payload, and a null page_id is never an origin unless all are null."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(html).alias("key"))
    copied = (pages.where(F.octet_length("html") >= min_bytes).groupBy("key")
              .agg(F.max("page_id").alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    ready = (pages.join(copied, "key", "left")
             .select("page_id", "url", "html", payload_digest(F.col("html").cast("binary")).alias("digest"),
                     F.when(F.coalesce("page_id", F.lit(-1)) != F.col("origin"), F.col("origin")).alias("origin")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r for row in rows for r in page_records(*row, block_size, chunk_size)], pa.string())], ["value"])

    (ready.mapInArrow(build, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_file).text(path))


def _parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        yield headers, data[end + 4:end + 4 + size]
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The body of a stored HTTP response, without its chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of the archives under ``path``: page_id, record_type, refers_to, digest, payload.

    A record whose segments don't add up to their total length has a null payload, and so has a
    revisit. An archive without records gives no rows."""
    names = ["record_id", "record_type", "refers_to", "digest", "segment", "total", "block"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                size = 0
                for h, block in _parse(content.as_py()):
                    segment = int(h.get("WARC-Segment-Number", 0))
                    rows.append((h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), h["WARC-Type"], h.get("WARC-Refers-To"),
                                 h.get("WARC-Payload-Digest", "").removeprefix("sha1:"), segment,
                                 int(h.get("WARC-Segment-Total-Length", 0)), block if segment else http_payload(block)))
                    size += len(block)
                    if size > 1 << 22:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [None if b is None else http_payload(b) for b in batch.column("block").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("block"), "block", pa.array(blocks, pa.binary()))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = keep(files.mapInArrow(parse, "record_id string, record_type string, refers_to string, digest string, "
                                           "segment int, total long, block binary"), "archive-records")
    parts = (records.where("segment > 0").groupBy("record_id").agg(
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part["block"]))
    whole = (parts.withColumn("block", joined)
             .select("record_id", "record_type", "refers_to", "digest",
                     F.when(F.octet_length("block") == F.col("total"), F.col("block")).alias("block"))
             .mapInArrow(decode, "record_id string, record_type string, refers_to string, digest string, block binary"))
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, '<urn:page:(-?[0-9]*)', 1) as bigint)")
    return (records.where("segment = 0").select(*whole.columns).unionByName(whole)
            .select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"), "digest",
                    F.when(F.col("record_type") != "revisit", F.col("block")).alias("payload")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back, with the size and digest of each whole payload.
    A revisit takes its size from the response that holds the same payload."""
    path = fresh_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)
    sized = records.select("page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                           F.when(F.col("payload").isNotNull(), payload_digest(F.col("payload"))).alias("found"))
    sized = keep(sized, "archived-pages")
    origins = sized.where("payload_bytes is not null").groupBy(F.col("found").alias("digest")).agg(F.max("payload_bytes").alias("size"))
    return (sized.join(origins, "digest", "left")
            .select("page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"),
                    F.coalesce("found", "digest").alias("payload_digest"), "record_type", "refers_to"))
