"""Write web pages as WARC archives and read archives back, damaged ones too.

An archive is a row of gzip members with one record each. Archives are written
and read by Spark's own file sources, so they can be in any store that Spark
reaches. A payload that occurs more than once is stored once, in a response
record; the other pages get revisit records that refer to it.

The reader checks every member and record. Where a check fails, it searches for
the next gzip member that opens, or for the next WARC version line in plain
archives, goes on there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
CHUNK = 1 << 14
TEXTS, NUMBERS = StringType(), LongType()
RECORDS = StructType(
    [
        StructField(name, kind)
        for name, kind in {
            "archive": TEXTS, "position": NUMBERS, "length": NUMBERS, "record_type": TEXTS, "record_id": TEXTS, "refers_to": TEXTS, "url": TEXTS,
            "payload": BinaryType(), "payload_bytes": NUMBERS, "payload_digest": TEXTS, "quarantined": TEXTS,
        }.items()
    ]
)


def record_id(row_id: int | None) -> str:
    return f"<urn:page:{'' if row_id is None else row_id}>"


def _clean(value: str | None) -> str:
    """A header value on one line."""
    return re.sub(r"[\r\n]+", " ", value or "")


def write_record(row_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One gzip member with the page's record; a revisit of page ``first`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_id(row_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _clean(url),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(first)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + END) + packer.flush()


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``path``.

    Of the rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest page_id is the response and the others revisit it. A null
    html is an empty payload. Rows with a null page_id, and repeated rows of the
    smallest page_id, are responses. Empty tables write no records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    small = F.octet_length("payload") < revisit_bytes
    owners = pages.select("page_id", F.sha1(payload).alias("digest")).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    owners = owners.filter("n > 1").drop("n")
    owned = rows.join(owners, "digest", "left").withColumn("first", F.when(~small & (F.col("page_id") != F.col("first")), F.col("first")))

    @F.arrow_udf(BinaryType())
    def members(ids: pa.Array, urls: pa.Array, payloads: pa.Array, digests: pa.Array, firsts: pa.Array) -> pa.Array:
        columns = (ids, urls, payloads, digests, firsts)
        made = (write_record(i.as_py(), u.as_py(), p.as_py(), base64.b32encode(bytes.fromhex(d.as_py())).decode(), f.as_py()) for i, u, p, d, f in zip(*columns))
        return pa.array(made, pa.binary())

    member = members("page_id", "url", "payload", "digest", "first")
    # The text writer ends each row with the separator: one zero byte, which gzip readers take as padding.
    owned.select(member.cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def _unpack(data: bytes, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, or None if it is damaged."""
    opener, parts = zlib.decompressobj(wbits=31), []
    try:
        while not opener.eof and start < len(data):
            parts.append(opener.decompress(data[start : start + CHUNK]))
            start += CHUNK
    except zlib.error:
        return None
    return (b"".join(parts), min(start, len(data)) - len(opener.unused_data)) if opener.eof else None


def _parse(data: bytes, start: int) -> tuple[dict, int] | str:
    """The record at ``start`` and where it ends, or what is wrong with it."""
    line = VERSION.match(data, start)
    split = data.find(END, start)
    if not line or split < 0:
        return "no version line" if not line else "unfinished header"
    if VERSION.search(data, line.end(), split):
        return "unfinished header"
    lines = data[line.end() : split].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isascii() or not fields.get("content-length", "").isdigit():
        return "no content length"
    begin = split + len(END)
    end = begin + int(fields["content-length"])
    if data[end : end + len(END)] != END:
        return "wrong content length"
    block = data[begin:end]
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"] != f"sha1:{base32_sha1(block)}":
        return "wrong block digest"
    payload, full = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        said = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        full = int(said[1]) if said and fields.get("warc-type") == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or base32_sha1(payload)
    if fields.get("warc-type") != "revisit" and digest != base32_sha1(payload):
        return "wrong payload digest"
    found = {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"), "payload": payload, "payload_bytes": full, "payload_digest": digest,
    }
    return found, end + len(END)


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive in order, and every gap between them with the reason in ``quarantined``."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        found, wrong, end = None, "no record", at
        if data.startswith(MEMBER, at):
            member = _unpack(data, at)
            wrong = "damaged gzip member"
            if member:
                found, end = salvage(member[0]), member[1]
        elif VERSION.match(data, at):
            parsed = _parse(data, at)
            if isinstance(parsed, str):
                wrong = parsed
            else:
                found, end = [parsed[0]], parsed[1]
        if found is None:
            if gap is None:
                gap, reason = at, wrong
            line, member = VERSION.search(data, at + 1), data.find(MEMBER, at + 1)
            at = min(line.start() if line else len(data), member if member >= 0 else len(data))
            continue
        if gap is not None:
            yield {"position": gap, "length": at - gap, "quarantined": reason}
            gap = None
        for record in found:
            yield {**record, "position": at, "length": end - at}
        at = end
        while data[at : at + 1] == b"\0":  # padding
            at += 1
    if gap is not None:
        yield {"position": gap, "length": len(data) - gap, "quarantined": reason}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives below ``path``: a row for each sound record and for each quarantined gap.

    ``position`` and ``length`` are bytes of the archive. For revisits, payload
    is empty, and payload_bytes and payload_digest are those of the full payload.
    An archive is read by one task, so archives are written with bounded size.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter("length > 0").select("path", "content")

    def records(batches):
        schema = to_arrow_schema(RECORDS)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for record in salvage(content.as_py()):
                    rows.append({"archive": name.as_py(), **record})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(records, RECORDS)
