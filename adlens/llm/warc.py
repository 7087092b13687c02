"""Writing pages to WARC archives and reading archives back in byte ranges.

Each record is a gzip member of its own. Spark's text source and sink move the bytes, so archives can lie in any store that Spark
reaches. The reader cuts files at the three bytes that open every gzip member; a task owns the
members that start in its range. Compressed data may hold the same bytes by chance, so a member counts only
if it unpacks to a WARC header, and a cut inside a member is mended.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's window setting for gzip members
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT = 100  # smaller payloads are stored each time
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string,"
                 " payload_bytes long, payload binary")
FRAGMENT_SCHEMA = "path string, block long, place long, opens boolean, data binary"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Choose response or revisit for each page: columns id, url, payload, digest, refers_to.

    The page with the smallest id stores a payload, later ones refer to it. Null html is an empty payload. Repeated rows of
    that page, pages without an id for lack of a name to refer to, and small payloads are all stored.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.where(f"octet_length(payload) >= {LEAST_REVISIT}").groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(records: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", level: int = 5) -> None:
    """Write planned records as gzip members under ``path``, one file per task."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([_member(r, date, level) for r in rows], pa.binary())], names=["value"])

    # The sink ends each value with a zero byte, which is the last byte of a member and left out here.
    (records.withColumns({"id": F.col("id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
     .mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path))


def _member(row: dict, date: str, level: int) -> bytes:
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    kind = "response" if row["refers_to"] is None else "revisit"
    block = HTTP + (row["payload"] if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if row['id'] is None else row['id']}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{row['digest']}", "Payload-Length": len(row["payload"]),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = url
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    data = _gzip(head.encode() + block + b"\r\n\r\n", level)
    if data[-1]:  # the size of a record from 16 MiB on; an empty member ends in zero
        data += _gzip(b"", level)
    return data[:-1]


def _gzip(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, wbits=GZIP)
    return packer.compress(data) + packer.flush()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``: see ``RECORD_SCHEMA``; revisits have no payload.

    File names must not end in .gz, or Spark would unpack whole files before the reader sees them. Empty members and bytes between
    members are skipped. A damaged member fails the read.
    """
    cuts = (spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").cast("binary").alias("data")))
    whole = cuts.mapInArrow(lambda batches: _records(_members(batches, False)), RECORD_SCHEMA)
    broken = cuts.mapInArrow(lambda batches: _fragments(_members(batches, True)), FRAGMENT_SCHEMA)
    return whole.unionByName(broken.groupBy("path").applyInPandas(_mend, RECORD_SCHEMA))


def _members(batches: Iterator[pa.RecordBatch], fragments: bool) -> Iterator:
    """Unpacked members, or what is left over at the borders of the byte ranges."""
    at, place, unpack, out, raw = None, 0, None, [], []
    for batch in batches:
        for path, block, data in zip(*(batch.column(c) for c in ("path", "block", "data")), strict=True):
            here, data = (path.as_py(), block.as_py()), data.as_py()
            if here != at:
                if fragments and unpack:
                    yield *at, place, True, b"".join(raw)
                at, place, unpack = here, 0, None
                if here[1] == 0:
                    continue  # what precedes a file's first member
            place, data = place + 1, MAGIC + data
            if unpack is None:
                unpack, out, raw = zlib.decompressobj(GZIP), [], []
                try:
                    out.append(unpack.decompress(data))
                    opens = b"WARC/1."[:len(out[0])] == out[0][:7]
                except zlib.error:
                    opens = False
                if not opens:
                    unpack = None
                    if fragments:
                        yield *at, place, False, data
                    continue
            else:
                out.append(unpack.decompress(data))
            raw.append(data)
            if unpack.eof:
                if not fragments and any(out):
                    yield b"".join(out)
                unpack = None
    if fragments and unpack:
        yield *at, place, True, b"".join(raw)


def _records(members: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    rows, size = [], 0
    for member in members:
        rows.append(parse_record(member))
        size += len(member)
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def parse_record(member: bytes) -> tuple:
    """The fields of one unpacked record, in the order of ``RECORD_SCHEMA``."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[:int(fields["content-length"])]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    kind = fields["warc-type"]
    size = int(fields["payload-length"]) if kind == "revisit" and "payload-length" in fields else len(payload)
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            fields.get("warc-payload-digest"), size, None if kind == "revisit" else payload)


def _fragments(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in FRAGMENT_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)


def _mend(parts: pd.DataFrame) -> pd.DataFrame:
    """Join members that a chance match cut at the border of two byte ranges."""
    rows, unpack, out = [], None, []
    for part in parts.sort_values(["block", "place"]).itertuples():
        if part.opens:
            unpack, out = zlib.decompressobj(GZIP), []
        if unpack:
            out.append(unpack.decompress(part.data))
            if unpack.eof:
                rows.append(parse_record(b"".join(out)))
                unpack = None
    if unpack:
        raise ValueError(f"{parts['path'].iloc[0]} ends inside a record")
    return pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD_SCHEMA.split(", ")])
