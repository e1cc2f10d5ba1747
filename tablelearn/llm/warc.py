"""Web archives: writing, and normalising whole-file gzip into seekable records.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a file once, as a stream, writes every record as a
gzip member of its own and keeps a sidecar index of where each one begins, so
that any record can then be read alone.

Tasks write files under names of their own, and only files named in a written
table count.  A task that runs again after a lost executor leaves at most an
unused file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.files import open_input, open_output

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, target_uri string"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a page that refers to another is a revisit without its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def record_fields(head: bytes) -> dict[str, str]:
    """The header fields of a record, by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    with open_input(path) as source:
        inflate = zlib.decompressobj(wbits=31)
        while data := source.read(READ_BYTES):
            while data:
                yield inflate.decompress(data)
                data = inflate.unused_data
                if inflate.eof:
                    inflate = zlib.decompressobj(wbits=31)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream, each with its closing blank lines; one at a time in memory."""
    held, more = bytearray(), True

    def fill(size: int) -> bool:
        nonlocal more
        parts = []
        have = len(held)
        while have < size and more:
            piece = next(pieces, None)
            more = piece is not None
            parts.append(piece or b"")
            have += len(parts[-1])
        held.extend(b"".join(parts))
        return have >= size

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 and fill(len(held) + 1):
            pass
        if end < 0:
            if held.strip():
                raise ValueError("the archive ends within a record's header")
            return
        size = end + 4 + int(record_fields(held[:end])["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield bytes(held[:size])
        del held[:size]


def with_repeats(pages: DataFrame, least_bytes: int, scratch: str) -> DataFrame:
    """page_id, url, payload and refers_to of every page.

    Of pages with equal payloads of at least ``least_bytes`` bytes the largest
    page_id keeps its payload and the others refer to it.  Only ids and digests
    are grouped.  The table of repeated digests is written below ``scratch``
    first, so that its true size decides how it is joined.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    long_enough = F.octet_length("payload") >= least_bytes
    digests = rows.where(long_enough).select("page_id", F.sha1("payload").alias("digest"))
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    repeated.where("n > 1").select("digest", "kept").write.parquet(f"{scratch}/repeated")
    keyed = rows.withColumn("digest", F.when(long_enough, F.sha1("payload")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    joined = keyed.join(spark.read.parquet(f"{scratch}/repeated"), "digest", "left")
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the archives' paths.

    Each task writes archives of one gzip stream.  A null html is an empty
    payload, a null url a record without target, and a null page_id a record
    whose id has no number.  Repeated rows are written as often as they occur;
    rows that share the largest page_id of a payload all keep it.  Other
    columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, out, size = "", None, 0
        for frame in frames:
            for page_id, url, payload, refers_to in frame.itertuples(index=False, name=None):
                if out is None:
                    archive, size = f"{folder}/whole/{uuid.uuid4().hex}.warc.gz", 0
                    out, deflate = open_output(archive), zlib.compressobj(6, wbits=31)
                number, target = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                record = page_record(number, url, bytes(payload), target, date)
                out.write(deflate.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [archive]})
        if out is not None:
            out.write(deflate.flush())
            out.close()
            yield pd.DataFrame({"archive": [archive]})

    rows = with_repeats(pages, least_bytes, folder).withColumns(
        {x: F.col(x).cast("string") for x in ("page_id", "refers_to")}  # long ids with nulls, kept exact
    )
    rows.mapInPandas(write, "archive string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives (column ``archive``) record by record and return the index.

    The index has a row per record: the new archive, the offset and length of
    the record's own gzip member, its id, type and target.  It is kept as a
    table at ``folder/index``.  An archive that ends within a record is an error.
    """

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source in frame["archive"]:
                archive, offset, index = f"{folder}/records/{uuid.uuid4().hex}.warc.gz", 0, []
                with open_output(archive) as out:
                    for record in split_records(inflated(source)):
                        deflate = zlib.compressobj(6, wbits=31)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        fields = record_fields(record[: record.index(b"\r\n\r\n")])
                        about = (fields.get(x) for x in ("warc-record-id", "warc-type", "warc-target-uri"))
                        index.append((archive, offset, len(member), *about))
                        offset += len(member)
                        if len(index) == 10_000:
                            yield pd.DataFrame(index, columns=columns)
                            index = []
                yield pd.DataFrame(index, columns=columns)

    columns = [x.split()[0] for x in INDEX_SCHEMA.split(", ")]
    spread = archives.repartition(max(1, archives.count()), "archive")
    spread.mapInPandas(rewrite, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return archives.sparkSession.read.parquet(f"{folder}/index")


def read_pages(index: DataFrame) -> DataFrame:
    """The page of every record of an index, each read alone by its offset.

    payload_bytes and payload_digest (hex SHA-1) describe the full payload; a
    revisit has no payload of its own and takes both from its header fields.
    """

    def number(urn: str | None) -> str | None:
        return (urn or "").removeprefix("<urn:page:").rstrip(">") or None

    def page(member: bytes) -> tuple:
        head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
        fields = record_fields(head)
        http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
        kind, refers_to = fields["warc-type"], number(fields.get("warc-refers-to"))
        if kind == "revisit":
            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            size, payload = int(record_fields(http)["content-length"]), None
        else:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        return number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to, size, digest, payload

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, rows in frame.groupby("archive", sort=False):
                with open_input(archive, seekable=True) as source:
                    for start in range(0, len(rows), 500):
                        some = rows.iloc[start : start + 500]
                        pages = [page(source.read_at(n, at)) for at, n in zip(some["offset"], some["length"])]
                        yield pd.DataFrame(pages, columns=columns)

    columns = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    texts = RECORD_SCHEMA.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    records = index.select("archive", "offset", "length").mapInPandas(read, texts)
    return records.withColumns({x: F.col(x).cast("long") for x in ("page_id", "refers_to")})
