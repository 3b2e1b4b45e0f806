"""Web archives: crawled pages as WARC files, and one index over all captures in them.

Spark's text writer puts the records into files, each record a gzip member of its own, so the archives
are complete or absent like any table.  Reading them back gives each archive's captures sorted by
address and time.  These runs are merged by ranges of the address, in each range by a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.session import ensure_checkpoint_dir, fresh_dir

#: Records in one archive file at most; a task with more begins another file.
ARCHIVE_RECORDS = 10_000
#: Captures of the merged index that one task puts in order.
RANGE_CAPTURES = 200_000
#: Compressed bytes read at a time.
READ_BYTES = 1 << 16
#: A gzip member of no bytes.
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
#: Printable ASCII, which header values keep; all else is percent-encoded.
HEADER_SAFE = "".join(map(chr, range(33, 127)))

INDEX_SCHEMA = ("url_key string, captured_at timestamp, id string, url string, record_type string, payload_bytes long, payload_digest string, "
                "refers_to string, archive string, offset long, length long")


def _member(record: bytes) -> bytes:
    """A record compressed on its own, without the zero byte that ends it.

    The last byte of a gzip member is the highest of its size's four, so it is zero below 16 MB.  A
    larger record gets an empty member after it, which is no record.  The text writer adds the zero.
    """
    packer = zlib.compressobj(6, wbits=31)
    data = packer.compress(record) + packer.flush()
    return (data if data[-1] == 0 else data + EMPTY_MEMBER)[:-1]


def _record(id_: str | None, url: str | None, time: datetime, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """One capture; a revisit keeps the answer's headers and names the record that holds its payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if payload is not None:
        answer += payload
    headers = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _urn(id_),
        "WARC-Date": time.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": url if url is None else quote(url, safe=HEADER_SAFE),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if payload is not None else _urn(refers_to),
        "WARC-Profile": None if payload is not None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(answer)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + answer + b"\r\n\r\n"


def _urn(id_: str | None) -> str:
    return f"<urn:page:{quote(id_ or '', safe='')}>"


def _id_of(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:page:") : -1]) or None if urn else None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   time_col: str | None = None, least_bytes: int = 0) -> None:
    """Write a record for every page into archives in the new ``folder``.

    Of equal payloads of at least ``least_bytes``, those of the largest id are stored and all others
    refer to them.  A null payload is an empty one; a page without an id never stores what another one
    can.  ``time_col`` is when a page was captured, by default the time of writing.
    """
    now = F.lit(datetime.now(timezone.utc))
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        (F.coalesce(F.col(time_col).cast("timestamp"), now) if time_col else now).alias("time"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    copies = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.max("id").alias("kept"))
    # Read back from files, the table's size is known: only a small one is sent to all tasks instead of the pages being shuffled.
    listed = fresh_dir(pages.sparkSession, "repeated-payloads")
    copies.where("n > 1 AND kept IS NOT NULL").drop("n").write.parquet(listed)
    revisits = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    found = rows.join(pages.sparkSession.read.schema(copies.drop("n").schema).parquet(listed), "digest", "left")
    found = found.select(F.col("id").cast("string").alias("id"), "url", F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("time"),
                         F.when(~revisits, F.col("payload")).alias("payload"), F.length("payload").alias("size"), "digest", F.when(revisits, F.col("kept")).cast("string").alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                id_, url, time, payload, size, digest, refers_to = (column[at].as_py() for column in batch.columns)
                record = _record(id_, url, datetime.fromisoformat(time), payload, size, base64.b32encode(digest).decode(), refers_to)
                yield pa.RecordBatch.from_arrays([pa.array([_member(record)], pa.binary())], names=["member"])

    members = found.mapInArrow(written, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def _members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and data of every gzip member of an archive."""
    start, view = 0, memoryview(content)
    while start < len(content):
        reader, at, parts = zlib.decompressobj(31), start, []
        while not reader.eof:
            if at >= len(content):
                raise ValueError(f"the archive ends within the record at {start}")
            parts.append(reader.decompress(view[at : at + READ_BYTES]))
            at += READ_BYTES
        end = min(at, len(content)) - len(reader.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}, rest


def url_key(url: str) -> str:
    """An address as indexes sort it: the host's labels from the last to the first, then the path."""
    rest = url.partition("://")[2] or url
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = rest[len(host) :].partition("#")[0] or "/"
    return ",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")" + path


def _capture(record: bytes) -> dict:
    """What the index says of a record; a stored payload must have the size and digest given for it."""
    headers, block = _headers(record)
    answer, payload = _headers(block[: int(headers["content-length"])])
    size, digest, url = int(answer["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"), headers.get("warc-target-uri")
    if headers["warc-type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
    return {"url_key": url_key(url or ""), "captured_at": datetime.fromisoformat(headers["warc-date"]), "id": _id_of(headers["warc-record-id"]), "url": url,
            "record_type": headers["warc-type"], "payload_bytes": size, "payload_digest": digest, "refers_to": _id_of(headers.get("warc-refers-to"))}


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["id"] or ""


def sorted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in every archive of ``folder``, each archive's sorted by address and time, with their ``place`` there."""
    schema = pa.schema([("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("place", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                captures = [_capture(record) | {"archive": path.as_py(), "offset": offset, "length": length}
                            for offset, length, record in _members(content.as_buffer()) if record]
                captures.sort(key=_order)
                yield pa.RecordBatch.from_pylist([c | {"place": place} for place, c in enumerate(captures)], schema)

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    return archives.mapInArrow(read, INDEX_SCHEMA + ", place long")


def merged_order(keys: list[tuple], begins: list[int]) -> list[int]:
    """The places of ``keys`` in rising order, given where each sorted run begins; equal keys keep the runs' order.

    Every inner node of the tree holds the run that lost there, so a run that moves on meets only
    the losers on its way to the top.
    """
    runs = len(begins)
    at, ends = list(begins), [*begins[1:], len(keys)]

    def before(x: int, y: int) -> bool:
        if at[x] == ends[x] or at[y] == ends[y]:
            return at[x] < ends[x]
        a, b = keys[at[x]], keys[at[y]]
        return a < b or a == b and x < y

    winners, losers = [0] * runs + list(range(runs)), [0] * runs
    for node in range(runs - 1, 0, -1):
        x, y = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (x, y) if before(x, y) else (y, x)
    first, out = winners[1] if runs > 1 else 0, []
    for _ in keys:
        out.append(at[first])
        at[first] += 1
        node = (first + runs) // 2
        while node:
            if before(losers[node], first):
                losers[node], first = first, losers[node]
            node //= 2
    return out


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, ordered by address, time and id, with the place of each record.

    Ranges of that order are dealt to the partitions of the result, where the archives' runs meet.  A
    range ends within one address if that has very many captures.
    """
    ensure_checkpoint_dir(spark)
    runs = sorted_runs(spark, folder).checkpoint()
    ranges = max(1, -(-runs.count() // RANGE_CAPTURES))
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", F.coalesce("id", F.lit(""))).sortWithinPartitions("archive", "place")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        archive = table.column("archive").to_pylist()
        keys = list(zip(table.column("url_key").to_pylist(), table.column("captured_at").cast(pa.int64()).to_pylist(), [i or "" for i in table.column("id").to_pylist()]))
        begins = [at for at in range(len(archive)) if not at or archive[at] != archive[at - 1]]
        yield from table.drop_columns("place").take(pa.array(merged_order(keys, begins), pa.int64())).combine_chunks().to_batches()

    return dealt.mapInArrow(merged, INDEX_SCHEMA)
