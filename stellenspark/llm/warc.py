"""WARC archives of web pages: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own, so an archive can be read from any offset: a task takes
a byte range, looks for the gzip magic number, accepts a candidate once it decodes to a WARC
header, and owns the records that start inside its range, reading the last one to its end.

Archives lie in a folder that every executor reaches, named by a path or URI that
pyarrow.fs understands (local or mounted paths, hdfs://, s3://, gs://).
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

MAGIC = b"\x1f\x8b\x08"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "file string, start long, record_id string, record_type string, uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; `file:/x` and plain paths are local."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def record(name: str, uri: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit whose payload lies in another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = "".join(c for c in uri or "" if c.isprintable())
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else "",
        "WARC-Profile": IDENTICAL if refers_to else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write `pages` (record_id, uri, payload as text or null) to archives; return (file, size).

    Among records whose payloads are equal and have at least `least` bytes, the one with the
    largest record id holds the payload and the others refer to it. A record is named
    `urn:page:<record_id>`. Each task writes one archive under a name that no other attempt
    uses; only archives in the returned table are complete, so save it before reading them.
    """
    pages = pages.select("record_id", "uri", F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    holders = (
        pages.where(F.octet_length("payload") >= least)
        .groupBy("digest")
        .agg(F.max("record_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    rows = pages.join(holders, "digest", "left").select(
        "record_id", "uri", F.encode("payload", "UTF-8").alias("payload"), "digest", "holder"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        files, path = store(folder)
        files.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in (b for part in ([first], batches) for b in part):
                for key, uri, payload, digest, holder in zip(*batch.columns):
                    key, holder, data = key.as_py(), holder.as_py(), payload.as_buffer().to_pybytes()
                    digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    other = f"urn:page:{holder}" if holder is not None and holder != key else None
                    out.write(record(f"urn:page:{key}", uri.as_py(), data, len(data), digest, other, date))
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder.rstrip('/')}/{name}"], "size": [size]})

    return rows.mapInArrow(write, "file string, size long")


def members(source: pa.NativeFile, start: int, end: int, chunk: int = 1 << 17) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member with a WARC record that starts in [start, end)."""
    source.seek(start)
    data, at = b"", start  # bytes read ahead, and the offset of the first of them
    while at < end:
        while (skip := data.find(MAGIC)) < 0:
            kept = data[-2:]
            more = source.read(chunk)
            if not more or at + len(data) - len(kept) >= end:
                return
            at, data = at + len(data) - len(kept), kept + more
        at, data = at + skip, data[skip:]
        if at >= end:
            return
        unpack, parts, fed, taken, head = zlib.decompressobj(31), [], data, len(data), b""
        try:
            while True:
                parts.append(unpack.decompress(fed))
                head += parts[-1][: 7 - len(head)]
                if not b"WARC/1.".startswith(head) or unpack.eof:
                    break
                if not (fed := source.read(chunk)):
                    break
                taken += len(fed)
        except zlib.error:
            head = b""
        if unpack.eof and head == b"WARC/1.":
            yield at, b"".join(parts)
            at, data = at + taken - len(unpack.unused_data), unpack.unused_data
        else:
            at, data = at + 1, data[1:]
            source.seek(at + len(data))


def parse(content: bytes) -> dict:
    """The fields of a record; payload is what follows the HTTP header of its block."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next((int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": length if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """One row per record of the archives in `archives` (file, size), read in byte ranges.

    A range may begin and end anywhere. The digest and length of a response are those of the
    payload as read; a revisit has no payload and carries the ones it was written with.
    """
    ranges = archives.where("size > 0").select(
        "file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start")
    )
    schema = {"file": pa.string(), "start": pa.int64(), "record_id": pa.string(), "record_type": pa.string()}
    schema |= {"uri": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string()}
    schema = pa.schema(schema | {"payload_bytes": pa.int64(), "payload": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            files, path = store(row["file"])
            rows, held = [], 0
            with files.open_input_file(path) as source:
                for start, content in members(source, row["start"], min(row["start"] + split_bytes, row["size"])):
                    rows.append({"file": row["file"], "start": start} | parse(content))
                    held += len(content)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(F.col("file"), F.col("start")).mapInArrow(read, RECORD)
