"""Archive web pages as WARC records in seekable Zstandard bundles.

A bundle is a run of independent frames, each holding some whole records, and
a seek table behind them that gives every frame's size. Any Zstandard tool can
unpack a bundle from the start; a reader that knows a record's frame and its
place in it unpacks that frame alone. An index table holds these places.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.llm.common import stored, text_batches
from surgescope.session import ship_package
from surgescope.sources.storage import join, make_dirs

FRAME_BYTES = 256_000
BUNDLE_BYTES = 32_000_000
#: Of the Zstandard format: a frame that decoders skip, and the seek table's end mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CONTROL = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A page as read from an archive; ``payload`` is None for a revisit."""

    page_id: int | None
    record_type: str
    url: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A WARC record of a page; a revisit has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {CONTROL.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha256:{sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.insert(3, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.insert(4, f"WARC-Refers-To: {record_name(refers_to)}")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_records(data: bytes, at: int = 0) -> Iterator[Record]:
    """The records in ``data``, from byte ``at`` on; payload digests of responses are checked."""
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        start = end + 4
        at = start + int(head["Content-Length"])
        http, _, payload = data[start:at].partition(b"\r\n\r\n")
        at += 4
        size, digest = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha256:")
        kind = head["WARC-Type"]
        if kind == "response" and (len(payload) != size or sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield Record(
            _page_of(head["WARC-Record-ID"]), kind, head["WARC-Target-URI"], size, digest, _page_of(head.get("WARC-Refers-To")), payload if kind == "response" else None
        )


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle: compressed and full size of each frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_places(bundle: BinaryIO) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the end of a bundle."""
    bundle.seek(-9, 2)
    count, _, mark = struct.unpack("<IBI", bundle.read(9))
    if mark != SEEKABLE:
        raise ValueError("no seek table")
    bundle.seek(-9 - 8 * count, 2)
    places, at = [], 0
    for size, _ in struct.iter_unpack("<II", bundle.read(8 * count)):
        places.append((at, size))
        at += size
    return places


def read_record(bundle: BinaryIO, frame: int, offset: int) -> Record:
    """One record, unpacking only its frame."""
    at, size = frame_places(bundle)[frame]
    bundle.seek(at)
    return next(decode_records(zstandard.decompress(bundle.read(size)), offset))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``folder``, a path or an address such as ``file:``, ``hdfs:`` or ``s3:``."""
    if re.match(r"file:/(?!//)", folder):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100, id_column: str = "page_id") -> DataFrame:
    """Write every page into bundles under ``folder`` and return the index.

    Of pages with equal content of ``least_bytes`` or more, the one with the
    smallest id is a response and the others revisit it; smaller ones are all
    responses. Null content is empty, a null id is stored as such and never
    revisited if another page has the content. Of rows that share the smallest
    id, all are responses. ``date`` is the capture time that records carry.

    The index, stored under ``folder``/index, has a row for each record: the
    id, ``bundle``, ``frame`` and ``offset`` in the unpacked frame. Each try of
    a task writes files of its own, and only those in the index count, so a
    lost executor leaves no half-written or doubled records. ``folder`` must be
    shared by all executors and is expected to be new.
    """
    spark = pages.sparkSession
    ship_package(spark)
    make_dirs(spark, join(folder, "bundles"))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = (
        rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("id").alias("refers"), F.count("*").alias("n")).where("n > 1 AND refers IS NOT NULL")
    )
    # Written first, so that Spark knows how few there are and need not move the pages to join them.
    repeated = stored(repeated.select("digest", "refers"), "repeated-pages")
    rows = rows.join(repeated, "digest", "left").select("id", "url", "html", "refers")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(join(folder, "bundles"))
        out, name, sizes, written, held, places = None, "", [], 0, [], []

        def end_frame() -> None:
            nonlocal written
            data = b"".join(held)
            packed = zstandard.compress(data, 3)
            out.write(packed)
            sizes.append((len(packed), len(data)))
            written += len(packed)
            held.clear()

        for frame in text_batches(frames, "html", 4_000_000):
            for number, url, html, refers in zip(frame["id"].astype(object), frame["url"], frame["html"], frame["refers"].astype(object), strict=True):
                number, refers = (None if pd.isna(x) else int(x) for x in (number, refers))
                if out is None:
                    name = f"{uuid4().hex}.warc.zst"
                    out, sizes, written = store.open_output_stream(f"{base}/{name}", compression=None), [], 0
                places.append((number, name, len(sizes), sum(map(len, held))))
                revisit = refers is not None and refers != number
                held.append(encode_record(number, url, html.encode("utf-8", "surrogatepass"), refers, revisit, date))
                if sum(map(len, held)) >= FRAME_BYTES:
                    end_frame()
                if written >= BUNDLE_BYTES:
                    out.write(seek_table(sizes))
                    out.close()
                    out = None
        if out is not None:
            if held:
                end_frame()
            out.write(seek_table(sizes))
            out.close()
        index = pd.DataFrame(places, columns=["id", "bundle", "frame", "offset"])
        yield index.astype({"id": "Int64"})

    index = rows.mapInPandas(pack, "id long, bundle string, frame int, offset long").withColumnRenamed("id", id_column)
    index.write.parquet(join(folder, "index"))
    return spark.read.schema(index.schema).parquet(join(folder, "index"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive under ``folder``.

    The columns are page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and html (null for revisits). The frames named in the index are
    dealt out to all tasks, which go to each in its bundle and unpack one at a time.
    """
    ship_package(spark)
    listed = spark.read.parquet(join(folder, "index")).select("bundle", "frame").distinct()
    # With a count and a key of its own, Spark does not put the short list into one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = listed.repartition(parts, F.xxhash64("bundle", "frame")).sortWithinPartitions("bundle", "frame")

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(join(folder, "bundles"))
        for listed in frames:
            for name, wanted in listed.groupby("bundle")["frame"]:
                with store.open_input_file(f"{base}/{name}") as bundle:
                    places = list(frame_places(bundle))
                    for at, size in (places[i] for i in wanted):
                        bundle.seek(at)
                        yield _frame(list(decode_records(zstandard.decompress(bundle.read(size)))))

    return dealt.mapInPandas(unpack, RECORD_SCHEMA)


#: The columns of records read back.
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def _frame(records: list[Record]) -> pd.DataFrame:
    frame = pd.DataFrame(records, columns=Record._fields)
    frame["html"] = [None if p is None else p.decode("utf-8", "surrogatepass") for p in frame.pop("payload")]
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def fetch_records(spark: SparkSession, folder: str, ids: Sequence[int]) -> DataFrame:
    """The records of the pages ``ids``, found through the index; only the frames that hold them are unpacked."""
    ship_package(spark)
    index = spark.read.parquet(join(folder, "index"))
    places = index.where(F.col(index.columns[0]).isin(list(ids))).select("bundle", "frame", "offset")

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(join(folder, "bundles"))
        for frame in frames:
            for name, number, offset in frame.itertuples(index=False):
                with store.open_input_file(f"{base}/{name}") as bundle:
                    yield _frame([read_record(bundle, number, offset)])

    return places.mapInPandas(fetch, RECORD_SCHEMA)
