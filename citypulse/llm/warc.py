"""WARC archives as a Spark data source, for reading and writing (format "warc").

Reading plans one partition per archive file. Equality and IN filters on the header columns are
applied to the headers, which are parsed first; the payload of an unwanted record is never
decoded. Where a compressed record tells its own length, as those written here do, it is not even
read. Writing puts each record into a gzip member of its own, as is usual for WARC.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from citypulse.llm.common import ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, payload_sha1 string, refers_to string, "
          "payload_bytes long, payload binary")
_ARROW = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "payload_sha1", "refers_to")]
                   + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
_HEADERS = {"record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri",
            "payload_sha1": b"warc-payload-digest", "refers_to": b"warc-refers-to"}
BATCH_BYTES = 8 << 20
READ_AHEAD = 1 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under `path`, a file or folder: see SCHEMA.

    payload_sha1 is lower-case hex. payload_bytes is the length of the full payload, which a
    revisit record states without holding it; its payload is null. A missing header gives null.
    """
    _prepare(spark)
    return spark.read.format("warc").load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes rows of SCHEMA as archives into the folder `path`, one file for each partition.

    Only records of type revisit are written without their payload; a null payload is empty.
    Files get their names once all of them are complete.
    """
    _prepare(records.sparkSession)
    (records.selectExpr(*[c.split()[0] for c in SCHEMA.split(", ")]).write.format("warc").mode("append").save(path))


def _prepare(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) and len(item.attribute) == 1 else None
            if column in _HEADERS:
                self.wanted.append((column, frozenset(item.value if isinstance(item, In) else [item.value])))
            else:
                yield item

    def partitions(self) -> list[ArchiveFile]:
        system, path = fs.FileSystem.from_uri(self.path) if "://" in self.path or self.path[:5] == "file:" else (
            fs.LocalFileSystem(), self.path)
        info = system.get_file_info(path)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in files
                if f.is_file and f.size and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # there are no archives
            return
        system = fs.FileSystem.from_uri(self.path)[0] if "://" in self.path or self.path[:5] == "file:" else fs.LocalFileSystem()
        rows, size = [], 0
        with system.open_input_file(partition.path) as file:
            for row in records(file, self.wanted):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class _Bytes:
    """Random access to a file with one read-ahead window."""

    def __init__(self, file):
        self.file, self.size = file, file.size()
        self.start, self.window = 0, b""

    def at(self, position: int, n: int) -> bytes:
        if not (self.start <= position and position + n <= self.start + len(self.window)):
            self.start, self.window = position, self.file.read_at(min(max(n, READ_AHEAD), self.size - position), position)
        return self.window[position - self.start:position - self.start + n]


def records(file, wanted=()) -> Iterator[dict]:
    """The records of one archive whose header columns are among the `wanted` values."""
    data, position = _Bytes(file), 0
    while position < data.size:
        compressed = data.at(position, 2) == b"\x1f\x8b"
        record, position = (_member if compressed else _plain)(data, position, wanted)
        if record:
            yield record


def _plain(data: _Bytes, position: int, wanted) -> tuple[dict | None, int]:
    head = data.at(position, 4096)
    while (end := head.find(b"\r\n\r\n")) < 0 and len(head) < data.size - position:
        head = data.at(position, 2 * len(head))
    if end < 0:
        if head.strip():
            raise ValueError("the archive ends inside a record's header")
        return None, data.size
    row, length = _parse(head[:end])
    start = position + end + 4
    following = start + length + 4  # two line breaks end a record
    return (_finish(row, data.at(start, length)) if _is_wanted(row, wanted) else None), following


def _member(data: _Bytes, position: int, wanted) -> tuple[dict | None, int]:
    first = data.at(position, 24)
    # The extra field "sl" holds the compressed and the full length of the record.
    size = struct.unpack("<I", first[16:20])[0] if first[3] & 4 and first[12:14] == b"sl" else None
    inflate, out, at, row = zlib.decompressobj(31), b"", position, None
    pieces: list[bytes] = []
    while not inflate.eof and at < data.size:
        step = data.at(at, 4096 if row is None else READ_AHEAD)
        at += len(step)
        out = inflate.decompress(step)
        if row is None:
            pieces.append(out)
            joined = b"".join(pieces)
            if (end := joined.find(b"\r\n\r\n")) >= 0:
                row, length = _parse(joined[:end])
                keep = _is_wanted(row, wanted)
                if not keep and size:
                    return None, position + size
                pieces = [joined[end + 4:]] if keep else []
        elif keep:
            pieces.append(out)
    if row is None or not inflate.eof:
        raise ValueError("the archive ends inside a record")
    return (_finish(row, b"".join(pieces)[:length]) if keep else None), at - len(inflate.unused_data)


def _parse(head: bytes) -> tuple[dict, int]:
    fields = dict((k.strip().lower(), v.strip()) for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:]))
    row = {c: fields[h].decode("utf-8", "replace") if h in fields else None for c, h in _HEADERS.items()}
    kind, _, digest = (row["payload_sha1"] or "").partition(":")
    row["payload_sha1"] = (digest if len(digest) == 40 else base64.b32decode(digest).hex()) if kind.lower() == "sha1" else None
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["http"] = fields.get(b"content-type", b"").startswith(b"application/http")
    return row, int(fields.get(b"content-length", 0))


def _is_wanted(row: dict, wanted) -> bool:
    return all(row[column] in values for column, values in wanted)


def _finish(row: dict, block: bytes) -> dict:
    """Completes a record from its block: HTTP headers, if it has any, and the payload."""
    payload, stated = block, None
    if row.pop("http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        for line in head.split(b"\r\n"):
            if line.lower().startswith(b"content-length:"):
                stated = int(line[15:])
    revisit = row["record_type"] == "revisit"
    return row | {"payload": None if revisit else payload,
                  "payload_bytes": stated if revisit and stated is not None else len(payload)}


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _system(self):
        if "://" in self.path or self.path[:5] == "file:":
            return fs.FileSystem.from_uri(self.path)
        return fs.LocalFileSystem(), self.path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = self._system()
        system.create_dir(folder, recursive=True)
        path, file = f"{folder}/_part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            file = file or system.open_output_stream(path, compression=None)
            for row in batch.to_pylist():
                file.write(_pack(row, self.date))
        if file:
            file.close()
        return Written(path if file else None)

    def commit(self, messages: list[Written | None]) -> None:
        """Gives complete files their final names; files of tasks that ran again keep the hidden one."""
        system, _ = self._system()
        for message in messages:
            if message and message.path:
                folder, _, name = message.path.rpartition("/")
                system.move(message.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = self._system()
        for message in messages:
            if message and message.path:
                system.delete_file(message.path)


def _line(value: str) -> bytes:
    return value.replace("\r", "%0D").replace("\n", "%0A").encode()


def _pack(row: dict, date: str) -> bytes:
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block += b"" if revisit else payload
    head = [b"WARC/1.1", b"WARC-Type: " + _line(row["record_type"] or "response"),
            b"WARC-Record-ID: <" + _line(row["record_id"] or f"urn:uuid:{uuid.uuid4()}") + b">", b"WARC-Date: " + date.encode()]
    if row["target_uri"] is not None:
        head.append(b"WARC-Target-URI: " + _line(row["target_uri"]))
    if row["payload_sha1"] is not None:
        head.append(b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["payload_sha1"])))
    if revisit:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 b"WARC-Refers-To: <" + _line(row["refers_to"] or "") + b">"]
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block), b"", b""]
    record = b"\r\n".join(head) + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    full = 24 + len(body) + 8
    return (struct.pack("<4BI2BH2sHII", 0x1F, 0x8B, 8, 4, 0, 4, 255, 12, b"sl", 8, full, len(record)) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))
