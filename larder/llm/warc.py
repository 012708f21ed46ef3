"""Web archives (WARC) as a Spark data source, and pages archived without repeating equal payloads.

``read_archives`` plans partitions from whole files, small ones together. A task reads the headers of a
record first. Conditions on headers are checked there, and the payloads of records that don't meet them are
skipped, as all payloads are if the column ``payload`` isn't asked for.

``archive_pages`` writes a record per page: of pages with equal payloads of some length, one is written in
full and the others as revisits of it.

* A null payload is written as an empty one. A null address is written without one and comes back as null;
  addresses with control characters or spaces come back unchanged.
* Pages that repeat an id each get a record; if they are the last of their payload, each is a response.
* A null id comes back as null, and is earlier than any other. An empty table gives archives without records.
* Columns of pages other than these three are not read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition,
    IsNotNull, IsNull, Not, StringContains, StringEndsWith, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from larder.llm.skew import join_facts
from larder.llm.storage import shared_folder

# Columns that stand in the headers of a record, with the header's name.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date",
    "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload binary"
# An address as JSON text, where it can't stand in a header as it is.
EXACT_URI = "X-Target-URI"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILTER_CONF = "spark.sql.python.filterPushdown.enabled"
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
PAGE_ID = "urn:page:"


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(record: dict) -> bytes:
    """One record. Its HTTP headers tell the length of the full payload, also for a revisit."""
    payload = record["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\n"
            f"Content-Length: {record['payload_bytes']}\r\n\r\n").encode()
    fields = {header: record[name] for name, header in HEADERS.items() if record[name] is not None}
    for name in ("WARC-Record-ID", "WARC-Refers-To"):
        if name in fields:
            fields[name] = f"<{fields[name]}>"
    if "WARC-Payload-Digest" in fields:
        fields["WARC-Payload-Digest"] = "sha1:" + fields["WARC-Payload-Digest"]
    uri = fields.get("WARC-Target-URI")
    if uri is not None and (plain := re.sub(r"[\s\x00-\x1f\x7f]", "_", uri)) != uri:
        fields |= {"WARC-Target-URI": plain, EXACT_URI: json.dumps(uri)}
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields |= {"Content-Type": "application/http;msgtype=response",
               "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to an empty one, with names in lower case."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    return found


def _header_values(fields: dict[str, str]) -> dict[str, str | None]:
    """The columns that the headers of a record hold."""
    row = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
    for name in ("record_id", "refers_to"):
        if row[name] is not None:
            row[name] = row[name].removeprefix("<").removesuffix(">")
    if row["payload_digest"] is not None:
        row["payload_digest"] = row["payload_digest"].split(":", 1)[-1]
    if EXACT_URI.lower() in fields:
        row["target_uri"] = json.loads(fields[EXACT_URI.lower()])
    return row


def read_records(stream: BinaryIO, wanted: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """The records whose headers are ``wanted``. Payloads are read only if asked for."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        fields = _fields(stream)
        left = int(fields.get("content-length", 0))
        row = _header_values(fields)
        if wanted(row):
            row["payload_bytes"], row["payload"] = left, None
            if fields.get("content-type", "").startswith("application/http"):
                start = stream.tell()
                http = _fields(stream)
                left -= stream.tell() - start
                row["payload_bytes"] = int(http.get("content-length", left)) \
                    if row["record_type"] == "revisit" else left
            if payloads:
                row["payload"], left = stream.read(left), 0
            yield row
        stream.seek(left, 1)


def _holds(condition: Filter, row: dict) -> bool | None:
    """Whether a row meets a condition, by SQL's rules for null."""
    if isinstance(condition, Not):
        inner = _holds(condition.child, row)
        return None if inner is None else not inner
    value = row[condition.attribute[0]]
    if isinstance(condition, IsNull):
        return value is None
    if isinstance(condition, IsNotNull):
        return value is not None
    if isinstance(condition, EqualNullSafe):
        return value == condition.value
    if value is None:
        return None
    if isinstance(condition, In):
        return True if value in condition.value else None if None in condition.value else False
    return {EqualTo: value.__eq__, StringStartsWith: value.startswith, StringEndsWith: value.endswith,
            StringContains: value.__contains__}[type(condition)](condition.value)


def _on_headers(condition: Filter) -> bool:
    if isinstance(condition, Not):
        return _on_headers(condition.child)
    return isinstance(condition, (IsNull, IsNotNull, EqualNullSafe, EqualTo, In, StringStartsWith,
                                  StringEndsWith, StringContains)) and condition.attribute[0] in HEADERS


class WarcReader(DataSourceReader):
    """Reads the archives below a folder."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.names, self.conditions = path, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if _on_headers(condition):
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        """Whole files, as many as fit into one partition; a larger file has its own."""
        files, folder = _location(self.path)
        found = sorted((f.size, f.path) for f in files.get_file_info(fs.FileSelector(folder, recursive=True))
                       if f.is_file and re.search(r"(^|/)[^_./][^/]*\.warc(\.gz)?$", f.path))
        groups, size = [[]], 0
        for length, name in found:
            if groups[-1] and size + length > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += length
        return [InputPartition(group) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        files, _ = _location(self.path)
        for name in partition.value:
            with files.open_input_file(name) as raw:
                stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                for row in read_records(stream, lambda r: all(_holds(c, r) for c in self.conditions),
                                        "payload" in self.names):
                    yield tuple(row[name] for name in self.names)


class WarcWriter(DataSourceArrowWriter):
    """Writes archives of compressed records. Files get their final name when all tasks have ended."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, folder = _location(self.path)
        names, stream = [], None
        for batch in iterator:
            for record in batch.to_pylist():
                if stream is None or stream.tell() > FILE_BYTES:
                    if stream:
                        stream.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    files.create_dir(folder)
                    stream = files.open_output_stream(f"{folder}/_{names[-1]}", compression=None)
                stream.write(gzip.compress(record_bytes(record), 4, mtime=0))
        if stream:
            stream.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, folder = _location(self.path)
        files.create_dir(folder)
        for name in (n for m in messages if m for n in m.names):
            files.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, folder = _location(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.delete_file(f"{folder}/_{name}")


class WrittenFiles(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcDataSource(DataSource):
    """``format("warc")``: the columns of ``SCHEMA``, or those of them that a given schema names."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the archives below ``path``, with the ``columns`` that are needed.

    Lets the session hand conditions to Python data sources.
    """
    spark.conf.set(FILTER_CONF, "true")
    spark.dataSource.register(WarcDataSource)
    whole = StructType.fromDDL(SCHEMA)
    return spark.read.format("warc").schema(
        StructType([whole[name] for name in columns or whole.names])).load(path)


def archive_pages(pages: DataFrame, path: str, date: dt.datetime | None = None, least: int = 1000) -> None:
    """Writes ``page_id, url, html`` as archives below ``path``, captured at ``date`` or else now.

    Of equal payloads of ``least`` bytes or more, the one with the largest id is written in full.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    captured = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    long_rows = rows.where(F.col("payload_bytes") >= least).withColumn("content", F.sha2("payload", 256))
    repeated = long_rows.groupBy("content").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("often")).where("often > 1")
    known = join_facts(long_rows, repeated, "content", "often", "left").unionByName(
        rows.where(F.col("payload_bytes") < least), allowMissingColumns=True)
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))

    def named(key: str) -> F.Column:
        return F.concat(F.lit(PAGE_ID), F.coalesce(F.col(key).cast("string"), F.lit("")))

    known.select(
        named("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(captured).alias("date"), "target_uri", F.sha1("payload").alias("payload_digest"),
        F.when(revisit, named("response")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives pages in the shared folder, and tells what the archives hold of each.

    Length and digest are those of the full payload: of what was read for a response, and as the record
    states them for a revisit.
    """
    spark = pages.sparkSession
    path = f"{shared_folder(spark)}/pages-{uuid.uuid4().hex}"
    archive_pages(pages, path)
    headers = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes"]
    full = read_archives(spark, path, [*headers[:4], "payload"]).where("record_type = 'response'")
    full = full.withColumn("payload_digest", F.sha1("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint"))
    again = read_archives(spark, path, headers).where("record_type = 'revisit'")
    kind = pages.schema["page_id"].dataType

    def key(name: str) -> F.Column:
        return F.substring(F.col(name), len(PAGE_ID) + 1, 1 << 20).try_cast(kind)

    return full.select(headers).unionByName(again).select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        key("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))
