"""Web archives: round trips of made-up pages, and conditions that spare payloads."""

import hashlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from larder.llm import warc
from larder.llm.skew import join_facts

SCHEMA = "page_id bigint, url string, html string, record_type string"


@pytest.fixture(scope="module")
def rows():
    """Invented pages: copies, short ones, odd addresses, nulls and repeated ids."""
    long_page = "<p>" + "word ä " * 300
    return [(1, "http://a.example/1", long_page, "x"), (2, "http://a.example/a b\r\nWARC-Type: x", long_page, None),
            (9, None, long_page, None), (4, "", "<p>short", None), (5, "http://a.example/5", "<p>short", None),
            (6, "u ", None, None), (7, " u ", "", None), (None, "http://n.example", long_page + "!", None),
            (8, "http://a.example/é", "WARC/1.1\r\n\r\n" * 200, None), (8, "v", "WARC/1.1\r\n\r\n" * 200, None)]


def expected(rows):
    last = {}
    for page_id, _, html, _ in rows:
        last[html] = max(last.get(html, -1), page_id or -1)
    for page_id, url, html, _ in rows:
        raw = (html or "").encode()
        again = len(raw) >= 1000 and last[html] > (page_id or -1)
        yield (page_id, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response",
               last[html] if again else None, url)


def test_archives_give_back_every_page(spark, rows):
    found = warc.archived_pages(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_no_pages_give_no_records(spark):
    assert warc.archived_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_payloads_come_back_and_conditions_reach_the_reader(spark, rows, tmp_path):
    pages = spark.createDataFrame(rows, SCHEMA)
    warc.archive_pages(pages, str(tmp_path / "a"))
    read = warc.read_archives(spark, str(tmp_path / "a"))
    full = {r.record_id: bytes(r.payload) for r in read.where("record_type = 'response'").collect()}
    assert full["urn:page:9"].decode() == rows[0][2]
    some = read.where(F.col("target_uri").startswith("http://a") & ~F.col("record_type").isin("revisit", "x"))
    assert "Filter" not in some._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert {r.record_id for r in some.collect()} == {"urn:page:5", "urn:page:8"}


def test_unwanted_payloads_are_not_read():
    record = {name: None for name in warc.HEADERS} | {"payload": b"x" * 5000, "payload_bytes": 5000}
    data = b"".join(warc.record_bytes(record | {"record_type": kind}) for kind in ("request", "response", "request"))
    reads = []

    class Counting(io.BytesIO):
        def read(self, size=-1):
            reads.append(size)
            return super().read(size)

    found = list(warc.read_records(Counting(data), lambda r: r["record_type"] == "response", True))
    assert [r["payload"] for r in found] == [b"x" * 5000] and reads == [5000]
    assert [r["payload_bytes"] for r in warc.read_records(Counting(data), lambda r: True, False)] == [5000] * 3
    assert reads == [5000]


def test_small_files_share_a_partition_and_large_ones_do_not(tmp_path, monkeypatch):
    for name, size in (("a.warc", 10), ("b.warc.gz", 10), ("c.warc", 90), ("_open.warc.gz", 10), ("notes.txt", 5)):
        (tmp_path / name).write_bytes(b"x" * size)
    monkeypatch.setattr(warc, "PARTITION_BYTES", 50)
    reader = warc.WarcReader(str(tmp_path), SimpleNamespace(names=[]))
    assert [[p.rsplit("/", 1)[1] for p in part.value] for part in reader.partitions()] == [
        ["a.warc", "b.warc.gz"], ["c.warc"]]


def test_facts_of_common_and_rare_keys_reach_their_rows(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("key"), "id")
    facts = rows.where("key < 2500").groupBy("key").agg(F.count("*").alias("often"))
    assert join_facts(rows, facts, "key", "often").count() == 2500
    left = join_facts(rows, facts, "key", "often", "left")
    assert left.count() == 3000 and left.where("often = 1000").count() == 1000
