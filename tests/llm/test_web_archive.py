"""Records come back from the archive byte for byte, each payload stored once."""

from __future__ import annotations

import hashlib
import re

import pytest

from clickpath.llm import web_archive

LONG = "<p>é" + "x" * 1000
PAGES = [(1, "http://a/1", LONG), (2, "http://a/2", LONG), (-3, None, LONG), (4, "http://a/ 4\r\nX: y", "short"), (5, "http://a/5", "short"), (6, "u", None), (7, "u", ""), (8, "u", LONG + "!")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    web_archive.write_archive(spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string"), path)
    return path


def test_index(spark, archive):
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archive.read_index(spark, archive).collect()}
    facts = lambda html: (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    assert got == {i: (*facts(html), *(("revisit", 2) if i in (1, -3) else ("response", None))) for i, _, html in PAGES}


def test_records_are_whole(spark, archive):
    assert spark.read.parquet(f"{archive}/payloads").count() == 4
    records = {r.page_id: bytes(r.record) for r in web_archive.read_records(spark, archive).collect()}
    for page_id, _, html in PAGES:
        header, _, rest = records[page_id].partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)$", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and b"\r\nX: y" not in header
        assert rest[length:] == b"\r\n\r\n"
        body = rest[:length].partition(b"\r\n\r\n")[2]
        assert body == (b"" if page_id in (1, -3) else (html or "").encode())


def test_a_payload_of_very_many_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_TASK", 7)
    pages = [(i, "u", LONG) for i in range(40)] + [(50, "u", "short")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "many"))
    rows = web_archive.read_index(spark, str(tmp_path / "many")).collect()
    assert sorted((r.page_id, r.refers_to) for r in rows) == [(i, 39 if i < 39 else None) for i in range(40)] + [(50, None)]
    assert {r.payload_bytes for r in rows} == {len(LONG.encode()), 5}
    records = {r.page_id: len(r.record) for r in web_archive.read_records(spark, str(tmp_path / "many")).collect()}
    assert all(r.record_bytes == records[r.page_id] for r in rows)


def test_damage_is_noticed(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/headers").write.parquet(f"{tmp_path}/headers")
    spark.read.parquet(f"{archive}/payloads").selectExpr("digest", "parts", "concat(payload, cast('x' as binary)) as payload").write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_records(spark, str(tmp_path)).collect()


def test_no_pages(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert web_archive.read_index(spark, str(tmp_path / "none")).count() == 0
