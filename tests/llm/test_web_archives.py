"""Archives against plain grouping, and archives of other programs."""

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

from paymart.llm.web_archives import parse_archive, read_archives, resolve_revisits, write_archives

TRAP = "<pre>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello</pre>"
# Made-up pages: copies, nulls, a repeated row, a payload that looks like an archive, a uri with a line break.
PAGES = [
    (1, "http://a/1", "<p>same</p>"), (9, "http://a/9", "<p>same</p>"), (4, None, "<p>same</p>"),
    (2, "http://b", None), (3, "http://c", ""), (5, "http://d\r\nWARC-Type: x", "grüße 𝒳\n"),
    (6, "http://e", TRAP), (7, "http://f", TRAP), (8, "http://g", "twice"), (8, "http://g", "twice"),
    (None, "http://h", "alone"), (10, "http://i", "x" * 300_000),
]


def test_records_read_back_with_one_response_for_equal_payloads(spark):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, payload int")
    folder = write_archives(pages.repartition(3))
    rows = resolve_revisits(read_archives(spark, folder)).collect()
    got = sorted((str(r["key"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] or "") for r in rows)
    want, groups = [], {}
    for key, _, html in PAGES:
        groups.setdefault(html or "", []).append(key)
    for html, keys in groups.items():
        data = html.encode()
        facts = (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        keys.sort(key=lambda k: -1 if k is None else k)
        last = keys.pop()
        want += [(str(last), *facts, "response", ""), *[(str(k), *facts, "revisit", str(last)) for k in keys]]
    assert got == sorted(want)
    payloads = [r["payload"].decode() for r in read_archives(spark, folder).where("payload IS NOT NULL").collect()]
    assert sorted(payloads) == sorted(groups)


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id int, url string, html string")
    rows = read_archives(spark, write_archives(pages, least_bytes=3)).collect()
    assert sorted((r["key"], r["record_type"]) for r in rows) == [
        ("1", "response"), ("2", "response"), ("3", "revisit"), ("4", "response")
    ]


def test_archives_of_other_programs(spark, scratch):
    def record(kind, block, more=""):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{block[:1]}>\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    info, page = record("warcinfo", "software: x"), record("resource", "body", "Content-Type: text/html\r\n")
    lost = record("revisit", "", "WARC-Refers-To: <gone>\r\n")
    broken = b"junk\r\nWARC/1.0\r\nContent-Length: many\r\n\r\n"
    data = b"".join(gzip.compress(r) for r in (info, page, broken, lost))
    assert [r["record_type"] for r in parse_archive(data)] == ["resource", "revisit"]
    assert [r["payload"] for r in parse_archive(page + page[:-8])] == [b"body"]
    Path(scratch, "a.warc.gz").write_bytes(data)
    Path(scratch, "empty.warc").write_bytes(b"")
    rows = {r["record_type"]: r for r in resolve_revisits(read_archives(spark, scratch)).collect()}
    assert rows["resource"]["payload_bytes"] == 4 and rows["revisit"]["payload_bytes"] is None


def test_no_pages_give_no_records(spark):
    folder = write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert resolve_revisits(read_archives(spark, folder)).count() == 0
