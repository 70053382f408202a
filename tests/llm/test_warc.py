"""All sites and records in these tests, including the malformed ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rowrelay.llm.warc import (
    canonicalize_url,
    parse_records,
    read_records,
    resolve_revisits,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

PAGE_URL = "http://site.example/page"
PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    name, record_type, second, url, http_lines: list[str], body=b"", extra=()
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    date = (
        "garbled"
        if second is None
        else f"{datetime(2025, 3, 9) + timedelta(0, second):%FT%TZ}"
    )
    warc_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {name}",
        f"warc-date: {date}",
    ]
    warc_lines += extra
    warc_lines += [f"WARC-Target-URI: <{url}>"] * bool(url) + [
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(warc_lines).encode() + block


def response(
    name, second, *headers, url=PAGE_URL, status=200, body=None, extra=()
) -> bytes:
    http_lines = [f"HTTP/1.1 {status} X", *headers]
    return record(
        name, "response", second, url, http_lines, body or name.encode(), extra
    )


def revisit(name, second, *headers, url=PAGE_URL, extra=(PROFILE_HEADER,)) -> bytes:
    http_lines = ["HTTP/1.1 304 Not Modified", *headers]
    return record(name, "revisit", second, url, http_lines, extra=extra)


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(
        with_conflicting_columns(make_df(spark, zip(records), "record binary"), "warc")
    )
    return resolve_revisits(
        with_conflicting_columns(parsed_df, "original", "full", "etag")
    )


def test_canonicalize_url_normalizes_equivalent_urls(spark):
    expected = {
        "HTTP://user@Site.Example.:80": "http://site.example/",
        "https://a.example:443/P%c3%a9/b#top": "https://a.example/P%C3%A9/b",
        "https://a.example?z=1&utm_source=x&a=%2f": "https://a.example/?a=%2F&z=1",
        "http://[::1]:8080/?": "http://[::1]:8080/",
        "not a url": "not a url",
        None: None,
    }
    urls_df = make_df(spark, zip(expected), "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_revisit_inherits_original_payload_and_updates_only_allowed_headers(spark):
    body = b"\xff\x00\r\n\r\n" * 200_000
    original_headers = ["Content-Type: text/html;\r\n charset=é", 'ETag: "v"']
    original_headers += ["cache-control: a", "cache-control: b"]
    revisit_headers = ['etag: W/"v"', "Cache-Control: c"]
    revisit_headers += ["Content-Type: x", "Content-Length: 0", "Set-Cookie: s"]
    records = [response("r", 1, *original_headers, body=body) + b"\r\n\r\n"]
    records.append(revisit("v", 2, *revisit_headers, url=f"{PAGE_URL}#x"))
    (row,) = parse_and_resolve_revisits(spark, records).collect()
    assert (row.resolution, row.original_id, row.payload) == ("resolved", "r", body)
    expected_headers = [
        ("Content-Type", "text/html; charset=é"),
        ("etag", 'W/"v"'),
        ("Cache-Control", "c"),
    ]
    assert row.headers == expected_headers


def test_revisit_is_validated_against_latest_prior_full_response(spark):
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Sat, 01 Feb 2025 00:00:00 GMT"
    records = [
        response("old", 10, 'ETag: "1"'),
        *[response("new", 20, etag, last_modified)] * 2,
        response("error", 21, etag, status=404),
        response("cut", 22, etag, extra=["WARC-Truncated: length"]),
        response("undated", None, etag),
        response("nowhere", 1, etag, url=None),
        revisit("a same instant", 10, 'ETag: "1"'),
        *[revisit("b repeated", 30, etag)] * 2,
        revisit("c by date", 30, last_modified),
        revisit("d stale tag", 30, 'ETag: "1"', last_modified),
        revisit("e bare", 30),
        revisit("f undated", None, etag),
        revisit("g nowhere", 30, etag, url=None),
        revisit("other profile", 30, etag, extra=()),
        *[None, b"", b"\xff\xfe: junk"],
    ]
    result_df = parse_and_resolve_revisits(spark, records).select(
        "record_id", "resolution", "original_id", "payload"
    )
    assert [row[1:] for row in rows(result_df)] == [
        ("no_original", None, None),
        *[("resolved", "new", b"new")] * 3,
        ("validator_mismatch", "new", None),
        ("no_validator", "new", None),
        *[("no_original", None, None)] * 2,
    ]
    assert parse_and_resolve_revisits(spark, []).count() == 0


def test_skewed_url_is_resolved_across_slices(spark, small_tasks):
    response_ids = {0, *random.Random(0).sample(range(400), 5)}
    records = [
        (response if n in response_ids else revisit)(str(n), n, "ETag: x")
        for n in range(400)
    ]
    expected = {
        str(n): b"%d" % max(i for i in response_ids if i < n)
        for n in set(range(400)) - response_ids
    }
    assert (
        dict(
            parse_and_resolve_revisits(spark, records)
            .select("record_id", "payload")
            .collect()
        )
        == expected
    )


def test_plain_and_gzipped_files_are_split_by_content_length(spark, tmp_path):
    records = [response("a", 1, body=b"\r\n\r\nWARC/1.1\r\n"), revisit("b", 2)]
    terminated_records = [raw_record + b"\r\n\r\n" for raw_record in records]
    (tmp_path / "plain one.warc").write_bytes(b"".join(terminated_records))
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated_records))
    )
    assert rows(read_records(spark, str(tmp_path))) == sorted(zip(records * 2))
    (tmp_path / "cut.warc").write_bytes(records[0][:-1])
    with pytest.raises(PythonException, match="ends within a record"):
        read_records(spark, str(tmp_path)).count()
