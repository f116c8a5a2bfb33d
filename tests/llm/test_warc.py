"""Tests for WARC revisit resolution on small synthetic archives."""

import random

from pyspark.sql import functions as F

from tellerwatch.llm.warc import (
    UPDATABLE_HEADERS,
    canonical_url,
    parse_records,
    resolve_revisits,
)
from tests.support import make_dataframe, rows_of

URL = "http://site.example/a"
PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(name, kind, minute, block, url=URL, extra=()):
    date = f"2025-03-01T{minute // 60:02}:{minute % 60:02}:00Z"
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        *extra,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def message(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} -", *headers, "", ""]).encode() + body


def response(name, minute, *headers, status=200, body=None, **fields):
    return record(
        name,
        "response",
        minute,
        message(status, headers, name.encode() if body is None else body),
        **fields,
    )


def revisit(name, minute, *headers, url=URL):
    return record(name, "revisit", minute, message(304, headers), url, [PROFILE])


def resolve(spark, records):
    parsed = parse_records(
        make_dataframe(
            spark, "record binary, head string", ({"record": raw} for raw in records)
        ).coalesce(2)
    )
    return resolve_revisits(
        parsed.withColumns({name: F.lit("x") for name in ("url", "capture", "outcome")})
    )


def test_canonical_urls(spark):
    expected = {
        "HTTP://User:pw@Site.Example:80": "http://site.example/",
        "<https://site.example:443/A?b=2&utm_source=x&a=1&#top>": "https://site.example/A?a=1&b=2",
        "https://site.example:80/?gclid=1": "https://site.example:80/",
        "dns:site.example": None,
        "": None,
        None: None,
    }
    urls = make_dataframe(spark, "url string", ({"url": url} for url in expected))
    assert (
        dict(rows_of(urls.withColumn("canonical", canonical_url(F.col("url")))))
        == expected
    )


def test_revisit_resolution_outcomes(spark):
    archive = [
        response("old", 10, 'ETag: "1"'),
        response("new", 20, 'ETag: "2"', "Last-Modified: Monday"),
        response("failed", 21, status=503),
        response("cut", 22, extra=["WARC-Truncated: length"]),
        response("short", 23, body=b"a longer body")[:-9],
        response("elsewhere", 24, url=URL + "b"),
        *[response("tie-b", 40, 'ETag: W/"3"'), response("tie-a", 40)] * 2,
        record("same-digest", "revisit", 30, message(200, [])),
        None,
        b"",
        b"\xff junk",
    ]
    revisits = [
        (revisit("a", 10), "no_original", None),
        (revisit("b", 20, 'ETag: "1"'), "verified", "old"),
        (
            revisit("c", 30, 'etag: W/"2"', url="HTTP://SITE.example:80/a#x"),
            "verified",
            "new",
        ),
        (revisit("d", 30, 'ETag: "1"', "Last-Modified: Monday"), "mismatch", "new"),
        (revisit("e", 30, "Last-Modified: Monday"), "verified", "new"),
        (revisit("f", 30, "Last-Modified: Friday"), "mismatch", "new"),
        (record("g", "revisit", 30, b"", extra=[PROFILE]), "unverified", "new"),
        (response("h", 30, 'ETag: "2"', status=304), "verified", "new"),
        *[(revisit("i", 50, 'ETag: W/"3"'), "verified", "tie-b")] * 2,
        (revisit("j", 50, 'ETag: "3"'), "mismatch", "tie-b"),
        (revisit("k", 50, url=""), "no_original", None),
        (revisit("l", 99 * 60), "no_original", None),
    ]
    result = resolve(spark, [*archive, *(raw for raw, _, _ in revisits)])
    assert [
        row[1:]
        for row in rows_of(result, "record_id", "outcome", "original_id", "payload")
    ] == [
        (
            outcome,
            original_id,
            original_id.encode() if outcome.endswith("verified") else None,
        )
        for _, outcome, original_id in revisits
    ]


def test_merges_only_updatable_headers_and_preserves_payload(spark):
    body = b"\xff\x00\r\n\r\nWARC/1.1" * 100_000
    original_headers = [
        "Content-Type: text/html;\r\n  charset=é",
        "Vary: a",
        "Vary: b",
        "Expires: soon",
    ]
    revisit_headers = [
        "Content-Type: text/plain",
        "Content-Length: 0",
        "Set-Cookie: x",
        "VARY: c",
        "Date: now",
    ]
    [row] = resolve(
        spark,
        [
            response("page", 1, *original_headers, body=body),
            revisit("again", 2, *revisit_headers),
        ],
    ).collect()
    merged = [f"{name}: {value}" for name, value in row.headers]
    assert merged == [
        "Content-Type: text/html; charset=é",
        "Expires: soon",
        "VARY: c",
        "Date: now",
    ]
    assert row.payload == body


def test_skewed_url_resolution_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    captures = [
        (rng.randrange(100), f"{n:03}", f"{URL}{rng.choice([0, 0, n % 9])}")
        for n in range(400)
    ]
    responses, revisits = captures[:15], captures[15:]
    archive = [response(name, minute, url=url) for minute, name, url in responses]
    archive += [revisit(name, minute, url=url) for minute, name, url in revisits]

    def find_original_payload(minute, url):
        earlier = [
            capture
            for capture in responses
            if capture[2] == url and capture[0] < minute
        ]
        return max(earlier)[1].encode() if earlier else None

    expected = [
        (name, find_original_payload(minute, url)) for minute, name, url in revisits
    ]
    assert rows_of(resolve(spark, archive), "record_id", "payload") == expected


def expected_revisit(original_headers, revisit_headers):
    """Return the outcome and merged headers for one revisit, following HTTP cache revalidation."""
    old, new = (
        {name.lower(): value for name, value in headers}
        for headers in (original_headers, revisit_headers)
    )
    validator = next(
        (name for name in ("etag", "last-modified") if name in old and name in new),
        None,
    )
    if validator:
        is_weak = new[validator].startswith("W/")
        if (
            len(
                {
                    tag.removeprefix("W/") if is_weak else tag
                    for tag in (old[validator], new[validator])
                }
            )
            > 1
        ):
            return "mismatch", None
    updated_names = new.keys() & set(UPDATABLE_HEADERS)
    merged = [
        header for header in original_headers if header[0].lower() not in updated_names
    ]
    merged += [
        header for header in revisit_headers if header[0].lower() in updated_names
    ]
    return "verified" if validator else "unverified", merged


def test_outcomes_and_merged_headers_match_reference_revalidation(spark):
    etag_headers = [
        (name, tag)
        for name in ("ETag", "etag")
        for tag in ('"1"', 'W/"1"', '"2"', 'W/"2"')
    ]
    header_names = (
        "Last-Modified",
        "LAST-MODIFIED",
        "Vary",
        "vary",
        "Expires",
        "Content-Type",
        "Set-Cookie",
    )
    header_pool = [
        *etag_headers,
        *((name, value) for name in header_names for value in "ab"),
    ]
    rng = random.Random(2)
    pages = {
        f"{n:03}": [rng.choices(header_pool, k=rng.randrange(7)) for _ in range(2)]
        for n in range(600)
    }
    archive = []
    for name, (original_headers, revisit_headers) in pages.items():
        archive.append(
            response(
                f"full-{name}", 1, *map(": ".join, original_headers), url=URL + name
            )
        )
        archive.append(
            revisit(name, 2, *map(": ".join, revisit_headers), url=URL + name)
        )
    expected = {name: expected_revisit(*headers) for name, headers in pages.items()}
    assert {outcome for outcome, _ in expected.values()} == {
        "verified",
        "unverified",
        "mismatch",
    }
    assert {
        row.record_id: (row.outcome, row.headers)
        for row in resolve(spark, archive).collect()
    } == expected


def test_empty_archive_returns_no_rows(spark):
    assert resolve(spark, []).collect() == []


def test_normalises_percent_encoding_and_dot_segments(spark):
    paths = {
        "/%7eann/%41%2d%31?q=%5f": "/~ann/A-1?q=_",
        "/a%2fb%c3%a9%0a%2541": "/a%2Fb%C3%A9%0A%2541",
        "/100%/%zz/%4": "/100%/%zz/%4",
        "/a/./b/../../c//d/.hidden/...": "/c//d/.hidden/...",
        "/a/b/%2E%2e?next=/../x": "/a/?next=/../x",
        "/../../a/.": "/a/",
        "/..": "/",
        "?up=/..": "/?up=/..",
    }
    urls = spark.createDataFrame(
        [(f"http://site.example{path}",) for path in paths], "url string"
    )
    actual = dict(urls.select("url", canonical_url(urls["url"])).collect())
    assert actual == {
        f"http://site.example{path}": f"http://site.example{normalised}"
        for path, normalised in paths.items()
    }
