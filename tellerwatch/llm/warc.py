"""Resolve "not modified" records in a web archive (WARC, ISO 28500) to their original content.

A crawler stores no payload for an HTTP 304 response. If the cache validators match, the payload is taken from the
latest earlier full response for the same resource, and its headers are updated per RFC 9111, section 4.3.4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import evaluate_once, first_match
from tellerwatch.llm.joins import mark_candidates, stage
from tellerwatch.operators.ordered import ordered_groups
from tellerwatch.operators.skew import salted_join

# Headers that a 304 response may update. The rest describe the stored payload or are connection-specific.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_BLANK_LINE = "\r\n\r\n"
_HEADER_LINE = r"\n([^:\s]++):[ \t]*+([^\r\n]*+)"
_URL = r"(?is)^\s*+<?(https?)://(?:[^/?#@]*+@)?([^/?#>\s]++)([^?#>]*+)\??([^#>]*+)"
_ESCAPE = "%[0-9A-Fa-f]{2}"
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid)(?:=|$)"


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the binary `record` column, one uncompressed WARC record per row, into the input of `resolve_revisits`.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `truncated`, and the HTTP `status`,
    `headers` (name, value) and `payload`. Missing or malformed fields are null. A record is `truncated` if it has a
    WARC-Truncated header or is shorter than its Content-Length. Records are read whole, up to Spark's 2 GB value limit.
    """

    def get_field(name: str) -> Column:
        return F.nullif(
            F.trim(F.regexp_extract("head", rf"\n(?i:{name}):[ \t]*+([^\r\n]*+)", 1)),
            F.lit(""),
        )

    content_length = get_field("Content-Length").try_cast("int")
    with_header = evaluate_once(
        raw_records.select("record"), head=_extract_header_block(F.col("record"))
    )
    with_block = evaluate_once(
        with_header, block=F.substring("record", _body_start("head"), content_length)
    )
    with_http = evaluate_once(
        with_block,
        http=F.when(
            F.col("block").cast("string").startswith("HTTP/"),
            _extract_header_block(F.col("block")),
        ),
    )
    unfolded = F.regexp_replace("http", r"\r\n[ \t]+", " ")
    names, values = (
        F.regexp_extract_all(unfolded, F.lit(_HEADER_LINE), group) for group in (1, 2)
    )
    headers = F.zip_with(
        names,
        values,
        lambda name, value: F.struct(name.alias("name"), F.trim(value).alias("value")),
    )
    fields = {
        "record_id": get_field("WARC-Record-ID"),
        "warc_type": F.lower(get_field("WARC-Type")),
        "target_uri": get_field("WARC-Target-URI"),
        "warc_date": get_field("WARC-Date").try_cast("timestamp"),
        "profile": get_field("WARC-Profile"),
        "truncated": get_field("WARC-Truncated").isNotNull()
        | F.coalesce(F.length("block") < content_length, F.lit(False)),
        "status": F.regexp_extract("http", r"^HTTP/\S+ +([0-9]{3})", 1).try_cast("int"),
        "headers": headers,
    }
    return evaluate_once(with_http, **fields).select(
        *fields, F.substr("block", _body_start("http")).alias("payload")
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an HTTP(S) URL, or null for any other input.

    Lowercases the scheme and host, sorts query parameters, and removes user info, default ports, fragments and
    tracking parameters. An empty path becomes a slash. Percent-encoding and dot segments are normalized
    (RFC 3986, section 6.2.2).
    """
    url = F.when(url.contains("%"), _normalize_percent_encoding(url)).otherwise(url)
    scheme, host, path, query = (
        F.regexp_extract(url, _URL, group) for group in range(1, 5)
    )
    path = F.when(url.contains("/."), _remove_dot_segments(path)).otherwise(path)
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)),
        r"^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(
        url.rlike(_URL),
        F.concat_ws(
            "?", F.concat(origin, F.regexp_replace(path, "^$", "/")), sorted_query
        ),
    )


def resolve_revisits(
    records: DataFrame, updatable: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Resolve each not-modified record to its original response. `records` has the schema of `parse_records`.

    Returns each revisit's `record_id`, canonical `url`, `warc_date` and `outcome`, the `original_id` and
    `original_date` of the latest strictly earlier complete 200 response, the merged `headers` and the `payload`.
    The outcome is one of:

    - `verified`: the ETags match or, if either ETag is missing, the Last-Modified headers match.
    - `unverified`: the records have no validator in common. Headers and payload are still returned.
    - `mismatch`: the validators differ, so the referenced version is not archived. Headers and payload are null.
    - `no_original`: no such response exists, or the record has no valid URL or date.

    Ties on date go to the greatest `record_id`. Revisits are not deduplicated, and null headers are treated as empty.
    Only the required payloads are shuffled, and hot URLs are split into slices to limit skew.
    """
    captures = _select_captures(records)
    timeline = stage(captures.drop("payload"))
    has_keys = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    # Revisits sort before responses with the same timestamp, so they only match strictly earlier responses.
    url_groups = ordered_groups(
        timeline.where(has_keys), ["url"], ["warc_date", "is_full", "capture"]
    )
    response = F.struct("warc_date", "record_id", "capture", "headers")
    with_original = url_groups.running_max(original=F.when(F.col("is_full"), response))
    revisits = with_original.unionByName(
        timeline.where(~has_keys), allowMissingColumns=True
    ).where(~F.col("is_full"))

    stored_headers = F.col("original.headers")
    new_headers = F.col("headers")
    is_resolved = F.col("outcome").isin("verified", "unverified")
    classified = stage(
        revisits.withColumn(
            "outcome", _classify_revalidation(stored_headers, new_headers)
        ).select(
            "record_id",
            "url",
            "warc_date",
            "outcome",
            F.col("original.record_id").alias("original_id"),
            F.col("original.warc_date").alias("original_date"),
            F.when(
                is_resolved, _merge_headers(stored_headers, new_headers, updatable)
            ).alias("headers"),
            F.col("original.capture").alias("capture"),
        )
    )
    resolved = classified.where(is_resolved)
    payloads = captures.where("is_full").select("capture", "payload")
    candidates = (
        mark_candidates(payloads, resolved.select("capture"), resolved.count())
        .where("candidate")
        .drop("candidate")
    )
    joined = salted_join(
        resolved,
        candidates.dropDuplicates(["capture"]).hint("merge"),
        ["capture"],
        ["record_id"],
    )
    all_revisits = joined.unionByName(
        classified.where(~is_resolved), allowMissingColumns=True
    )
    return all_revisits.select(*classified.drop("capture").columns, "payload")


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = F.upper(F.substring(part, 1, 3))
        character = F.decode(F.unhex(F.substring(part, 2, 2)), "ISO-8859-1")
        normalized = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            escape
        )
        return F.when(
            part.rlike(f"^{_ESCAPE}"), F.concat(normalized, F.substr(part, F.lit(4)))
        ).otherwise(part)

    return F.array_join(
        F.transform(F.split(url, f"(?={_ESCAPE})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` path segments without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _extract_header_block(message: Column) -> Column:
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _body_start(header_col: str) -> Column:
    return F.octet_length(header_col) + len(_BLANK_LINE) + 1


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified records. The `capture` key distinguishes records that share an ID."""
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_complete = F.col("payload").isNotNull() & ~F.coalesce("truncated", F.lit(False))
    is_full = F.coalesce(
        (warc_type == "response") & (status == 200) & is_complete, F.lit(False)
    )
    is_revisit = (warc_type == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    is_not_modified = is_revisit | warc_type.isin("revisit", "response") & (
        status == 304
    )
    return records.where(is_full | is_not_modified).select(
        "record_id",
        F.concat_ws(
            ":", F.xxhash64("target_uri", "warc_date", "payload"), "record_id"
        ).alias("capture"),
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        is_full.alias("is_full"),
        F.coalesce("headers", F.array()).alias("headers"),
        "payload",
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.try_element_at(
        F.filter(headers, lambda header: F.lower(header["name"]) == name), F.lit(-1)
    )["value"]


def _classify_revalidation(stored: Column, new: Column) -> Column:
    """Classify a revisit by comparing the cache validators in the stored and new headers.

    A new weak ETag matches the stored ETag with or without the `W/` prefix. A strong ETag must match exactly.
    """
    stored_etag = _get_header(stored, "etag")
    new_etag = _get_header(new, "etag")
    etags_match = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    matches = F.coalesce(
        etags_match,
        _get_header(stored, "last-modified") == _get_header(new, "last-modified"),
    )
    return first_match(
        [
            (stored.isNull(), "no_original"),
            (matches, "verified"),
            (~matches, "mismatch"),
        ],
        "unverified",
    )


def _merge_headers(stored: Column, new: Column, updatable: Sequence[str]) -> Column:
    """Return the stored headers that are not replaced, followed by the new headers listed in `updatable`."""
    updates = F.filter(
        new,
        lambda header: F.lower(header["name"]).isin(
            [name.lower() for name in updatable]
        ),
    )

    def is_replaced(header: Column) -> Column:
        return F.exists(
            updates,
            lambda update: F.lower(update["name"]).eqNullSafe(F.lower(header["name"])),
        )

    return F.concat(F.filter(stored, lambda header: ~is_replaced(header)), updates)
