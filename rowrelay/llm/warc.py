"""Read WARC files and resolve "not modified" revisits to their original content.

When a server returns 304, a crawler stores a revisit record without a body (ISO 28500). Its
content comes from the latest earlier full response for the same URL, provided that the validators
match. Its headers are that response's, updated from the 304 (RFC 9111, section 4.3.4).
"""

import gzip
import io
import re
from collections.abc import Collection, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.llm.documents import let
from rowrelay.llm.workers import BATCH_BYTES, prepare_workers, iter_rows
from rowrelay.operators.ordered import TIE_BREAK, before, with_running, with_tie_break
from rowrelay.operators.skew import salted_join
from rowrelay.scratch import Scratch
from rowrelay.sources.tables import union_all

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 may update. None of them describes the stored bytes or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Tracking query parameters, which do not affect the content served.
TRACKING_PARAMETER_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"

_BLANK_LINE = "\r\n\r\n"
# Capture groups: scheme, host, port, path and query.
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)\.?(?::(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, with one binary `record` per row.

    Tasks stream their files through Arrow's file systems. A file truncated mid-record fails the
    job, so that corruption is not mistaken for a short crawl.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files.mapInArrow(_read_warc_files, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary `record` into the columns that `resolve_revisits` expects.

    These are `record_id`, `warc_type`, `url`, `date`, `profile`, `truncated`, the HTTP `status`,
    `headers` as an array of (name, value), and `payload`. Missing or malformed fields are null.
    A record without an HTTP message has no headers, and its content block is the payload.
    """
    warc_headers = F.col("warc")
    block = F.substring(
        F.col("record"),
        F.octet_length("warc_head") + len(_BLANK_LINE) + 1,
        F.coalesce(
            get_header(warc_headers, "content-length").try_cast("int"),
            F.length("record"),
        ),
    )
    http_head = F.when(
        F.substring("block", 1, 5) == b"HTTP/", _extract_header_block(F.col("block"))
    )
    body_start = (
        F.coalesce(F.octet_length("http_head") + len(_BLANK_LINE), F.lit(0)) + 1
    )
    return (
        records.select(
            "record", _extract_header_block(F.col("record")).alias("warc_head")
        )
        .select(
            "*", F.explode(F.array(_parse_headers(F.col("warc_head")))).alias("warc")
        )
        .select(warc_headers, block.alias("block"))
        .select("*", http_head.alias("http_head"))
        .select(
            get_header(warc_headers, "warc-record-id").alias("record_id"),
            F.lower(get_header(warc_headers, "warc-type")).alias("warc_type"),
            F.btrim(get_header(warc_headers, "warc-target-uri"), F.lit("<>")).alias(
                "url"
            ),
            F.try_to_timestamp(get_header(warc_headers, "warc-date")).alias("date"),
            get_header(warc_headers, "warc-profile").alias("profile"),
            get_header(warc_headers, "warc-truncated").isNotNull().alias("truncated"),
            F.regexp_extract("http_head", r"^\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers(F.col("http_head")).alias("headers"),
            F.substring(F.col("block"), body_start, F.length("block")).alias("payload"),
        )
    )


def resolve_revisits(
    captures: DataFrame, permitted_headers: Collection[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the parsed records, with its `resolution`:

    - "resolved": `headers` and `payload` are populated from the original response.
    - "no_original": there is no strictly earlier, complete 200 response for its canonical URL. A
      record without a URL or date has no original and cannot serve as one.
    - "validator_mismatch": the ETags differ or, if either is missing, the Last-Modified dates do.
      The page changed in a capture missing from the archive, so an older response cannot be used.
    - "no_validator": the two records have no validator type in common.

    An unresolved revisit keeps its own headers and has a null payload. `original_id` and
    `original_date` identify the candidate response. Timestamp ties are broken by hash. Duplicate
    responses are deduplicated, while duplicate revisits are all returned. Other columns are
    ignored. Only headers go through the as-of join, which splits hot URLs by time range; payloads
    of any size are shuffled once, afterwards. The result is empty if there are no revisits.
    """
    is_full = F.expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    captures = captures.withColumn("headers", F.coalesce("headers", F.array()))
    identity_json = F.to_json(
        F.struct("record_id", "url", F.unix_micros("date"), "headers")
    )
    join_key = F.unhex(F.md5(identity_json)).alias("key")
    headers = F.col("headers")
    events = captures.filter(is_full | is_revisit).select(
        join_key,
        "record_id",
        "url",
        canonicalize_url(F.col("url")).alias("canonical_url"),
        "date",
        F.coalesce(is_full, F.lit(False)).alias("full"),
        F.regexp_replace(get_header(headers, "etag"), "^W/", "").alias("etag"),
        get_header(headers, "last-modified").alias("modified"),
        F.when(is_revisit, headers).alias("headers"),
    )
    is_candidate = F.expr("full AND canonical_url IS NOT NULL AND date IS NOT NULL")
    response = F.when(
        is_candidate, F.struct("key", "record_id", "date", "etag", "modified")
    )
    validators_match = F.expr(
        "coalesce(etag = original.etag, modified = original.modified)"
    )
    resolution = (
        F.when(F.expr("original IS NULL OR date IS NULL"), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )
    with Scratch(captures.sparkSession) as scratch:
        order_by = ["date", "full", "key", TIE_BREAK]
        original = before("nearest", response)
        timeline = with_running(
            with_tie_break(events),
            ["canonical_url"],
            order_by,
            scratch,
            original=original,
        )
        revisits, revisit_count = Scratch(captures.sparkSession).keep_counted(
            timeline.filter("NOT full").select(
                "record_id",
                "url",
                "canonical_url",
                "date",
                resolution.alias("resolution"),
                F.col("original.record_id").alias("original_id"),
                F.col("original.date").alias("original_date"),
                F.col("original.key").alias("key"),
                "headers",
            )
        )

    responses = (
        captures.filter(is_full)
        .groupBy(join_key)
        .agg(F.expr("max((payload, headers)) AS stored"))
    )
    is_resolved = F.col("resolution") == "resolved"
    merged_headers = _merge_headers(F.col("stored.headers"), headers, permitted_headers)
    resolved_df = salted_join(
        revisits.filter(is_resolved), responses, ["key"], row_count=revisit_count
    )
    resolved_df = resolved_df.withColumns(
        {"headers": merged_headers, "payload": F.col("stored.payload")}
    )
    return union_all([resolved_df, revisits.filter(~is_resolved)]).drop("key", "stored")


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form. Non-URL strings are returned unchanged.

    Lowercases the scheme and host, uppercases percent escapes, and removes userinfo, default port,
    fragment and tracking parameters. Remaining parameters are sorted; an empty path becomes "/".
    """
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    scheme = F.lower(scheme)
    is_default_port = (port == "") | F.concat(scheme, F.lit(":"), port).isin(
        "http:80", "https:443"
    )
    parameters = F.filter(
        F.split(_uppercase_percent_escapes(query), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN),
    )
    base_url = F.concat(
        scheme,
        F.lit("://"),
        F.concat_ws(":", F.lower(host), F.when(~is_default_port, port)),
        F.when(path == "", "/").otherwise(_uppercase_percent_escapes(path)),
    )
    query = let(
        F.array_join(F.sort_array(parameters), "&"),
        lambda text: F.when(text != "", text),
    )
    return F.when(url.rlike(_URL_PATTERN), F.concat_ws("?", base_url, query)).otherwise(
        url
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first matching header, or null. `name` must be lowercase."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def _merge_headers(
    stored_headers: Column, new_headers: Column, permitted_headers: Collection[str]
) -> Column:
    def apply_updates(updates: Column) -> Column:
        names = F.transform(updates, lambda h: F.lower(h["name"]))
        unchanged = F.filter(
            stored_headers, lambda h: ~F.array_contains(names, F.lower(h["name"]))
        )
        return F.concat(unchanged, updates)

    allowlist = [name.lower() for name in permitted_headers]
    return let(
        F.filter(new_headers, lambda h: F.lower(h["name"]).isin(allowlist)),
        apply_updates,
    )


def _uppercase_percent_escapes(text: Column) -> Column:
    escape = r"%\p{XDigit}{2}"
    parts = F.split(text, f"(?={escape})|(?<={escape})")
    normalized_parts = F.transform(
        parts, lambda p: F.when(p.rlike(escape), F.upper(p)).otherwise(p)
    )
    return F.when(text.contains("%"), F.array_join(normalized_parts, "")).otherwise(
        text
    )


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line, as a string that may not be valid UTF-8."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _parse_headers(header_block: Column) -> Column:
    """Parse headers into (name, value) structs, skipping the start line and joining folded lines."""

    def parse_field(line: Column) -> Column:
        name, value = (
            F.btrim(F.split(line, ":", 2)[n], F.lit(" \t")) for n in range(2)
        )
        return F.struct(name.alias("name"), value.alias("value"))

    unfolded = F.regexp_replace(
        F.make_valid_utf8(F.coalesce(header_block, F.lit(""))), r"\r\n[ \t]+", " "
    )
    lines = F.filter(
        F.split(unfolded, "\r\n"), lambda line, i: (i > 0) & line.contains(":")
    )
    return F.transform(lines, parse_field)


def _read_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (uri,) in iter_rows(batches):
        fs, path = FileSystem.from_uri(uri)
        with io.BufferedReader(fs.open_input_stream(path, compression=None)) as raw:
            stream = gzip.open(raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
            records, buffered_bytes = [], 0
            for record in _split_records(stream, uri):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
                    records, buffered_bytes = [], 0
            yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _split_records(stream: BinaryIO, uri: str) -> Iterator[bytes]:
    for line in stream:
        if not line.strip():
            continue
        header = [line]
        while header[-1].strip():
            header.append(stream.readline())
        header = b"".join(header)
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{uri} has a record without a valid header")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{uri} ends within a record")
        yield header + block
