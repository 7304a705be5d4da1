"""Write web pages as WARC 1.1 archives with deduplicated payloads.

Records are built with DataFrame functions and saved with Spark's built-in writer, so task retries never leave
duplicate or partial archives.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.joins import lookup_join, sparse_join
from jobstrata.sources import files
from jobstrata.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_URL_BYTES = 2**18
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to `.warc` files in a new directory at `path`.

    Among rows sharing a payload of at least `min_revisit_bytes`, the row with the largest key is written as a
    `response`. The rest become `revisit` records that reference it and keep only the HTTP headers. Keys are stored
    in the `Page-ID` and `Refers-To-Page-ID` fields. `captured_at` sets the date of all records and defaults to now.

    The payload is the full HTML encoded as UTF-8, or empty if null. Rows tied for the largest key (such as duplicate
    rows) and rows with a null key are all written as responses. Spaces, tabs and line breaks in URLs are
    percent-encoded. URLs that are null, empty or longer than `MAX_URL_BYTES` become `about:blank`. Other columns are
    ignored. Empty input produces a directory with no records.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    hashed_pages = pages.select(
        F.col(key).alias("key"),
        _target_uri(F.col(url)).alias("uri"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    revisits = materialize(
        _find_revisits(
            hashed_pages.drop("payload").filter(F.col("bytes") >= min_revisit_bytes)
        )
    )
    responses = sparse_join(
        hashed_pages,
        revisits.select("key", "sha1").distinct(),
        ["key", "sha1"],
        ["uri"],
        "left_anti",
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        _format_record(warc_date)
    )
    records.write.text(path, compression="none", lineSep="\r\n\r\n")
    for filename in files.list_folder(pages.sparkSession, path):
        files.move(
            pages.sparkSession,
            f"{path}/{filename}",
            f"{path}/{filename.removesuffix('.txt')}.warc",
        )


def hex_to_base32(digest_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to the base32 encoding used by WARC. Every 10 hex digits map to 8 base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(digest_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return rows whose payload is stored under a larger key, with that row's key and URI in `original`."""
    digests = materialize(digests)
    original = F.max(F.struct("key", "uri")).alias("original")
    originals = (
        digests.groupBy("sha1")
        .agg(original, F.count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    return lookup_join(digests, originals, ["sha1"], spread_by=["key"]).filter(
        F.col("key") < F.col("original.key")
    )


def _format_record(warc_date: str) -> Column:
    """Serialize a WARC record, excluding its terminating blank line."""
    is_revisit = F.col("original").isNotNull()
    http_head = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("bytes")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("key"), F.col("uri"), warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), hex_to_base32(F.hex("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit,
            _record_id(F.col("original.key"), F.col("original.uri"), warc_date),
        ),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.url_encode(F.col("key").cast("string")),
        "Refers-To-Page-ID": F.url_encode(F.col("original.key").cast("string")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_head).cast("long")
        + F.when(is_revisit, 0).otherwise(F.col("bytes")),
    }
    return F.concat_ws("", _format_header("WARC/1.1", fields), http_head, "payload")


def _format_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Serialize a header block with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(key: Column, uri: Column, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit record can derive the ID of its original."""
    digest_hex = F.md5(F.concat_ws(" ", F.lit(warc_date), key, uri, F.hex("sha1")))
    return F.regexp_replace(
        digest_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    escaped = url
    for char in " \t\r\n":
        escaped = F.replace(escaped, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.when(F.octet_length(escaped).between(1, MAX_URL_BYTES), escaped).otherwise(
        "about:blank"
    )
