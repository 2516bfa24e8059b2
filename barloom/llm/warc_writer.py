"""Write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.joins import broadcast_if_small

# Extension header field, permitted by the WARC spec, that holds a record's page ID.
PAGE_ID_FIELD = "WARC-Page-ID"

_LINE_END = "\r\n"
_RECORD_END = _LINE_END * 2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}


def _format_headers(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format header lines followed by a blank line, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can derive its response's ID without a lookup."""
    md5_hex = F.md5(F.concat_ws(" ", "digest", F.col(page_id_col).cast("string")))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for character, escaped in _UNSAFE_IN_URI.items():
        url = F.replace(url, F.lit(character), F.lit(escaped))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one ``record`` per row of ``pages`` (``page_id``, ``url``, ``html``), without the record terminator.

    The payload is the UTF-8 HTML, or empty if it is null. Among identical payloads of at least ``min_revisit_bytes``,
    the lowest ``page_id`` becomes the response record and the others become revisit records that refer to it. Duplicate
    rows produce duplicate records. A page with a null ID is never the target of a revisit, and a missing URL defaults
    to ``about:blank``. Extra columns are ignored and payloads are never truncated. Empty input produces no records.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    hashed = payloads.withColumn("digest", F.sha2("payload", 256))
    # Group only the digests, with partial aggregation, so duplicate payloads are never shuffled to a single task.
    by_digest = hashed.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = hashed.join(
        broadcast_if_small(duplicates.drop("copies")), "digest", "left"
    )

    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat_ws(
        "",
        _format_headers("HTTP/1.1 200 OK", http_fields),
        F.when(~is_revisit, F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(F.col("url")),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    return joined.withColumn("block", block).select(
        F.concat(_format_headers("WARC/1.1", warc_fields), "block").alias("record")
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write the output of ``build_warc_records`` to a new ``output_dir``, one uncompressed archive per partition.

    Uses Spark's text writer, so any file system works and task retries leave no duplicate output. Spark also names
    the files, so they have a ``.txt`` extension.
    """
    records = build_warc_records(
        pages, captured_at or datetime.now(UTC), min_revisit_bytes
    )
    records.write.text(output_dir, compression="none", lineSep=_RECORD_END)
