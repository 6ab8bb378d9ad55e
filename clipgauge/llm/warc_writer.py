"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Records are built with column expressions and saved by Spark's text writer, so each task writes its own
archive and task retries leave no partial output.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from clipgauge.operators.skew import sparse_join
from clipgauge.sources.reuse import materialise

PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2
# The base-32 alphabets of Spark's conv() and RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC archives."""
    digest = sha1(payload)
    chunks = (
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*chunks), _SPARK_DIGITS, _BASE32_DIGITS)


def _target_uri(url_col: str) -> Column:
    """Percent-encode whitespace to make a URL header-safe. Null or empty URLs become ``about:blank``."""
    uri = coalesce(nullif(url_col, lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(capture: Column) -> Column:
    """Derive a UUID from the capture and payload digest, so a revisit can reference its response without a lookup."""
    digest = md5(concat(to_json(capture), "digest"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(_LINE_END, lit(first_line), *lines), lit(_BLANK_LINE))


def _build_record(captured_at: datetime) -> Column:
    capture = col("capture")
    original = when(col("original") != col("capture"), col("original"))
    is_revisit = original.isNotNull()
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": capture["uri"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_build_header("WARC/1.1", warc_fields), http_header, body)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to the directory ``path``, which must not exist.

    The payload is the UTF-8 encoded ``html``, or empty if null. For duplicate payloads of at least
    ``min_revisit_bytes``, the lowest page id (nulls last) is written as the response and the rest as revisits.
    Duplicate rows produce identical records. ``captured_at`` sets the record date and defaults to the current time.
    """
    capture = struct(
        isnull("page_id").alias("no_id"), "page_id", _target_uri("url").alias("uri")
    )
    captures = pages.select(
        capture.alias("capture"), coalesce("html", lit("")).alias("payload")
    )
    captures = captures.withColumn("digest", sha1_base32("payload"))
    duplicates = materialise(
        captures.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .drop("pages")
    )
    records = sparse_join(captures, duplicates, "digest", "left").select(
        _build_record(captured_at or datetime.now(UTC))
    )
    records.write.text(str(path), lineSep=_BLANK_LINE, compression="none")
