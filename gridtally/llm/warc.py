"""Read and write web archives (WARC, ISO 28500), uncompressed or gzipped.

Each record is a row with ``record_id``, ``warc_type``, ``url``, ``date``, ``profile``,
``refers_to``, ``payload_digest``, ``truncated``, the HTTP ``status``, the HTTP ``headers`` as an
array of ``name``/``value`` structs, and the raw ``payload``.
"""

import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.tables import map_partition_tuples

MAX_RECORD_BYTES = 2**30

# Columns that map directly to a WARC header field, with no conversion.
WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
}

_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_RECORD_START = b"\nWARC/"
_CONTENT_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d{1,18})")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


def _split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    header, *body = _HEADER_END.split(message, maxsplit=1)
    return header, b"".join(body)


def _reassemble_records(
    fragments: Iterator[bytes],
) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield ``(header, block, intact)`` for each record of a file split on the record delimiter.

    A content block may itself contain the delimiter, so fragments are concatenated up to the
    declared Content-Length. If no record ends there, the length is invalid and the extra fragments
    are pushed back to be parsed again.
    """
    pushback: deque[bytes] = deque()

    def next_fragment() -> bytes | None:
        return pushback.popleft() if pushback else next(fragments, None)

    while (fragment := next_fragment()) is not None:
        header, body = _split_header_and_body(fragment)
        length_match = _CONTENT_LENGTH.search(header)
        if (
            not length_match
            or (content_length := int(length_match[1])) > MAX_RECORD_BYTES
        ):
            if fragment.strip():
                yield header, body, False
            continue
        parts, bytes_read = [body], len(body)
        while (
            bytes_read < content_length
            and (continuation := next_fragment()) is not None
        ):
            parts.append(continuation)
            bytes_read += len(_RECORD_START) + len(continuation)
        block = _RECORD_START.join(parts)
        if bytes_read >= content_length and not block[content_length:].strip():
            yield header, block[:content_length], True
        else:
            pushback.extendleft(reversed(parts[1:]))
            yield header, body, False


def _parse_records(fragments: Iterator[tuple]) -> Iterator[tuple]:
    for file_path, rows in groupby(fragments, itemgetter(0)):
        for warc_header, block, intact in _reassemble_records(map(itemgetter(1), rows)):
            http_header, payload = (
                _split_header_and_body(block)
                if block.startswith(b"HTTP/")
                else (b"", block)
            )
            yield file_path, warc_header.decode(errors="replace"), http_header.decode(
                "latin-1"
            ), payload, intact


def _extract_first_match(text: Column | str, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under ``path``, with their source ``file`` and an ``intact`` flag.

    Files are streamed, so memory usage depends on record size rather than file size. A record with
    a missing or invalid Content-Length is returned with ``intact`` set to false, and parsing
    resumes at the next record. Missing or unparseable fields are null.
    """
    fragments = spark.read.text(path, lineSep=_RECORD_START.decode()).select(
        "_metadata.file_path", F.col("value").cast("binary")
    )
    schema = "file string, head string, http string, payload binary, intact boolean"

    def extract_warc_field(name: str) -> Column:
        return F.rtrim(_extract_first_match("head", rf"\n(?i:{name}):[ \t]*([^\r\n]*)"))

    def parse_http_header(line: Column) -> Column:
        parts = F.split(line, ":", 2)
        value = F.btrim(parts[1], F.lit(" \t\r"))
        return F.struct(F.trim(parts[0]).alias("name"), value.alias("value"))

    header_lines = F.split(F.regexp_replace("http", r"\r\n[ \t]+", " "), "\n")
    header_lines = F.filter(
        header_lines, lambda line, index: (index > 0) & line.contains(":")
    )
    return map_partition_tuples(fragments, _parse_records, schema).select(
        *(
            extract_warc_field(name).alias(column)
            for column, name in WARC_HEADER_FIELDS.items()
        ),
        extract_warc_field("WARC-Date").try_cast("timestamp").alias("date"),
        F.regexp_extract("http", r"^\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(header_lines, parse_http_header).alias("headers"),
        "payload",
        "file",
        "intact",
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to new WARC files under ``path``, one file per task.

    Null fields are omitted. If ``status`` is null, the content block contains only the payload.
    """

    def format_header(name: Column, value: Column) -> Column:
        return F.regexp_replace(F.concat(name, F.lit(": "), value), "[\r\n]", " ")

    http_header = F.concat_ws(
        _LINE_END,
        F.concat(F.lit("HTTP/1.1 "), F.col("status").cast("string"), F.lit(" ")),
        F.transform(
            "headers", lambda header: format_header(header["name"], header["value"])
        ),
    )
    is_http = F.col("status").isNotNull()
    empty_bytes = F.lit(b"")
    http_header = F.regexp_replace(
        F.concat(http_header, F.lit(_BLANK_LINE)), r"[^\x00-\xFF]", "?"
    )
    block = F.concat(
        F.when(is_http, F.encode(http_header, "ISO-8859-1")).otherwise(empty_bytes),
        F.coalesce("payload", empty_bytes),
    )
    since_epoch = F.unix_micros("date") * F.expr("INTERVAL 0.000001 SECONDS")
    utc_timestamp = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    warc_header = F.concat_ws(
        _LINE_END,
        F.lit("WARC/1.1"),
        *(
            format_header(F.lit(name), F.col(column))
            for column, name in WARC_HEADER_FIELDS.items()
        ),
        F.regexp_replace(
            utc_timestamp.cast("string"), "(.+) (.+)", "WARC-Date: $1T$2Z"
        ),
        F.when(is_http, "Content-Type: application/http; msgtype=response"),
        F.concat(
            F.lit("Content-Length: "),
            F.length("block").cast("string"),
            F.lit(_BLANK_LINE),
        ),
    )
    record = F.concat(warc_header.cast("binary"), "block").cast("string")
    writer = records.withColumn("block", block).select(record).write
    writer.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression, _BLANK_LINE
    )
