"""Read web archives (WARC, ISO 28500): split files into records, parse records into columns and canonicalise URLs."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.llm.batches import BATCH_BYTES, coalesce_batches, prepare_workers

DEFAULT_PORTS = {"http": 80, "https": 443}
# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_BLANK_LINE = "\r\n\r\n"
_GZIP_MEMBER = re.compile(b"\x1f\x8b\x08")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_URL_PATTERN = r"^\s*<?([a-zA-Z][a-zA-Z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^\s/?#:>]+)(?::(\d*))?([^\s?#>]*)\??([^\s#>]*)"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `path` into rows of source `file` and raw `record` bytes.

    A corrupt or truncated gzip member produces a null `record`, and reading resumes at the next member.
    A task loads a whole file as stored on disk, so files must be under 2 GiB, twice the usual WARC size.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, record binary")


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse each raw record's WARC fields and, if present, its HTTP response.

    Returns `record_id`, `record_type`, `target_uri`, `captured_at`, `profile`, `truncated`, `status`, `headers` as
    (`name`, `value`) structs with lowercase names, and `payload`. Missing or unparseable values are null.
    """
    record = F.col(record_col).cast("binary")
    df = records.select(record.alias("record"), _header_length(record).alias("n_head"))
    df = df.withColumn(
        "head", _unfold_headers(F.substring("record", 1, F.col("n_head")))
    )
    df = df.withColumn(
        "n_block", _extract_header_field("Content-Length").try_cast("int")
    )
    df = df.withColumn(
        "block",
        F.substring("record", F.col("n_head") + len(_BLANK_LINE) + 1, F.col("n_block")),
    )
    is_http = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    df = df.withColumn("n_http", F.when(is_http, _header_length(F.col("block"))))
    df = df.withColumn(
        "http", _unfold_headers(F.substring("block", 1, F.col("n_http")))
    )

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"),
            F.btrim(value, F.lit(" \t")).alias("value"),
        )

    return df.select(
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        F.lower(_extract_header_field("WARC-Type")).alias("record_type"),
        _extract_header_field("WARC-Target-URI").alias("target_uri"),
        F.regexp_substr(_extract_header_field("WARC-Date"), F.lit(".*T.*Z"))
        .try_cast("timestamp")
        .alias("captured_at"),
        _extract_header_field("WARC-Profile").alias("profile"),
        (
            F.isnotnull(_extract_header_field("WARC-Truncated"))
            | (F.length("block") < F.col("n_block"))
        ).alias("truncated"),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(
            F.regexp_extract_all("http", F.lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_header
        ).alias("headers"),
        F.substr(
            "block", F.coalesce(F.col("n_http") + len(_BLANK_LINE), F.lit(0)) + 1
        ).alias("payload"),
    )


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, resolves dot segments, and drops user info, the default port, the fragment and
    tracking parameters. Sorts the remaining parameters, decodes unnecessary percent escapes and uppercases the rest.
    """
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    scheme = F.lower(scheme)
    port = port.try_cast("int")
    default_port = F.map_from_arrays(
        F.lit(list(DEFAULT_PORTS)), F.lit(list(DEFAULT_PORTS.values()))
    )[scheme]
    params = F.filter(
        F.split(_normalise_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    authority = F.concat_ws(
        ":", F.rtrim(F.lower(host), F.lit(".")), F.nullif(port, default_port)
    )
    base_url = F.concat(
        scheme,
        F.lit("://"),
        authority,
        _remove_dot_segments(_normalise_percent_encoding(path)),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        character = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        rest = F.substr(part, F.lit(4))
        escape = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            F.upper(F.substring(part, 1, 3))
        )
        return F.when(part.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, rest)).otherwise(
            part
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def _header_length(message: Column) -> Column:
    """Return the number of bytes before the first blank line. Decoding as Latin-1 gives one character per byte."""
    return F.length(F.substring_index(F.decode(message, "ISO-8859-1"), _BLANK_LINE, 1))


def _unfold_headers(raw_headers: Column) -> Column:
    return F.regexp_replace(
        F.make_valid_utf8(raw_headers.cast("string")), r"\r\n[ \t]+", " "
    )


def _extract_header_field(name: str) -> Column:
    value = F.regexp_extract("head", rf"(?i)\n{name}:([^\r\n]*)", 1)
    return F.nullif(F.btrim(value, F.lit(" \t")), F.lit(""))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = (
                pa.array([record], pa.binary())
                for record in _split_file(content.as_buffer())
            )
            rows = (
                pa.record_batch({"file": [path], "record": record})
                for record in records
            )
            for table in coalesce_batches(rows, BATCH_BYTES):
                yield from table.combine_chunks().to_batches()


def _split_file(content: pa.Buffer) -> Iterator[bytes | None]:
    """Yield the records in a file, and None for each section that fails to decompress."""
    if not (member := _GZIP_MEMBER.match(content)):
        yield from _split_records(io.BufferedReader(pa.BufferReader(content)))
    while member:
        reader = _GzipMemberReader(content, member.start())
        try:
            yield from _split_records(io.BufferedReader(reader))
            return
        except zlib.error:
            yield None
            member = _GZIP_MEMBER.search(content, reader.current + 1)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members from offset `start`. Unlike `gzip.open`, it exposes the `current` member's offset."""

    def __init__(self, content: pa.Buffer, start: int):
        self.current = self._position = start
        self._content = memoryview(content)
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed:
            compressed = self._content[
                self._position : self._position + io.DEFAULT_BUFFER_SIZE
            ]
            if self._inflater.eof:
                if not compressed:
                    break
                self.current, self._inflater = self._position, zlib.decompressobj(
                    _GZIP_FORMAT
                )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            self._position += len(compressed) - len(
                self._inflater.unused_data or self._inflater.unconsumed_tail
            )
            if not (compressed or decompressed or self._inflater.eof):
                raise zlib.error("The file ends inside a member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records in a stream. After an incorrect Content-Length, resume at the next WARC version line."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            chunks = [line]
            while chunks[-1].strip():
                chunks.append(stream.readline())
            length_match = re.search(
                rb"(?i)\nContent-Length:[ \t]*(\d{1,10})", b"".join(chunks)
            )
            # Read in chunks so that an overstated Content-Length cannot trigger a large allocation.
            remaining = int(length_match[1]) if length_match else 0
            while chunk := stream.read(min(remaining, BATCH_BYTES)):
                chunks.append(chunk)
                remaining -= len(chunk)
            yield b"".join(chunks)
