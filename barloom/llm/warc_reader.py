"""Read WARC archives in parallel byte ranges by validating the chain of record boundaries.

A task that starts mid-file can't distinguish a real record header from one embedded in a payload. The first pass
therefore only emits candidates, each with the next record offset implied by its length. Valid records are those
reachable from the start of the file, and pointer jumping finds them in a logarithmic number of joins. A second pass
reads each range starting at its first valid record. Payloads are never shuffled.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions

UNREADABLE = "unreadable"

_VERSION_LINE_PATTERN = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_FIELD_LINES_PATTERN = re.compile(rb"(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_GZIP_MAGIC_PATTERN = re.compile(rb"\x1f\x8b\x08")
_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2
_READ_AHEAD = 1 << 16
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

_BOUNDARIES_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(["head", "http_head", "payload"], pa.binary())
)


class _RangeReader:
    """Reader for a byte range of an uncompressed archive. Reads past ``end`` as needed to finish the last record."""

    magic = _VERSION_LINE_PATTERN

    def __init__(self, file: pa.NativeFile, start: int, end: int, size: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = size
        self._data = bytearray()
        self._load(end + _READ_AHEAD)

    def _load(self, end: int) -> bool:
        offset = self._start + len(self._data)
        chunk = (
            self._file.read_at(min(end, self._size) - offset, offset)
            if offset < min(end, self._size)
            else b""
        )
        self._data += chunk
        return bool(chunk)

    def _read(self, start: int, end: int) -> bytes:
        self._load(end)
        return bytes(self._data[start - self._start : end - self._start])

    def record(self, offset: int, next_offset: int) -> bytes:
        """Read the record between two boundary offsets."""
        return self._read(offset, next_offset)

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if the header at ``offset`` is malformed or points past EOF."""
        if not (
            version := _VERSION_LINE_PATTERN.match(self._data, offset - self._start)
        ):
            return None
        header_end = _FIELD_LINES_PATTERN.match(self._data, version.end()).end()
        while self._data.find(_LINE_END, header_end) < 0 and self._load(
            self._start + 2 * len(self._data)
        ):
            header_end = _FIELD_LINES_PATTERN.match(self._data, header_end).end()
        length_match = _CONTENT_LENGTH_PATTERN.search(
            self._data, version.start(), header_end
        )
        if not length_match or not self._data.startswith(_LINE_END, header_end):
            return None
        next_offset = (
            self._start
            + header_end
            + len(_LINE_END)
            + int(length_match[1])
            + len(_BLANK_LINE)
        )
        return next_offset if next_offset <= self._size else None

    def candidates(self) -> list[tuple[int, int]]:
        """Return ``(offset, next_offset)`` for each candidate record that starts in the range, in file order."""
        offsets = [
            self._start + match.start() for match in self.magic.finditer(self._data)
        ]
        return [
            (offset, next_offset)
            for offset in offsets
            if offset < self._end and (next_offset := self.successor(offset))
        ]


class _GzipRangeReader(_RangeReader):
    """Range reader for a compressed archive with one gzip member per record."""

    magic = _GZIP_MAGIC_PATTERN

    def record(self, offset: int, next_offset: int) -> bytes:
        return zlib.decompress(self._read(offset, next_offset), _GZIP_FORMAT)

    def successor(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        try:
            while not decompressor.eof and (
                chunk := self._read(offset, offset + _READ_AHEAD)
            ):
                decompressor.decompress(chunk)
                offset += len(chunk)
        except zlib.error:
            return None
        return offset - len(decompressor.unused_data) if decompressor.eof else None


def _open_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, _RangeReader]]:
    for batch in batches:
        for split in batch.to_pylist():
            uri = quote(re.sub("^s3a:", "s3:", split["path"]), safe="/:@")
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            reader_cls = _GzipRangeReader if path.endswith(".gz") else _RangeReader
            with filesystem.open_input_file(path) as file:
                yield split, reader_cls(
                    file, split["start"], split["end"], split["size"]
                )


def _split_record(record: bytes) -> tuple[bytes | None, bytes | None, bytes | None]:
    """Split a record into WARC header, HTTP header and payload. All are None if its length or terminator is invalid."""
    header = record[: record.find(_BLANK_LINE) + len(_BLANK_LINE)]
    block = record[len(header) : -len(_BLANK_LINE)]
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if not (
        length_match
        and int(length_match[1]) == len(block)
        and record.endswith(_BLANK_LINE)
    ):
        return None, None, None
    if not _HTTP_CONTENT_PATTERN.search(header):
        return header, None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return header, http_header, payload


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _find_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its ``successor`` and ``exit``, the offset where its chain leaves the range or breaks."""
    for split, reader in _open_ranges(batches):
        exit_offsets, rows = {}, []
        for offset, next_offset in reversed(reader.candidates()):
            exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
            rows.append((split["file"], offset, next_offset, exit_offsets[offset]))
        yield _to_record_batch(rows, _BOUNDARIES_SCHEMA)


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each range's records sequentially from ``start``, which must be a verified record boundary."""
    for split, reader in _open_ranges(batches):
        offset, rows = split["start"], []
        while offset < split["end"] and (next_offset := reader.successor(offset)):
            rows.append(
                (
                    split["path"],
                    offset,
                    next_offset - offset,
                    *_split_record(reader.record(offset, next_offset)),
                )
            )
            offset = next_offset
        if offset < split["end"]:
            rows.append(
                (split["path"], offset, split["size"] - offset, None, None, None)
            )
        yield _to_record_batch(rows, _RECORDS_SCHEMA)


def _find_reachable_offsets(
    boundaries: DataFrame, files: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``file`` and ``offset`` for each file's start and the exit offsets reachable from it within ``max_hops``.

    Each pointer jumping iteration marks the targets of the offsets already reached, then doubles every pointer's span.
    """
    keys = ["file", "offset"]
    exit_offsets = boundaries.select("file", F.col("exit").alias("offset"))
    nodes = exit_offsets.unionByName(
        files.select("file", F.lit(0).cast("long").alias("offset"))
    ).distinct()
    chain = nodes.join(boundaries, keys, "left").select(
        *keys, "exit", (F.col("offset") == 0).alias("reached")
    )
    for _ in range(max_hops.bit_length()):
        chain = checkpoint_with_cleanup(chain)
        marked = chain.filter("reached").select(
            "file", F.col("exit").alias("offset"), F.lit(True).alias("marked")
        )
        next_hops = chain.select(
            "file", F.col("offset").alias("exit"), F.col("exit").alias("beyond")
        )
        joined = chain.join(marked, keys, "left").join(
            next_hops, ["file", "exit"], "left"
        )
        chain = joined.select(
            *keys,
            F.col("beyond").alias("exit"),
            F.coalesce("marked", "reached").alias("reached"),
        )
    return chain.filter("reached").select(*keys)


def warc_field(name: str) -> Column:
    """Extract a WARC header field from the records returned by ``read_warc``, or null if the field is missing."""
    return F.nullif(
        F.regexp_extract("head", rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def read_warc(spark: SparkSession, path: str, range_bytes: int = 16 << 20) -> DataFrame:
    """Read WARC records from a directory or glob pattern, splitting files into ranges of ``range_bytes``.

    Each row has ``path``, ``offset``, ``length``, ``record_type``, ``record_id``, ``refers_to``, ``url``, the full WARC
    header in ``head``, and the content block as ``http_head`` (null if absent) and binary ``payload``. Corrupt data is
    reported as a row of type ``unreadable``, which spans the rest of the file if the record chain breaks there. Empty
    files produce no rows. A ``.gz`` file must follow the convention of one gzip member per record. Tasks open files
    through PyArrow, so it must support their file system.
    """
    listing = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = checkpoint_with_cleanup(
        listing.select(F.monotonically_increasing_id().alias("file"), "path", "length")
    )
    last_range = F.floor((F.col("length") - 1) / range_bytes)
    max_hops, num_ranges = files.agg(
        F.zeroifnull(F.max(last_range)), F.zeroifnull(F.sum(last_range + 1))
    ).first()
    num_partitions = max(1, min(num_ranges, get_shuffle_partitions(files)))
    ranges = files.select(
        "*", F.explode(F.sequence(F.lit(0), last_range)).alias("range")
    ).select(
        "file",
        "range",
        "path",
        F.col("length").alias("size"),
        F.least((F.col("range") + 1) * range_bytes, "length").alias("end"),
    )

    splits = ranges.withColumn("start", F.col("range") * range_bytes).repartition(
        num_partitions
    )
    boundaries = checkpoint_with_cleanup(
        splits.mapInArrow(
            _find_boundaries, "file long, offset long, successor long, exit long"
        )
    )
    reachable = _find_reachable_offsets(boundaries, files, max_hops).withColumn(
        "range", F.floor(F.col("offset") / range_bytes)
    )
    starts = reachable.groupBy("file", "range").agg(F.min("offset").alias("start"))
    records = checkpoint_with_cleanup(
        ranges.join(starts, ["file", "range"]).repartition(num_partitions)
    ).mapInArrow(
        _read_records,
        "path string, offset long, length long, head binary, http_head binary, payload binary",
    )
    decoded_headers = {
        name: F.make_valid_utf8(F.col(name).cast("string"))
        for name in ("head", "http_head")
    }
    return records.withColumns(decoded_headers).select(
        "path",
        "offset",
        "length",
        F.when(F.isnull("head"), UNREADABLE)
        .otherwise(warc_field("WARC-Type"))
        .alias("record_type"),
        warc_field("WARC-Record-ID").alias("record_id"),
        warc_field("WARC-Refers-To").alias("refers_to"),
        warc_field("WARC-Target-URI").alias("url"),
        "head",
        "http_head",
        "payload",
    )
