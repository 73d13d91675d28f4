"""Write pages to WARC archives (ISO 28500) and hash the stored bytes of their records."""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise, takewhile
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, substring

from reelmart.llm.batches import limit_arrow_batch_size
from reelmart.session import shuffle_partitions
from reelmart.sources.files import Location, ManagedDirectory

_RECORD_SCHEMA = (
    "file string, offset long, length long, sha256 string, record_id string, url string"
)
# The fixed part of a gzip member's header (RFC 1952), and the first line of a plain record.
_GZIP_MEMBER_START = re.compile(
    rb"\x1f\x8b\x08(?=[\x00-\x1f]....[\x00\x02\x04][\x00-\x0d\xff])", re.S
)
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_MARKER_BYTES = 10
_HEADER_FIELD_PATTERNS = (
    rb"(?im)^WARC-Record-ID: *(.*?)\r$",
    rb"(?im)^WARC-Target-URI: *(.*?)\r$",
)
_HEADER_BYTES = 2**11
_READ_BYTES = 2**20
_MEMBER_BYTES = 2**23
# Hadoop would refuse to read a local file that no longer matches its sidecar checksum file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    records_per_file: int = 5_000,
) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files in a new directory.

    Each row, including duplicates, becomes a separately gzipped resource record. Null html is
    written as an empty body, and a null url as ``about:blank``. The directory is published
    atomically.
    """
    spark = pages.sparkSession
    archive = Location(spark, output_dir)
    if archive.exists():
        raise FileExistsError(archive.path)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    limit_arrow_batch_size(spark)
    fields = (col(name).cast("string") for name in ("page_id", "url", "html"))
    members = pages.select(*fields).mapInArrow(
        partial(_compress_records, date), "member binary"
    )
    staging_dir = ManagedDirectory(archive.parent, "_staged")
    # Spark's text writer accepts arbitrary bytes, commits safely and supports any file system. It
    # appends a separator to each row, so use the zero byte that already ends every member.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        staging_dir.path, "none", lineSep="\0"
    )
    for file_idx, name in enumerate(staging_dir.names()):
        (staging_dir / name).move_to(staging_dir / f"{file_idx:06d}.warc.gz")
    staging_dir.move_to(archive)


def hash_records(
    spark: SparkSession, input_dir: str, *, split_bytes: int = 2**26
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under ``input_dir``.

    Each row has the relative ``file`` path, the ``offset``, ``length`` and ``sha256`` of the stored
    bytes, and the ``record_id`` and ``url`` if they can be parsed. Files are split wherever a gzip
    member or an uncompressed record begins, ignoring declared lengths. Corruption therefore never
    aborts the read or propagates, and every byte belongs to exactly one row. Empty files produce
    no rows.

    Spark reads files of up to ``split_bytes``. Larger files are split across tasks, which stream
    their split through PyArrow's file systems: local, HDFS, S3 and Google Cloud Storage.
    """
    root = Location(spark, input_dir).qualified
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(input_dir, "binaryFile", **_NO_CHECKSUM_OPTIONS)
    files = files.withColumn("file", substring("path", len(root) + 2, 2**20))
    length = col("length")
    small_files = files.filter(length <= split_bytes).withColumn(
        "begin", lit(0).cast("long")
    )
    large_file_splits = (
        files.filter(length > split_bytes)
        .withColumn("content", lit(None).cast("binary"))
        .withColumn("begin", explode(sequence(lit(0), length - 1, lit(split_bytes))))
        .repartition(shuffle_partitions(spark), "file", "begin")
    )
    limit_arrow_batch_size(spark)
    splits = small_files.unionByName(large_file_splits).select(
        "file", "path", "begin", "content"
    )
    return splits.mapInArrow(partial(_hash_splits, split_bytes), _RECORD_SCHEMA)


def _compress_records(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each page's record and drop the final byte (the high byte of the ISIZE field)."""
    for batch in batches:
        members = []
        for page in batch.to_pylist():
            record = _build_record(date, **page)
            chunks = (
                record[pos : pos + _MEMBER_BYTES]
                for pos in range(0, len(record), _MEMBER_BYTES)
            )
            members.append(
                b"".join(gzip.compress(chunk, 1, mtime=0) for chunk in chunks)[:-1]
            )
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_record(
    date: str, page_id: str | None, url: str | None, html: str | None
) -> bytes:
    body = (html or "").encode()
    digest = hashlib.sha256(body).hexdigest()
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{target_uri} {page_id} {digest}")
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def _hash_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the records that start in each split, reading past its end to finish the last one."""
    arrow_types = {"string": pa.string(), "long": pa.int64()}
    record_type = pa.struct(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, _RECORD_SCHEMA.split(","))
        ]
    )
    for batch in batches:
        for split, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            name, end = split["file"], split["begin"] + split_bytes
            is_gzip = name.endswith(".gz")
            with _open_file(split["path"], content) as file:
                boundaries = _iter_record_boundaries(
                    file,
                    _GZIP_MEMBER_START if is_gzip else _RECORD_START,
                    split["begin"],
                )
                byte_ranges = takewhile(
                    lambda byte_range: byte_range[0] < end, pairwise(boundaries)
                )
                rows = [
                    (name, a, b - a, *_read_record_metadata(file, a, b, is_gzip))
                    for a, b in byte_ranges
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))


def _open_file(path: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    fs, fs_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return fs.open_input_file(fs_path)


def _iter_record_boundaries(
    file: pa.NativeFile, marker: re.Pattern, start: int
) -> Iterator[int]:
    """Yield boundary offsets from ``start`` onwards: file start, each record start, and EOF."""
    if start == 0:
        yield 0
    for pos in range(max(start, 1), file.size(), _READ_BYTES):
        matches = marker.finditer(file.read_at(_READ_BYTES + _MARKER_BYTES - 1, pos))
        yield from (pos + match.start() for match in matches)
    yield file.size()


def _read_record_metadata(
    file: pa.NativeFile, start: int, end: int, is_gzip: bool
) -> list[str | None]:
    """Return the SHA-256 of a record's stored bytes, plus its record id and target URI."""
    digest = hashlib.sha256()
    for pos in range(start, end, _READ_BYTES):
        digest.update(file.read_at(min(_READ_BYTES, end - pos), pos))
    prefix = file.read_at(min(_HEADER_BYTES, end - start), start)
    if is_gzip:
        with suppress(zlib.error):
            prefix = zlib.decompressobj(wbits=31).decompress(prefix, _HEADER_BYTES)
    header = prefix.partition(b"\n\r\n")[0]
    matches = (re.search(pattern, header) for pattern in _HEADER_FIELD_PATTERNS)
    return [
        digest.hexdigest(),
        *(match and match[1].decode(errors="replace") for match in matches),
    ]
