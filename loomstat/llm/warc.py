"""Write, index and read WARC archives (ISO 28500) in which each record is a separate gzip member.

An archive is a folder of ``.warc.gz`` files with an index that lists each record's ``file``, zero-based ``record_no``,
and the ``offset``, ``length`` and ``sha256`` of its compressed bytes. The index lets any number of tasks read one file
in parallel. Tasks access the folder through PyArrow, so it can be on local disk, HDFS or an object store.
"""

import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    substring_index,
    url_encode,
)

from loomstat.errors import InputError
from loomstat.functions.columns import column
from loomstat.functions.text import empty_if_null
from loomstat.llm.ragged import lengths_to_offsets
from loomstat.parallel import spread
from loomstat.sources.storage import glob
from loomstat.workspace import materialize

INDEX_SCHEMA = (
    "file string, record_no bigint, offset bigint, length bigint, sha256 string"
)

_GZIP = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 16 << 10
_RECORDS_PER_BATCH = 1024
_HEADER = (
    "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
    "Content-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
)
_RECORD_END = b"\r\n\r\n"


def resolve_archive_path(folder: str, file: str) -> tuple[fs.FileSystem, str]:
    """Return the archive's filesystem and the path of ``file`` on it."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem, f"{root}/{file}"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    level: int = 3,
) -> DataFrame:
    """Write each page as a resource record to a new folder, and return the index with the ids in a ``page`` column.

    Null bodies are written as empty, null URLs as 'about:blank', and line breaks in URLs are percent-encoded. Duplicate
    rows produce duplicate records. Each file is renamed to its final, content-addressed name only once complete, so a
    failed or re-executed task never changes a file that the index references.
    """
    if glob(pages.sparkSession, folder):
        raise InputError(f"{folder} already exists")
    page_id = column(id_col).cast("string")
    body = empty_if_null(body_col).cast("binary")
    url = regexp_replace(
        coalesce(column(url_col), lit("about:blank")), r"\r\n?|\n", "%0A"
    )
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    header = format_string(
        _HEADER, url_encode(empty_if_null(page_id)), date, url, F.length(body)
    )
    records = pages.select(
        page_id.alias("page"),
        concat(header.cast("binary"), body, lit(_RECORD_END)).alias("record"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, temp_path = resolve_archive_path(folder, f"_{uuid.uuid4().hex}")
        filesystem.create_dir(temp_path.rpartition("/")[0])
        ids, lengths, digests = [], [], []
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for batch in itertools.chain([first_batch], batches):
                ids += batch["page"].to_pylist()
                for record in batch["record"]:
                    member = zlib.compress(record.as_buffer(), level, _GZIP)
                    lengths.append(stream.write(member))
                    digests.append(hashlib.sha256(member).hexdigest())
        content_hash = hashlib.sha256("".join(digests).encode()).hexdigest()[:12]
        name = f"part-{TaskContext.get().partitionId():06d}-{content_hash}.warc.gz"
        filesystem.move(temp_path, resolve_archive_path(folder, name)[1])
        yield _build_index_batch(name, 0, 0, lengths, digests).append_column(
            "page", pa.array(ids, pa.string())
        )

    return materialize(
        records.mapInArrow(write_partition, f"{INDEX_SCHEMA}, page string")
    )


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index of an existing archive, streaming each file once. Truncated or corrupt files raise an error."""

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            filesystem, path = resolve_archive_path(folder, name)
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                members, record_no, offset = _scan_gzip_members(stream, name), 0, 0
                while chunk := list(itertools.islice(members, _RECORDS_PER_BATCH)):
                    lengths, digests = zip(*chunk)
                    yield _build_index_batch(name, record_no, offset, lengths, digests)
                    record_no, offset = record_no + len(chunk), offset + sum(lengths)

    return spread(list_files(spark, folder), "file").mapInArrow(
        index_files, INDEX_SCHEMA
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file`` name and ``size`` of each archive file; the result is empty if the folder does not exist."""
    if not glob(spark, folder):
        return spark.range(0).selectExpr("string(id) AS file", "id AS size")
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return files.select(
        substring_index("path", "/", -1).alias("file"), col("length").alias("size")
    )


def read_record_bytes(folder: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes in each index entry's range: partial if the file is truncated, empty if it is missing."""
    ranges = zip(*(entries[name].to_pylist() for name in ("file", "offset", "length")))
    for name, file_ranges in itertools.groupby(ranges, lambda entry: entry[0]):
        filesystem, path = resolve_archive_path(folder, name)
        if (size := filesystem.get_file_info(path).size) is None:
            yield from (b"" for _ in file_ranges)
            continue
        with filesystem.open_input_file(path) as stream:
            buffer, buffer_start = b"", 0
            for _, offset, length in file_ranges:
                if offset < buffer_start or min(
                    offset + length, size
                ) > buffer_start + len(buffer):
                    buffer, buffer_start = (
                        stream.read_at(max(length, _BUFFER_BYTES), min(offset, size)),
                        offset,
                    )
                yield buffer[offset - buffer_start : offset - buffer_start + length]


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read each index entry's ``file``, ``record_no``, ``headers`` and ``body``; the last two are null if corrupt."""
    header_type = pa.map_(pa.string(), pa.string())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RECORDS_PER_BATCH)
        ):
            headers, bodies = zip(
                *map(_parse_record, read_record_bytes(folder, entries))
            )
            parsed = {
                "headers": pa.array(headers, header_type),
                "body": pa.array(bodies, pa.binary()),
            }
            yield pa.record_batch(
                {"file": entries["file"], "record_no": entries["record_no"], **parsed}
            )

    entries = index.select("file", "record_no", "offset", "length")
    return entries.mapInArrow(
        read_partition,
        "file string, record_no bigint, headers map<string, string>, body binary",
    )


def _build_index_batch(
    name: str,
    record_no: int,
    offset: int,
    lengths: Sequence[int],
    digests: Sequence[str],
) -> pa.RecordBatch:
    lengths = np.array(lengths, np.int64)
    return pa.record_batch(
        {
            "file": pa.repeat(name, len(lengths)),
            "record_no": record_no + np.arange(len(lengths)),
            "offset": offset + lengths_to_offsets(lengths)[:-1],
            "length": lengths,
            "sha256": pa.array(digests, pa.string()),
        }
    )


def _scan_gzip_members(stream: pa.NativeFile, name: str) -> Iterator[tuple[int, str]]:
    """Yield the compressed length and SHA-256 digest of each gzip member in a stream."""
    pending = b""
    while pending := pending or stream.read(_INFLATE_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        digest = hashlib.sha256()
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_INFLATE_BYTES)):
                raise InputError(f"{name} ends inside a record")
            decompressor.decompress(chunk)
            pending = decompressor.unused_data
            digest.update(chunk[: len(chunk) - len(pending)])
            length += len(chunk) - len(pending)
        yield length, digest.hexdigest()


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes] | tuple[None, None]:
    try:
        record = zlib.decompress(member, _GZIP)
    except zlib.error:
        return None, None
    header, _, body = record.partition(_RECORD_END)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name: value.strip() for name, _, value in fields}, body.removesuffix(
        _RECORD_END
    )
