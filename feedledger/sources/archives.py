"""Write zipped CSV downloads to a landing folder, read them back and extract their records.

An archives DataFrame has `archive_id`, `posted_at`, `http_status` and `content`. In a landing
folder the file name encodes the first three, as in `20240115/2024-01-15T220005.25_17_200.zip`.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import warnings
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedledger.functions import clock
from feedledger.plans.joins import estimate_size_bytes
from feedledger.sources.files import Folder, TaskFolder
from feedledger.sources.tables import file_stream

FIRST_HTTP_ERROR = 400

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME = r"/(\d{4}-\d\d-\d\dT\d{6}(?:\.\d+)?)_(-?\d+)_(-?\d+|none)\.zip\z"
# Spark does not list empty files, and a download without a body must still be reported.
_NO_BODY = b"no body"

_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "posted_at": pa.timestamp("us"),
        "problem": pa.string(),
        "entry_index": pa.int32(),
        "entry_name": pa.string(),
        "header": pa.list_(pa.string()),
        "first_index": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)
_CHUNK_CHARS = 1024 * 1024
_MAX_BUFFERED_CHUNKS = 8
_ENCRYPTED_FLAG = 0x1
_SUPPORTED_COMPRESSION_METHODS = (
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
)
_MIN_ZIPPED_BYTES_PER_TASK = 128 * 1024
_MAX_INT = 2**31 - 1
# Errors raised when an in-memory ZIP is corrupt, truncated, encrypted or incorrectly encoded.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    csv.Error,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def write_files(
    archives: DataFrame, folder: str, day: Column, restamp: bool = True
) -> DataFrame:
    """Write each non-null `content` to the subfolder `day` and return the other columns.

    Writes are lazy: they happen when the result is evaluated. Existing files are skipped. If
    `restamp` is false, the timestamp in the file name is ignored when checking for existing files.
    """
    target = Folder(archives.sparkSession, folder)
    target.make()
    url = target.url
    output_schema = archives.drop("content").schema
    master = archives.sparkSession.sparkContext.master
    if url.startswith("file:") and not master.startswith("local"):
        warnings.warn(f"every executor must have {url} on a shared mount", stacklevel=2)

    def get_dedup_key(name: str) -> str:
        return name if restamp else name.partition("_")[2]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        destination, existing_keys = TaskFolder(url), {}
        for batch in batches:
            files = batch.filter(batch["content"].is_valid())
            for (subfolder, name), content in zip(
                files["place"].to_pylist(), files["content"]
            ):
                if subfolder not in existing_keys:
                    existing_keys[subfolder] = set(
                        map(get_dedup_key, destination.children(subfolder))
                    )
                if get_dedup_key(name) not in existing_keys[subfolder]:
                    destination.put(f"{subfolder}/{name}", content.as_py())
            yield batch.select(output_schema.names)

    file_name = F.format_string(
        "%s_%d_%s.zip",
        F.translate(F.col("posted_at").cast("string"), " :", "T"),
        "archive_id",
        F.coalesce(F.col("http_status").cast("string"), F.lit("none")),
    )
    return archives.withColumn("place", F.array(day, file_name)).mapInArrow(
        write_batches, output_schema
    )


def land_archives(archives: DataFrame, folder: str) -> None:
    """Write downloads, including failed ones, to a landing folder with one subfolder per day."""
    body = F.when(F.length("content") > 0, F.col("content")).otherwise(F.lit(_NO_BODY))
    files = archives.select(
        "archive_id", "posted_at", "http_status", body.alias("content")
    )
    day = F.translate(F.col("posted_at").cast("date").cast("string"), "-", "")
    write_files(files, folder, day).write.format("noop").mode("append").save()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in a landing folder recursively.

    Filters on columns other than `content` are evaluated from the file name, without opening it.
    """
    return _files_to_archives(
        spark.read.format("binaryFile").load(str(folder), recursiveFileLookup=True)
    )


def stream_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream archives from a landing folder as they arrive."""
    reader = file_stream(spark).format("binaryFile").schema(_FILE_SCHEMA)
    return _files_to_archives(reader.load(str(folder), recursiveFileLookup=True))


def _files_to_archives(files: DataFrame) -> DataFrame:
    """Parse archive metadata from file names.

    A file whose name does not match is treated as a successful download at its modification time.
    """
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    timestamp, raw_id, status = (
        F.regexp_extract(path, _FILE_NAME, group) for group in (1, 2, 3)
    )
    posted_at = F.regexp_replace(timestamp, r"T(\d\d)(\d\d)", " $1:$2:").try_cast(
        "timestamp_ntz"
    )
    return files.select(
        F.coalesce(raw_id.try_cast("bigint"), F.xxhash64(path, modified_at)).alias(
            "archive_id"
        ),
        F.coalesce(posted_at, clock.instant_to_utc(modified_at)).alias("posted_at"),
        F.when(status == "", 200)
        .otherwise(status.try_cast("int"))
        .alias("http_status"),
        "content",
    )


def scan_archives(archives: DataFrame) -> DataFrame:
    """Return one row per CSV record, with its `header`, `cells` and `RECORD_ORDER` columns.

    An archive without records yields one row with a null `record_index`; if it is unreadable,
    `problem` holds the reason. ZIP files are not splittable, so a single task decompresses each one
    in bounded chunks. The chunks are then repartitioned so a huge archive does not skew later stages.
    """
    status = F.col("http_status")
    download_error = (
        F.when(status >= FIRST_HTTP_ERROR, F.format_string("HTTP status %d", status))
        .when(status.isNull() | F.isnull("content"), "no response")
        .alias("problem")
    )
    return (
        _coalesce_small_files(archives)
        .select("archive_id", "posted_at", download_error, "content")
        .mapInArrow(_scan, from_arrow_schema(_CHUNK_SCHEMA, prefer_timestamp_ntz=True))
        .repartition("archive_id", "entry_index", "first_index")
        .select("*", F.posexplode_outer("records").alias("offset", "cells"))
        .withColumn("record_index", F.col("first_index") + F.col("offset"))
        .drop("first_index", "records", "offset")
    )


def _coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce by size, since Spark gives a task at most a few dozen files, however small."""
    return files.coalesce(
        min(estimate_size_bytes(files) // _MIN_ZIPPED_BYTES_PER_TASK + 1, _MAX_INT)
    )


def csv_records(scanned_df: DataFrame) -> DataFrame:
    """Return the scanned CSV records, each padded with nulls to the length of its header."""
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.size("header") - F.size("cells")
    )
    records = scanned_df.where(F.isnotnull("record_index")).drop("problem")
    return records.withColumn("cells", F.concat("cells", padding))


def unreadable_archives(scanned_df: DataFrame) -> DataFrame:
    """Return the scanned archives that could not be read, with the reason in `problem`."""
    return scanned_df.where(F.isnotnull("problem")).select(
        "archive_id", "posted_at", "problem"
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_MAX_INT)
    for batch in batches:
        archives = zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        )
        chunks = (
            {**archive, **chunk}
            for archive, content in archives
            for chunk in (
                [{}] if archive["problem"] else _read_archive_chunks(content.as_py())
            )
        )
        for chunk_batch, _ in _batch_by_size(
            chunks, lambda chunk: chunk.get("n_chars", 0)
        ):
            yield pa.RecordBatch.from_pylist(chunk_batch, _CHUNK_SCHEMA)


def _read_archive_chunks(content: bytes) -> Iterator[dict]:
    """Yield an archive's records in bounded chunks, or one chunk without records if it has none.

    A corrupt archive must not yield any records, so chunks are buffered until it has been fully
    read. Only an archive too large to buffer is validated in a separate pass.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        chunks = _read_csv_chunks(archive)
        buffer = list(islice(chunks, _MAX_BUFFERED_CHUNKS))
        for entry in archive.infolist():
            should_verify = (
                len(buffer) == _MAX_BUFFERED_CHUNKS
                if _is_csv(entry)
                else _is_supported_entry(entry)
            )
            if should_verify:
                _verify_entry(archive, entry)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
        return
    yield from buffer or [{}]
    yield from chunks


def _is_supported_entry(entry: zipfile.ZipInfo) -> bool:
    """Return whether the entry is unencrypted and uses a supported compression method.

    Non-CSV entries are unused, so an unsupported one does not make the archive corrupt.
    """
    return (
        not entry.flag_bits & _ENCRYPTED_FLAG
        and entry.compress_type in _SUPPORTED_COMPRESSION_METHODS
    )


def _verify_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with _open_entry(archive, entry) as stream:
        while stream.read(_CHUNK_CHARS):
            pass


def _read_csv_chunks(archive: zipfile.ZipFile) -> Iterator[dict]:
    for index, entry in enumerate(filter(_is_csv, archive.infolist())):
        with _open_entry(archive, entry) as stream:
            rows = filter(None, csv.reader(stream))
            header, first_index = next(rows, None), 0
            for records, n_chars in _batch_by_size(
                rows, lambda cells: len(",".join(cells)) + 1
            ):
                yield {
                    "entry_index": index,
                    "entry_name": entry.filename,
                    "header": header,
                    "first_index": first_index,
                    "records": records,
                    "n_chars": n_chars,
                }
                first_index += len(records)


def _batch_by_size(
    items: Iterable, get_size: Callable[..., int]
) -> Iterator[tuple[list, int]]:
    """Yield batches of consecutive items with their total size, flushing at `_CHUNK_CHARS`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += get_size(item)
        if size >= _CHUNK_CHARS:
            yield batch, size
            batch, size = [], 0
    if batch:
        yield batch, size


def _is_csv(entry: zipfile.ZipInfo) -> bool:
    return entry.filename.lower().endswith(".csv")


def _open_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> io.IOBase:
    stream = archive.open(entry)
    return (
        io.TextIOWrapper(stream, "utf-8-sig", newline="") if _is_csv(entry) else stream
    )
