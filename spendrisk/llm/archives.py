"""Convert a crawl from legacy ARC files to WARC with payload deduplication, and read WARC files.

The first pass indexes every record's digest. Revisit records are identified from the index alone
and written from it to separate files. The second pass rewrites the remaining records and needs
only one bit per record to skip revisits, so payloads are never shuffled.
All file I/O goes through Spark, so any file system it can access is supported. Each task holds one
compressed file in memory at a time; ARC files are 100 MB by convention.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spendrisk.llm.archive_formats import (
    DAMAGED,
    Capture,
    digest,
    read_arc,
    read_warc,
    split_http,
    build_warc_record,
)
from spendrisk.llm.graph import skew_join
from spendrisk.runtime import stage
from spendrisk.scaling.joins import Lookup
from spendrisk.scaling.limits import MAX_BROADCAST_BYTES

_CAPTURE_FIELDS = (
    "offset",
    "record_type",
    "url",
    "ip_address",
    "date",
    "media_type",
    "is_truncated",
)
_INDEX_SCHEMA = """path string, number bigint, record_id string, offset bigint, record_type string, url string,
    ip_address string, date string, media_type string, is_truncated boolean,
    http_headers string, payload_bytes bigint, payload_digest string"""
_RECORD_SCHEMA = """record_type string, record_id string, url string, date string, refers_to string,
    http_headers string, payload_bytes bigint, payload_digest string, is_intact boolean, payload binary"""

_BATCH_BYTES = 4 * 2**20
_GZIP_LEVEL = 4
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def convert_arc_files(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 0,
    order_by: Sequence[Column | str] = ("date", "path", "offset"),
) -> DataFrame:
    """Convert the ARC files under ``arc_dir`` to ``.warc.gz`` files in the new directory ``warc_dir``.

    Non-truncated responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first by ``order_by`` remains a response and the rest become revisit records
    that refer to it. Ties are broken by the smallest record ID. Empty and very large payloads get
    no special handling, and an input with no files produces no records.

    Return the input index, which also lists the corrupt regions that were skipped.
    The ``_SUCCESS`` marker is created only by the final write.
    """
    files = _files(spark, arc_dir, "arc")
    index = stage(flat_map(files, _iter_index_entries, _INDEX_SCHEMA), "arc-index")
    revisits = stage(_find_revisits(index, min_revisit_bytes, order_by), "revisits")
    bitmaps = Lookup(stage(_build_revisit_bitmaps(revisits), "revisit-marks"), "path")
    member_dfs = [
        _to_gzip_members(batch, _iter_full_records)
        for batch in _batch_files_with_bitmaps(files, bitmaps)
    ]
    if bitmaps.row_count > 0:
        member_dfs.append(_to_gzip_members(revisits, _iter_revisit_records))
    _write_members(member_dfs, warc_dir, "warc.gz")
    return index


def read_warc_files(
    spark: SparkSession, warc_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read WARC files into a DataFrame with one row per record.

    Sizes and digests are computed from the bytes read, and ``is_intact`` verifies the block digest.
    Revisit records have no payload; see ``resolve_revisits``. A malformed file fails the read.
    """

    def parse_records(files: Iterable[dict]) -> Iterator[tuple]:
        for file in files:
            for fields, block in read_warc(file["content"]):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = split_http(block) if is_http else (b"", block)
                field_names = (
                    "warc-type",
                    "warc-record-id",
                    "warc-target-uri",
                    "warc-date",
                    "warc-refers-to",
                )
                expected_digest = fields.get("warc-block-digest", "")
                is_intact = (
                    expected_digest == f"sha1:{digest(block)}"
                    if expected_digest.startswith("sha1:")
                    else None
                )
                metadata = (
                    headers.decode("latin-1"),
                    len(payload),
                    digest(payload),
                    is_intact,
                )
                yield *map(fields.get, field_names), *metadata, (
                    payload if with_payloads else None
                )

    records = flat_map(_files(spark, warc_dir, "warc"), parse_records, _RECORD_SCHEMA)
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the full record each revisit refers to; null for non-revisits or if unmatched."""
    records = stage(records, "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        records.where(is_revisit).select(col("refers_to").alias("record_id")).distinct()
    )
    originals = records.join(referenced_ids, "record_id", "semi").select(
        col("record_id").alias("refers_to"), struct(*records.columns).alias("original")
    )
    resolved = skew_join(records.where(is_revisit), originals, "refers_to", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def flat_map(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` and emit the results in Arrow batches of a few megabytes."""
    arrow_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in func(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            buffer.append(result)
            buffer_size += sum(
                len(value) for value in result if isinstance(value, (bytes, str))
            )
            if buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(map_batches, schema)


def write_gzip_members(
    df: DataFrame,
    serialize: Callable[[Iterable[dict]], Iterable[bytes]],
    path: str,
    extension: str,
) -> None:
    """Write one file per partition, with each serialized record in its own gzip member so readers can seek to it."""
    _write_members([_to_gzip_members(df, serialize)], path, extension)


def _to_gzip_members(
    df: DataFrame, serialize: Callable[[Iterable[dict]], Iterable[bytes]]
) -> DataFrame:
    """Compress each serialized record into a gzip member and strip its last byte.

    The text writer provides Spark's commit protocol but appends a line separator to every row. A
    member's last byte is the most significant byte of its uncompressed size, which is zero below
    16 MiB, so a NUL separator restores it. Larger members get an empty member appended.
    """

    def compress_records(rows: Iterable[dict]) -> Iterator[tuple[bytes]]:
        for record in serialize(rows):
            member = zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT)
            if member[-1] != 0:
                member += zlib.compress(b"", _GZIP_LEVEL, _GZIP_FORMAT)
            yield (member[:-1],)

    return flat_map(df, compress_records, "member binary").select(
        col("member").cast("string")
    )


def _write_members(member_dfs: Sequence[DataFrame], path: str, extension: str) -> None:
    """Write the DataFrames sequentially to a new directory."""
    for df in member_dfs:
        options = {
            "maxRecordsPerFile": 0,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": df is member_dfs[-1],
        }
        writer = df.write.mode("error" if df is member_dfs[0] else "append").options(
            **options
        )
        writer.text(path, compression="none", lineSep="\0")
    _set_extension(member_dfs[0].sparkSession, path, extension)


def _set_extension(spark: SparkSession, path: str, extension: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    directory = hadoop_path(path)
    fs = directory.getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in (status.getPath() for status in fs.listStatus(directory)):
        stem, _, old_extension = part_file.getName().rpartition(".")
        if old_extension == "txt" and not fs.rename(
            part_file, hadoop_path(directory, f"{stem}.{extension}")
        ):
            raise OSError(
                f"Could not give {part_file.toString()} the extension {extension}."
            )


def _files(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    glob_pattern = f"*.{{{extension},{extension}.gz}}"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    # Spark pushes filters on the metadata column down to the file listing, so only matching files are opened.
    return reader.load(directory).select(
        col("_metadata.file_path").alias("path"), "content"
    )


def _iter_index_entries(files: Iterable[dict]) -> Iterator[tuple]:
    for file in files:
        for record_number, capture in enumerate(
            read_arc(file["path"], file["content"])
        ):
            header = (getattr(capture, name) for name in _CAPTURE_FIELDS)
            metadata = (
                capture.http_headers.decode("latin-1"),
                len(capture.payload),
                digest(capture.payload),
            )
            yield capture.file, record_number, capture.record_id, *header, *metadata


def _find_revisits(
    index: DataFrame, min_bytes: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the duplicate index entries to write as revisit records, each joined to its ``original``."""
    is_complete_response = (col("record_type") == "response") & ~col("is_truncated")
    responses = index.where(is_complete_response & (col("payload_bytes") >= min_bytes))
    dedup_keys = ["payload_digest", "payload_bytes"]
    original = struct("record_id", "url", "date", "payload_digest").alias("original")
    first = F.min(struct(struct(*order_by), original))
    originals = responses.groupBy(*dedup_keys).agg(
        first["original"].alias("original"), count("*").alias("records")
    )
    with_original = skew_join(
        responses, originals.where(col("records") > 1).drop("records"), dedup_keys
    )
    return with_original.where(col("record_id") != col("original.record_id"))


def _build_revisit_bitmaps(revisits: DataFrame) -> DataFrame:
    """Build a sparse bitmap of revisit record numbers per file with revisits, mapping n // 64 to a 64-bit word."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("number") % 64).cast("int")
    )
    words = revisits.groupBy("path", shiftright("number", 6).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return words.groupBy("path").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("marks")
    )


def _batch_files_with_bitmaps(files: DataFrame, bitmaps: Lookup) -> list[DataFrame]:
    """Join files to their revisit bitmaps, in batches small enough to broadcast each batch's bitmaps.

    Each batch targets half the broadcast limit and is then measured. Its files are shuffled only
    if its bitmaps still exceed the limit or broadcasting is disabled.
    """
    broadcast_limit = MAX_BROADCAST_BYTES.of(files.sparkSession)
    if bitmaps.fits_broadcast or broadcast_limit <= 0:
        return [bitmaps.join(files)]
    num_batches = min(
        math.ceil(2 * bitmaps.byte_count / broadcast_limit), bitmaps.row_count
    )
    batch_filters = (
        pmod(xxhash64("path"), lit(num_batches)) == batch_id
        for batch_id in range(num_batches)
    )
    return [
        Lookup(bitmaps.table.where(in_batch), "path").join(files.where(in_batch))
        for in_batch in batch_filters
    ]


def _iter_full_records(files: Iterable[dict]) -> Iterator[bytes]:
    for file in files:
        bitmap = dict(file["marks"] or ())
        for record_number, capture in enumerate(
            read_arc(file["path"], file["content"])
        ):
            word_index, bit_index = divmod(record_number, 64)
            if (
                capture.record_type != DAMAGED
                and not bitmap.get(word_index, 0) >> bit_index & 1
            ):
                yield build_warc_record(capture)


def _iter_revisit_records(revisits: Iterable[dict]) -> Iterator[bytes]:
    for entry in revisits:
        header = {name: entry[name] for name in _CAPTURE_FIELDS}
        capture = Capture(
            entry["path"],
            **header,
            http_headers=entry["http_headers"].encode("latin-1"),
        )
        yield build_warc_record(capture, entry["original"])
