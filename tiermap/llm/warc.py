"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles, with payload deduplication.

    <folder>/bundles/*.warc.zst    records, grouped into independent frames, and a seek table (see `seekable`)
    <folder>/index/                Parquet: each record's id, bundle, frame, and offset and length within the frame

Tasks read and write bundles directly, so the folder must be on a file system that is shared by all executors and
supported by PyArrow. Each task attempt uses new file names, and only the attempt that Spark commits is indexed.
Readers locate bundles through the index, so they never see orphaned files from a lost executor.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiermap.llm.frames import text_or_empty, unique_column_name, left_join_lookup
from tiermap.llm.seekable import SeekableReader, SeekableWriter
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.scratch import materialize_scratch_table

_BLANK_LINE = b"\r\n\r\n"
_LENGTH_FIELD = b"\r\nContent-Length:"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PARTS = pa.schema({"head": pa.string(), "payload": pa.binary()})


@dataclass(frozen=True)
class BundleSizeLimits:
    """Rollover thresholds for frames (uncompressed bytes) and bundles (compressed bytes). Records are never split."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 256 << 20
    level: int = 3


def _record_id(page_id: Column, url: Column, digest: Column) -> Column:
    """Derive a deterministic version 8 UUID from the page, so that any task can compute any record's id."""
    hex_hash = F.sha2(F.to_json(F.array(page_id.cast("string"), url, digest)), 256)
    return F.regexp_replace(
        hex_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _with_refers_to(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of the record storing a revisit's payload. Groups by digest rather than full payload."""
    candidates = pages.where(F.length("payload") >= min_revisit_bytes)
    first_page = F.expr("min(struct(page_id IS NULL, page_id, url)) AS first")
    groups = candidates.groupBy("digest").agg(first_page, F.count("*").alias("pages"))
    originals = groups.where("pages > 1").select(
        F.col("digest").alias("key"),
        "first.page_id",
        _record_id(F.col("first.page_id"), F.col("first.url"), F.col("digest")).alias(
            "record_id"
        ),
    )
    joined = left_join_lookup(
        pages,
        F.col("digest"),
        materialize_scratch_table(originals, "originals"),
        "original",
    )
    return joined.withColumn(
        "refers_to",
        F.expr("if(page_id <=> original.page_id, NULL, original.record_id)"),
    )


def _build_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Serialize each page to a binary WARC `record` with its `record_id`."""
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    with_refs = _with_refers_to(
        payloads.withColumn("digest", F.sha2("payload", 256)), min_revisit_bytes
    )

    is_revisit = F.col("refers_to").isNotNull()
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.expr(
            r"coalesce(replace(replace(url, '\r', '%0D'), '\n', '%0A'), 'about:blank')"
        ),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block").cast("string"),
    }
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()),
    )
    block = F.concat(
        http_header.cast("binary"), F.when(is_revisit, b"").otherwise(F.col("payload"))
    )
    record = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), "block", F.lit(_BLANK_LINE)
    )
    with_ids = with_refs.withColumn(
        "record_id", _record_id(F.col("page_id"), F.col("url"), F.col("digest"))
    )
    return with_ids.withColumn("block", block).select(
        "record_id", record.alias("record")
    )


def _bundle_uri(spark: SparkSession, folder: str) -> str:
    return quote(FileSystem(spark, folder).qualify(f"{folder}/bundles"), safe=":/@")


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(*batch.slice(start, chunk_size).to_pydict().values())


def _group_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple[str, int, bytes]]]:
    """Group records into frames and add each record's byte offset within its frame."""
    frame, size = [], 0
    for record_id, record in records:
        frame.append((record_id, size, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    batches: Iterable[pa.RecordBatch], uri: str, packing: BundleSizeLimits
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to bundles, one frame at a time, and yield their index entries."""
    fs, bundle_dir = pyarrow.fs.FileSystem.from_uri(uri)
    frames = _group_into_frames(_rows(batches), packing.frame_bytes)
    frame = next(frames, None)
    while frame:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as output:
            writer = SeekableWriter(output, packing.level)
            while frame and writer.size <= packing.bundle_bytes:
                frame_index = writer.add_frame(
                    b"".join(record for _, _, record in frame)
                )
                entries = [
                    (record_id, bundle, frame_index, offset, len(record))
                    for record_id, offset, record in frame
                ]
                yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)
                frame = next(frames, None)
            writer.finish()


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    packing: BundleSizeLimits = BundleSizeLimits(),
) -> None:
    """Write one WARC record per row of `page_id` (integer), `url` and `html` to a folder with no existing archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the pages with the smallest id (nulls last) become response records, and the rest become revisit
    records that refer to one of them. Exact duplicate rows are all written and share a record id. Line breaks in URLs
    are percent-encoded, and a null URL becomes about:blank. Records are dated `fetched_at`, which defaults to now.
    """
    spark = pages.sparkSession
    FileSystem(spark, folder).ensure_folder(f"{folder}/bundles")
    uri = _bundle_uri(spark, folder)
    records = _build_records(pages, fetched_at or datetime.now(UTC), min_revisit_bytes)
    index = records.mapInArrow(
        lambda batches: _write_bundles(batches, uri, packing),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index mapping each `record_id` to its `bundle`, `frame`, and `offset` and `length` within the frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        escape_glob(f"{folder}/index")
    )


def _split_records(content: bytes) -> pa.RecordBatch:
    """Parse concatenated records into their WARC headers and HTTP payloads."""
    headers, payloads, start = [], [], 0
    while start < len(content):
        header = content[start : content.index(_BLANK_LINE, start)]
        block_start = start + len(header) + len(_BLANK_LINE)
        block_end = block_start + int(header.partition(_LENGTH_FIELD)[2].split()[0])
        headers.append(header.decode(errors="replace"))
        payloads.append(content[block_start:block_end].partition(_BLANK_LINE)[2])
        start = block_end + len(_BLANK_LINE)
    return pa.record_batch([headers, payloads], schema=_PARTS)


def _with_header_columns(raw_records: DataFrame) -> DataFrame:
    """Parse each record's WARC header fields into columns."""
    return raw_records.selectExpr(
        r"str_to_map(head, '\r\n', ': ') AS fields", "payload"
    ).selectExpr(
        "fields['WARC-Record-ID'] AS record_id",
        "fields['WARC-Type'] AS record_type",
        "bigint(fields['WARC-Page-ID']) AS page_id",
        "fields['WARC-Target-URI'] AS url",
        "timestamp(fields['WARC-Date']) AS fetched_at",
        "fields['WARC-Refers-To'] AS refers_to",
        "substring_index(fields['WARC-Payload-Digest'], ':', -1) AS stated_digest",
        "payload",
    )


def read_archive(
    spark: SparkSession, folder: str, split_frames: int = 512
) -> DataFrame:
    """Read all records from an archive's bundles. A corrupt bundle fails the job.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `fetched_at`, `refers_to`, `stated_digest` and
    `payload`, which is empty for a revisit. Bundles are read in splits of at most `split_frames` frames, with as many
    tasks as splits, so the work recomputed after an executor loss does not grow with the archive size.
    """
    uri = _bundle_uri(spark, folder)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundle_dir = pyarrow.fs.FileSystem.from_uri(uri)
        for bundle, start_frame in _rows(batches):
            with fs.open_input_file(f"{bundle_dir}/{bundle}") as source:
                reader = SeekableReader(source)
                for frame_index in range(
                    start_frame, min(start_frame + split_frames, reader.frames)
                ):
                    yield _split_records(reader.read_frame(frame_index))

    is_split_start = (F.col("offset") == 0) & (F.col("frame") % split_frames == 0)
    splits = read_index(spark, folder).where(is_split_start).select("bundle", "frame")
    repartitioned = splits.repartitionByRange(max(splits.count(), 1), "bundle", "frame")
    return _with_header_columns(
        repartitioned.mapInArrow(read_splits, from_arrow_schema(_PARTS))
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by `record_id`, with the same schema as `read_archive`. Reads only the needed frames, once each."""
    uri = _bundle_uri(record_ids.sparkSession, folder)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundle_dir = pyarrow.fs.FileSystem.from_uri(uri)
        for bundle, bundle_entries in groupby(_rows(batches), itemgetter(0)):
            with fs.open_input_file(f"{bundle_dir}/{bundle}") as source:
                reader = SeekableReader(source)
                for frame_index, entries in groupby(bundle_entries, itemgetter(1)):
                    frame = reader.read_frame(frame_index)
                    yield _split_records(
                        b"".join(
                            frame[offset : offset + length]
                            for *_, offset, length in entries
                        )
                    )

    locations = read_index(record_ids.sparkSession, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    ordered = (
        locations.drop("record_id")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    return _with_header_columns(
        ordered.mapInArrow(read_records, from_arrow_schema(_PARTS))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its original record, and add that record's page id as `original_page_id`.

    `records` is scanned multiple times. Revisits whose original is not in `records` are left unchanged.
    """
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup = materialize_scratch_table(
        originals.select(F.col("record_id").alias("key"), "page_id", *columns),
        "revisited",
    )
    lookup_col = unique_column_name(records, "_original")
    resolved_cols = {
        name: F.coalesce(F.col(lookup_col)[name], name) for name in columns
    }
    joined = left_join_lookup(
        records, F.coalesce("refers_to", "record_id"), lookup, lookup_col
    )
    original_page_id = F.when(
        F.col("refers_to").isNotNull(), F.col(lookup_col)["page_id"]
    )
    return joined.withColumns(
        resolved_cols | {"original_page_id": original_page_id}
    ).drop(lookup_col)
