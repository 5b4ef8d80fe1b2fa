"""Parse external CSV files, where each file has its own header and records may have too few or too many fields.

Spark's CSV reader applies one schema to all files by position. This module instead splits files into untyped
records: `file_path`, the file's `header`, the raw `record` and its `fields`. A header-only file
produces one row with a null record, so its columns can still be inspected.

As in Python's csv module, a quote opens a quoted field only at the start of a field, and is literal anywhere else.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tiermap.operators.joins import join_skewed
from tiermap.operators.ranking import POSITION_MASK
from tiermap.session import shuffle_partitions
from tiermap.sources.scratch import materialize_scratch_table

# Files above this size are read in parallel blocks instead of as one value. Both methods produce the same records.
WHOLE_FILE_BYTES = 32 << 20

# Records from a `file_text` value above this size are repartitioned so that multiple tasks parse them.
ONE_TASK_BYTES = 8 << 20

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
_RECORD = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\n|\z)"
_QUOTED_FIELD_CONTENT = r'\A"((?:[^"]++|"")*+)"?'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'

# Per-line state: the line its record starts on (null if in an earlier block), and whether it ends inside quotes.
_QUOTE_STATES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "is_open": pa.bool_()}))
_BLOCK_ORIGIN_SCHEMA = (
    "file_path string, block bigint, origin_block bigint, origin_line bigint"
)


def _extract_records(text_col: str) -> Column:
    """Extract the non-blank records from a text column, without line terminators."""
    records = f"regexp_extract_all({text_col}, r'{_RECORD}')"
    trimmed = rf"transform({records}, line -> if(endswith(line, '\r'), left(line, length(line) - 1), line))"
    return F.expr(f"array_remove({trimmed}, '')")


def _parse_fields(record_expr: str) -> Column:
    """Parse a record into unquoted fields. Most records contain no quotes and only need a plain split."""
    content = f"regexp_extract(field, r'{_QUOTED_FIELD_CONTENT}')"
    suffix = f"regexp_replace(field, r'{_QUOTED_FIELD_CONTENT}', '')"
    unquoted = f"""if(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    quote_aware_split = f"transform(regexp_extract_all({record_expr} || ',', r'({_FIELD_PATTERN}),'), field -> {unquoted})"
    return F.expr(
        f"""if(contains({record_expr}, '"'), {quote_aware_split}, split({record_expr}, ','))"""
    )


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Split each `file_text` into its header and records, without a shuffle."""
    return (
        files.select("file_path", _extract_records("file_text").alias("records"))
        .select(
            "file_path", "records", _parse_fields("get(records, 0)").alias("header")
        )
        .selectExpr(
            "file_path",
            "header",
            "explode_outer(slice(records, 2, size(records))) AS record",
        )
    )


def split_files(files: DataFrame, one_task_bytes: int = ONE_TASK_BYTES) -> DataFrame:
    """Split a DataFrame of `file_path` and `file_text` into records.

    Each `file_text` is a single value, so one task has to find its record boundaries. Records from files larger
    than `one_task_bytes` are then repartitioned to parallelize the more expensive field parsing.
    """
    is_large = F.octet_length("file_text") > one_task_bytes
    repartitioned = _split_header_and_records(files.where(is_large)).repartition(
        shuffle_partitions(files.sparkSession)
    )
    return (
        _split_header_and_records(files.where(~is_large))
        .union(repartitioned)
        .withColumn("fields", _parse_fields("record"))
    )


def _trace_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track the quote state through each block for both possible initial states: outside and inside quotes."""
    current_block, states = None, ()
    for batch in batches:
        line_states = []
        columns = (
            batch.select(["file_path", "block", "line_no", "opens", "stays_open"])
            .to_pydict()
            .values()
        )
        for path, offset, line_no, opens, stays_open in zip(*columns):
            if current_block != (path, offset):
                current_block, states = (path, offset), ((None, False), (None, True))
            states = [
                (start, stays_open) if is_open else (line_no, opens)
                for start, is_open in states
            ]
            line_states.append(states)
        yield batch.append_column("traces", pa.array(line_states, _QUOTE_STATES_TYPE))


def _resolve_block_origins(blocks: pd.DataFrame) -> pd.DataFrame:
    """Chain the final `traces` of a file's blocks. Return the blocks that begin mid-record and that record's start."""
    block_origins, origin = [], None
    for path, block, states in blocks.sort_values("block").itertuples(index=False):
        if origin:
            block_origins.append((path, block, *origin))
        state = states[int(origin is not None)]
        if not state["is_open"]:
            origin = None
        elif pd.notna(state["start"]):
            origin = block, state["start"]
    return pd.DataFrame(
        block_origins, columns=["file_path", "block", "origin_block", "origin_line"]
    )


def _merge_multiline_records(text_lines: DataFrame) -> DataFrame:
    """Merge the lines of records that contain quoted line breaks, including across block boundaries.

    A task cannot know whether its block begins inside quotes, so it tracks both cases. Chaining the blocks' final
    states resolves which one applies. Only those final states and the lines of multiline records are shuffled.
    """
    lines = text_lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        f"monotonically_increasing_id() & {POSITION_MASK} AS line_no",
        "value AS text",
        f"""contains(value, '"') AND value RLIKE r'{_ENDS_IN_QUOTES}' AS opens""",
        f"""NOT contains(value, '"') OR '"' || value RLIKE r'{_ENDS_IN_QUOTES}' AS stays_open""",
    )
    schema = StructType(
        [*lines.schema, StructField("traces", from_arrow_type(_QUOTE_STATES_TYPE))]
    )
    line_states = materialize_scratch_table(
        lines.mapInArrow(_trace_quote_states, schema), "csv-lines"
    )
    final_states = line_states.groupBy("file_path", "block").agg(
        F.max_by("traces", "line_no").alias("traces")
    )
    block_origins = final_states.groupBy("file_path").applyInPandas(
        _resolve_block_origins, _BLOCK_ORIGIN_SCHEMA
    )
    resolved_lines = join_skewed(
        line_states,
        materialize_scratch_table(block_origins, "csv-blocks"),
        ["file_path", "block"],
        "left",
    ).selectExpr(
        "file_path",
        "text",
        "struct(block, line_no) AS own",
        "traces[int(origin_block IS NOT NULL)] AS trace",
        "struct(nvl2(trace.start, block, origin_block) AS block, nvl(trace.start, origin_line) AS line_no) AS position",
    )

    is_single_line = F.expr("position = own AND NOT trace.is_open")
    merged_text = F.expr(
        r"array_join(sort_array(collect_list(struct(own, text))).text, '\n') AS text"
    )
    multiline_records = (
        resolved_lines.where(~is_single_line)
        .groupBy("file_path", "position")
        .agg(merged_text)
    )
    return (
        resolved_lines.where(is_single_line)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )


def _split_large_files(text_lines: DataFrame) -> DataFrame:
    """Split files of any size into records, block by block, using the same grammar as `_split_header_and_records`."""
    records = _merge_multiline_records(text_lines).select(
        "file_path", "position", F.explode(_extract_records("text")).alias("record")
    )
    headers = (
        records.groupBy("file_path")
        .agg(
            F.expr("min(struct(position, record)) AS first"),
            F.expr("count(*) = 1 AS is_bare"),
        )
        .select(
            "file_path",
            "is_bare",
            F.col("first.position").alias("start"),
            _parse_fields("first.record").alias("header"),
        )
    )
    return (
        join_skewed(
            records, materialize_scratch_table(headers, "csv-headers"), ["file_path"]
        )
        .where("position > start OR is_bare")
        .selectExpr("file_path", "header", "if(is_bare, NULL, record) AS record")
    )


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read all '.csv' files from `paths`, which may be glob patterns, and split them into records.

    The byte order mark (BOM) written by spreadsheets is stripped so it does not corrupt the first column name.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    small_files = (
        spark.read.options(**options).text(paths, wholetext=True).where(~is_large)
    )
    content = F.regexp_replace("value", r"\A\uFEFF|\n\z", "")
    records = _split_header_and_records(
        small_files.select("_metadata.file_path", content.alias("file_text"))
    )
    large_file_lines = (
        spark.read.options(**options).text(paths, lineSep="\n").where(is_large)
    )
    if not large_file_lines.isEmpty():
        records = records.unionByName(_split_large_files(large_file_lines))
    # Spark reports paths as URIs, where a plus sign is literal and must not be decoded as a space.
    decoded_path = F.expr("url_decode(replace(file_path, '+', '%2B'))")
    return records.withColumns(
        {"file_path": decoded_path, "fields": _parse_fields("record")}
    )


def select_by_header(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `file_path` and the given columns from each record, matched by exact name against its file's header.

    For duplicate column names, the last occurrence is used. Absent columns and missing or empty fields are null.
    """
    select_exprs = [
        f"nullif(get(fields, int(size(header) - nullif(array_position(reverse(header), '{name}'), 0))), '') AS {name}"
        for name in columns
    ]
    return records.where("record IS NOT NULL").selectExpr("file_path", *select_exprs)


def scan_csv(
    spark: SparkSession, paths: str | list[str], columns: Iterable[str]
) -> DataFrame:
    """Read the given columns as strings from CSV files, regardless of each file's columns or their order."""
    return select_by_header(read_records(spark, paths), columns).drop("file_path")
