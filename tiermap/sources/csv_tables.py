"""Read and write CSV with an explicit schema: plain tables, source/run date partitions, and single files."""

import logging
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.schemas import PARTITION_KEYS, Schema, to_ddl, string_columns
from tiermap.sources.files import FileSystem, escape_glob

log = logging.getLogger(__name__)

# RFC 4180: quotes are doubled, quoted fields may span lines, whitespace is preserved and nulls are empty fields.
# Multiline CSV is not splittable, so each file is read by a single task. Cap the output file size accordingly.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "2000000",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "pathGlobFilter": "*.csv",
}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def folder_name(key: str, value: str | None) -> str:
    """Return the `key=value` partition directory name, escaped the same way as Spark's writer."""
    escaped = _RESERVED_IN_FOLDER_NAMES.sub(
        lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
    )
    return f"{key}={escaped}"


def partition_folder(root: str, source: str, run_date: str) -> str:
    """Return the partition path for a source and run date."""
    return f"{root}/{folder_name('source', source)}/run_date={run_date}"


def write_csv(
    df: DataFrame, path: str, columns: Iterable[str], partition_by: Iterable[str] = ()
) -> None:
    """Overwrite a directory with CSV files. An empty, unpartitioned write produces a header-only file."""
    writer = (
        df.select(*columns)
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS, partitionOverwriteMode="static")
    )
    writer.partitionBy(*partition_by).csv(path)


def _export_one_file(df: DataFrame, path: str) -> None:
    """Write part files in parallel and concatenate them into a single CSV file."""
    fs = FileSystem(df.sparkSession, path)
    parent_dir, _, file_name = fs.qualify(path).rpartition("/")
    with fs.staging_folder(parent_dir) as staging:
        df.write.mode("append").options(**WRITE_OPTIONS).option("header", False).csv(
            staging
        )
        fs.write_text(f"{staging}/header", ",".join(df.columns) + "\n")
        fs.concatenate(
            [f"{staging}/header", *fs.glob(f"{escape_glob(staging)}/part-*")],
            f"{staging}/joined",
        )
        if fs.is_folder(path):
            backup_dir = f"{parent_dir}/_{file_name}-parts-{uuid.uuid4().hex}"
            log.warning(
                "%s held the parts of an earlier export, which are now in %s",
                path,
                backup_dir,
            )
            fs.move_new(path, backup_dir)
        fs.publish_file(f"{staging}/joined", path)


def export_csv(
    df: DataFrame, path: str, columns: Iterable[str], single_file: bool = True
) -> None:
    """Export a single CSV file with one header, publishing it at `path` only once it is complete.

    Concatenation is a sequential copy unless the file system supports native concat. If that is too slow, set
    `single_file=False` to write a directory of part files, each with a header. The mode never depends on data size.
    """
    if single_file:
        _export_one_file(df.select(*columns), path)
    else:
        write_csv(df, path, columns)


def land_partitions(df: DataFrame, root: str, columns: Iterable[str]) -> None:
    """Write CSV partitioned by source and run_date, overwriting only the partitions present in `df`.

    New files are staged first, so a failed write leaves the existing partitions readable.
    """
    writer = (
        df.select(*columns, *PARTITION_KEYS)
        .write.mode("overwrite")
        .partitionBy(*PARTITION_KEYS)
    )
    writer.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic").csv(root)


def land_partition(df: DataFrame, root: str, source: str, run_date: str) -> None:
    """Overwrite a single partition. An empty DataFrame truncates it.

    The emptiness check triggers an action before the write, so checkpoint `df` first if it is expensive to compute.
    """
    if df.isEmpty():
        write_csv(df, partition_folder(root, source, run_date), df.columns)
    else:
        land_partitions(
            df.withColumns({"source": F.lit(source), "run_date": F.lit(run_date)}),
            root,
            df.columns,
        )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV file or directory with the given schema, failing on malformed records."""
    return (
        spark.read.schema(to_ddl(schema)).options(**READ_OPTIONS).csv(escape_glob(path))
    )


def scan_partitioned(
    spark: SparkSession, root: str, schema: Schema, keys: Iterable[str] = PARTITION_KEYS
) -> DataFrame:
    """Read all partitions, parsing the partition keys (source and run date by default) from the path as strings."""
    return read_csv(spark, root, {**schema, **string_columns(*keys)})


def scan_run(
    spark: SparkSession,
    root: str,
    schema: Schema,
    run_date: str,
    source: str | None = None,
) -> DataFrame:
    """Read one run date for one or all sources, without listing the files of other runs.

    Fields beyond the schema are ignored because some writers repeat the partition keys in the file.
    """
    if source is None:
        paths = list(
            FileSystem(spark, root).glob(
                f"{escape_glob(root)}/source=*/run_date={run_date}"
            )
        )
    else:
        paths = [partition_folder(root, source, run_date)]
    if not paths:
        raise FileNotFoundError(f"Nothing has been landed in {root} for {run_date}")
    reader = spark.read.schema(to_ddl({**schema, **PARTITION_KEYS})).options(
        **READ_OPTIONS
    )
    return reader.options(basePath=root, mode="PERMISSIVE").csv(
        list(map(escape_glob, paths))
    )


def scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference. Intended for exploration: inference turns '02134' into 2134."""
    return spark.read.options(**READ_OPTIONS, inferSchema="true").csv(escape_glob(path))
