"""Manage databases, tables and views in the session catalog."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tiermap.schemas import PARTITION_KEYS, Schema, to_ddl
from tiermap.sources.csv_tables import NULL_PARTITION, READ_OPTIONS
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.lake import LAYERS, Lake
from tiermap.sources.tables import empty_table, store

_CSV_OPTIONS = ", ".join(f"{name} '{value}'" for name, value in READ_OPTIONS.items())

# Table property that records the schema and format a table was registered with.
_DEFINITION_PROPERTY = "tiermap.definition"

# Native tables alternate between two directories (blue/green), so readers can use one while the other is written.
_SLOTS = ("a", "b")


def _sql_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause. The path is qualified so the catalog does not resolve it against its own directory."""
    return f"LOCATION {_sql_literal(FileSystem(spark, path).qualify(path))}"


def create_layers(
    spark: SparkSession, lake: Lake, layers: Iterable[str] = LAYERS
) -> None:
    """Create any missing databases for the given layers (bronze, silver and gold by default)."""
    for layer in layers:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)} {_location_clause(spark, lake.warehouse(layer))}"
        )


def refresh_if_present(spark: SparkSession, table: str) -> None:
    """Invalidate a table's cached file listing, if the table exists."""
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return VIEW, EXTERNAL, or None if not found. Raise for a managed table, since dropping it deletes its files."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, which cannot be redefined without losing its data"
        )
    return table_type


def table_storage(spark: SparkSession, table: str) -> tuple[str, str]:
    """Return a table's qualified location and file format."""
    details = {
        name: value
        for name, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    return (
        FileSystem(spark, details["Location"]).qualify(details["Location"]),
        details["Provider"].lower(),
    )


def _register_table(
    spark: SparkSession, table: str, path: str, schema: Schema, format_spec: str
) -> DataFrame:
    # Rely on Spark's partition discovery. Catalog-managed partitions would need a table
    # repair after every ingestion, and would be read without the file name filter.
    definition = f"({to_ddl(schema)}) USING {format_spec}"
    location = _location_clause(spark, path)
    table_type = _get_table_type(spark, table)
    if (
        table_type == "EXTERNAL"
        and dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            _DEFINITION_PROPERTY
        )
        == definition
    ):
        spark.sql(f"ALTER TABLE {table} SET {location}")
    else:
        if table_type:
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")
        spark.sql(
            f"CREATE TABLE {table} {definition} {location} TBLPROPERTIES ({_DEFINITION_PROPERTY} {_sql_literal(definition)})"
        )
    return spark.table(table)


def register_external_table(
    spark: SparkSession, table: str, root: str, schema: Schema
) -> DataFrame:
    """Create or update an external table over the CSV partitions currently landed under `root`."""
    return _register_table(
        spark,
        table,
        root,
        {**schema, **PARTITION_KEYS},
        f"csv OPTIONS ({_CSV_OPTIONS})",
    )


def register_parquet_table(
    spark: SparkSession, table: str, path: str, schema: Schema
) -> DataFrame:
    """Create or update a table over existing Parquet data. The update is atomic if only the location changes."""
    return _register_table(spark, table, path, schema, "parquet")


def _slots(fs: FileSystem, table_dir: str) -> tuple[int, str, str]:
    """Return a native table's release count, active directory (latest release) and staging directory."""
    markers = (
        marker.rpartition("/_release-")
        for marker in fs.glob(f"{escape_glob(table_dir)}/*/_release-*")
    )
    release_count, active_slot = max(
        ((int(version), path[-1]) for path, _, version in markers),
        default=(0, _SLOTS[-1]),
    )
    return (
        release_count,
        f"{table_dir}/{active_slot}",
        f"{table_dir}/{_SLOTS[active_slot == _SLOTS[0]]}",
    )


def open_native_table(
    spark: SparkSession, lake: Lake, layer: str, name: str, schema: Schema
) -> DataFrame:
    """Register a table over the latest release committed by `materialize`. The table is empty if there is none."""
    fs = FileSystem(spark, lake.root)
    _, active_dir, _ = _slots(fs, f"{lake.warehouse(layer)}/{name}")
    fs.ensure_folder(active_dir)
    return register_parquet_table(spark, lake.table(layer, name), active_dir, schema)


def materialize(
    df: DataFrame,
    lake: Lake,
    layer: str,
    name: str,
    check: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Write a DataFrame as a native table in the given layer, replacing its previous contents.

    The data is written to a staging directory and validated by `check` before the table is repointed. If the write
    or the check fails, the table and its views are unchanged, and no cleanup is needed before retrying.
    """
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, lake.root)
    release_count, _, staging_dir = _slots(fs, f"{lake.warehouse(layer)}/{name}")
    staged = store(df, staging_dir)
    if check:
        check(staged)
    fs.write_text(f"{staging_dir}/_release-{release_count + 1}")
    create_layers(spark, lake, [layer])
    return register_parquet_table(
        spark, lake.table(layer, name), staging_dir, dict(df.dtypes)
    )


def _escape_sql_path(spark: SparkSession, path: str) -> str:
    """Qualify and escape a literal path for use between backticks in a SQL query on files."""
    return escape_glob(FileSystem(spark, path).qualify(path)).replace("`", "``")


def live_parquet_query(spark: SparkSession, path: str, schema: Schema) -> str:
    """Build SQL that reads Parquet data directly from a path.

    A session caches a table's file listing until it is refreshed. A view over this query lists the files on every
    use, in any session, so it picks up files added by other applications.
    """
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return f"SELECT {columns} FROM parquet.`{_escape_sql_path(spark, path)}`"


def live_landed_query(
    spark: SparkSession, table: str, root: str, schema: Schema, file_format: str
) -> str:
    """Build SQL like `live_parquet_query` for an external table over the landed partitions in `root`.

    A zero-row placeholder file next to `root` supplies the schema until data is landed. Spark cannot infer a header
    from a path that contains glob characters, so for such paths the query falls back to reading the table.
    """
    fs = FileSystem(spark, root)
    if escape_glob(fs.qualify(root)) != fs.qualify(root):
        return f"SELECT * FROM {table}"
    if file_format == "parquet":
        empty_table(spark, schema).write.parquet(f"{root}_columns", mode="ignore")
    elif not fs.exists(f"{root}_columns/header.csv"):
        fs.write_text(f"{root}_columns/header.csv", ",".join(schema) + "\n")

    def extract_partition_value(name: str) -> str:
        # The value is URL-encoded twice: once in the directory name and again in the file URI.
        encoded = f"regexp_extract(file_path, '.*/{name}=([^/]*)/')"
        return f"nullif(url_decode(url_decode(replace({encoded}, '+', '%252B'))), '{NULL_PARTITION}')"

    columns = [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()]
    columns += [f"{extract_partition_value(name)} AS {name}" for name in PARTITION_KEYS]
    options = _CSV_OPTIONS if file_format == "csv" else "pathGlobFilter '*.parquet'"
    file_source = f"{file_format}.`{_escape_sql_path(spark, root)}{{,_columns}}` WITH ({options}, recursiveFileLookup 'true')"
    subquery = f"(SELECT _metadata.file_path, * FROM {file_source}) AS landed (file_path, {', '.join(schema)})"
    return f"SELECT {', '.join(columns)} FROM {subquery}"


def replace_views(spark: SparkSession, definitions: Mapping[str, str]) -> None:
    """Create permanent views in the given order, replacing any views or external tables with the same names."""
    for view, query in definitions.items():
        if _get_table_type(spark, view) == "EXTERNAL":
            spark.sql(f"DROP TABLE {view}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
