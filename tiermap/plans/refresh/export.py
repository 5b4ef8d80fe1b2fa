"""Export the provider map as CSV for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.functions.casts import strict_cast
from tiermap.plans.directory.gate import require_min_rows
from tiermap.schemas import PROVIDER_MAP
from tiermap.sources.catalog import materialize
from tiermap.sources.csv_records import scan_csv
from tiermap.sources.csv_tables import export_csv
from tiermap.sources.files import escape_glob
from tiermap.sources.lake import Lake


def export_map(
    provider_map: DataFrame,
    lake: Lake,
    run_date: str,
    minimum_rows: int = 1,
    single_file: bool = True,
) -> int:
    """Validate the map, materialize it as the gold table, export it as dated CSV and return its row count.

    The map is computed and stored once. If it has too few rows, DataQualityError is raised and the previous
    table and export are left intact. Exports for other dates are never modified.
    """
    gold_table = materialize(
        provider_map,
        lake,
        "gold",
        "provider_map",
        lambda df: require_min_rows(df, minimum_rows),
    )
    export_csv(gold_table, lake.export(run_date), PROVIDER_MAP, single_file)
    return gold_table.count()


def read_export(spark: SparkSession, lake: Lake, run_date: str) -> DataFrame:
    """Read the export for `run_date` and cast it to the provider map schema. Large files are split across tasks."""
    raw = scan_csv(spark, escape_glob(lake.export(run_date)), PROVIDER_MAP)
    casts = {
        name: strict_cast(raw[name], dtype)
        for name, dtype in PROVIDER_MAP.items()
        if dtype != "string"
    }
    return raw.withColumns(casts)
