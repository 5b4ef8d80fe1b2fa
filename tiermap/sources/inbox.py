"""Provider input files for each run date, with seed data as a fallback for missing files.

The input for a run date is `providers*.csv`, or a `providers` directory of part files, in that date's directory.
Seed data is stored separately in `seed`, so a late-arriving file takes precedence on the next run.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.schemas import PROVIDER_FILE
from tiermap.sources.csv_records import read_records, select_by_header
from tiermap.sources.csv_tables import write_csv
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.lake import Lake
from tiermap.sources.tables import empty_table

log = logging.getLogger(__name__)

_PROVIDER_INPUT_GLOB = "{providers*.csv,providers}"


def _write_run_date_folders(df: DataFrame, lake: Lake, dir_name: str) -> None:
    """Atomically write each run date's rows to a `dir_name` subdirectory, skipping any that already exist."""
    fs = FileSystem(df.sparkSession, lake.inbox)
    with fs.staging_folder(lake.inbox) as staging:
        write_csv(
            df,
            f"{staging}/rows",
            [*PROVIDER_FILE, "run_date"],
            partition_by=["run_date"],
        )
        for partition_dir in fs.glob(f"{escape_glob(staging)}/rows/run_date=*"):
            target_dir = f"{lake.inbox}/{partition_dir.rpartition('=')[2]}/{dir_name}"
            if not fs.exists(target_dir):
                fs.move_new(partition_dir, target_dir)


def deliver_snapshots(snapshots_df: DataFrame, lake: Lake) -> None:
    """Write provider directory snapshots to the inbox as CSV, skipping dates that were already delivered."""
    _write_run_date_folders(snapshots_df, lake, "providers")


def scan_snapshot_or_seed(
    spark: SparkSession,
    lake: Lake,
    run_dates: Collection[str],
    seed_df: DataFrame | None,
) -> DataFrame:
    """Read the provider rows for each run date, flagging rows from seed data in the `seeded` column.

    Seed data is written for every date that has no input yet. If `seed_df` is None, a missing input raises
    FileNotFoundError. Existing files are never overwritten, even if they contain only a header.
    """
    fs = FileSystem(spark, lake.inbox)

    def list_input_paths(run_date: str) -> list[str]:
        run_dir = f"{escape_glob(lake.inbox)}/{run_date}"
        return list(fs.glob(f"{run_dir}/{_PROVIDER_INPUT_GLOB}")) or list(
            fs.glob(f"{run_dir}/seed")
        )

    paths_by_date = {run_date: list_input_paths(run_date) for run_date in run_dates}
    missing_dates = sorted(
        run_date for run_date, run_paths in paths_by_date.items() if not run_paths
    )
    if missing_dates and seed_df is None:
        raise FileNotFoundError(
            f"No provider file in {lake.inbox} for {', '.join(missing_dates)}, and no seed"
        )
    if missing_dates:
        log.warning(
            "No provider file for %s; writing the seed instead",
            ", ".join(missing_dates),
        )
        aligned_seed_df = empty_table(spark, PROVIDER_FILE).unionByName(
            seed_df, allowMissingColumns=True
        )
        _write_run_date_folders(
            aligned_seed_df.withColumn("run_date", F.explode(F.lit(missing_dates))),
            lake,
            "seed",
        )
        paths_by_date |= {
            run_date: list_input_paths(run_date) for run_date in missing_dates
        }

    paths = [
        escape_glob(path) for run_paths in paths_by_date.values() for path in run_paths
    ]
    if not paths:
        return empty_table(
            spark, {"run_date": "string", **PROVIDER_FILE, "seeded": "boolean"}
        )
    return select_by_header(read_records(spark, paths), PROVIDER_FILE).selectExpr(
        "regexp_extract(file_path, '.*/data/bronze/([^/]+)/') AS run_date",
        *PROVIDER_FILE,
        "file_path RLIKE '/seed/[^/]+$' AS seeded",
    )
