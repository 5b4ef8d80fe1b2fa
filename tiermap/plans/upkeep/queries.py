"""Maintenance jobs over a directory of input tables. They write to `output`, or to a scratch directory by default."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.inputs import archived_records
from tiermap.plans.refresh.export import read_export
from tiermap.plans.upkeep import purge, rebuild
from tiermap.schemas import LOCATION_FILE, PROVIDER_FILE, RATING_FILE
from tiermap.sources.datasets import Dataset
from tiermap.sources.lake import Lake
from tiermap.sources.scratch import create_scratch_folder
from tiermap.sources.tables import read_table


def purge_delisted_providers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write partitioned copies of the three tables, purge delisted providers from them, and return the purge report."""
    root = output or create_scratch_folder(spark, "purged")
    snapshots = Dataset(f"{root}/providers", PROVIDER_FILE, "parquet", ["run_date"])
    ratings = Dataset(f"{root}/ratings", RATING_FILE, "parquet")
    locations = Dataset(f"{root}/locations", LOCATION_FILE, "parquet")
    datasets = {
        "provider_snapshots": snapshots,
        "rating_history": ratings,
        "location_snapshots": locations,
    }
    for table, dataset in datasets.items():
        dataset.replace_partitions(read_table(spark, data_dir, table))
    return purge.purge_delisted(
        spark, snapshots, {"ratings": ratings, "locations": locations}
    )


def rebuild_from_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild a lake using only the archived raw files, and return its exported map."""
    lake = Lake.at(spark, output)
    records = {
        dataset: archived_records(spark, data_dir, dataset)
        for dataset in rebuild.ARCHIVE_FOLDERS
    }
    return read_export(spark, lake, rebuild.rebuild_lake(lake, **records))
