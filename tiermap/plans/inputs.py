"""Load the inputs shared by multiple queries from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.runs import newest_run
from tiermap.plans.directory.model import get_provider_snapshot
from tiermap.sources.csv_records import split_files
from tiermap.sources.places import RecordedService
from tiermap.sources.tables import read_table


def current_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest provider snapshot."""
    return get_provider_snapshot(read_table(spark, data_dir, "provider_snapshots"))


def current_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest location snapshot without casting its columns."""
    return newest_run(read_table(spark, data_dir, "location_snapshots"))


def map_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the current providers, the full rating history and the current locations."""
    history = read_table(spark, data_dir, "rating_history")
    return (
        current_providers(spark, data_dir),
        history,
        current_locations(spark, data_dir),
    )


def recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Create a places service that replays the search and detail response logs."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("search_responses", "detail_responses")
    )
    return RecordedService(*logs)


def archived_records(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Split the archived files into records. Incomplete uploads do not end in '.csv' and are skipped."""
    files = read_table(spark, data_dir, "csv_files").filter(
        "endswith(file_path, '.csv')"
    )
    return split_files(
        files if dataset is None else files.filter(F.col("dataset") == dataset)
    )
