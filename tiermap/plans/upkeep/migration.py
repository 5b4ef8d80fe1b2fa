"""Moving a landed history to another folder or format."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.errors import DataQualityError
from tiermap.schemas import PARTITION_KEYS
from tiermap.sources.catalog import table_storage
from tiermap.sources.datasets import Dataset, files_view_name
from tiermap.sources.files import FileSystem


def _migrate_dataset(df: DataFrame, source: Dataset, target: Dataset) -> None:
    spark = df.sparkSession
    if f"{target.root}/".startswith(f"{source.root}/") or source.root.startswith(
        f"{target.root}/"
    ):
        raise ValueError(f"{target.root} overlaps the present folder {source.root}")
    for dataset in (source, target):
        if (current := dataset.current(spark)) != dataset:
            raise ValueError(f"{dataset.root} has been given up for {current.root}")

    target.replace_partitions(df)
    if (
        mismatches := target.partition_sizes(df).items()
        ^ target.partition_sizes(target.read(spark)).items()
    ):
        raise DataQualityError(
            f"The copy of {source.root} differs in the partitions {set(dict(mismatches))}"
        )
    source.forward_to(spark, target)


def migrate_table(
    spark: SparkSession, table: str, target_dir: str, file_format: str = "parquet"
) -> Dataset:
    """Copy a table partitioned by source and run date, repoint the table to the copy, and return the new dataset.

    Dependent views use the new location. So do later runs on the lake in any session, through a redirect marker next
    to the old directory. The old files are left unchanged, and no data may be landed there during the migration. If
    any partition's row count differs, DataQualityError is raised and the table is unchanged. An interrupted migration
    can be retried, and rerunning a completed one is a no-op.
    """
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    schema = {name: dtype for name, dtype in df.dtypes if name not in PARTITION_KEYS}
    source_dir, source_format = table_storage(spark, table)
    source = Dataset(source_dir, schema, source_format)
    target = Dataset(
        FileSystem(spark, target_dir).qualify(target_dir), schema, file_format
    )

    if source.current(spark) != target:
        _migrate_dataset(df, source, target)
    target.register(spark, table)
    if spark.catalog.tableExists(files_view_name(table)):
        target.publish_files_view(spark, table)
    return target
