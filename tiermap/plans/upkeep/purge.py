"""Purge delisted providers from stored datasets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.joins import join_skewed
from tiermap.operators.runs import run_dates
from tiermap.schemas import to_ddl
from tiermap.sources.datasets import Dataset
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.scratch import checkpoint, materialize_scratch_table
from tiermap.sources.tables import empty_table, store


def delisted_ids(snapshots: DataFrame, grace_runs: int = 2) -> DataFrame:
    """Return previously listed ids absent from the last `grace_runs` snapshots, excluding null and empty ids."""
    recent_dates = run_dates(snapshots)[-grace_runs:]
    last_seen = (
        snapshots.filter("provider_id != ''")
        .groupBy("provider_id")
        .agg(F.max("run_date").alias("run_date"))
    )
    return last_seen.filter(~F.col("run_date").isin(recent_dates)).select("provider_id")


class _Journal:
    """Write-ahead journal of the rows to retain, stored next to the dataset until their partitions are rewritten.

    Overwriting a partition deletes it first. The journal prevents data loss if a purge is interrupted at that point.
    """

    def __init__(self, spark: SparkSession, dataset: Dataset):
        self._spark = spark
        self._dataset = dataset
        self._fs = FileSystem(spark, dataset.root)
        self._folder = f"{dataset.root.rstrip('/')}_purge_journal"
        self._layout = {**dataset.columns, "is_kept": "boolean"}

    def record(self, partitions: DataFrame, retained: DataFrame) -> None:
        """Write the affected partition keys and their retained rows to the journal."""
        entries = retained.withColumn("is_kept", F.lit(True)).unionByName(
            partitions, allowMissingColumns=True
        )
        store(entries, self._folder)
        self._fs.write_text(f"{self._folder}/_complete")

    def carry_out(self) -> None:
        """If a committed journal exists, rewrite its partitions and then clear it."""
        if not self._fs.exists(f"{self._folder}/_complete"):
            return
        entries = self._spark.read.schema(to_ddl(self._layout)).parquet(
            escape_glob(self._folder)
        )
        retained = entries.filter("is_kept")
        partition_sizes = self._dataset.partition_sizes
        self._dataset.replace_partitions(
            retained,
            emptied=partition_sizes(entries).keys() - partition_sizes(retained).keys(),
        )
        self._fs.move_new(f"{self._folder}/_complete", f"{self._folder}/_done")
        store(empty_table(self._spark, self._layout), self._folder)


def _purge(dataset: Dataset, delisted: DataFrame) -> DataFrame:
    spark = delisted.sparkSession
    df = dataset.read(spark)
    flagged = join_skewed(
        df, delisted.withColumn("gone", F.col("provider_id")), ["provider_id"], "left"
    )
    row_counts = checkpoint(flagged.groupBy(*dataset.keys, "gone").count())
    affected_partitions = (
        row_counts.filter("gone IS NOT NULL").select(*dataset.keys).distinct()
    )

    if not affected_partitions.isEmpty():
        partition_key = F.struct(*dataset.keys)
        retained = flagged.filter("gone IS NULL").select(
            *df.columns, partition_key.alias("partition")
        )
        rows_to_rewrite = join_skewed(
            retained,
            affected_partitions.select(partition_key.alias("partition")),
            ["partition"],
            "left_semi",
        )
        journal = _Journal(spark, dataset)
        journal.record(affected_partitions, rows_to_rewrite.drop("partition"))
        journal.carry_out()

    retained_counts = (
        dataset.read(spark).groupBy("run_date").agg(F.expr("count(*) AS kept_rows"))
    )
    agg_exprs = [
        "sum(if(gone IS NULL, 0, count)) AS deleted_rows",
        "count(DISTINCT gone) AS deleted_providers",
    ]
    return (
        row_counts.groupBy("run_date")
        .agg(*map(F.expr, agg_exprs))
        .join(retained_counts, "run_date", "left")
        .fillna(0)
    )


def purge_delisted(
    spark: SparkSession, snapshots: Dataset, other_datasets: Mapping[str, Dataset]
) -> DataFrame:
    """Delete the `delisted_ids` from the snapshots and other datasets, and return counts by dataset and run date.

    Only partitions containing a delisted id are rewritten. The snapshots, reported as 'providers', are purged last
    because they are the only record of which providers were delisted. This makes an interrupted purge safe to retry.
    """
    datasets = {**other_datasets, "providers": snapshots}
    for dataset in datasets.values():
        _Journal(spark, dataset).carry_out()
    delisted = materialize_scratch_table(
        delisted_ids(snapshots.read(spark)), "delisted"
    )
    reports = [
        _purge(target, delisted).select(F.lit(name).alias("dataset"), "*")
        for name, target in datasets.items()
    ]
    return checkpoint(reduce(DataFrame.union, reports))
