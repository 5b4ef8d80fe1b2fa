"""Backfill a new streaming job from archived tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.runs import run_dates
from tiermap.sources.files import FileSystem
from tiermap.sources.tables import read_table
from tiermap.streaming.job import StreamJob


def deliver(df: DataFrame, inbox: str, table_name: str, folder_name: str) -> None:
    """Atomically write `df` to `folder_name` in a job's inbox. Skip the write if that folder already exists."""
    fs = FileSystem(df.sparkSession, inbox)
    target = f"{inbox}/{table_name}/{folder_name}"
    if fs.exists(target):
        return
    with fs.staging_folder(inbox) as staging:
        df.write.parquet(f"{staging}/rows")
        fs.move_new(f"{staging}/rows", target)


def replay(job: StreamJob, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Replay all archived runs of the job's inputs, oldest first, and return its result.

    The runs are split into at most `deliveries` chunks, and the job resumes from its checkpoint for each.
    """
    tables = {name: read_table(job.spark, data_dir, name) for name in job.inputs}
    dates = sorted({date for table in tables.values() for date in run_dates(table)})
    chunk_size = math.ceil(len(dates) / deliveries) or 1
    for start in range(0, len(dates), chunk_size):
        chunk = dates[start : start + chunk_size]
        for name, table in tables.items():
            deliver(
                table.filter(F.col("run_date").isin(chunk)),
                job.inbox,
                name,
                f"{chunk[0]}-to-{chunk[-1]}",
            )
        job.catch_up()
    if not dates:
        job.catch_up()
    return job.result()
