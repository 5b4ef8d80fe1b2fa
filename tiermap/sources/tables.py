"""Read Parquet input tables from a data directory and write job results."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.schemas import TABLES, Schema, to_ddl
from tiermap.sources.files import escape_glob


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table, which is either a file or an optionally partitioned directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        escape_glob(table_path(data_dir, name))
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items())
    )
