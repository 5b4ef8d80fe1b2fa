"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.schemas import Schema, to_ddl
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.tables import table_path

CORPUS_SCHEMAS: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

# (minimum bytes per partition, maximum bytes per core). Tables above the maximum are not repartitioned.
_SPREAD_BYTES = (2 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_SCHEMAS[name])).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-intensive work, repartitioning a small table with few files across the cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    min_bytes, max_bytes = _SPREAD_BYTES
    table_bytes = FileSystem(spark, data_dir).size(table_path(data_dir, "documents"))
    if (
        2 * min_bytes <= table_bytes <= max_bytes * cores
        and len(docs.inputFiles()) < cores
    ):
        return docs.repartition(min(table_bytes // min_bytes, cores))
    return docs
