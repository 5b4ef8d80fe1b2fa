"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(column: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_key(doc_id: str, text: str) -> Column:
    """Build a composite key from the id and a text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_record")
    packed = df.withColumn(temp_col, struct_col)
    return packed.withColumns(
        {name: F.col(temp_col)[name] for name in packed.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df` on its `key` column, adding the matched row as the struct `output_col` (null if unmatched).

    The join uses its own shuffles so that adaptive query execution can split skewed keys in `df`.
    """
    key_col = unique_column_name(df, "_wanted")
    hash_col = unique_column_name(df, "_route")
    keyed = df.withColumn(key_col, join_key).withColumn(hash_col, F.xxhash64(key_col))
    entries = lookup_df.select(F.struct("*").alias(output_col))
    lookup_key = F.col(output_col)["key"]
    join_condition = (F.col(hash_col) == F.xxhash64(lookup_key)) & (
        F.col(key_col) == lookup_key
    )
    return keyed.join(entries, join_condition, "left").drop(key_col, hash_col)
