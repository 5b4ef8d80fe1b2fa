"""Parse raw CSV archives into typed rows.

The functions take records from `sources.csv_records`: from `read_records` for a folder of files,
or from `split_files` for a table of file contents.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.errors import DataQualityError
from tiermap.functions.casts import finite_number, whole_number
from tiermap.functions.dates import written_date
from tiermap.plans.directory.locations import typed_locations
from tiermap.schemas import LOCATION_FILE, PARTITION_KEYS, PROVIDER_FILE, RATING_FILE
from tiermap.sources.csv_records import select_by_header
from tiermap.sources.lake import Lake
from tiermap.sources.tables import store

log = logging.getLogger(__name__)


def _partition_keys_from_path() -> dict[str, Column]:
    """Extract the source and run date partition values from `file_path`."""
    return {
        key: F.regexp_extract("file_path", f"^(?:.*/)?{key}=([^/]*)/", 1)
        for key in PARTITION_KEYS
    }


def provider_rows(records: DataFrame) -> DataFrame:
    """Select the provider columns by header name, with the file path and the run date from its parent folder."""
    providers = select_by_header(records, PROVIDER_FILE)
    return providers.selectExpr(
        "file_path", "split_part(file_path, '/', -2) AS run_date", *PROVIDER_FILE
    )


def location_rows(records: DataFrame) -> DataFrame:
    """Select and cast the location columns by header name, with the partition keys from the file path."""
    return typed_locations(
        select_by_header(records, LOCATION_FILE).withColumns(
            _partition_keys_from_path()
        )
    )


def _validate_ratings(records: DataFrame) -> DataFrame:
    """Parse each record by field position and set `reason` if it is malformed."""
    raw_cols = [
        f"nullif(get(fields, {position}), '') AS raw_{name}"
        for position, name in enumerate(RATING_FILE)
    ]
    parsers = {
        "rating": finite_number,
        "reviews_count": whole_number,
        "fetched_at": written_date,
    }
    typed_cols = {name: F.col(f"raw_{name}") for name in RATING_FILE}
    typed_cols |= {name: parse(typed_cols[name]) for name, parse in parsers.items()}
    error_cases = " ".join(
        f"WHEN raw_{name} IS NOT NULL AND {name} IS NULL THEN 'bad_{name}'"
        for name in parsers
    )
    return (
        records.filter("record IS NOT NULL")
        .selectExpr("file_path", "record", "size(fields) AS width", *raw_cols)
        .withColumns(typed_cols | _partition_keys_from_path())
        .withColumn(
            "reason",
            F.expr(
                f"CASE WHEN width != {len(RATING_FILE)} THEN 'field_count' {error_cases} END"
            ),
        )
    )


def malformed_ratings(records: DataFrame) -> DataFrame:
    """Return the file path, raw text and first validation error of each malformed ratings record."""
    return (
        _validate_ratings(records)
        .filter("reason IS NOT NULL")
        .select("file_path", "record", "reason")
    )


def rating_rows(records: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Return the valid ratings with their partition keys, and write malformed records to the lake's quarantine.

    With `strict`, any malformed record raises DataQualityError.
    """
    quarantine_path = lake.quarantine("rating_records")
    malformed_count = store(malformed_ratings(records), quarantine_path).count()
    if malformed_count and strict:
        raise DataQualityError(
            f"{malformed_count} malformed ratings records, kept in {quarantine_path}"
        )
    if malformed_count:
        log.warning(
            "%d malformed ratings records, kept in %s", malformed_count, quarantine_path
        )
    return (
        _validate_ratings(records)
        .filter("reason IS NULL")
        .select(*RATING_FILE, *PARTITION_KEYS)
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each folder.

    `leading_zero_count` counts codes that would lose leading zeros in a numeric cast. Records whose
    field count differs from the header's are ignored, and columns without values default to string.
    """
    value = F.col("value")
    is_date = written_date(value).isNotNull()
    type_checks = {
        "bigint": value.rlike(r"\A-?\d{1,18}\z"),
        "double": finite_number(value).isNotNull(),
        "date": is_date & (F.length(value) == len("YYYY-MM-DD")),
        "timestamp": is_date,
    }
    type_cases = " ".join(
        f"WHEN fitting_{dtype} THEN '{dtype}'" for dtype in type_checks
    )
    return (
        records.selectExpr(
            "regexp_replace(file_path, '/?[^/]*$', '') AS folder",
            "if(size(fields) = size(header), fields, NULL) AS fields",
            "header",
        )
        .selectExpr("folder", "fields", "posexplode(header) AS (position, column_name)")
        .withColumn("value", F.expr("nullif(get(fields, position), '')"))
        .groupBy("folder", "column_name")
        .agg(
            F.count(value).alias("value_count"),
            F.count_if(value.rlike(r"\A0\d++\z")).alias("leading_zero_count"),
            *(
                F.count_if(check).alias(f"fitting_{dtype}")
                for dtype, check in type_checks.items()
            ),
        )
        .selectExpr(
            "folder",
            "column_name",
            f"CASE value_count WHEN 0 THEN 'string' {type_cases} ELSE 'string' END AS inferred_type",
            "value_count",
            "leading_zero_count",
        )
    )
