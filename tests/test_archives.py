"""Tests for the CSV archive readers against a pure-Python reference parser."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, write_tables
from tiermap.errors import DataQualityError
from tiermap.plans.quality import archives, queries
from tiermap.schemas import LOCATION_FILE, PROVIDER_FILE
from tiermap.sources.csv_records import read_records
from tiermap.sources.lake import Lake

# Deliberately malformed synthetic files.
MALFORMED_FILES = [
    (
        "data/bronze/2024-12-09/a.csv",
        "providers",
        'city,Phone,city,provider_id\n"x\ny",1, z ,\\\n\n""\n,,,007,more',
    ),
    ("data/bronze/2024-12-16/b.csv", "providers", "provider_id,notes\r\n"),
    ("data/bronze/2024-12-16/c.csv", "providers", ""),
    (
        "bronze/ratings/source=s/run_date=2024-12-09/d.csv.tmp",
        "ratings",
        "h\np0,1,1,x,y,2024-12-09\n",
    ),
    (
        "bronze/ratings/source=s/run_date=2024-12-09/e.csv",
        "ratings",
        'a,b,c,d,e,f\r\np1,"4.5",-3,,"",2024-12-09 23:59:59\r\n,,,,,\r\np2,NaN,1,x,y,\r\n'
        "p3,1,9223372036854775808,x,y,\r\np4, 1,1,x,y,\r\np5,1,1,x,y,2024-02-30\r\np6,1,1,x,y\r\np7,1,1,x,y,,\r\n \r\n",
    ),
    (
        "bronze/locations/source=s/run_date=2024-12-09/f.csv",
        "locations",
        'postal_code,lat,lon\n02134," 45","44,9"\n',
    ),
]


@pytest.fixture(params=["sample", "damaged"])
def data_dir(request, sample_dir, tmp_path):
    return (
        sample_dir
        if request.param == "sample"
        else write_tables(tmp_path, csv_files=MALFORMED_FILES)
    )


def parse_archived_files(data_dir, dataset=None):
    """Yield the path, header and records of each non-empty archived CSV file."""
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        records = [
            record
            for record in csv.reader(io.StringIO(file["file_text"], newline=""))
            if record
        ]
        if (
            records
            and file["file_path"].endswith(".csv")
            and dataset in (None, file["dataset"])
        ):
            yield file["file_path"], records[0], records[1:]


def select_fields(header, record, columns):
    values = dict(zip(header, record + [""] * len(header)))
    return [values.get(name) or None for name in columns]


def parse_partition_values(path):
    return re.search("source=(.*)/run_date=(.*)/", path).groups()


def number(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def day(text):
    try:
        return (
            datetime.fromisoformat(text).date()
            if re.fullmatch(r"\d{4}-\d\d-\d\d( [\d:]{8})?", text)
            else None
        )
    except ValueError:
        return None


def expected_ratings(data_dir):
    """Return the valid records as typed rows, and the file path of each malformed record."""
    valid_rows, malformed_paths = [], []
    parsers = (str, number, integer, str, str, day)
    for path, _, records in parse_archived_files(data_dir, "ratings"):
        for record in records:
            values = [
                parse(text) if text else None for parse, text in zip(parsers, record)
            ]
            if len(record) == 6 and values.count(None) == record.count(""):
                valid_rows.append((*values, *parse_partition_values(path)))
            else:
                malformed_paths.append((path,))
    return valid_rows, malformed_paths


def test_provider_scan_matches_reference(spark, data_dir):
    expected = [
        (path, path.split("/")[-2], *select_fields(header, record, PROVIDER_FILE))
        for path, header, records in parse_archived_files(data_dir, "providers")
        for record in records
    ]
    assert_rows(queries.scan_provider_files(spark, data_dir), expected)


def test_location_scan_matches_reference(spark, data_dir):
    expected = []
    for path, header, records in parse_archived_files(data_dir, "locations"):
        for record in records:
            *string_fields, lat, lon = select_fields(header, record, LOCATION_FILE)
            expected.append(
                (
                    *string_fields,
                    *(number((text or "").strip(" ")) for text in (lat, lon)),
                    *parse_partition_values(path),
                )
            )
    assert_rows(queries.scan_location_files(spark, data_dir), expected)


def test_every_rating_record_is_parsed_or_reported_as_malformed(spark, data_dir):
    valid_rows, malformed_paths = expected_ratings(data_dir)
    assert valid_rows and malformed_paths
    assert_rows(queries.scan_rating_files(spark, data_dir), valid_rows)
    assert_rows(
        queries.malformed_rating_records(spark, data_dir).select("file_path"),
        malformed_paths,
    )


def test_malformed_ratings_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    for path, _, text in MALFORMED_FILES:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    lake = Lake(str(tmp_path))
    records_df = read_records(spark, lake.ratings)
    valid_rows, _ = expected_ratings(write_tables(tmp_path, csv_files=MALFORMED_FILES))

    assert_rows(archives.rating_rows(records_df, lake), valid_rows)
    reason_counts_df = (
        spark.read.parquet(lake.quarantine("rating_records")).groupBy("reason").count()
    )
    assert_rows(
        reason_counts_df,
        [
            ("bad_rating", 2),
            ("bad_reviews_count", 1),
            ("bad_fetched_at", 1),
            ("field_count", 3),
        ],
    )
    with pytest.raises(DataQualityError, match="7 malformed"):
        archives.rating_rows(records_df, lake, strict=True)


def test_inferred_schemas_match_reference(spark, data_dir):
    type_checks = {
        "bigint": lambda text: re.fullmatch("-?[0-9]{1,18}", text),
        "double": lambda text: number(text) is not None,
        "date": lambda text: day(text) and " " not in text,
        "timestamp": day,
    }
    values_by_column = defaultdict(list)
    for path, header, records in parse_archived_files(data_dir):
        for position, name in enumerate(header):
            values = [
                record[position] for record in records if len(record) == len(header)
            ]
            values_by_column[path.rpartition("/")[0], name] += filter(None, values)
    expected = [
        (
            *key,
            next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if values and all(map(check, values))
                ),
                "string",
            ),
            len(values),
            sum(bool(re.fullmatch("0[0-9]+", value)) for value in values),
        )
        for key, values in values_by_column.items()
    ]
    assert_rows(queries.infer_file_schemas(spark, data_dir), expected)
