"""Tests for CSV reads and writes, using Python's csv module as the reference."""

import csv
import io
import math
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import TEXTS
from tests.support import assert_rows, frame
from tiermap.schemas import RATING_FILE, string_columns
from tiermap.sources.catalog import register_external_table
from tiermap.sources.csv_records import read_records, scan_csv, split_files
from tiermap.sources.csv_tables import (
    export_csv,
    land_partition,
    scan_inferred,
    scan_partitioned,
)

PAIR_SCHEMA = string_columns("a", "b")
PAIRS = [(a, b) for a in TEXTS for b in TEXTS]


def to_csv_text(records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def parse_file(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(map(tuple, csv.reader(file)))


def with_runtime_failure(df):
    """Add an assertion that makes the DataFrame fail at execution time."""
    return df.repartition(2).withColumn(
        "a", F.expr("coalesce(string(assert_true(a = 'never')), a)")
    )


field_strategy = st.text('ab,"\r\n\\ é\U0001f600', max_size=5)
records_strategy = st.lists(
    st.lists(field_strategy, min_size=1, max_size=4), max_size=5
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    files=st.lists(records_strategy, min_size=10, max_size=20), quote_all=st.booleans()
)
def test_split_files_round_trips_arbitrary_records(spark, files, quote_all):
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    file_rows = [
        (str(i), "any", to_csv_text(records, quoting=quoting))
        for i, records in enumerate(files)
    ]
    records_df = split_files(frame(spark, "csv_files", file_rows)).filter(
        "record IS NOT NULL"
    )
    expected = [
        (str(i), records[0], fields)
        for i, records in enumerate(files)
        for fields in records[1:]
    ]
    assert_rows(records_df.select("file_path", "header", "fields"), expected)


def test_split_files_distributes_large_file_across_partitions(spark):
    file_rows = [
        ("large", "any", to_csv_text([PAIR_SCHEMA, *PAIRS])),
        ("small", "any", "a,b\n1,2\n"),
    ]
    records_df = split_files(frame(spark, "csv_files", file_rows), one_task_bytes=100)
    expected = [("large", [a or "", b or ""]) for a, b in PAIRS]
    assert_rows(
        records_df.select("file_path", "fields"), [*expected, ("small", ["1", "2"])]
    )
    assert (
        max(
            count
            for _, count in records_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(PAIRS) / 4
    )


def test_scan_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "reordered.csv": 'x,b,a\r\n0,"",1\r\n\r\n0,2\r\n0,3,4,surplus',
        "nested/miscased.csv": "A,b,b\n5,6,7\n",
        "spreadsheet.csv": "\ufeffa\n9\n",
        "header only.csv": "a,b\n",
        "empty.csv": "",
        "cut.csv.tmp": "a,b\n8,",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = [("1", None), (None, "2"), ("4", "3"), (None, "7"), ("9", None)]
    assert_rows(scan_csv(spark, str(tmp_path), PAIR_SCHEMA), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_read_in_blocks(spark, tmp_path, configure, line_end):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    rows = [*PAIRS, ("spans several blocks\n\n" * 40, '"\n"')]
    (tmp_path / "large + 50%.csv").write_bytes(
        to_csv_text([PAIR_SCHEMA, *rows], lineterminator=line_end).encode()
    )
    (tmp_path / "bare.csv").write_text("a," * 60 + "b\n")
    (tmp_path / "small.csv").write_text("a,b\n1,2\n")
    records_df = read_records(spark, str(tmp_path), whole_file_bytes=100)
    expected = [("large + 50%.csv", 2, [a or "", b or ""]) for a, b in rows]
    assert_rows(
        records_df.selectExpr(
            "split_part(file_path, '/', -1)", "size(header)", "fields"
        ),
        [*expected, ("bare.csv", 61, None), ("small.csv", 2, ["1", "2"])],
    )


@pytest.mark.parametrize("block_bytes", [None, 37, 101, 10_000])
def test_malformed_quoting_parses_consistently_across_block_sizes(
    spark, tmp_path, configure, block_bytes
):
    # The quoting is deliberately malformed: unescaped quotes, text after a closing quote, and a random mixture.
    text = (
        'id,name\np1,The 5" Studio\np2,"Ace" Gym\np3,"Two\nLines",x"y,"and\n""\nmore"\n'
    )
    text += (
        "".join(random.Random(4).choices(["a", ",", '"', '""', "\n", ',"'], k=900))
        + 'a"\nlast,row\n'
    )
    (tmp_path / "careless.csv").write_bytes(text.encode())
    if block_bytes:
        configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    records_df = read_records(
        spark, str(tmp_path), whole_file_bytes=0 if block_bytes else len(text)
    )
    header, *expected = (
        list(record) for record in parse_file(tmp_path / "careless.csv") if record
    )
    assert_rows(
        records_df.select("header", "fields"), [(header, fields) for fields in expected]
    )


@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_export_overwrites_previous_output_with_single_file(
    spark, tmp_path, configure, file_system
):
    # Only RawLocalFileSystem supports native concat, so the two file systems exercise different code paths.
    configure(
        {
            "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
            "fs.file.impl.disable.cache": "true",
        }
    )
    path = tmp_path / "out.csv"
    export_csv(frame(spark, PAIR_SCHEMA, []), str(path), PAIR_SCHEMA)
    assert parse_file(path) == [("a", "b")]
    export_csv(frame(spark, PAIR_SCHEMA, PAIRS).repartition(5), str(path), PAIR_SCHEMA)
    header, *records = parse_file(path)
    assert header == ("a", "b")
    assert_rows(records, [(a or "", b or "") for a, b in PAIRS])
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["out.csv"]


def test_single_file_option_controls_export_layout(spark, tmp_path):
    path = tmp_path / "out.csv"
    export_csv(frame(spark, PAIR_SCHEMA, [("first", "1")]), str(path), PAIR_SCHEMA)
    export_csv(
        frame(spark, PAIR_SCHEMA, PAIRS).repartition(3),
        str(path),
        PAIR_SCHEMA,
        single_file=False,
    )
    assert [parse_file(part)[0] for part in path.glob("*.csv")] == [("a", "b")] * 3
    assert_rows(
        scan_csv(spark, str(path), PAIR_SCHEMA),
        [(a or None, b or None) for a, b in PAIRS],
    )

    export_csv(frame(spark, PAIR_SCHEMA, [("third", "3")]), str(path), PAIR_SCHEMA)
    assert parse_file(path) == [("a", "b"), ("third", "3")]
    assert_rows(scan_csv(spark, str(tmp_path), PAIR_SCHEMA), [("third", "3")])


def test_failed_export_preserves_previous_output(spark, tmp_path):
    df = frame(spark, PAIR_SCHEMA, [("1", "2")])
    export_csv(df, str(tmp_path / "out.csv"), PAIR_SCHEMA)
    with pytest.raises(Exception, match="never"):
        export_csv(with_runtime_failure(df), str(tmp_path / "out.csv"), PAIR_SCHEMA)
    assert parse_file(tmp_path / "out.csv") == [("a", "b"), ("1", "2")]


def test_land_partition_overwrites_only_target_partition(spark, tmp_path):
    root, source = str(tmp_path), "a/b: 100%"

    def read_partitions():
        return scan_partitioned(spark, root, PAIR_SCHEMA).drop("b")

    land_partition(frame(spark, PAIR_SCHEMA, [("kept",)]), root, source, "2025-01-01")
    for value in ("first", "second"):
        land_partition(
            frame(spark, PAIR_SCHEMA, [(value,)]), root, source, "2025-01-02"
        )
    with pytest.raises(Exception, match="never"):
        land_partition(
            with_runtime_failure(frame(spark, PAIR_SCHEMA, [("third",)])),
            root,
            source,
            "2025-01-02",
        )
    assert_rows(
        read_partitions(),
        [("kept", source, "2025-01-01"), ("second", source, "2025-01-02")],
    )

    land_partition(frame(spark, PAIR_SCHEMA, []), root, source, "2025-01-02")
    assert_rows(read_partitions(), [("kept", source, "2025-01-01")])
    assert [
        parse_file(path) for path in tmp_path.glob("*/run_date=2025-01-02/*.csv")
    ] == [[("a", "b")]]


def test_external_table_reads_files_from_other_writers(spark, tmp_path):
    partition_dir = tmp_path / "source=feed" / "run_date=2025-01-02"
    partition_dir.mkdir(parents=True)
    records = [
        ("p1", "NaN", "", "x", "", "2025-01-01"),
        ("p2", "4", "7", "x", "pl", "2025-01-01 10:00:00"),
    ]
    (partition_dir / "ratings.csv").write_bytes(
        to_csv_text([RATING_FILE, *records]).encode()
    )
    (partition_dir / "upload.csv.tmp").write_text("provider_id\np3,cut")
    table_df = register_external_table(
        spark, "other_writers", str(tmp_path), RATING_FILE
    )
    common = (date(2025, 1, 1), "feed", "2025-01-02")
    assert_rows(
        table_df,
        [
            ("p1", math.nan, None, "x", None, *common),
            ("p2", 4.0, 7, "x", "pl", *common),
        ],
    )

    (partition_dir / "bad.csv").write_bytes(
        to_csv_text([RATING_FILE, ("p4", "n/a", "", "", "", "")]).encode()
    )
    with pytest.raises(Exception, match="MALFORMED"):
        register_external_table(
            spark, "other_writers", str(tmp_path), RATING_FILE
        ).collect()


def test_schema_inference_drops_leading_zeros(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,rating,day\n02134,4.5,2025-01-02\n")
    assert_rows(scan_inferred(spark, str(tmp_path)), [(2134, 4.5, date(2025, 1, 2))])
