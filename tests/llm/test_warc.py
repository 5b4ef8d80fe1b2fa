"""Tests for WARC archive round trips and file format compatibility with other readers."""

import io
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import add_conflicting_columns, generate_text, records, sha256
from tests.support import assert_rows, frame
from tiermap.llm.seekable import SeekableReader
from tiermap.llm.tables import CORPUS_SCHEMAS
from tiermap.llm.warc import (
    BundleSizeLimits,
    fetch_records,
    read_archive,
    read_index,
    resolve_revisits,
    write_archive,
)

HOT = generate_text("hot", 100)
LEAST = "é" * 50
SMALL = "x" * 99
# One synthetic page has a payload that mimics a WARC record and a URL that attempts header injection.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
PAGES = [
    *(
        (
            page_id,
            f"https://a.example/{page_id}",
            generate_text(page_id, 80) if page_id % 3 else HOT,
        )
        for page_id in range(3, 200)
    ),
    *(
        (page_id, "https://b.example/", html)
        for page_id, html in enumerate([LEAST, LEAST, SMALL, SMALL, "", None], 200)
    ),
    (300, "https://c.example/\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
    (301, None, generate_text("long", 100_000)),
    (None, "https://d.example/ü: x", HOT),
    *[(302, "https://e.example/", generate_text("twice", 50))] * 2,
]


def make_pages_df(spark, rows):
    return frame(spark, CORPUS_SCHEMAS["pages"], rows).repartition(3)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "50% of [a] crawl"
    pages_df = add_conflicting_columns(
        make_pages_df(spark, PAGES), "digest", "payload", "record_id"
    )
    write_archive(
        pages_df,
        str(archive_dir),
        datetime(2025, 1, 2, tzinfo=UTC),
        packing=BundleSizeLimits(4000, 6000),
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, archive):
    archive_df = read_archive(spark, str(archive))
    rows = records(resolve_revisits(archive_df))
    original_ids = {HOT: 3, LEAST: 200}
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )
        for page_id, _, html in PAGES
        for original_id in [original_ids.get(html, page_id)]
    ]
    assert_rows(
        [
            (r["page_id"], bytes(r["payload"]), r["record_type"], r["original_page_id"])
            for r in rows
        ],
        expected,
    )
    assert all(row["stated_digest"] == sha256(bytes(row["payload"])) for row in rows)
    edge_case_urls = {
        "about:blank",
        "https://c.example/%0D%0AWARC-Type: revisit",
        "https://d.example/ü: x",
    }
    assert edge_case_urls <= {row["url"] for row in rows}
    assert archive_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()


def test_bundles_are_valid_zstandard_with_seek_table(spark, archive):
    index = read_index(spark, str(archive)).collect()
    assert len(index) == len(PAGES) and len({entry.bundle for entry in index}) > 3
    for entry in index:
        compressed = (archive / "bundles" / entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", compressed[-9:])
        frame_sizes = list(
            struct.iter_unpack("<II", compressed[-9 - 8 * n_frames : -9])
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        assert magic == 0x8F92EAB1 and len(decompressed) == sum(
            size for _, size in frame_sizes
        )

        start = sum(size for _, size in frame_sizes[: entry.frame]) + entry.offset
        header, _, block = decompressed[start : start + entry.length].partition(
            b"\r\n\r\n"
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {entry.record_id}".encode() in header
        )
        assert len(block) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4


def test_large_bundle_is_split_across_tasks(spark, tmp_path):
    pages = [(page_id, None, generate_text(page_id, 30)) for page_id in range(20)]
    write_archive(
        make_pages_df(spark, pages).coalesce(1),
        str(tmp_path),
        packing=BundleSizeLimits(frame_bytes=1),
    )
    assert len(list((tmp_path / "bundles").glob("*.zst"))) == 1
    archive_df = read_archive(spark, str(tmp_path), split_frames=3)
    assert_rows(
        archive_df.selectExpr("page_id", "string(payload)"),
        [(page_id, html) for page_id, _, html in pages],
    )
    rows_per_task = (
        archive_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sorted(count for _, count in rows_per_task) == [2, *[3] * 6]


def test_fetches_records_by_id(spark, archive):
    requested_df = read_archive(spark, str(archive)).filter(
        "page_id IN (4, 5, 6, 150, 300)"
    )
    assert sorted(fetch_records(requested_df, str(archive)).collect()) == sorted(
        requested_df.collect()
    )


def test_ignores_orphan_files_and_raises_on_corruption(spark, tmp_path):
    write_archive(make_pages_df(spark, PAGES[:1]), str(tmp_path))
    (bundle,) = (tmp_path / "bundles").glob("*.zst")
    # Deliberately corrupt files: first a partial write left by a lost executor, then a bundle with a flipped bit.
    (tmp_path / "bundles" / "lost.warc.zst").write_bytes(bundle.read_bytes()[:50])
    assert read_archive(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="cut off"):
        SeekableReader(io.BytesIO(bundle.read_bytes()[:-1]))

    corrupted = bytearray(bundle.read_bytes())
    corrupted[100] ^= 1
    bundle.write_bytes(corrupted)
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()
