"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    generate_text,
    records,
    write_corpus,
)
from tests.support import assert_rows
from tiermap.llm import queries
from tiermap.llm.__main__ import QUERIES, main
from tiermap.llm.tables import (
    CORPUS_SCHEMAS,
    read_corpus_table,
    read_repartitioned_documents,
)
from tiermap.sources.scratch import materialize_scratch_table
from tiermap.sql_text import load_sql


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory):
    texts = [None, "", "a shared line that is long enough\n", "é" * 50, "x" * 99] * 3
    docs = list(enumerate(texts))
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    return write_corpus(tmp_path_factory.mktemp("nulls"), documents=docs, pages=pages)


@pytest.mark.parametrize("folder", ["small_dir", "nulls_dir"])
@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.archived_pages])
def test_queries_match_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for name in CORPUS_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result_df = query(spark, data_dir)
        expected = conn.sql(load_sql(query.__name__))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_saves_query_result(spark, nulls_dir, tmp_path):
    main(["benchmark_leaks", "--data", nulls_dir, "--save", f"{tmp_path}/leaks"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/leaks"),
        [(doc_id, False, 0, "") for doc_id in range(15)],
    )


def test_single_file_is_repartitioned_without_losing_rows(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("tiermap.llm.tables._SPREAD_BYTES", (1000, 1 << 30))
    docs_df = read_repartitioned_documents(spark, small_dir)
    assert (
        docs_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert_rows(docs_df, read_corpus_table(spark, small_dir, "documents").collect())


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    footer = "All rights reserved by nobody at all"
    benchmark_text = generate_text("item", 30)
    original = generate_text("original", 2000)
    docs = [
        *((doc_id, f"{generate_text(doc_id, 60)}\n{footer}") for doc_id in (1, 2, 3)),
        (4, "### ".join(generate_text(4, 80).split())),
        (5, original),
        (6, f"{original} again"),
        (7, f"{generate_text(7, 60)} {benchmark_text}"),
        *EDGE_CASE_DOCS,
    ]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_text)])
    expected_ids = {
        "quality_rules": [None, -8, -8, -7, -7, -4, 1, 2, 3, 5, 6, 7],
        "line_dedup": [None, -8, -8, -7, -7, -4, 1, 2, 3, 5, 6, 7],
        "simhash_near_dedup": [None, -8, -7, -7, -4, 1, 2, 3, 5, 7],
        "benchmark_decontamination": [None, -8, -7, -7, -4, 1, 2, 3, 5],
        "bpe_encoding": [None, -8, -7, -7, -4, 1, 2, 3, 5],
    }
    stage_df = input_df = add_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "kept", "kept_text", "leaks"
    )
    for name, stage in corpus_pipeline.STAGES:
        stage_df = materialize_scratch_table(stage(spark, stage_df, data_dir), name)
        rows = records(stage_df)
        assert_rows([(row["doc_id"],) for row in rows], zip(expected_ids[name]))
        if name != "bpe_encoding":
            assert stage_df.dtypes == input_df.dtypes
            assert_conflicting_columns_preserved(rows[0])
        if name == "line_dedup":
            assert [row["doc_id"] for row in rows if footer in row["text"]] == [3]
            assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert_rows(
        corpus_pipeline.run(spark, data_dir).drop("token_ids"),
        stage_df.drop("token_ids").collect(),
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, nulls_dir, tmp_path, monkeypatch
):
    started_stages = []
    conditions = {
        "first": "doc_id > 1",
        "second": "raise_error('stopped') IS NULL",
        "third": "doc_id < 5",
    }

    def make_stage(name):
        def apply_filter(spark, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.filter(conditions[name])

        return name, apply_filter

    def run_pipeline(data_dir):
        return corpus_pipeline.run(
            spark, data_dir, stages_folder=f"{tmp_path}/stages [1]"
        ).select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_pipeline(nulls_dir)
    conditions["second"] = "doc_id != 3"
    for _ in range(2):
        assert_rows(run_pipeline(nulls_dir), [(2,), (4,)])
        assert started_stages == ["first", "second", "second", "third"]
    assert run_pipeline(write_corpus(tmp_path)).isEmpty()
