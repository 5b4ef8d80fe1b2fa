"""Test that each query returns the same rows as its reference SQL, if it has any."""

import pytest

from tests.support import assert_matches_sql
from tiermap.errors import DataQualityError
from tiermap.registry import named_queries
from tiermap.sql_text import load_sql, sql_files

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql_files().keys())
QUALITY_GATED_QUERIES = [
    "daily_refresh",
    "export_provider_map",
    "publish_gate",
    "rebuild_from_archive",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, load_sql(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_in_default_session(plain_spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](plain_spark, awkward_dir), awkward_dir, load_sql(name)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUALITY_GATED_QUERIES))
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, empty_dir, load_sql(name))
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", QUALITY_GATED_QUERIES)
def test_empty_map_fails_quality_check(spark, empty_dir, name):
    with pytest.raises(DataQualityError, match="0 rows"):
        QUERIES[name](spark, empty_dir)
