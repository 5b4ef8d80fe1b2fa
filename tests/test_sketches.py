"""Test that sketch estimates stay within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import collect_rows, run_sql, write_tables
from tiermap.plans.ratings import queries


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a history whose cardinality exceeds every sketch's capacity, with places near the frequency thresholds."""
    rng = random.Random(6)
    place_ids = [f"rare{i}" for i in range(90_000)] + ["hot"] * 40_000
    place_ids += [
        f"often{count}" for count in range(100, 400, 10) for _ in range(count)
    ]
    rng.shuffle(place_ids)
    rows = [
        (
            f"p{rng.randrange(60_000)}",
            rng.gauss(4, 1),
            i,
            None,
            place_id,
            None,
            rng.choice("ab"),
            "2025-01-06",
        )
        for i, place_id in enumerate(place_ids)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), rating_history=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_distinct_coverage(spark, data_dir):
    counts_sql = """
        SELECT source, date_trunc('month', run_date::DATE)::DATE AS month_start,
            count(*), count(DISTINCT provider_id), count(DISTINCT places_id)
        FROM rating_history GROUP BY ROLLUP (source, month_start)"""
    exact_counts = {row[:2]: row[2:] for row in query_exact_rows(data_dir, counts_sql)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_distinct_coverage(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for group, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[group][0] == row_count
        assert estimates[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_quantiles(spark, data_dir):
    values_by_group = defaultdict(list)
    metrics_sql = """
        SELECT source, 'rating', rating FROM rating_history WHERE NOT isnan(rating)
        UNION ALL SELECT source, 'reviews_count', reviews_count FROM rating_history WHERE reviews_count IS NOT NULL"""
    for source, metric, value in query_exact_rows(data_dir, metrics_sql):
        values_by_group[source, metric].append(value)
    estimates = collect_rows(queries.approx_review_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(values_by_group)
    for source, metric, percentile, count, estimate in estimates:
        values = values_by_group[source, metric]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percentile - 1) * count
        )


def test_frequent_places(spark, data_dir):
    counts = Counter(
        dict(
            query_exact_rows(
                data_dir,
                "SELECT places_id, count(places_id) FROM rating_history GROUP BY ALL",
            )
        )
    )
    total = counts.total()
    estimates = collect_rows(queries.approx_frequent_places(spark, data_dir))
    assert {
        place_id for place_id, count in counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for place_id, estimate, total_rows in estimates:
        assert total_rows == total and counts[place_id] >= 0.001 * total
        assert abs(estimate - counts[place_id]) <= 0.001 * total
