"""Tests for the streaming jobs with late data, duplicate rows and crash recovery."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import RUN_DATES
from tests.support import assert_matches_sql, assert_rows, get_executed_plan, frame
from tiermap.plans.inputs import current_locations, current_providers
from tiermap.sources.tables import read_table
from tiermap.sql_text import load_sql
from tiermap.streaming import lookups, ratings
from tiermap.streaming.batch_log import BatchLog
from tiermap.streaming.replay import deliver, replay

JOBS = {
    "stream_latest_ratings": ratings.LatestRatings,
    "stream_provider_map": ratings.ProviderMap,
    "stream_tier_alerts": ratings.TierAlerts,
    "stream_response_ingest": lookups.ResponseIngest,
    "stream_lookup_health": lookups.LookupHealth,
    "stream_search_details": lookups.SearchDetails,
}


def make_job(spark, name, data_dir, base_dir):
    needs_static_dfs = JOBS[name] is ratings.ProviderMap
    static_dfs = (
        (current_providers(spark, data_dir), current_locations(spark, data_dir))
        if needs_static_dfs
        else ()
    )
    return JOBS[name](spark, f"{base_dir}/inbox", f"{base_dir}/job", *static_dfs)


def crash_before_commit(job):
    """Run the job and simulate a crash after it writes the next micro-batch but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("crashed on purpose")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        job.catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_rows_duplicates_and_crash(
    spark, awkward_dir, tmp_path, name
):
    if JOBS[name] is ratings.TierAlerts:
        batch_filters = [
            F.col("run_date").isin(dates)
            for dates in (RUN_DATES[:1], RUN_DATES[1:4], RUN_DATES[3:])
        ]
    else:
        bucket = F.pmod(F.hash("*"), F.lit(4))
        batch_filters = [
            bucket.isin(bucket_ids) for bucket_ids in ([0, 1], [2], [3, 0])
        ]

    for batch_index, batch_filter in enumerate(batch_filters):
        job = make_job(spark, name, awkward_dir, tmp_path)
        for table in job.inputs:
            input_df = read_table(spark, awkward_dir, table).withColumn(
                "is_part", batch_filter
            )
            deliver(
                input_df.filter("is_part").drop("is_part"),
                job.inbox,
                table,
                f"part-{batch_index}",
            )
        if batch_index == 1:
            crash_before_commit(job)
        else:
            job.catch_up()
    assert_matches_sql(job.result(), awkward_dir, load_sql(name))


def test_batch_with_nonadjacent_dates_preserves_intermediate_dates(spark, tmp_path):
    def make_log_row(key, request_id, day, hour):
        timestamp = datetime(2025, 1, day, hour, tzinfo=UTC)
        return (
            key,
            request_id,
            "2025-01-01",
            timestamp,
            200,
            1,
            '{"places":[{"id":"pl1"}]}',
        )

    job = lookups.SearchDetails(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    batches = {
        "around-midnight": (
            [make_log_row("text", 1, 2, 23)],
            [make_log_row("pl1", 7, 3, 1)],
        ),
        "distant-days": (
            [make_log_row("text", 2, 1, 12), make_log_row("text", 3, 10, 12)],
            [],
        ),
    }
    for name, logs in batches.items():
        for table, rows in zip(job.inputs, logs):
            deliver(frame(spark, table, rows), job.inbox, table, name)
        job.catch_up()
    assert_rows(
        job.result().drop("places_id"),
        [(1, 7, 7_200_000), (2, None, None), (3, None, None)],
    )


def test_read_extent_reads_only_batch_range(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    schema = {"at": "bigint", "day": "string"}
    log = BatchLog(spark, str(tmp_path), schema, day="day")
    for batch_id, rows in enumerate(
        [[(1, "mon"), (2, "mon")], [(5, "mon"), (6, "tue")], [(9, "mon")]]
    ):
        log.append(frame(spark, schema, rows), batch_id)
    in_range_df = log.read_extent(
        log.extent_of(frame(spark, schema, [(4, "mon"), (7, "mon"), (7, "wed")]), "at")
    )
    assert_rows(in_range_df, [(5, "mon", 1)])
    assert "GreaterThanOrEqual(at,4), LessThanOrEqual(at,7)" in get_executed_plan(
        in_range_df.distinct()
    )
    assert log.read_extent(log.extent_of(frame(spark, schema, []), "at")).isEmpty()


def test_map_starts_with_every_provider_unrated(spark, awkward_dir, tmp_path):
    job = make_job(spark, "stream_provider_map", awkward_dir, tmp_path)
    job.catch_up()
    unrated_sql = f"WITH rating_history AS (FROM main.rating_history LIMIT 0) FROM ({load_sql('provider_map')})"
    assert_matches_sql(job.result(), awkward_dir, unrated_sql)


def test_running_job_picks_up_new_files(spark, awkward_dir, tmp_path):
    job = make_job(spark, "stream_latest_ratings", awkward_dir, tmp_path)
    query = job.start("1 second")
    try:
        deliver(
            read_table(spark, awkward_dir, "rating_history"),
            job.inbox,
            "rating_history",
            "all",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), awkward_dir, load_sql("latest_ratings"))


def test_rejected_responses_preserve_raw_body(spark, awkward_dir, tmp_path):
    job = make_job(spark, "stream_response_ingest", awkward_dir, tmp_path)
    replay(job, awkward_dir, deliveries=1)
    bodies = dict(
        read_table(spark, awkward_dir, "search_responses")
        .select("request_id", "body")
        .collect()
    )
    for row in job.matches.read().collect():
        del bodies[row.request_id]
    assert_rows(job.rejects.read().select("request_id", "body"), bodies.items())
