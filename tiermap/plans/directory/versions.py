"""Track listing changes between snapshots, as a change feed and as an SCD Type 2 table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.ranking import first_per_key
from tiermap.operators.runs import run_dates, with_run_labels
from tiermap.schemas import string_columns
from tiermap.sources.keyed_table import KeyedTable

TRACKED_COLUMNS = ("display_name", "category", "website", "phone", "city")

PROVIDER_VERSION = {
    "provider_id": "string",
    "version_no": "int",
    **string_columns(*TRACKED_COLUMNS),
    "valid_from": "date",
    "valid_to": "date",
}


def _entries(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate to one `entry` struct per key, ordering by the tracked columns with nulls last. Drop null ids."""
    with_id = listings.filter("provider_id IS NOT NULL")
    deduplicated = first_per_key(
        with_id, keys, [F.asc_nulls_last(name) for name in TRACKED_COLUMNS]
    )
    return deduplicated.select(*keys, F.struct(*TRACKED_COLUMNS).alias("entry"))


def _build_timeline(snapshots: DataFrame) -> DataFrame:
    """Return each entry with its adjacent run dates, the prior run's entry (`before`) and a still-listed flag (`stays`)."""
    dates = run_dates(snapshots)
    adjacent_runs = list(zip(dates, [None, *dates], [*dates[1:], None]))
    entries = with_run_labels(
        _entries(snapshots, ["provider_id", "run_date"]),
        ["last_run", "next_run"],
        adjacent_runs,
    )
    window = "OVER (PARTITION BY provider_id ORDER BY run_date)"
    return entries.selectExpr(
        "*",
        f"if(lag(run_date) {window} = last_run, lag(entry) {window}, NULL) AS before",
        f"lead(run_date) {window} <=> next_run AS stays",
    )


def provider_changes(snapshots: DataFrame) -> DataFrame:
    """Return the providers 'added', 'removed' or 'changed' in each run after the first, with the changed columns."""
    changed_columns = ", ".join(
        f"if(entry.{name} <=> before.{name}, NULL, '{name}')"
        for name in TRACKED_COLUMNS
    )
    upsert_event = f"""named_struct(
        'run_date', run_date,
        'change_type', CASE
            WHEN before IS NULL AND last_run IS NOT NULL THEN 'added'
            WHEN entry != before THEN 'changed'
        END,
        'changed_columns', if(before IS NULL, NULL, concat_ws(',', {changed_columns}))
    )"""
    delete_event = "named_struct('run_date', next_run, 'change_type', if(stays, NULL, 'removed'), 'changed_columns', NULL)"
    return (
        _build_timeline(snapshots)
        .selectExpr("provider_id", f"inline(array({upsert_event}, {delete_event}))")
        .filter("change_type IS NOT NULL")
        .select("run_date", "provider_id", "change_type", "changed_columns")
    )


def provider_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per provider and span of consecutive snapshots with the same entry.

    `valid_to` is the first snapshot date on which the version no longer applied, or null for a current version.
    """
    version_no = "int(count_if(NOT entry <=> before) OVER (PARTITION BY provider_id ORDER BY run_date))"
    return (
        _build_timeline(snapshots)
        .withColumn("version_no", F.expr(version_no))
        .groupBy("provider_id", "version_no", "entry")
        .agg(
            F.expr("date(min(run_date)) AS valid_from"),
            F.expr("date(max_by(next_run, run_date)) AS valid_to"),
        )
        .select("provider_id", "version_no", "entry.*", "valid_from", "valid_to")
    )


def version_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores `provider_versions`."""
    return KeyedTable(spark, path, PROVIDER_VERSION, ["provider_id", "version_no"])


def merge_snapshot(table: KeyedTable, snapshot: DataFrame, run_date: str) -> None:
    """Merge a snapshot into the SCD Type 2 table, upserting only the versions it closes or opens.

    Snapshots are merged in date order. A snapshot that is not newer than the table's last change is
    treated as already merged and skipped.
    """
    existing = table.read()
    last_change_date = existing.selectExpr(
        "string(max(coalesce(valid_to, valid_from)))"
    ).first()[0]
    if last_change_date is not None and run_date <= last_change_date:
        return
    effective_date = F.lit(run_date).cast("date")
    latest_versions = first_per_key(existing, ["provider_id"], [F.desc("version_no")])
    joined = latest_versions.join(
        _entries(snapshot, ["provider_id"]), "provider_id", "full"
    ).withColumn(
        "in_force",
        F.expr(
            f"if(version_no IS NOT NULL AND valid_to IS NULL, struct({', '.join(TRACKED_COLUMNS)}), NULL)"
        ),
    )
    changed = joined.filter("NOT entry <=> in_force")
    closed_versions = (
        changed.filter("in_force IS NOT NULL")
        .withColumn("valid_to", effective_date)
        .select(*PROVIDER_VERSION)
    )
    new_versions = changed.filter("entry IS NOT NULL").select(
        "provider_id",
        F.expr("coalesce(version_no, 0) + 1 AS version_no"),
        "entry.*",
        effective_date.alias("valid_from"),
    )
    table.upsert(closed_versions.unionByName(new_versions, allowMissingColumns=True))
