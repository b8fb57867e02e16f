"""Tests that compare job results with their reference SQL queries run in DuckDB."""

import duckdb
import pytest

from profilekit.plans import (
    archive,
    audits,
    deliveries,
    records,
    snapshots,
    submission,
    train_table,
)
from profilekit.plans.sql import load_sql
from profilekit.sources.tables import COLUMN_TYPES
from profilekit.streaming import summaries
from tests.compare import EXACT_TOLERANCE, assert_rows

JOBS_BY_SQL = {
    "fetch_plan": archive.plan_archive_fetch,
    "parsed_paths": archive.parse_archive_paths,
    "month_completeness": archive.archive_month_completeness,
    "gap_runs": archive.archive_gap_runs,
    "arrivals_per_clock_hour": summaries.stream_archive_progress,
    "header_report": deliveries.check_csv_headers,
    "cast_errors": deliveries.report_csv_cast_errors,
    "missing_values": audits.audit_missing_values,
    "row_assignments": train_table.assign_chunks_and_shards,
    "shard_health": records.validate_record_shards,
    "records_by_mode": records.split_records_by_mode,
    "steps_per_epoch": records.count_steps_per_epoch,
    "validation_batches": records.cut_validation_batches,
    "slab_verdicts": snapshots.validate_snapshot_slabs,
    "hour_coverage": snapshots.snapshot_hour_coverage,
    "id_alignment": submission.check_submission_alignment,
}


@pytest.mark.also_on("sf0.01")
@pytest.mark.parametrize("name", JOBS_BY_SQL)
def test_job_matches_reference_sql(spark, tables, name):
    with duckdb.connect() as conn:
        for table in COLUMN_TYPES:
            conn.read_parquet(f"{tables.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(load_sql(name))
        result = JOBS_BY_SQL[name](spark, tables.folder)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall(), key=2, **EXACT_TOLERANCE)
