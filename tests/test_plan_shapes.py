"""Tests for scans, shuffles and broadcasts in query plans, and for consistent results across session configs."""

import re

import pytest

from profilekit.functions.scaling import Scaling
from profilekit.operators.blocks import to_blocks
from profilekit.operators.chunks import Chunking
from profilekit.operators.loss_table import ValidationTargets
from profilekit.operators.statistics import (
    TARGET_POSITIONS,
    first_template_row,
    fit_stats,
)
from profilekit.plans import audits, deliveries, evaluation, prediction, snapshots
from profilekit.sources.outputs import write_table
from profilekit.sources.tables import read_table
from profilekit.streaming import summaries
from tests.compare import assert_rows, full_plan, physical_plan, rows_of, sql_settings

CHUNKING = Chunking(123, tuple(range(10, 110, 10)))
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.ansi.enabled": False,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_scanned_columns(df):
    return re.findall(
        r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", full_plan(df)))
    )


def test_fit_stats_scans_each_target_once_and_skips_first_chunk_via_pushdown(
    spark, odd_tables
):
    stats = fit_stats(
        read_table(spark, odd_tables.folder, "train_rows"),
        CHUNKING,
        [1.0] * 924,
        TARGET_POSITIONS,
    )
    value_columns = [name for name in get_scanned_columns(stats) if name != "row_id"]
    assert len(value_columns) == len(set(value_columns)) == 368
    assert "GreaterThanOrEqual(row_id,10)" in full_plan(stats)


def test_blocks_avoid_shuffle_and_support_column_and_partition_pruning(
    spark, odd_tables, out_dir
):
    blocks = to_blocks(
        read_table(spark, odd_tables.folder, "train_rows"),
        CHUNKING,
        Scaling([0.0] * 924, [1.0] * 924),
    )
    assert "Exchange" not in physical_plan(blocks)
    block_df = (
        write_table(blocks, out_dir, ["chunk"]).filter("chunk = 3").select("grp_12")
    )
    assert get_scanned_columns(block_df) == ["grp_12"]
    assert re.search(r"PartitionFilters: \[[^]]*= 3\)", full_plan(block_df))


def test_constraints_scan_only_water_features_of_test_table(spark, odd_tables):
    scanned_columns = get_scanned_columns(
        prediction.apply_physical_constraints(spark, odd_tables.folder)
    )
    assert (
        sum(name.startswith(("state_", "pbuf_", "cam_")) for name in scanned_columns)
        == 180
    )


def test_template_weights_are_read_with_predicate_pushdown(spark, odd_tables):
    first_row = first_template_row(
        read_table(spark, odd_tables.folder, "submission_template")
    )
    assert "EqualTo(row_id,-20)" in full_plan(first_row)


def test_csv_header_check_avoids_sort(spark, odd_tables):
    assert "Sort" not in physical_plan(
        deliveries.check_csv_headers(spark, odd_tables.folder)
    )


def test_error_quantiles_range_partition_by_run_before_explode(spark, odd_tables):
    explode_child_plan = physical_plan(
        evaluation.approx_error_quantiles(spark, odd_tables.folder)
    ).split("Generate")[1]
    assert re.search(
        r"rangepartitioning\(trial\S* [^,]*, epoch\S* [^,]*, record_id",
        explode_child_plan,
    )


def test_micro_batch_scans_only_matching_target_buckets(spark, odd_tables, out_dir):
    outputs, records = (
        read_table(spark, odd_tables.folder, name)
        for name in ("valid_outputs", "shard_records")
    )
    plan = full_plan(
        ValidationTargets(records, out_dir).pairs(outputs.filter("record_id = 0"))
    )
    assert "shard_records" not in plan and re.search(
        r"PartitionFilters: \[[^]]*\(bucket\S* = \d+\)", plan
    )


@pytest.mark.parametrize(
    "job", [prediction.apply_physical_constraints, evaluation.skill_per_target]
)
def test_predictions_and_records_are_not_broadcast_despite_small_size_estimates(
    spark, odd_tables, job
):
    result = job(spark, odd_tables.folder)
    result.collect()
    assert "Broadcast" not in physical_plan(result)


@pytest.mark.parametrize(
    "job, key",
    [
        (prediction.apply_physical_constraints, 1),
        (snapshots.validate_snapshot_slabs, 1),
        (snapshots.audit_grid_cleaning, 2),
        (deliveries.check_csv_headers, 1),
        (audits.check_depletion_rule, 1),
        (summaries.stream_archive_progress, 1),
    ],
)
def test_results_are_independent_of_session_config(spark, odd_tables, job, key):
    baseline = rows_of(job(spark, odd_tables.folder))
    with sql_settings(spark, NON_DEFAULT_SPARK_CONF):
        assert_rows(job(spark, odd_tables.folder), baseline, key)
