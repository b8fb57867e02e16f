"""Tests for target weights, column statistics, blocks and shards of the wide training table."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from profilekit.layout import COLUMN_NAMES, TARGET_NAMES
from profilekit.operators.blocks import table_records
from profilekit.plans import train_table
from tests import handmade
from tests.brute_force import GROUP_BY_POSITION, Tables
from tests.compare import (
    EXACT_TOLERANCE,
    FLOAT_TOLERANCE,
    assert_rows,
    data_files,
    read_report,
)


def expected_shards(tables):
    return [
        (row_id, shard, idx, f"train_data_{shard:03d}", values[:556], values[556:])
        for row_id, shard, idx, values in tables.table_records
    ]


def test_reads_target_weights_from_first_template_row(spark, tables):
    def null_safe_equals(left, right):
        return left == right or (
            None not in (left, right) and math.isnan(left) and math.isnan(right)
        )

    rows = tables.rows("submission_template")
    expected = [
        (
            index,
            name,
            GROUP_BY_POSITION[556 + index],
            first_row[name],
            sum(not null_safe_equals(row[name], first_row[name]) for row in rows),
        )
        for first_row in rows[:1]
        for index, name in enumerate(TARGET_NAMES)
    ]
    assert_rows(
        train_table.read_target_weights(spark, tables.folder),
        expected,
        **EXACT_TOLERANCE,
    )


def test_column_stats_skip_first_chunk_and_apply_lower_bounds(spark, tables):
    expected = [
        (pos, COLUMN_NAMES[pos], GROUP_BY_POSITION[pos], *stats)
        for pos, stats in enumerate(tables.fit)
    ]
    assert_rows(train_table.fit_column_stats(spark, tables.folder), expected, rtol=1e-7)


def test_stats_refresh_updates_only_targets_and_is_idempotent(spark, tables, out_dir):
    feature_stats = [
        (pos, tables.saved[0][pos], tables.saved[1][pos], False) for pos in range(556)
    ]
    target_stats = [
        (pos, tables.fit[pos][1], tables.fit[pos][3], True) for pos in range(556, 924)
    ]
    for _ in range(2):
        assert_rows(
            train_table.refresh_target_stats(spark, tables.folder, out_dir=out_dir),
            feature_stats + target_stats,
        )


def test_blocks_contain_standardised_groups_without_duplicates_after_rerun(
    spark, tables, out_dir
):
    expected = [
        (row_id, group_id, shard // 10, values[GROUP_BY_POSITION == group_id])
        for row_id, shard, _, values in tables.table_records
        for group_id in range(17)
    ]
    train_table.standardise_train_table(spark, tables.folder, out_dir=out_dir)
    blocks_df = train_table.standardise_train_table(
        spark, tables.folder, out_dir=out_dir
    )
    assert_rows(blocks_df, expected, key=2, **FLOAT_TOLERANCE)
    assert len(pq.read_table(f"{out_dir}/saved_stats.parquet")) == 924
    n_dropped_rows = len(tables.train) - len(tables.table_records)
    assert (
        read_report(f"{out_dir}/reports/chunks.json")["rows_past_last_chunk"]
        == n_dropped_rows
    )


def test_assigns_chunk_rows_to_shards_round_robin(spark, tables):
    assert_rows(
        train_table.build_table_shards(spark, tables.folder),
        expected_shards(tables),
        **FLOAT_TOLERANCE,
    )


def test_restart_skips_completed_chunks_unless_input_changes(
    spark, odd_tables, tmp_path, out_dir, monkeypatch
):
    def fail_in_second_wave(blocks_df):
        return table_records(blocks_df).filter(assert_true(col("shard") < 70).isNull())

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(train_table, "table_records", fail_in_second_wave)
        train_table.build_table_shards(
            spark, odd_tables.folder, out_dir=out_dir, rows_per_wave=60
        )
    shards_dir = Path(out_dir, "shard_records.parquet", "source=table")
    completed_files = data_files(f"{out_dir}/blocks") | set(
        shards_dir.glob("shard=*/part-*")
    )
    assert len(list(shards_dir.glob("shard=*"))) == 50

    (shards_dir / "shard=50").mkdir()
    (shards_dir / "shard=50" / "part-half-written.parquet").write_bytes(b"PAR1")
    records_df = train_table.build_table_shards(
        spark, odd_tables.folder, out_dir=out_dir
    )
    assert_rows(records_df, expected_shards(odd_tables), **FLOAT_TOLERANCE)
    assert completed_files < data_files(out_dir)

    truncated_input_dir = handmade.write_tables(
        tmp_path, "submission_template", train_rows=handmade.train_rows()[:7]
    )
    records_df = train_table.build_table_shards(
        spark, truncated_input_dir, out_dir=out_dir
    )
    assert_rows(
        records_df, expected_shards(Tables(truncated_input_dir)), **FLOAT_TOLERANCE
    )

    missing_group_df = spark.read.parquet(f"{out_dir}/blocks").withColumn(
        "grp_12", lit(None).cast("array<float>")
    )
    with pytest.raises(PySparkException, match="lacks one of its 17 groups"):
        table_records(missing_group_df).collect()


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda table: table.drop_columns("state_u_7"), "state_u_7 is missing"),
        (
            lambda table: table.set_column(
                2, "state_t_0", table["state_t_0"].cast(pa.float32())
            ),
            "state_t_0 is float",
        ),
    ],
)
def test_rejects_invalid_schema_before_writing(
    spark, odd_tables, tmp_path, out_dir, damage, message
):
    pq.write_table(
        damage(pq.read_table(f"{odd_tables.folder}/train_rows.parquet")),
        tmp_path / "train_rows.parquet",
    )
    with pytest.raises(ValueError, match=message):
        train_table.standardise_train_table(spark, str(tmp_path), out_dir=out_dir)
    assert not Path(out_dir).exists()
