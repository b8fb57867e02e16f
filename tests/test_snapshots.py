"""Tests for transforming snapshot slabs into samples and monthly shards."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from profilekit.layout import COLUMN_NAMES, STATE_PROFILES
from profilekit.operators.sample_table import SampleTable
from profilekit.operators.samples import grid_records, compute_state_tendencies
from profilekit.operators.slabs import Grid, classify
from profilekit.plans import grid_shards, snapshots, training
from profilekit.plans import records as record_jobs
from profilekit.plans.inputs import read_slabs
from profilekit.sources import versioned
from profilekit.sources.tables import table_schema
from tests import handmade
from tests.brute_force import (
    GROUP_BY_POSITION,
    Tables,
    clean,
    finite_moments,
    group_by_key,
    ignore_float_errors,
    to_float_array,
    standardise,
)
from tests.compare import (
    EXACT_TOLERANCE,
    FLOAT_TOLERANCE,
    SimulatedJobFailure,
    assert_rows,
    data_files,
    full_plan,
    stop,
    fail_after,
)

LATE_ARRIVAL_CUTOFF = handmade.may_timestamp(16)


def raw_by_month(tables):
    samples = tables.samples()
    keys_by_month = group_by_key(samples, lambda key: key[0][:7])
    return {
        month: np.array([samples[key][0] for key in keys])
        for month, keys in keys_by_month.items()
    }


def expected_grid_shards(tables):
    return [
        (*ids, values[:556], values[556:])
        for *ids, values in tables.grid_records(tables.saved)
    ]


def expected_upsert(tables):
    initial_samples = tables.samples(before=LATE_ARRIVAL_CUTOFF)
    changed_keys = {
        (key[0], key[3])
        for key, (slab, _) in tables.profiles().items()
        if slab["written_at"] >= LATE_ARRIVAL_CUTOFF
    }
    outcomes = {
        key: "updated" if key in changed_keys else "kept" for key in initial_samples
    }
    return [
        (*key, outcomes.get(key, "inserted"), written_at, raw[:556], raw[556:])
        for key, (raw, written_at) in tables.samples().items()
    ]


def test_transposes_slabs_and_applies_corrections_per_grid_column(spark, tables):
    expected = [
        (*key, slab["slab_id"], values)
        for key, (slab, values) in tables.profiles().items()
    ]
    assert_rows(
        snapshots.transpose_snapshots(spark, tables.folder),
        expected,
        key=4,
        **EXACT_TOLERANCE,
    )


@ignore_float_errors
def test_computes_tendencies_from_paired_state_profiles(spark, tables):
    profiles = {
        key: to_float_array(values) for key, (_, values) in tables.profiles().items()
    }
    expected = [
        (
            hour,
            col_id,
            name,
            (profiles[hour, "mlo", name, col_id] - input_profile) / 1200,
        )
        for (hour, side, name, col_id), input_profile in profiles.items()
        if side == "mli"
        and name in STATE_PROFILES
        and (hour, "mlo", name, col_id) in profiles
    ]
    assert_rows(
        snapshots.pair_snapshot_tendencies(spark, tables.folder),
        expected,
        key=3,
        **EXACT_TOLERANCE,
    )


def test_profile_pairing_uses_single_shuffle_with_map_side_deduplication(
    spark, odd_tables
):
    plan = full_plan(snapshots.pair_snapshot_tendencies(spark, odd_tables.folder))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_same_side_duplicates_are_not_paired_and_null_timestamps_or_ids_rank_last(
    spark,
):
    hour = "0003-01-01-00000"

    def make_version(col_id, side, slab_id, day, value):
        base_slab = handmade.make_slab(hour, side, "state_v", col_id, 1, 1)
        return base_slab | {
            "slab_id": slab_id,
            "written_at": day and handmade.may_timestamp(day),
            "vals": [value] * 60,
        }

    # Synthetic slab versions; each grid column covers a different edge case.
    versions = [
        *(make_version(0, "mli", slab_id, 1, 1.0) for slab_id in (1, 1, 2)),
        *(make_version(1, "mlo", slab_id, 1, 1.0) for slab_id in (3, 4)),
        *(make_version(col_id, "mli", 10 + col_id, 1, 0.0) for col_id in range(2, 7)),
        *(
            make_version(2, "mlo", *args)
            for args in [(20, 2, 9.0), (21, 2, 1200.0), (21, 2, 1200.0), (22, 1, 9.0)]
        ),
        *(
            make_version(3, "mlo", *args)
            for args in [(30, 1, 2400.0), (31, None, 9e9), (None, 1, 9e9)]
        ),
        make_version(4, "mlo", None, None, 3600.0),
        *(make_version(5, "mlo", *args) for args in [(50, 1, 9.0), (51, 2, None)]),
        make_version(6, "mlo", 60, 1, 9.0) | {"vals": None},
        make_version(None, "mlo", 70, 1, 9.0),
    ]
    slabs = classify(spark.createDataFrame(versions, table_schema("snapshot_slabs")))
    expected = [
        (hour, col_id, "state_v", [rate] * 60)
        for col_id, rate in enumerate((1.0, 2.0, 3.0, np.nan), 2)
    ]
    assert_rows(
        compute_state_tendencies(slabs, Grid()), expected, key=3, **EXACT_TOLERANCE
    )
    assert_rows(compute_state_tendencies(slabs.filter("slab_id < 0"), Grid()), [])


def test_complete_samples_are_assembled(spark, tables):
    expected = [
        (*key, raw[:556], raw[556:]) for key, (raw, _) in tables.samples().items()
    ]
    assert_rows(
        snapshots.assemble_grid_rows(spark, tables.folder),
        expected,
        key=2,
        **EXACT_TOLERANCE,
    )


def test_cleaning_is_audited_by_month_and_group(spark, tables):
    expected = []
    for month, raw in raw_by_month(tables).items():
        scaled = standardise(tables.weighted(raw), *tables.saved)
        masks = (
            np.ones_like(raw),
            np.isnan(raw),
            np.isnan(scaled),
            np.isinf(clean(scaled)),
        )
        expected += [
            (month, grp, *(mask[:, GROUP_BY_POSITION == grp].sum() for mask in masks))
            for grp in range(17)
        ]
    assert_rows(snapshots.audit_grid_cleaning(spark, tables.folder), expected, key=2)


def test_drift_is_measured_by_month_and_column(spark, tables):
    expected = [
        (month, pos, *finite_moments(column))
        for month, raw in raw_by_month(tables).items()
        for pos, column in enumerate(standardise(tables.weighted(raw), *tables.saved).T)
    ]
    assert_rows(
        snapshots.grid_drift_by_month(spark, tables.folder), expected, key=2, atol=1e-12
    )


def test_late_slabs_upsert_samples(spark, tables):
    assert_rows(
        snapshots.upsert_late_snapshots(spark, tables.folder),
        expected_upsert(tables),
        key=2,
        **EXACT_TOLERANCE,
    )


def test_merge_is_atomic_and_idempotent_and_skips_unaffected_partitions(
    spark, odd_tables, out_dir, monkeypatch
):
    path = f"{out_dir}/samples"
    slabs = read_slabs(spark, odd_tables.folder, Grid())
    SampleTable(spark, path).merge(
        slabs.filter(slabs.written_at < LATE_ARRIVAL_CUTOFF), load=0
    )
    initial_files = set(SampleTable(spark, path).samples().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(versioned, "publish", stop)
        snapshots.upsert_late_snapshots(spark, odd_tables.folder, out_dir=out_dir)
    assert set(SampleTable(spark, path).samples().inputFiles()) == initial_files

    for _ in range(2):
        merged_df = snapshots.upsert_late_snapshots(
            spark, odd_tables.folder, out_dir=out_dir
        )
        assert_rows(merged_df, expected_upsert(odd_tables), key=2, **EXACT_TOLERANCE)
    unchanged_partitions = {
        Path(file).parent.name for file in initial_files & set(merged_df.inputFiles())
    }
    assert unchanged_partitions == {
        "sim_day=0003-01-02",
        "sim_day=0005-07-07",
        "sim_day=0009-01-31",
    }
    month_files = SampleTable(spark, path).samples(["0003-01"]).inputFiles()
    assert {Path(file).parent.name for file in month_files} == {
        "sim_day=0003-01-01",
        "sim_day=0003-01-02",
    }


def test_splits_each_month_into_two_shards(spark, tables):
    assert_rows(
        grid_shards.build_grid_shards(spark, tables.folder),
        expected_grid_shards(tables),
        key=2,
        **EXACT_TOLERANCE,
    )


def test_complete_snapshots_assign_even_grid_columns_to_first_shard(spark, tmp_path):
    slabs = handmade.with_slab_ids(
        handmade.make_sample_slabs("0008-12-31-82800", 0, 384, 1)
    )
    folder = handmade.write_tables(
        tmp_path, "submission_template", "saved_stats", snapshot_slabs=slabs
    )
    records = grid_shards.build_grid_shards(spark, folder)
    assert_rows(records, expected_grid_shards(Tables(folder)), key=2, **EXACT_TOLERANCE)
    assert records.filter("shard = 823 AND col_id = 2 * idx").count() == 192


def test_restart_skips_completed_months_and_reports_all_rejected_data(
    spark, odd_tables, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(grid_shards, "grid_records", fail_after(1, grid_records))
        grid_shards.build_grid_shards(
            spark, odd_tables.folder, out_dir=out_dir, rows_per_wave=1
        )
    completed_files = data_files(f"{out_dir}/shard_records.parquet")
    assert {file.parent.name for file in completed_files} == {"shard=301", "shard=302"}

    records = grid_shards.build_grid_shards(spark, odd_tables.folder, out_dir=out_dir)
    assert_rows(records, expected_grid_shards(odd_tables), key=2, **EXACT_TOLERANCE)
    assert completed_files < data_files(f"{out_dir}/shard_records.parquet")

    verdict_counts = Counter(
        pq.read_table(f"{out_dir}/quarantine/slabs")["verdict"].to_pylist()
    )
    assert set(verdict_counts) == {
        "bad_path",
        "bad_variable",
        "bad_columns",
        "bad_length",
    }
    assert verdict_counts.total() == len(odd_tables.rows("snapshot_slabs")) - len(
        odd_tables.well_formed_slabs
    )
    incomplete_samples = pq.read_table(
        f"{out_dir}/reports/incomplete_samples"
    ).to_pylist()
    assert {
        "sim_hour": "0004-03-01-03600",
        "col_id": 10,
        "lacking": "mlo:cam_out_SOLLD",
    } in incomplete_samples
    nan_counts = [
        (
            month,
            np.isnan(standardise(odd_tables.weighted(raw), *odd_tables.saved)).sum(),
            0,
        )
        for month, raw in raw_by_month(odd_tables).items()
    ]
    assert_rows(spark.read.parquet(f"{out_dir}/reports/nan_counts"), nan_counts)


def test_additional_training_set_scales_both_sources_with_train_table_stats(
    spark, tables, out_dir
):
    records = [
        (*record[1:], "table") for record in tables.table_records if record[1] < 28
    ]
    records += [(*record[2:], "grid") for record in tables.grid_records(tables.fitted)]
    expected = [
        (
            shard,
            idx,
            source,
            "valid" if shard < 8 else "train",
            values[:556],
            values[556:],
        )
        for shard, idx, values, source in records
    ]
    result = grid_shards.build_additional_training_set(
        spark, tables.folder, out_dir=out_dir
    )
    assert_rows(result, expected, key=2, **FLOAT_TOLERANCE)
    assert len(pq.read_table(f"{out_dir}/additional/saved_stats.parquet")) == 924
    partition_dirs = {
        file.parts[-3:-1]
        for file in data_files(f"{out_dir}/additional/shard_records.parquet")
    }
    assert partition_dirs == {
        (f"split={row[3]}", f"shard={row[0]}") for row in expected
    }


def test_training_jobs_use_all_well_formed_records_in_additional_set(
    spark, tmp_path, out_dir
):
    values = np.random.default_rng(0).normal(size=(100, 924))
    tables = {
        "train_rows": handmade.make_wide_rows(COLUMN_NAMES, ["id"] * 100, values),
        "submission_template": handmade.make_wide_rows(
            COLUMN_NAMES[556:], ["id"], np.ones((1, 368))
        ),
        "snapshot_slabs": handmade.with_slab_ids(
            handmade.make_sample_slabs("0004-05-06-00000", 0, 5, 1)
        ),
    }
    grid_shards.build_additional_training_set(
        spark, handmade.write_tables(tmp_path, **tables), out_dir=out_dir
    )
    folder = f"{out_dir}/additional"
    mode_kwargs = {"train_mode": "additional"}
    assert (
        record_jobs.shuffle_training_batches(
            spark, folder, epochs=1, **mode_kwargs
        ).count()
        == 20 + 5
    )
    assert (
        record_jobs.interleave_shard_blocks(spark, folder, **mode_kwargs).count()
        == 20 + 5
    )
    assert record_jobs.cut_validation_batches(spark, folder).count() == 8
    stored_targets = pq.read_table(f"{folder}/shard_records.parquet/split=train")[
        "targets"
    ].to_pylist()
    first_epoch = training.train_level_map_adam(spark, folder, **mode_kwargs).first()
    assert len(stored_targets) == 25 and first_epoch.train_mse == pytest.approx(
        np.square(stored_targets).mean(), rel=1e-4
    )


def test_late_slab_rebuilds_only_affected_month_with_partition_pruning(
    spark, tmp_path, out_dir, monkeypatch
):
    folder = handmade.write_tables(
        tmp_path, "submission_template", "saved_stats", "snapshot_slabs"
    )
    grid_shards.build_grid_shards(spark, folder, out_dir=out_dir)
    initial_files, plans = data_files(out_dir), []

    def capture_plan(*args):
        plans.append(full_plan(records := grid_records(*args)))
        return records

    monkeypatch.setattr(grid_shards, "grid_records", capture_plan)
    late_slab = handmade.make_slab("0009-01-31-82800", "mli", "state_t", 5, 1, 30)
    handmade.write(
        folder, "snapshot_slabs", handmade.with_slab_ids([late_slab], 10_000)
    )
    rebuilt_df = grid_shards.build_grid_shards(spark, folder, out_dir=out_dir)
    assert_rows(
        rebuilt_df, expected_grid_shards(Tables(folder)), key=2, **EXACT_TOLERANCE
    )
    changed_partitions = {
        file.parent.name
        for file in initial_files ^ data_files(out_dir)
        if "=" in file.parent.name
    }
    assert changed_partitions == {"shard=901", "shard=902", "sim_month=0009-01"}
    assert len(plans) == 1 and re.search(
        r"slabs_by_month\], PartitionFilters: \[[^]]*= 0009-01", plans[0]
    )


def test_time_step_grid_width_and_infinity_handling_are_configurable(spark, odd_tables):
    half_step_df = snapshots.assemble_grid_rows(
        spark, odd_tables.folder, grid=Grid(grid_columns=380, step_seconds=600)
    )
    samples = {
        key: raw for key, (raw, _) in odd_tables.samples().items() if key[1] < 380
    }
    expected = [
        (*key, raw[:556], [*(2 * raw[556:916]), *raw[916:]])
        for key, raw in samples.items()
    ]
    assert_rows(half_step_df, expected, key=2, **EXACT_TOLERANCE)

    default_rows = expected_grid_shards(odd_tables)
    zeroed_rows = [
        (*row[:4], *(np.where(np.isinf(values), 0, values) for values in row[4:]))
        for row in default_rows
    ]
    assert_rows(
        grid_shards.build_grid_shards(spark, odd_tables.folder, zero_infinities=True),
        zeroed_rows,
        key=2,
        **EXACT_TOLERANCE,
    )
    assert np.isinf(default_rows[0][5]).any()
