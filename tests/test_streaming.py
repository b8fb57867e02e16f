"""Tests that final streaming results are correct regardless of micro-batch boundaries, crashes and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from profilekit.operators import sample_table
from profilekit.sources.outputs import collect_at_most
from profilekit.streaming import rows, summaries, upserts
from tests import handmade
from tests.brute_force import Tables, clean, finite_moments, standardise
from tests.compare import EXACT_TOLERANCE, assert_rows, physical_plan, rows_of


def standardised_rows(tables):
    records = clean(standardise(tables.weighted(tables.train), *tables.saved))
    return [
        (row["row_id"], row["sample_id"], record[:556], record[556:])
        for row, record in zip(tables.rows("train_rows"), records, strict=True)
    ]


def predictions(tables):
    return [
        (row_id, sample_id, tables.network_targets(x))
        for row_id, sample_id, x in tables.test_inputs
    ]


def samples(tables):
    return [
        (*key, written_at, raw[:556], raw[556:])
        for key, (raw, written_at) in tables.samples().items()
    ]


def column_stats(tables):
    moments = map(finite_moments, tables.train.T if len(tables.train) else [])
    return [
        (pos, count, len(tables.train) - count, mean, std)
        for pos, (count, mean, std) in enumerate(moments)
    ]


def losses(tables):
    return [
        (
            *run,
            len(pairs),
            np.mean([pair["error"] ** 2 for pair in pairs]),
            max(pair["written_at"] for pair in pairs),
        )
        for run, pairs in tables.pairs.items()
    ]


# Each entry is (job, source table, function returning the expected rows, number of key columns).
STREAMS = [
    (rows.stream_standardise_rows, "train_rows", standardised_rows, 1),
    (rows.stream_predict_test_rows, "test_rows", predictions, 1),
    (upserts.stream_assemble_grid_rows, "snapshot_slabs", samples, 2),
    (upserts.stream_validation_loss, "valid_outputs", losses, 2),
    (summaries.stream_column_stats, "train_rows", column_stats, 1),
]
parametrize_streams = pytest.mark.parametrize(
    "job, source, expected, key", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)


def run_with_simulated_crash(spark, job, source, folder, out_dir):
    """Stream the newest rows first, delete the last micro-batch commit, then add the remaining rows and restart."""
    source_rows = handmade.all_tables()[source]
    handmade.write_tables(
        folder, "submission_template", "saved_stats", "saved_models", "shard_records"
    )
    handmade.write(folder, source, source_rows[len(source_rows) // 3 :], n_files=2)
    job(spark, str(folder), out_dir=out_dir, files_per_batch=1)
    for commit in Path(out_dir).glob("*_checkpoint/commits/*1*"):
        commit.unlink()
    handmade.write(folder, source, source_rows[: len(source_rows) // 3])
    return job(spark, str(folder), out_dir=out_dir, files_per_batch=1)


@parametrize_streams
def test_final_result_matches_batch_reference(
    spark, tables, job, source, expected, key
):
    assert_rows(job(spark, tables.folder), expected(tables), key, rtol=1e-7)


@parametrize_streams
def test_restart_does_not_drop_or_duplicate_rows(
    spark, odd_tables, tmp_path, out_dir, job, source, expected, key
):
    assert_rows(
        run_with_simulated_crash(spark, job, source, tmp_path, out_dir),
        expected(odd_tables),
        key,
        rtol=1e-7,
    )


def test_collects_micro_batch_days_without_extra_scan(spark, odd_tables, monkeypatch):
    plans = []

    def capture_plan(df, max_rows):
        plans.append(physical_plan(df))
        return collect_at_most(df, max_rows)

    monkeypatch.setattr(sample_table, "collect_at_most", capture_plan)
    assembled_df = upserts.stream_assemble_grid_rows(
        spark, odd_tables.folder, files_per_batch=1
    )
    assert_rows(assembled_df, samples(odd_tables), key=2, **EXACT_TOLERANCE)
    assert [plan.split()[0] for plan in plans] == ["LocalTableScan"] * 3


def test_empty_batches_and_malformed_or_duplicate_slabs_do_not_affect_other_samples(
    spark, tmp_path, out_dir
):
    corrected_hour = "0003-01-01-82800"
    unchanged_hour = "0003-01-02-00000"
    initial_slabs = handmade.make_sample_slabs(
        corrected_hour, 0, 2, 1
    ) + handmade.make_sample_slabs(unchanged_hour, 0, 1, 1)
    correction = handmade.with_slab_ids(
        [handmade.make_slab(corrected_hour, "mlo", "state_t", 1, 1, 2)], 1000
    )
    # Synthetic malformed slabs, each with one required field set to null.
    valid_slab = handmade.make_slab(unchanged_hour, "mli", "state_t", 0, 1, 2)
    malformed_slabs = handmade.with_slab_ids(
        [
            valid_slab | {name: None}
            for name in ("folder", "var_name", "n_cols", "vals")
        ],
        2000,
    )
    for batch in (
        [],
        handmade.with_slab_ids(initial_slabs),
        [],
        malformed_slabs,
        malformed_slabs + correction * 2,
    ):
        handmade.write(tmp_path, "snapshot_slabs", batch)
        assembled_df = upserts.stream_assemble_grid_rows(
            spark, str(tmp_path), out_dir=out_dir
        )
        assert_rows(
            assembled_df, samples(Tables(str(tmp_path))), key=2, **EXACT_TOLERANCE
        )
    partition_dirs = {Path(file).parts[-3:-1] for file in assembled_df.inputFiles()}
    assert partition_dirs == {
        ("version=2", "sim_day=0003-01-01"),
        ("version=1", "sim_day=0003-01-02"),
    }
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/streamed_slabs")
    assert_rows(quarantined_df.groupBy("batch").count(), [(3, 4), (4, 4)])


def test_archive_progress_is_unchanged_after_restart(
    spark, odd_tables, tmp_path, out_dir
):
    recovered_df = run_with_simulated_crash(
        spark, summaries.stream_archive_progress, "archive_files", tmp_path, out_dir
    )
    assert_rows(
        recovered_df,
        rows_of(summaries.stream_archive_progress(spark, odd_tables.folder)),
    )


def test_stream_accepts_empty_source_but_rejects_missing_columns(
    spark, odd_tables, tmp_path
):
    (tmp_path / "train_rows.parquet").mkdir()
    assert summaries.stream_column_stats(spark, str(tmp_path)).isEmpty()
    incomplete_table = pq.read_table(
        f"{odd_tables.folder}/train_rows.parquet"
    ).drop_columns("state_u_7")
    pq.write_table(incomplete_table, tmp_path / "train_rows.parquet" / "part-0.parquet")
    with pytest.raises(ValueError, match="state_u_7 is missing"):
        summaries.stream_column_stats(spark, str(tmp_path))
