"""Tests for work directories, versioned tables and checkpoints."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from profilekit.operators.statistics import load_scaling
from profilekit.sources import versioned
from profilekit.sources.checkpoints import CheckpointFolder
from profilekit.sources.files import publish, new_work_path
from profilekit.sources.outputs import (
    collect_at_most,
    create_local_dataframe,
    materialise,
    scratch_tables,
    write_table,
)
from profilekit.sources.restart import WorkUnitStats, write_units
from profilekit.sources.tables import read_table
from profilekit.sources.versioned import VersionedTable
from tests.compare import SimulatedJobFailure, rows_of, stop

SCHEMA = "part int, value string"


def create_df(spark, *rows):
    return create_local_dataframe(
        spark, [{"part": part, "value": value} for part, value in rows], SCHEMA
    )


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_path(spark, "job")
    second = new_work_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_replace_overwrites_only_partitions_present_in_input(spark, out_dir):
    table = VersionedTable(spark, out_dir, SCHEMA, partition_by="part")
    assert table.read().isEmpty()
    table.replace(create_df(spark, (1, "old"), (2, "old"), (2, "older")))
    table.replace(create_df(spark, (2, "new"), (3, "new")))
    reopened = VersionedTable(spark, out_dir, SCHEMA, partition_by="part")
    assert sorted(rows_of(reopened.read())) == [(1, "old"), (2, "new"), (3, "new")]
    assert rows_of(reopened.read([1, 4])) == [(1, "old")]
    assert not reopened.superseded_folders()
    reopened.replace(create_df(spark, (1, "new")))
    assert reopened.superseded_folders() == [f"{out_dir}/version=1"]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, out_dir, monkeypatch
):
    VersionedTable(spark, out_dir, SCHEMA).replace(
        create_df(spark, (1, "old"), (2, "old"))
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(versioned, "publish", stop)
        VersionedTable(spark, out_dir, SCHEMA).upsert(
            create_df(spark, (2, "lost")), ["part"]
        )
    table = VersionedTable(spark, out_dir, SCHEMA)
    assert sorted(rows_of(table.read())) == [(1, "old"), (2, "old")]
    table.upsert(create_df(spark, (2, "new"), (3, "new")), ["part"])
    assert sorted(rows_of(table.read())) == [(1, "old"), (2, "new"), (3, "new")]


def test_ignores_partially_written_checkpoint(spark, out_dir):
    CheckpointFolder(spark, out_dir, "linear", "t", first_id=5).save(
        3, {"w": np.array([1.5, 2.5], np.float32)}
    )
    Path(out_dir, ".draft-of-a-stopped-run").write_bytes(b"PAR1")
    latest_checkpoint = CheckpointFolder(spark, out_dir, "linear", "t").newest()
    assert (
        latest_checkpoint[:3] == (5, "t", 3)
        and latest_checkpoint.arrays["w"].dtype == np.float32
    )
    assert rows_of(spark.read.parquet(out_dir)) == [(5, "t", 3, "linear", [1.5, 2.5])]


def test_publish_does_not_overwrite_existing_file(spark, out_dir):
    publish(spark, f"{out_dir}/file", b"first")
    with pytest.raises(FileExistsError):
        publish(spark, f"{out_dir}/file", b"second")
    assert Path(out_dir, "file").read_bytes() == b"first"


def test_write_table_overwrites_only_library_owned_output(spark, out_dir):
    for value in ("first", "second"):
        assert rows_of(write_table(create_df(spark, (1, value)), f"{out_dir}/own")) == [
            (1, value)
        ]
    create_df(spark, (1, "precious")).write.parquet(f"{out_dir}/foreign")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        write_table(create_df(spark), f"{out_dir}/foreign")
    assert rows_of(spark.read.parquet(f"{out_dir}/foreign")) == [(1, "precious")]


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_at_most(spark.range(6), 5)


def test_rejects_statistics_with_missing_position(spark, odd_tables):
    with pytest.raises(ValueError, match="one row for each pos"):
        load_scaling(
            read_table(spark, odd_tables.folder, "saved_stats").filter("pos != 17")
        )


def test_rejects_table_with_missing_schema_column(spark, odd_tables, tmp_path):
    records = read_table(spark, odd_tables.folder, "shard_records")
    records.drop("record_id").write.parquet(f"{tmp_path}/shard_records.parquet")
    with pytest.raises(ValueError, match="record_id is missing"):
        read_table(spark, str(tmp_path), "shard_records")


def test_writes_only_changed_units_and_deletes_output_of_removed_units(spark, out_dir):
    build_calls = []

    def sync_and_verify(versions):
        def build(parts):
            build_calls.append(parts)
            return create_df(spark, *((part, str(versions[part])) for part in parts))

        write_units(
            spark,
            out_dir,
            "part",
            "same",
            {part: WorkUnitStats(1, v) for part, v in versions.items()},
            build,
        )
        assert (
            dict(rows_of(spark.read.parquet(out_dir).selectExpr("part", "int(value)")))
            == versions
        )

    for versions in (
        {1: 0, 2: 0},
        {1: 0, 2: 0},
        {1: 0, 2: 7, 3: 0},
        {1: 0, 2: 0, 3: 0},
        {1: 0, 3: 0},
    ):
        sync_and_verify(versions)
    assert build_calls == [[1, 2], [2, 3], [2], [1, 3]]


def test_scratch_scope_deletes_only_its_own_unretained_tables(spark):
    def get_first_data_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    preexisting_file = get_first_data_file(materialise(spark.range(1), "earlier"))
    with scratch_tables():
        with scratch_tables() as keep:
            intermediate_df = materialise(spark.range(3), "step")
            files = get_first_data_file(intermediate_df), get_first_data_file(
                keep(materialise(intermediate_df, "result"))
            )
        assert [file.exists() for file in files] == [False, True]
    assert preexisting_file.exists() and not files[1].exists()
