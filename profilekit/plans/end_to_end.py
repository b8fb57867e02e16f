"""Multi-stage pipelines: from raw deliveries to training data, and from the train table to a submission."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from profilekit.operators.records import (
    TABLE_SHARDS,
    build_shard_manifest,
    train_shards,
)
from profilekit.operators.regression import COEFFICIENT_SCHEMA, load_coefficients
from profilekit.operators.scoring import linear_predictor
from profilekit.operators.slabs import GRID, Grid
from profilekit.operators.statistics import load_scaling, get_column_weights
from profilekit.plans.baselines import save_best_ridge
from profilekit.plans.grid_shards import write_grid_shards
from profilekit.plans.landing import (
    land_csv_files,
    land_snapshot_files,
    write_wide_tables,
)
from profilekit.plans.settings import (
    DEFAULT_MODE,
    DEFAULT_TRIAL,
    blocks_path,
    predictions_path,
    ridge_path,
    stats_path,
    submission_path,
)
from profilekit.plans.submission import write_predictions
from profilekit.plans.train_table import write_blocks, write_table_shards
from profilekit.sources.decoders import Decoder, decode_snap
from profilekit.sources.files import new_work_path, write_report
from profilekit.sources.outputs import create_local_dataframe, write_table
from profilekit.sources.raw_files import CsvPaths, list_csv_files
from profilekit.sources.restart import fingerprint, run_stage
from profilekit.sources.tables import read_table, table_path, table_schema

WIDE_INPUTS = ("train_rows", "submission_template", "test_rows")
RESULT_SCHEMA = "row_id bigint, sample_id string, matched boolean, penalty double, targets array<double>"


def _read_delivery_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    csv_dir: str | None,
    paths: CsvPaths,
) -> DataFrame:
    if csv_dir:
        land_files = partial(
            land_csv_files, spark, csv_dir, out_dir=out_dir, paths=paths
        )
        run_stage(
            spark,
            table_path(out_dir, "csv_lines"),
            fingerprint([list_csv_files(spark, csv_dir)], paths),
            land_files,
        )
    return read_table(spark, out_dir if csv_dir else data_dir, "csv_lines")


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    paths: CsvPaths = CsvPaths(),
    archive_dir: str | None = None,
    decoder: Decoder = decode_snap,
    grid: Grid = GRID,
    zero_infinities: bool = False,
) -> DataFrame:
    """Prepare all training data from raw deliveries: statistics, table shards, monthly shards and their manifest.

    Reads the ``csv_lines`` and ``snapshot_files`` tables, or the files under ``csv_dir`` and ``archive_dir``.
    ``out_dir`` becomes a data directory for the training and scoring jobs, with rejected data recorded in
    ``quarantine`` and ``reports``. Weights come from the first valid template line, and statistics from the
    train rows only; if either is missing, the manifest is empty. A restart skips completed stages, and a
    late-arriving snapshot file rebuilds only its month. Returns the manifest, by shard and column group.
    """
    out_dir = out_dir or new_work_path(spark, "prepare-training-data")
    lines = _read_delivery_lines(spark, data_dir, out_dir, csv_dir, paths)
    lines_fingerprint = fingerprint([lines])

    def ingest_lines() -> None:
        summary = write_wide_tables(lines, out_dir, strict_kinds=("test",))
        write_report(
            spark,
            f"{out_dir}/reports/deliveries.json",
            {row.pop("table_name"): row for row in summary},
        )

    run_stage(spark, table_path(out_dir, "train_rows"), lines_fingerprint, ingest_lines)
    train, template = (read_table(spark, out_dir, name) for name in WIDE_INPUTS[:2])
    if train.isEmpty() or template.isEmpty():
        return build_shard_manifest(
            create_local_dataframe(spark, [], table_schema("shard_records"))
        )

    table_fingerprint = fingerprint([], lines_fingerprint, zero_infinities)
    run_stage(
        spark,
        blocks_path(out_dir),
        table_fingerprint,
        lambda: write_blocks(train, template, out_dir, zero_infinities),
    )
    table_shards = write_table_shards(spark, out_dir, table_fingerprint)

    landing_options = {
        "archive_dir": archive_dir,
        "decoder": decoder,
        "catalogue": grid.catalogue,
    }
    slabs = land_snapshot_files(spark, data_dir, out_dir=out_dir, **landing_options)
    scaling = load_scaling(
        spark.read.parquet(stats_path(out_dir)), get_column_weights(template)
    )
    grid_shards = write_grid_shards(
        slabs, replace(scaling, zero_infinities=zero_infinities), out_dir, grid
    )
    records = table_shards.unionByName(grid_shards, allowMissingColumns=True)
    return write_table(build_shard_manifest(records), f"{out_dir}/manifest")


def train_to_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    train_mode: str = DEFAULT_MODE,
) -> DataFrame:
    """Fit statistics, write shards, select a ridge model, and write its predictions as the submission.

    Each stage persists its output under ``out_dir``, tagged with a fingerprint of its inputs.
    A restart skips completed stages, and other trials or modes reuse the shards. Mode
    ``additional`` also builds the monthly shards from ``snapshot_slabs``, using the same statistics.
    """
    out_dir = out_dir or new_work_path(spark, "train-to-submission")
    shards = train_shards(train_mode)
    model_dir = ridge_path(out_dir, trial)
    train, template, test = (read_table(spark, data_dir, name) for name in WIDE_INPUTS)

    table_fingerprint = fingerprint([train, template])
    run_stage(
        spark,
        blocks_path(out_dir),
        table_fingerprint,
        lambda: write_blocks(train, template, out_dir),
    )
    stats = spark.read.parquet(stats_path(out_dir))
    records, model_fingerprint = (
        write_table_shards(spark, out_dir, table_fingerprint),
        f"{table_fingerprint}-{train_mode}",
    )
    if not set(shards) <= set(TABLE_SHARDS):
        slabs = read_table(spark, data_dir, "snapshot_slabs")
        grid_shards = write_grid_shards(
            slabs, load_scaling(stats, get_column_weights(template)), out_dir
        )
        records = records.unionByName(grid_shards, allowMissingColumns=True)
        model_fingerprint = fingerprint([slabs], model_fingerprint)

    run_stage(
        spark,
        model_dir,
        model_fingerprint,
        lambda: save_best_ridge(records, model_dir, train_mode),
    )
    model = load_coefficients(spark.read.schema(COEFFICIENT_SCHEMA).parquet(model_dir))
    if model is None:
        return create_local_dataframe(spark, [], RESULT_SCHEMA)

    def write_submission() -> None:
        write_predictions(
            template,
            test,
            load_scaling(stats),
            linear_predictor(model.coefficients),
            out_dir,
            trial,
        )

    run_stage(
        spark,
        submission_path(out_dir, trial),
        fingerprint([test], model_fingerprint),
        write_submission,
    )
    predictions = spark.read.parquet(predictions_path(out_dir, trial))
    return predictions.select(
        "row_id", "sample_id", "matched", lit(model.penalty).alias("penalty"), "targets"
    )
