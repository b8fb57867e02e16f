"""Jobs that fit and compare linear baselines. Each job scans the records once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from profilekit.layout import CHANNELS, WINDOW_OFFSETS
from profilekit.models.least_squares import Factor
from profilekit.operators.records import (
    TRAIN_SHARDS_BY_MODE,
    VALID_SHARDS,
    train_shards,
)
from profilekit.operators.regression import (
    COEFFICIENT_SCHEMA,
    build_coefficient_table,
    compute_gram_matrix,
    compute_kernel_factor,
    load_coefficients,
    compute_record_factors,
)
from profilekit.operators.scoring import linear_predictor, pack_inputs, score
from profilekit.plans.inputs import read_well_formed_records, load_saved_scaling
from profilekit.plans.settings import DEFAULT_MODE, DEFAULT_TRIAL, ridge_path
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import create_local_dataframe, write_table
from profilekit.sources.tables import read_table

DEFAULT_PENALTY = 0.1
KERNEL_PENALTY = 0.001
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)


def gram_moments(
    spark: SparkSession, data_dir: str, *, train_mode: str = DEFAULT_MODE
) -> DataFrame:
    """Compute the sufficient statistics for a least-squares fit: sums of input-input and input-target products."""
    return compute_gram_matrix(
        read_well_formed_records(spark, data_dir, train_shards(train_mode))
    )


def _save_empty_model(spark: SparkSession, path: str) -> DataFrame:
    return write_table(create_local_dataframe(spark, [], COEFFICIENT_SCHEMA), path)


def _save_ridge(
    spark: SparkSession, data_dir: str, path: str, train_mode: str, penalty: float
) -> DataFrame:
    factors, _ = compute_record_factors(
        read_table(spark, data_dir, "shard_records"),
        {"train": train_shards(train_mode)},
    )
    if not factors:
        return _save_empty_model(spark, path)
    return write_table(build_coefficient_table(spark, factors["train"], penalty), path)


def fit_ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    train_mode: str = DEFAULT_MODE,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a ridge regression of each target on all inputs and save it to ``out_dir/ridge/<trial>``."""
    path = ridge_path(out_dir or new_work_path(spark, "fit-ridge-coefficients"), trial)
    return _save_ridge(spark, data_dir, path, train_mode, penalty).drop("penalty")


def score_test_with_ridge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    train_mode: str = DEFAULT_MODE,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save the ridge baseline, reload it, and score the test table without applying constraints."""
    path = ridge_path(out_dir or new_work_path(spark, "score-test-with-ridge"), trial)
    model = load_coefficients(_save_ridge(spark, data_dir, path, train_mode, penalty))
    if model is None:
        return create_local_dataframe(
            spark, [], "row_id bigint, sample_id string, targets array<double>"
        )
    scaling = load_saved_scaling(spark, data_dir)
    scored = score(
        pack_inputs(read_table(spark, data_dir, "test_rows")),
        scaling,
        linear_predictor(model.coefficients),
    )
    return scored.select(
        "row_id", "sample_id", scaling.targets.restore("pred").alias("targets")
    )


def _ridge_errors(
    train: Factor | None, valid: Factor | None, penalty: float
) -> dict[str, float]:
    if train is None:
        return {}
    coefficients = train.ridge(penalty)
    return {
        name: factor.mse(coefficients)
        for name, factor in (("train_mse", train), ("val_mse", valid))
        if factor
    }


def save_best_ridge(
    records: DataFrame,
    path: str,
    train_mode: str,
    penalties: Sequence[float] = PENALTIES,
) -> list[dict]:
    """Save the model with the lowest validation error to ``path`` and return the errors for each penalty.

    If there are no training records or no validation records, writes an empty table and returns no candidates.
    """
    factors, _ = compute_record_factors(
        records, {"train": train_shards(train_mode), "valid": VALID_SHARDS}
    )
    train = factors.get("train")
    valid = factors.get("valid")
    if not (train and valid):
        _save_empty_model(records.sparkSession, path)
        return []
    candidates = [
        {"penalty": penalty, **_ridge_errors(train, valid, penalty)}
        for penalty in penalties
    ]
    best = min(
        candidates, key=lambda candidate: (candidate["val_mse"], candidate["penalty"])
    )
    write_table(
        build_coefficient_table(records.sparkSession, train, best["penalty"]), path
    )
    return [{**candidate, "best": candidate is best} for candidate in candidates]


def select_ridge_penalty(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    train_mode: str = DEFAULT_MODE,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Fit and validate the ridge baseline for each penalty, and save only the best model."""
    path = ridge_path(out_dir or new_work_path(spark, "select-ridge-penalty"), trial)
    candidates = save_best_ridge(
        read_table(spark, data_dir, "shard_records"), path, train_mode, penalties
    )
    return create_local_dataframe(
        spark,
        candidates,
        "penalty double, train_mse double, val_mse double, best boolean",
    )


def compare_training_modes(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare the ridge baseline's training and validation errors across training modes."""
    records = read_table(spark, data_dir, "shard_records")
    factors, _ = compute_record_factors(
        records, {**TRAIN_SHARDS_BY_MODE, "valid": VALID_SHARDS}
    )
    rows = [
        {
            "train_mode": mode,
            "train_records": factors[mode].count if mode in factors else 0,
            **_ridge_errors(factors.get(mode), factors.get("valid"), penalty),
        }
        for mode in TRAIN_SHARDS_BY_MODE
    ]
    return create_local_dataframe(
        spark,
        rows,
        "train_mode string, train_records bigint, train_mse double, val_mse double",
    )


def fit_level_kernel(
    spark: SparkSession,
    data_dir: str,
    *,
    train_mode: str = DEFAULT_MODE,
    penalty: float = KERNEL_PENALTY,
) -> DataFrame:
    """Fit a width-4 convolution kernel, shared across levels, that maps the 25 channels to the six tendencies."""
    factor = compute_kernel_factor(
        read_well_formed_records(spark, data_dir, train_shards(train_mode))
    )
    rows = []
    if factor:
        coefficients = factor.ridge(penalty)
        channel_mse = factor.squared_errors(coefficients) / factor.count
        for out_channel, (*weights, bias) in enumerate(coefficients.T.tolist()):
            common_fields = {
                "out_channel": out_channel,
                "bias": bias,
                "train_mse": channel_mse[out_channel],
            }
            for (offset, channel), weight in zip(
                product(WINDOW_OFFSETS, range(len(CHANNELS))), weights, strict=True
            ):
                rows.append(
                    {
                        "lev_offset": offset,
                        "channel": channel,
                        "weight": weight,
                        **common_fields,
                    }
                )
    schema = "out_channel int, lev_offset int, channel int, weight double, bias double, train_mse double"
    return create_local_dataframe(spark, rows, schema)
