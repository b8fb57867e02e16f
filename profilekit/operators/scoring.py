"""Model inference. A predictor is any function that maps [row, 556] to [row, 368] standardised values."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc

from profilekit.functions.constraints import apply_constraints, rescale_water
from profilekit.functions.scaling import Scaling
from profilekit.functions.vectors import pack, slice_array
from profilekit.layout import (
    INPUT_NAMES,
    N_COLUMNS,
    N_INPUTS,
    N_TARGETS,
    STEP_SECONDS,
    WATER,
)
from profilekit.models.networks import Network, validate_weights
from profilekit.models.shapes import split_batches, record_matrices, to_lists, to_matrix
from profilekit.operators.batches import BATCH_SIZE
from profilekit.operators.distribution import repartition_if_small
from profilekit.operators.sums import collect_sums
from profilekit.sources.checkpoints import LINEAR, Checkpoint, checkpoint_from_row

Predictor = Callable[[np.ndarray], np.ndarray]

MODELS_PER_PASS = 64


def load_model(models: DataFrame, model_id: int | None = None) -> Checkpoint:
    """Load the checkpoint with the given ``model_id`` from a models table, defaulting to the highest id."""
    candidates = (
        models if model_id is None else models.filter(col("model_id") == model_id)
    )
    latest = candidates.orderBy(desc("model_id")).limit(1).toArrow()
    if len(latest) == 0:
        raise ValueError(
            "there is no saved model"
            + ("" if model_id is None else f" with model_id {model_id}")
        )
    return checkpoint_from_row(latest, 0)


def iter_checkpoint_pages(models: DataFrame) -> Iterator[list[Checkpoint]]:
    """Yield all checkpoints in ascending ``model_id`` order, in pages of at most ``MODELS_PER_PASS``."""
    remaining = models
    while len(page := remaining.orderBy("model_id").limit(MODELS_PER_PASS).toArrow()):
        yield [checkpoint_from_row(page, row_idx) for row_idx in range(len(page))]
        if len(page) < MODELS_PER_PASS:
            return
        remaining = models.filter(col("model_id") > page["model_id"][-1].as_py())


def linear_predictor(coefficients: np.ndarray) -> Predictor:
    """Build a linear predictor from 557 x 368 coefficients, with the intercepts in the last row."""
    matrix = coefficients.reshape(N_INPUTS + 1, N_TARGETS)
    return lambda x: x @ matrix[:-1] + matrix[-1]


def checkpoint_predictor(checkpoint: Checkpoint, activation: str = "gelu") -> Predictor:
    """Build a predictor from a linear or neural network checkpoint. Network weights are validated first."""
    if checkpoint.architecture == LINEAR:
        return linear_predictor(checkpoint.arrays["coefficients"])
    validate_weights(checkpoint.arrays)
    float64_weights = {
        name: values.astype(np.float64) for name, values in checkpoint.arrays.items()
    }
    return partial(Network(activation).predict, float64_weights)


def predict(x: Column, predictor: Predictor, batch_size: int = BATCH_SIZE) -> Column:
    """Apply the predictor to an array column of standardised inputs. Rows with a non-finite input return all NaN.

    The predictor only receives finite rows, in non-empty batches of at most ``batch_size``.
    """

    @arrow_udf("array<double>")
    def predict_udf(inputs: pa.Array) -> pa.Array:
        matrix = to_matrix(inputs, N_INPUTS)
        predictions = np.full((len(matrix), N_TARGETS), np.nan)
        finite_indices = np.flatnonzero(np.isfinite(matrix).all(axis=1))
        for start in range(0, len(finite_indices), batch_size):
            indices = finite_indices[start : start + batch_size]
            predictions[indices] = np.reshape(
                predictor(matrix[indices]), (len(indices), N_TARGETS)
            )
        return to_lists(predictions)

    return predict_udf(x)


def pack_inputs(test: DataFrame) -> DataFrame:
    """Pack the raw input columns of wide test rows into an ``inputs`` array, keeping ``row_id`` and ``sample_id``."""
    return test.select("row_id", "sample_id", pack(INPUT_NAMES).alias("inputs"))


def score(packed: DataFrame, scaling: Scaling, predictor: Predictor) -> DataFrame:
    """Add ``pred``, the standardised predictions for the raw ``inputs``, to a batch or streaming DataFrame."""
    return packed.withColumn(
        "pred", predict(scaling.inputs.standardise("inputs"), predictor)
    )


def with_physical_targets(rows: DataFrame, scaling: Scaling) -> DataFrame:
    """Convert ``pred`` to physical units as ``unconstrained``, then apply the constraints to produce ``targets``."""
    physical = rows.withColumn("unconstrained", scaling.targets.restore("pred"))
    return physical.withColumn("targets", apply_constraints("unconstrained", "water"))


def predict_targets(
    packed: DataFrame,
    scaling: Scaling,
    predictor: Predictor,
    step_seconds: float = STEP_SECONDS,
) -> DataFrame:
    """Return ``row_id``, ``sample_id`` and constrained ``targets``. Inputs are carried through to avoid a join.

    If the scaling has weights, the constraints are in the same weighted units as the predictions.
    """
    water = rescale_water(
        slice_array("inputs", WATER), step_seconds, scaling.targets.weights
    )
    scored = score(packed, scaling, predictor).withColumn("water", water)
    return with_physical_targets(scored, scaling).select(
        "row_id", "sample_id", "targets"
    )


def mean_squared_errors(
    records: DataFrame, predictors: Sequence[Predictor]
) -> tuple[int, list[float | None]]:
    """Return the record count and each predictor's MSE over all records and 368 targets, in a single scan."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in split_batches(batches, BATCH_SIZE):
            x, targets = record_matrices(batch)
            yield 0, np.array(
                [
                    len(x),
                    *(
                        np.square(predictor(x) - targets).sum()
                        for predictor in predictors
                    ),
                ]
            )

    sums = collect_sums(
        repartition_if_small(records, "record_id").select("x", "targets"),
        sum_squared_errors,
    )
    if not sums:
        return 0, [None] * len(predictors)
    n_records, *error_sums = sums[0].tolist()
    return int(n_records), [
        error_sum / (n_records * N_TARGETS) for error_sum in error_sums
    ]


def record_errors(record: Column, predictor: Predictor) -> Column:
    """Compute the predictor's ``mse`` and the zero-prediction ``baseline_mse`` for 924 standardised values.

    Both are null if the record contains a non-finite value.
    """

    @arrow_udf("mse double, baseline_mse double")
    def mse_udf(records: pa.Array) -> pa.Array:
        values = to_matrix(records, N_COLUMNS, np.float32)
        errors = np.zeros((2, len(records)))
        is_finite = np.isfinite(values).all(axis=1)
        for indices in map(list, batched(np.flatnonzero(is_finite), BATCH_SIZE)):
            x, targets = np.hsplit(values[indices].astype(np.float64), [N_INPUTS])
            errors[:, indices] = np.square(predictor(x) - targets).mean(
                axis=1
            ), np.square(targets).mean(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(mse, mask=~is_finite) for mse in errors], ["mse", "baseline_mse"]
        )

    return mse_udf(record)


def rank_models(models: DataFrame, valid: DataFrame, activation: str) -> list[dict]:
    """Return ``model_id``, ``trial``, ``n_records`` and ``val_mse`` for each checkpoint, lowest error first.

    Ties are broken by ascending id. If there are validation records, each entry also has a 1-based ``model_rank``.
    """
    rows = []
    for page in iter_checkpoint_pages(models):
        n_records, errors = mean_squared_errors(
            valid, [checkpoint_predictor(model, activation) for model in page]
        )
        for model, error in zip(page, errors, strict=True):
            rows.append(
                {
                    "model_id": model.model_id,
                    "trial": model.trial,
                    "n_records": n_records,
                    "val_mse": error,
                }
            )
    ranked = sorted(
        (row for row in rows if row["n_records"]),
        key=lambda row: (row["val_mse"], row["model_id"]),
    )
    return [{**row, "model_rank": rank} for rank, row in enumerate(ranked, 1)] or rows
