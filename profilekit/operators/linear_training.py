"""Linear model learners. One distributed scan computes the sufficient statistics for all epochs."""

from collections.abc import Collection, Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from profilekit.layout import CHANNELS, N_OUTPUT_CHANNELS, N_TARGETS
from profilekit.models.linear import ReadoutMoments
from profilekit.models.optimiser import (
    Schedule,
    TrainingState,
    Weights,
    adam_step,
    init_adam,
)
from profilekit.models.shapes import profile_view
from profilekit.operators.batches import batches_in_shard_order
from profilekit.operators.records import VALID_SHARDS
from profilekit.operators.regression import (
    LEVEL_BLOCK_SIZE,
    compute_record_factors,
    summarise_by_key,
)
from profilekit.operators.sums import collect_sums, sum_vectors
from profilekit.sources.outputs import materialise

# The moments of this many batches take up 70 MB.
BATCHES_PER_FETCH = 8192
# The validation records are aggregated as one extra batch under this key.
VALIDATION_BATCH = -1
# A target has converged once its squared gradient norm shrinks by this factor; further steps would be numerical noise.
CONVERGENCE_TOLERANCE = 1e-20


class LinearLearner:
    """Trains a linear map from all inputs to all targets with the conjugate gradient method.

    Each epoch is one exact line-search step on the full training error. Training and validation errors are
    computed from factors, so the records are scanned once rather than once per epoch. Training is deterministic.
    """

    def __init__(self, records: DataFrame, train_shards: Collection[int]):
        factors, self.n_unsound = compute_record_factors(
            records, {"train": train_shards, "valid": VALID_SHARDS}
        )
        self._train = factors.get("train")
        self._valid = factors.get("valid")
        self.n_train = self._train.count if self._train else 0
        self.n_valid = self._valid.count if self._valid else 0

    @cached_property
    def _covariances(self) -> tuple[np.ndarray, np.ndarray]:
        features, targets = self._train.centred()
        return features.T @ features / self.n_train, features.T @ targets / self.n_train

    def start(self) -> TrainingState:
        """Return the initial state, which predicts each target's training mean."""
        _, cross_cov = self._covariances
        return self._state(
            np.zeros_like(cross_cov), downhill=cross_cov, direction=cross_cov
        )

    def _state(
        self, slopes: np.ndarray, downhill: np.ndarray, direction: np.ndarray
    ) -> TrainingState:
        weights = {"coefficients": self._train.with_intercept(slopes).ravel()}
        return TrainingState(
            weights, {"search": np.ravel([slopes, downhill, direction])}
        )

    def train_epoch(self, state: TrainingState, epoch: int) -> TrainingState:
        """Minimise each target's error along its search direction, then compute the next conjugate direction."""
        feature_cov, cross_cov = self._covariances
        slopes, residual, direction = state.memory["search"].reshape(
            -1, *cross_cov.shape
        )
        dot = partial(np.einsum, "ij,ij->j")
        hessian_product = feature_cov @ direction
        residual_norm_sq = dot(residual, residual)
        curvature = dot(direction, hessian_product)
        unconverged = (
            residual_norm_sq > CONVERGENCE_TOLERANCE * dot(cross_cov, cross_cov)
        ) & (curvature > 0)
        step_size = np.divide(
            residual_norm_sq, curvature, out=np.zeros(N_TARGETS), where=unconverged
        )
        residual = residual - step_size * hessian_product
        beta = np.divide(
            dot(residual, residual),
            residual_norm_sq,
            out=np.zeros(N_TARGETS),
            where=unconverged,
        )
        return self._state(
            slopes + step_size * direction, residual, residual + beta * direction
        )

    def errors(self, weights: Weights) -> dict[str, float]:
        """Return the validation MSE."""
        return {
            "val_mse": self._valid.mse(weights["coefficients"].reshape(-1, N_TARGETS))
        }


def _level_moments(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return ReadoutMoments.vector_of(profile_view(x), targets)


def _rekey_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield min(row["key"], 0), np.frombuffer(row["payload"])


class LevelMapLearner:
    """Trains one linear map shared by all levels with Adam, on well-formed records in shard order.

    One scan reduces each batch to its moments (9 KB regardless of batch size), and Spark sums them to compute
    the errors. Adam must process the batches sequentially, using exact gradients from the moments. If the moments
    fit in one fetch they are collected once; otherwise every epoch streams them from one sorted table.
    """

    def __init__(self, train: DataFrame, valid: DataFrame, schedule: Schedule):
        batched_df = batches_in_shard_order(train, schedule.batch_size).selectExpr(
            "batch_id AS key", "x", "targets"
        )
        keyed_df = batched_df.union(valid.select(lit(VALIDATION_BATCH), "x", "targets"))
        moments_df = materialise(
            sum_vectors(keyed_df, summarise_by_key(_level_moments, LEVEL_BLOCK_SIZE)),
            "batch-moments",
        )
        totals = {
            key: self._moments(total)
            for key, total in collect_sums(moments_df, _rekey_by_split).items()
        }
        self._train = totals.get(0)
        self._valid = totals.get(VALIDATION_BATCH)
        self._schedule = schedule
        self.n_train = self._train.n_records if self._train else 0
        self.n_valid = self._valid.n_records if self._valid else 0

        self._n_batches = schedule.steps_per_epoch(self.n_train)
        n_fetches = self._n_batches // BATCHES_PER_FETCH + 1
        self._in_order = (
            moments_df.filter("key >= 0")
            .repartitionByRange(n_fetches, "key")
            .sortWithinPartitions("key")
        )
        self._held = self._in_order.collect() if n_fetches == 1 else None

    @staticmethod
    def _moments(vector: np.ndarray) -> ReadoutMoments:
        return ReadoutMoments.from_vector(vector, len(CHANNELS))

    def _batches(self) -> Iterable[ReadoutMoments]:
        rows = self._held or self._in_order.toLocalIterator(prefetchPartitions=True)
        return (self._moments(np.frombuffer(row.payload)) for row in rows)

    def start(self) -> TrainingState:
        """Return the initial state, with all weights set to zero."""
        return init_adam(
            {"level_map": np.zeros((len(CHANNELS) + 1) * N_OUTPUT_CHANNELS)}
        )

    def train_epoch(self, state: TrainingState, epoch: int) -> TrainingState:
        """Run one Adam step per batch."""
        for index, moments in enumerate(self._batches()):
            gradient = moments.mse_gradient(
                state.weights["level_map"].reshape(-1, N_OUTPUT_CHANNELS)
            )
            learning_rate = self._schedule.rate(epoch - 1 + index / self._n_batches)
            state = adam_step(state, {"level_map": gradient.ravel()}, learning_rate)
        return state

    def errors(self, weights: Weights) -> dict[str, float]:
        """Return the MSE over the full training and validation sets."""
        level_map = weights["level_map"].reshape(-1, N_OUTPUT_CHANNELS)
        moments_by_metric = {"train_mse": self._train, "val_mse": self._valid}
        return {
            name: moments.mse(level_map)
            for name, moments in moments_by_metric.items()
            if moments
        }
