"""Training loop with validation, best-model checkpointing and resume support."""

import logging
import math
from typing import Protocol

import numpy as np

from profilekit.models.optimiser import TrainingState, Weights
from profilekit.sources.checkpoints import Checkpoint, CheckpointFolder

EpochMetrics = dict[str, float]

HISTORY_PREFIX = "history_"

logger = logging.getLogger(__name__)


class Learner(Protocol):
    """A model together with its training and validation records."""

    n_train: int
    n_valid: int

    def train_epoch(self, state: TrainingState, epoch: int) -> TrainingState:
        """Run one pass over all training records and return the updated state. Epochs are 1-based."""

    def errors(self, weights: Weights) -> EpochMetrics:
        """Return MSE metrics by name, including ``val_mse`` if there are validation records."""


def _pack_state_and_history(
    state: TrainingState, history: list[EpochMetrics]
) -> Weights:
    series = {
        HISTORY_PREFIX + name: np.array([metrics[name] for metrics in history])
        for name in history[0]
    }
    return state.arrays() | series


def _unpack_state_and_history(
    checkpoint: Checkpoint,
) -> tuple[TrainingState, list[EpochMetrics]]:
    arrays = dict(checkpoint.arrays)
    names = [
        name.removeprefix(HISTORY_PREFIX)
        for name in arrays
        if name.startswith(HISTORY_PREFIX)
    ]
    values_by_epoch = np.column_stack(
        [arrays.pop(HISTORY_PREFIX + name) for name in names]
    ).tolist()
    return TrainingState.from_arrays(arrays), [
        dict(zip(names, values, strict=True)) for values in values_by_epoch
    ]


def _is_last_epoch_best(history: list[EpochMetrics]) -> bool:
    *previous_mses, last_mse = (metrics.get("val_mse", math.inf) for metrics in history)
    return last_mse < min([math.inf, *previous_mses])


def run_epochs(
    learner: Learner,
    state: TrainingState,
    epochs: range,
    *,
    best_models: CheckpointFolder | None = None,
    states: CheckpointFolder | None = None,
) -> list[dict]:
    """Train and validate for the given epochs, returning the ``epoch``, metrics and ``saved`` flag for each.

    An epoch is marked ``saved`` if its validation error is the run's lowest so far. Its weights are then written
    to ``best_models``, unless a model saved there by an earlier run has an equal or lower validation error, so
    the latest model in that folder is always the best. If ``states`` is given, the training state is checkpointed
    there after each epoch and a new run resumes from the latest checkpoint.
    """
    history: list[EpochMetrics] = []
    if states and (last_checkpoint := states.newest()):
        state, history = _unpack_state_and_history(last_checkpoint)
    previous_best = best_models and best_models.newest()
    previous_best_mse = (
        learner.errors(previous_best.arrays)["val_mse"] if previous_best else math.inf
    )
    for epoch in epochs[len(history) :]:
        state = learner.train_epoch(state, epoch)
        history.append(learner.errors(state.weights))
        logger.info("epoch %d: %s", epoch, history[-1])
        if (
            best_models
            and _is_last_epoch_best(history)
            and history[-1]["val_mse"] < previous_best_mse
        ):
            best_models.save(epoch, state.weights)
        if states:
            states.save(epoch, _pack_state_and_history(state, history))
    return [
        {
            "epoch": epoch,
            **history[index],
            "saved": _is_last_epoch_best(history[: index + 1]),
        }
        for index, epoch in enumerate(epochs)
    ]
