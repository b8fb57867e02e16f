"""Training state, the Adam optimiser (Kingma and Ba, 2015), and the learning-rate schedule."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np

Weights = dict[str, np.ndarray]

BETA_1, BETA_2, ADAM_EPSILON = 0.9, 0.999, 1e-7
OPTIMISER_STATE_PREFIX = "optimiser_"


@dataclass(frozen=True)
class Schedule:
    """Linear warm-up to ``peak_rate``, then cosine decay to ``final_share * peak_rate``, with one step per batch."""

    epochs: int = 50
    batch_size: int = 4096
    warmup_epochs: float = 2
    start_rate: float = 1e-5
    peak_rate: float = 8e-4
    final_share: float = 0.01

    def __post_init__(self):
        if not 0 <= self.warmup_epochs < self.epochs:
            raise ValueError(
                f"{self.epochs} epochs leave no room for a warm-up of {self.warmup_epochs}"
            )
        if self.batch_size < 1:
            raise ValueError("the batch size must be positive")

    @property
    def resumed(self) -> Self:
        """The schedule for resuming from a checkpoint: no warm-up, so the decay spans all epochs."""
        return replace(self, warmup_epochs=0)

    def steps_per_epoch(self, n_records: int) -> int:
        """Return the number of batches per epoch, including a final partial batch."""
        return -(-n_records // self.batch_size)

    def epochs_after(self, epochs_done: int) -> range:
        """Return the remaining epoch numbers (1-based)."""
        return range(epochs_done + 1, self.epochs + 1)

    def rate(self, epochs_done: float) -> float:
        """Return the learning rate after ``epochs_done`` epochs, which may be fractional."""
        if epochs_done < self.warmup_epochs:
            return (
                self.start_rate
                + (self.peak_rate - self.start_rate) * epochs_done / self.warmup_epochs
            )
        angle = (
            math.pi
            * (epochs_done - self.warmup_epochs)
            / (self.epochs - self.warmup_epochs)
        )
        return self.peak_rate * (
            self.final_share + (1 - self.final_share) * (1 + math.cos(angle)) / 2
        )


@dataclass(frozen=True)
class TrainingState:
    """A model's flat weights and its optimiser state (``memory``)."""

    weights: Weights
    memory: Weights = field(default_factory=dict)

    def arrays(self) -> Weights:
        """Return the weights and optimiser state as a single dict for checkpointing."""
        return self.weights | {
            OPTIMISER_STATE_PREFIX + name: values
            for name, values in self.memory.items()
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Self:
        """Restore the training state from a dict produced by ``arrays()``."""
        weights = {
            name: values
            for name, values in arrays.items()
            if not name.startswith(OPTIMISER_STATE_PREFIX)
        }
        return cls(
            weights,
            {
                name.removeprefix(OPTIMISER_STATE_PREFIX): arrays[name]
                for name in arrays
                if name not in weights
            },
        )


def init_adam(weights: Weights) -> TrainingState:
    """Create the initial Adam state, with the moments and step count set to zero."""
    moments = {
        f"{moment}_{name}": np.zeros_like(values)
        for name, values in weights.items()
        for moment in ("m", "v")
    }
    return TrainingState(weights, {"steps": np.zeros(1), **moments})


def adam_step(
    state: TrainingState, gradients: Mapping[str, np.ndarray], learning_rate: float
) -> TrainingState:
    """Apply one Adam update. Weights without a gradient are unchanged, and every array keeps its dtype."""
    weights = dict(state.weights)
    opt_state = {**state.memory, "steps": state.memory["steps"] + 1}
    steps = float(opt_state["steps"][0])
    corrected_rate = learning_rate * math.sqrt(1 - BETA_2**steps) / (1 - BETA_1**steps)
    for name in gradients:
        gradient = gradients[name].astype(weights[name].dtype, copy=False)
        opt_state[f"m_{name}"] = first_moment = (
            BETA_1 * opt_state[f"m_{name}"] + (1 - BETA_1) * gradient
        )
        opt_state[f"v_{name}"] = second_moment = (
            BETA_2 * opt_state[f"v_{name}"] + (1 - BETA_2) * gradient**2
        )
        weights[name] = weights[name] - corrected_rate * first_moment / (
            np.sqrt(second_moment) + ADAM_EPSILON
        )
    return TrainingState(weights, opt_state)
