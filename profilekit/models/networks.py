"""Network architecture of the saved models: an embedding, one convolution block over levels, and a linear head."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from profilekit.layout import (
    CHANNELS,
    N_OUTPUT_CHANNELS,
    N_TARGETS,
    NORM_EPSILON,
    WINDOW_OFFSETS,
)
from profilekit.models.normal import normal_cdf, normal_density
from profilekit.models.optimiser import Weights
from profilekit.models.shapes import (
    fold_outputs,
    level_windows,
    overlap,
    profile_view,
    unfold_gradient,
)

ACTIVATIONS = ("gelu", "relu")
WIDTH = 64
WEIGHT_SHAPES = {
    "embed_w": (len(CHANNELS), WIDTH),
    "embed_b": (WIDTH,),
    "conv_w": (len(WINDOW_OFFSETS) * WIDTH, WIDTH),
    "conv_b": (WIDTH,),
    "norm_gain": (WIDTH,),
    "norm_shift": (WIDTH,),
    "head_w": (WIDTH, N_OUTPUT_CHANNELS),
    "head_b": (N_OUTPUT_CHANNELS,),
}
# Process records in micro-batches so that their activations fit in the CPU cache.
MICRO_BATCH_SIZE = 8


def validate_weights(weights: Mapping[str, np.ndarray]) -> None:
    """Raise ``ValueError`` if a required flat weight array is missing, has the wrong size or is not finite."""
    for name, shape in WEIGHT_SHAPES.items():
        values = weights.get(name, np.empty(0))
        if values.size != math.prod(shape) or not np.isfinite(values).all():
            raise ValueError(
                f"{name} must hold {math.prod(shape)} finite weights; it has {values.size}"
            )


def _matrix(weights: Weights, layer: str) -> np.ndarray:
    return weights[f"{layer}_w"].reshape(WEIGHT_SHAPES[f"{layer}_w"])


def _dense(weights: Weights, layer: str, inputs: np.ndarray) -> np.ndarray:
    return np.tensordot(inputs, _matrix(weights, layer), 1) + weights[f"{layer}_b"]


def _add_level_mean(values: np.ndarray) -> np.ndarray:
    return values + values.mean(axis=1, keepdims=True)


def _mean_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)[..., None] / WIDTH


def _micro_batch_slices(n_records: int) -> list[slice]:
    return [
        slice(start, start + MICRO_BATCH_SIZE)
        for start in range(0, n_records, MICRO_BATCH_SIZE)
    ]


def embed(weights: Weights, x: np.ndarray) -> np.ndarray:
    """Return the [record, level, 64] embedding of [record, 556] standardised inputs."""
    return _dense(weights, "embed", profile_view(x))


class _BlockActivations(NamedTuple):
    """Intermediate activations of the block, each shaped [record, level, channel]. Its output is ``normed * gate``."""

    windows: np.ndarray
    scale: np.ndarray
    scores: np.ndarray
    normed: np.ndarray
    gate: np.ndarray


@dataclass(frozen=True)
class Network:
    """Network with an exact GELU or a ReLU activation. Computation uses the precision of the input."""

    activation: str = "gelu"

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"unknown activation {self.activation!r}; choose from {', '.join(ACTIVATIONS)}"
            )

    def _block(self, weights: Weights, x: np.ndarray) -> _BlockActivations:
        embedded = embed(weights, x)
        windows = level_windows(embedded)
        hidden = embedded + _add_level_mean(_dense(weights, "conv", windows))
        hidden -= hidden.mean(axis=2, keepdims=True)
        inv_std = 1 / np.sqrt(_mean_product(hidden, hidden) + NORM_EPSILON)
        hidden *= inv_std
        normed = hidden * weights["norm_gain"] + weights["norm_shift"]
        return _BlockActivations(
            windows,
            inv_std,
            hidden,
            normed,
            normal_cdf(normed) if self.activation == "gelu" else normed > 0,
        )

    def features(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        """Compute the head's [record, level, 64] input features from [record, 556] standardised inputs."""
        blocks = (
            self._block(weights, x[batch_slice])
            for batch_slice in _micro_batch_slices(len(x))
        )
        return np.concatenate([block.normed * block.gate + 0.0 for block in blocks])

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        """Predict [record, 368] standardised targets from [record, 556] standardised inputs."""
        blocks = (
            self._block(weights, x[batch_slice])
            for batch_slice in _micro_batch_slices(len(x))
        )
        return fold_outputs(
            np.concatenate(
                [_dense(weights, "head", block.normed * block.gate) for block in blocks]
            )
        )

    def gradients(
        self, weights: Weights, x: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute the gradients of the batch's mean squared error by backpropagation."""
        weight_grads = {name: np.zeros_like(weights[name]) for name in WEIGHT_SHAPES}

        def backprop_dense(
            layer: str, inputs: np.ndarray, grad: np.ndarray
        ) -> np.ndarray:
            weight_grads[f"{layer}_w"] += np.tensordot(
                inputs, grad, [(0, 1), (0, 1)]
            ).ravel()
            weight_grads[f"{layer}_b"] += grad.sum(axis=(0, 1))
            return np.tensordot(grad, _matrix(weights, layer).T, 1)

        for batch_slice in _micro_batch_slices(len(x)):
            windows, inv_std, hidden, normed, gate = self._block(
                weights, x[batch_slice]
            )
            features = normed * gate
            errors = (
                fold_outputs(_dense(weights, "head", features)) - targets[batch_slice]
            )
            grad = backprop_dense(
                "head", features, unfold_gradient(errors * (2 / (len(x) * N_TARGETS)))
            )
            grad *= (
                gate + normed * normal_density(normed)
                if self.activation == "gelu"
                else gate
            )

            weight_grads["norm_gain"] += (grad * hidden).sum(axis=(0, 1))
            weight_grads["norm_shift"] += grad.sum(axis=(0, 1))
            grad *= weights["norm_gain"]
            grad = (
                grad
                - grad.mean(axis=2, keepdims=True)
                - hidden * _mean_product(grad, hidden)
            ) * inv_std

            offset_grads = np.split(
                backprop_dense("conv", windows, _add_level_mean(grad)),
                len(WINDOW_OFFSETS),
                axis=2,
            )
            for (levels, neighbours), offset_grad in zip(
                map(overlap, WINDOW_OFFSETS), offset_grads, strict=True
            ):
                grad[:, neighbours] += offset_grad[:, levels]
            backprop_dense("embed", profile_view(x[batch_slice]), grad)
        return weight_grads
