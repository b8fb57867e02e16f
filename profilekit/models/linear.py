"""Loss and gradient of a linear model over a batch of records, computed from sufficient statistics.

Squared error is quadratic in the coefficients, so both can be derived from sums of products whose size does not
depend on the number of records. Coefficients are a [feature, target] matrix whose last row is the intercept.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from profilekit.layout import N_OUTPUT_CHANNELS, N_TARGETS
from profilekit.models.shapes import N_PROFILE_OUTPUTS, split_targets


def add_intercept(features: np.ndarray) -> np.ndarray:
    """Append a column of ones to the feature matrix."""
    return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics: ``X.T @ X``, ``X.T @ Y`` and per-target sums of squares.

    The last column of the design matrix ``X`` is all ones.
    """

    gram: np.ndarray
    cross: np.ndarray
    squares: np.ndarray

    @staticmethod
    def vector_of(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the moments as a vector that can be summed across batches, storing only one triangle of ``gram``."""
        design = add_intercept(features)
        packed_gram = (design.T @ design)[np.tri(design.shape[1], dtype=bool)]
        return np.concatenate(
            [
                packed_gram,
                (design.T @ targets).ravel(),
                np.einsum("ij,ij->j", targets, targets),
            ]
        )

    @staticmethod
    def vector_length(n_features: int, n_targets: int) -> int:
        """Return the length of the vector produced by ``vector_of``."""
        return (n_features + 1) * (n_features + 2) // 2 + (n_features + 2) * n_targets

    @classmethod
    def from_vector(cls, vector: np.ndarray, n_features: int, n_targets: int) -> Self:
        """Unpack the moments from a vector produced by ``vector_of``."""
        packed_gram, target_moments = np.split(vector, [-(n_features + 2) * n_targets])
        lower_mask = np.tri(n_features + 1, dtype=bool)
        target_moments = target_moments.reshape(-1, n_targets)
        gram = np.empty(lower_mask.shape)
        gram[lower_mask] = gram.T[lower_mask] = packed_gram
        return cls(gram, target_moments[:-1], target_moments[-1])

    @property
    def count(self) -> int:
        """The number of samples."""
        return int(self.gram[-1, -1])

    def squared_errors(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors for each target."""
        explained = np.einsum(
            "ij,ij->j", coefficients, 2 * self.cross - self.gram @ coefficients
        )
        return np.maximum(self.squares - explained, 0.0)

    def error_gradient(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the gradient of the total squared error with respect to the coefficients."""
        return 2 * (self.gram @ coefficients - self.cross)


@dataclass(frozen=True)
class ReadoutMoments:
    """Moments for a linear readout, shared across levels, that maps a level's features to the 14 outputs.

    Six outputs predict the target profiles, with one sample per level. The other eight are averaged over levels
    to predict the scalars, with one sample per record that uses the record's mean features.
    """

    profiles: Moments
    scalars: Moments

    @staticmethod
    def vector_of(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the moments of [record, level, feature] features and [record, 368] targets as a summable vector."""
        profiles, scalars = split_targets(targets)
        profile_vector = Moments.vector_of(
            features.reshape(-1, features.shape[2]),
            profiles.reshape(-1, N_PROFILE_OUTPUTS),
        )
        return np.concatenate(
            [profile_vector, Moments.vector_of(features.mean(axis=1), scalars)]
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray, n_features: int) -> Self:
        """Unpack the moments from a vector produced by ``vector_of``."""
        profile_vector, scalar_vector = np.split(
            vector, [Moments.vector_length(n_features, N_PROFILE_OUTPUTS)]
        )
        return cls(
            Moments.from_vector(profile_vector, n_features, N_PROFILE_OUTPUTS),
            Moments.from_vector(
                scalar_vector, n_features, N_OUTPUT_CHANNELS - N_PROFILE_OUTPUTS
            ),
        )

    @property
    def n_records(self) -> int:
        """The number of records."""
        return self.scalars.count

    def _parts(self, coefficients: np.ndarray) -> zip:
        return zip(
            (self.profiles, self.scalars),
            np.hsplit(coefficients, [N_PROFILE_OUTPUTS]),
            strict=True,
        )

    def mse(self, coefficients: np.ndarray) -> float:
        """Return the mean squared error over all records and the 368 targets."""
        total_error = sum(
            moments.squared_errors(block).sum()
            for moments, block in self._parts(coefficients)
        )
        return float(total_error / (self.n_records * N_TARGETS))

    def mse_gradient(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the gradient of ``mse`` with respect to the coefficients."""
        gradients = [
            moments.error_gradient(block)
            for moments, block in self._parts(coefficients)
        ]
        return np.hstack(gradients) / (self.n_records * N_TARGETS)
