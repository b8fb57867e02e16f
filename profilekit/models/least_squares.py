"""Least squares using tall-and-skinny QR factorisation (TSQR; Demmel et al., 2012).

Orthogonal transformations preserve squared errors and reduce any number of samples to one row per feature.
The normal equations would be equally compact but square the condition number, so a single large value or a
column with a mean far from 0 could cause a complete loss of precision. Coefficients are a [feature, target]
matrix whose last row is the intercept.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Factor:
    """Mergeable summary of ``count`` samples that preserves their squared error for any coefficients.

    ``rows`` has the columns [1, features, targets]. ``unexplained`` is each target's irreducible residual sum of
    squares. ``lowest`` and ``highest`` are the per-feature minimum and maximum.
    """

    count: int
    rows: np.ndarray
    unexplained: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, targets: np.ndarray) -> Self:
        """Create an unreduced factor from raw samples, ready for merging."""
        rows = np.hstack([np.ones((len(features), 1)), features, targets])
        return cls(
            len(rows),
            rows,
            np.zeros(targets.shape[1]),
            features.min(axis=0),
            features.max(axis=0),
        )

    @classmethod
    def merged(cls, factors: Sequence[Self]) -> Self:
        """Merge factors, reducing them to at most one row per feature plus one for the intercept."""
        n_params = len(factors[0].lowest) + 1
        r_matrix = np.linalg.qr(
            np.vstack([factor.rows for factor in factors]), mode="r"
        )
        return cls(
            sum(factor.count for factor in factors),
            r_matrix[:n_params],
            sum(factor.unexplained for factor in factors)
            + np.square(r_matrix[n_params:, n_params:]).sum(axis=0),
            np.min([factor.lowest for factor in factors], axis=0),
            np.max([factor.highest for factor in factors], axis=0),
        )

    def to_bytes(self) -> bytes:
        """Serialise the factor for a shuffle."""
        header = [self.count, len(self.lowest), len(self.unexplained)]
        return np.concatenate(
            [header, self.unexplained, self.lowest, self.highest, self.rows.ravel()]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a factor produced by ``to_bytes``."""
        values = np.frombuffer(data)
        count, n_features, n_targets = map(int, values[:3])
        _, *column_stats, rows = np.split(
            values, np.cumsum([3, n_targets, n_features, n_features])
        )
        return cls(count, rows.reshape(-1, 1 + n_features + n_targets), *column_stats)

    def _columns(self) -> list[np.ndarray]:
        return np.hsplit(self.rows, [1, len(self.lowest) + 1])

    def squared_errors(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors for each target."""
        intercept_column, features, targets = self._columns()
        errors = (
            features @ coefficients[:-1] + intercept_column * coefficients[-1] - targets
        )
        return np.square(errors).sum(axis=0) + self.unexplained

    def mse(self, coefficients: np.ndarray) -> float:
        """Return the mean squared error over all samples and targets."""
        return float(self.squared_errors(coefficients).mean() / self.count)

    def centred(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean-centred features and targets of a merged factor. Constant features are exactly 0."""
        _, features, targets = self._columns()
        return features[1:] * (self.lowest < self.highest), targets[1:]

    def with_intercept(self, slopes: np.ndarray) -> np.ndarray:
        """Append the optimal intercept row to ``slopes``, using the means encoded in a merged factor's first row."""
        intercept_column, features, targets = self._columns()
        return np.vstack(
            [slopes, (targets[0] - features[0] @ slopes) / intercept_column[0]]
        )

    def ridge(self, penalty: float) -> np.ndarray:
        """Return the ridge coefficients, which minimise MSE plus ``penalty`` times the sum of squared slopes."""
        if penalty <= 0:
            raise ValueError("the penalty must be positive")
        n_features = len(self.lowest)
        penalty_rows = math.sqrt(penalty * self.count) * np.eye(
            n_features, n_features + len(self.unexplained)
        )
        r_matrix = np.linalg.qr(
            np.vstack([penalty_rows, np.hstack(self.centred())]), mode="r"
        )
        return self.with_intercept(
            np.linalg.solve(
                r_matrix[:n_features, :n_features], r_matrix[:n_features, n_features:]
            )
            + 0.0
        )
