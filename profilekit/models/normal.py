"""Standard normal PDF and CDF, used by the network's GELU activation."""

import math

import numpy as np

# NumPy has no error function, so the normal CDF is approximated by a fourth-order Taylor
# expansion around the nearest knot, which is accurate to 1e-14.
KNOTS_PER_UNIT, KNOT_RANGE = 128, 9
KNOTS = (
    np.arange(-KNOT_RANGE * KNOTS_PER_UNIT, KNOT_RANGE * KNOTS_PER_UNIT + 1)
    / KNOTS_PER_UNIT
)


def normal_density(values: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal probability density function."""
    return np.exp(-0.5 * values * values) * (1 / math.sqrt(2 * math.pi))


TAYLOR_TERMS = np.vstack(
    [
        [math.erfc(-knot / math.sqrt(2)) / 2 for knot in KNOTS],
        normal_density(KNOTS)
        * [KNOTS**0, -KNOTS / 2, (KNOTS**2 - 1) / 6, (3 * KNOTS - KNOTS**3) / 24],
    ]
)
TERMS_BY_PRECISION = {
    "float64": TAYLOR_TERMS,
    "float32": TAYLOR_TERMS[:3].astype(np.float32),
}


def normal_cdf(values: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal cumulative distribution function."""
    clipped = np.fmax(np.fmin(values, KNOT_RANGE), -KNOT_RANGE)
    nearest = np.rint(clipped * KNOTS_PER_UNIT)
    delta = clipped - nearest * (1 / KNOTS_PER_UNIT)
    knot_index = (nearest + KNOT_RANGE * KNOTS_PER_UNIT).astype(np.intp)
    *lower_terms, highest_term = TERMS_BY_PRECISION[values.dtype.name]
    result = highest_term.take(knot_index)
    for term in reversed(lower_terms):
        result *= delta
        result += term.take(knot_index)
    return result
