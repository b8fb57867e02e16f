"""Vectorised forward-backward algorithm for batches of linear chains."""

import math

import numpy as np

CONVERGENCE_TOLERANCE = 1e-12


def _compute_forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scale factor.

    Positions are split into blocks processed in parallel, so one long chain takes no more steps than many short
    ones. Each block starts from the preceding block's output in the previous sweep. Once the messages at a step
    match the previous sweep in every block, later steps cannot change and the result equals a sequential pass.
    """
    n_labels, n_positions = emissions.shape
    block_size = math.isqrt(n_positions) + 1
    padding = -n_positions % block_size
    emissions = np.pad(emissions, [(0, 0), (0, padding)], constant_values=1).reshape(
        n_labels, -1, block_size
    )
    emissions = emissions.transpose(2, 0, 1).copy()
    is_start = np.pad(is_start, (0, padding)).reshape(-1, block_size).T
    incoming = np.zeros_like(emissions)
    message = np.ones_like(emissions[0])
    while True:
        for step in range(block_size):
            message[:, is_start[step]] = 1
            if (
                step % 8 == 0
                and (
                    np.abs(message - incoming[step]) <= CONVERGENCE_TOLERANCE * message
                ).all()
            ):
                return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[
                    :, :n_positions
                ]
            incoming[step] = message
            message *= emissions[step]
            message = transitions.T @ (message / message.sum(axis=0))
        message = np.roll(message, 1, axis=1)


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``emissions[label, position]`` and ``transitions[from_label, to_label]`` are positive potentials. The chains
    are concatenated, and ``is_start`` marks the first position of each.
    """
    if not len(is_start):
        return emissions, np.zeros_like(transitions)
    alpha = _compute_forward_messages(emissions, is_start, transitions) * emissions
    beta = _compute_forward_messages(
        emissions[:, ::-1], np.append(is_start[1:], True)[::-1], transitions.T
    )[:, ::-1]
    prev_alpha = alpha[:, :-1]
    weighted_beta = beta[:, 1:] * emissions[:, 1:]
    weighted_beta *= ~is_start[1:] / (transitions.T @ prev_alpha * weighted_beta).sum(
        axis=0
    )
    joint = alpha * beta
    return joint / joint.sum(axis=0), transitions * (prev_alpha @ weighted_beta.T)
