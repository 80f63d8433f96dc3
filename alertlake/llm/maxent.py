"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax (Mikolov et al., 2011).

The model predicts an output unit with a hierarchical softmax: first its class, then its subclass, and so on.
Classes are equal-frequency bins, so their number scales with the vocabulary and frequent units have short paths.
Each (context feature, softmax node) pair is hashed to one row of weights. Weights are stored exponentiated,
as *factors*, so a softmax multiplies them instead of computing exponentials.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from alertlake.llm import arrays

BRANCHING_FACTOR = 16

_CHOICE_BITS = 4
_BATCH_TOKENS = 4096


class SoftmaxTree(NamedTuple):
    """A hierarchical softmax tree rooted at node 0.

    Attributes:
        shares: Prior probability of each branch of each node.
        following: Child node of each branch of each node, or 0 if the branch is a leaf (an output unit).
        paths: Bit-packed branch indices from the root to each unit, with the first branch in the lowest bits.
    """

    shares: np.ndarray
    following: np.ndarray
    paths: np.ndarray


def _split_by_mass(
    cumulative: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Split each range of units into BRANCHING_FACTOR bins of similar mass, or if short into full nodes or single units."""
    steps = np.arange(BRANCHING_FACTOR + 1)
    starts = starts[:, None]
    ends = ends[:, None]
    quantile_edges = np.searchsorted(
        cumulative,
        cumulative[starts]
        + (cumulative[ends] - cumulative[starts]) * steps / BRANCHING_FACTOR,
    )
    edges_by_mass = np.maximum.accumulate(quantile_edges - steps, axis=1) + steps
    edges_by_count = starts + steps * np.where(
        ends - starts <= BRANCHING_FACTOR, 1, BRANCHING_FACTOR
    )
    return np.minimum(
        np.where(ends - starts <= BRANCHING_FACTOR**2, edges_by_count, edges_by_mass),
        ends,
    )


def build_softmax_tree(masses: np.ndarray) -> SoftmaxTree:
    """Build the softmax tree for units with the given positive integer masses."""
    order = np.argsort(-masses, kind="stable")
    cumulative = arrays.sizes_to_bounds(masses[order])
    paths = np.zeros(len(masses), np.int64)
    starts = np.array([0])
    ends = np.array([len(masses)])
    priors = []
    children = []
    while len(starts):
        bin_edges = _split_by_mass(cumulative, starts, ends)
        sizes = np.diff(bin_edges)
        branch_bits = np.tile(
            np.arange(BRANCHING_FACTOR), len(bin_edges)
        ) << _CHOICE_BITS * len(priors)
        paths[order[arrays.concat_ranges(starts, ends - starts)]] |= np.repeat(
            branch_bits, sizes.ravel()
        )
        priors.append(
            np.diff(cumulative[bin_edges])
            / (cumulative[ends] - cumulative[starts])[:, None]
        )
        is_internal = sizes > 1
        children.append(
            (sum(map(len, priors)) - 1 + is_internal.cumsum().reshape(sizes.shape))
            * is_internal
        )
        starts = bin_edges[:, :-1][is_internal]
        ends = bin_edges[:, 1:][is_internal]
    return SoftmaxTree(
        np.vstack(priors).astype(np.float32),
        np.vstack(children).astype(np.int32),
        paths,
    )


def init_factors(feature_count: int, hash_bits: int) -> np.ndarray:
    """Return 2^hash_bits rows of ones per feature, so that the initial model ignores the context."""
    return np.ones((feature_count, 1 << hash_bits, BRANCHING_FACTOR), np.float32)


def weight_row_indices(
    features: np.ndarray, nodes: np.ndarray, row_count: int
) -> np.ndarray:
    """Hash each (feature, softmax node) pair to a row index in the weight table."""
    return (
        (features + nodes.astype(np.uint64)) * arrays.GOLDEN_RATIO_64
        >> 65 - row_count.bit_length()
    ).view(np.int64)


def _iter_softmax_batches(
    factors: np.ndarray, tree: SoftmaxTree, features: np.ndarray, units: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (token indices, weight rows, branch probabilities, target branches) per tree level and token batch."""
    token_indices = np.arange(len(units))
    nodes = np.zeros(len(units), np.int32)
    paths = tree.paths[units]
    while len(token_indices):
        rows = weight_row_indices(features, nodes, factors.shape[1])
        branches = paths & BRANCHING_FACTOR - 1
        for start in range(0, len(token_indices), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            probabilities = tree.shares.take(nodes[batch], axis=0)
            for table, feature_rows in zip(factors, rows[:, batch]):
                probabilities *= table.take(feature_rows, axis=0)
            probabilities /= (probabilities @ np.ones(BRANCHING_FACTOR, np.float32))[
                :, None
            ]
            yield token_indices[batch], rows[:, batch], probabilities, branches[batch]
        nodes = tree.following.take(nodes * BRANCHING_FACTOR + branches)
        active = np.flatnonzero(nodes)
        token_indices = token_indices[active]
        nodes = nodes[active]
        features = features.take(active, axis=1)
        paths = paths[active] >> _CHOICE_BITS


def log10_probabilities(
    factors: np.ndarray, tree: SoftmaxTree, features: np.ndarray, units: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each unit, given one row of hashed `features` per factor table."""
    scores = np.zeros(len(units))
    for token_indices, _, probabilities, branches in _iter_softmax_batches(
        factors, tree, features, units
    ):
        scores[token_indices] += np.log10(
            probabilities.take(
                np.arange(len(token_indices)) * BRANCHING_FACTOR + branches
            ),
            dtype=np.float64,
        )
    return scores


def compute_gradient_terms(
    factors: np.ndarray,
    tree: SoftmaxTree,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return the observed and expected counts for each weight over the (features, units) batches.

    Their difference is the gradient of the log likelihood.
    """
    feature_count, row_count, _ = factors.shape
    # Scatter-add is fastest over many rows of one column at a time, with pairs of columns packed as complex numbers.
    sums = np.zeros((2, feature_count, BRANCHING_FACTOR // 2, row_count), np.complex64)
    for features, units in batches:
        _, rows, probabilities, branches = zip(
            *_iter_softmax_batches(factors, tree, features, units)
        )
        packed_columns = np.hstack(
            [
                batch_probabilities.view(np.complex64).T.copy()
                for batch_probabilities in probabilities
            ]
        )
        branch_offsets = np.hstack(
            [
                (batch_branches >> 1) * 2 * row_count + (batch_branches & 1)
                for batch_branches in branches
            ]
        )
        for observed, expected, feature_rows in zip(*sums, np.hstack(rows)):
            np.add.at(
                observed.view(np.float32).ravel(),
                branch_offsets + 2 * feature_rows,
                np.float32(1),
            )
            for total, column in zip(expected, packed_columns):
                np.add.at(total, feature_rows, column)
    return np.ascontiguousarray(sums.swapaxes(2, 3)).view(np.float32)


def apply_gradient_step(
    factors: np.ndarray,
    pseudocounts: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Update each weight in place by the log ratio of its observed to expected counts, as in iterative scaling.

    `pseudocounts` damps each update and is incremented in place in proportion to the expected counts.
    """
    for table, smoothing, observed, expected in zip(factors, pseudocounts, *gradient):
        table *= ((observed + smoothing) / (expected + smoothing)) ** learning_rate
        smoothing += expected / 4
