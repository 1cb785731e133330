"""NumPy kernels that run on executors over bounded-size aggregates computed by Spark."""

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUNDING_TOLERANCE = 1e-9


def grow_trees(cells, weights, totals, draws):
    """Grow all regression trees together, level by level, on binned features.

    `cells` holds each cell's upper bin edge per feature. `weights` and `totals` hold the count and
    price sum of the sampled listings, indexed by tree and cell. `draws` holds random numbers
    indexed by tree, node of a complete tree and feature; its second axis limits the depth.

    Returns the nodes as three arrays `(feature, value, child)`, roots first. A leaf has `feature`
    -1 and its predicted price in `value`. An internal node routes points at or below `value` to its
    left child, at relative offset `child`, and the rest to its right child, at `child + 1`.
    """
    # One entry per tree and sampled cell. `node` is the entry's node index in the current level.
    node, cell = np.nonzero(weights)
    weight, total = weights[node, cell], totals[node, cell]
    varying_features = np.flatnonzero((cells != cells[0]).any(axis=0))
    edges, bins = _index_bins(cells[:, varying_features])
    bins, draws = bins[cell], draws[:, :, varying_features]

    levels = []
    tree = np.arange(len(weights))
    heap_idx = np.ones(len(weights), int)
    while n_nodes := len(tree):
        feature = np.full(n_nodes, -1, np.int8)
        value = np.bincount(node, total) / np.bincount(node, weight)
        column = split_bin = np.full(n_nodes, -1)
        if heap_idx[0] < draws.shape[1] and len(varying_features):
            subset = _sample_features(draws[tree, heap_idx], node, bins)
            column, split_bin = _find_best_splits(
                subset, node, bins, weight, total, edges.shape[1]
            )
        is_split = column >= 0
        feature[is_split] = varying_features[column[is_split]]
        value[is_split] = edges[column[is_split], split_bin[is_split]]

        # Each split adds two children to the next level, and each entry is routed to one of them.
        left = 2 * (np.cumsum(is_split) - 1)
        levels.append(
            (feature, value, (n_nodes - np.arange(n_nodes) + left).astype(np.int32))
        )
        tree = tree[is_split].repeat(2)
        heap_idx = (2 * heap_idx[is_split, None] + [0, 1]).ravel()
        active_idx = np.flatnonzero(is_split[node])
        node, bins, weight, total = (
            arr[active_idx] for arr in (node, bins, weight, total)
        )
        node = left[node] + (bins[np.arange(len(node)), column[node]] > split_bin[node])
    return tuple(np.concatenate(arrays) for arrays in zip(*levels))


def solve_factors(equations, n_ratings, regularisation):
    """Solve a batch of ridge regressions, each a Gram matrix augmented with its right-hand side.

    An extreme rating can cause the ridge term to be lost to rounding, leaving the matrix singular.
    The pseudo-inverse then gives the minimum-norm solution, which is the limit of the ridge
    solution as the regularisation approaches zero.
    """
    gram = equations[:, :, :-1]
    rhs = equations[:, :, -1:]
    regularised = gram + regularisation * n_ratings[:, None, None] * np.eye(
        gram.shape[1]
    )
    scale = regularised.max(axis=(1, 2), keepdims=True)
    return (np.linalg.pinv(regularised / scale, hermitian=True) @ (rhs / scale))[
        :, :, 0
    ]


def accumulate_column_equations(rows, column_factors, regularisation):
    """Solve for a batch of row factors and return its partial normal equations for each column.

    Each rating matrix row is a flat array of (column index, rating count, rating sum) triples.
    """
    col_idx, n, total = np.concatenate(rows).reshape(-1, 3).T
    col_idx = col_idx.astype(int)
    row_idx = np.repeat(np.arange(len(rows)), [len(entries) // 3 for entries in rows])

    def build_equations(group_idx, n_groups, factors):
        augmented = np.column_stack([n[:, None] * factors, total])
        sums = np.zeros((n_groups, factors.shape[1], augmented.shape[1]))
        np.add.at(sums, group_idx, factors[:, :, None] * augmented[:, None, :])
        return sums

    row_equations = build_equations(row_idx, len(rows), column_factors[col_idx])
    row_factors = solve_factors(row_equations, np.bincount(row_idx, n), regularisation)
    return build_equations(col_idx, len(column_factors), row_factors[row_idx])


def _index_bins(cells):
    """Return each feature's distinct bin edges, padded with infinity, and each cell's bin index."""
    uniques = [np.unique(column, return_inverse=True) for column in cells.T]
    edges = np.full(
        (len(uniques), max((len(values) for values, _ in uniques), default=0)), np.inf
    )
    bins = np.empty(cells.shape, np.int16)
    for column, (values, indices) in enumerate(uniques):
        edges[column, : len(values)], bins[:, column] = values, indices
    return edges, bins


def _sample_features(draws, node, bins):
    """Sample a third of the features for each node, preferring those that vary within it."""
    reference_bins = np.empty(draws.shape, bins.dtype)
    reference_bins[node] = bins
    is_varying = [
        np.bincount(node, differs) > 0 for differs in (bins != reference_bins[node]).T
    ]
    feature_order = np.argsort(draws - np.transpose(is_varying), axis=1)
    return feature_order[:, : math.ceil(bins.shape[1] / 3)]


def _find_best_splits(candidates, node, bins, weight, total, n_bins):
    """Return the feature and bin that most reduce each node's squared error; feature -1 if none."""
    n_nodes, n_candidates = candidates.shape
    shape = (n_nodes, n_candidates, n_bins)
    offsets = (node[:, None] * n_candidates + np.arange(n_candidates)) * n_bins
    slot = (offsets + np.take_along_axis(bins, candidates[node], axis=1)).ravel()
    left_weight, left_total = (
        np.bincount(slot, arr.repeat(n_candidates), math.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for arr in (weight, total)
    )
    right_weight = left_weight[:, :, -1:] - left_weight
    expected = left_total * right_weight
    contrast = np.abs(expected - (left_total[:, :, -1:] - left_total) * left_weight)
    has_gain = contrast > _ROUNDING_TOLERANCE * expected
    # The square root of the gain ranks splits identically and cannot overflow or underflow.
    norm = np.sqrt(left_weight * right_weight)
    gain = np.divide(contrast, norm, out=np.zeros(shape), where=has_gain).reshape(
        n_nodes, -1
    )
    # Rounding error depends on Spark's summation order, so it must not break ties.
    best = gain.max(axis=1)
    idx, split_bin = np.divmod(
        (gain >= best[:, None] * (1 - _ROUNDING_TOLERANCE)).argmax(axis=1), n_bins
    )
    return np.where(best > 0, candidates[np.arange(n_nodes), idx], -1), split_bin
