"""Histogram-based regression trees for data that fits in one task. A model predicts the sum of its trees.

Row statistics ("masses") are complex numbers, with the target as the real part and 1 as the imaginary part, so that
one pass accumulates both the sum and the count of a bin.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Maximum group size for training in a single task. Larger groups use distributed training.
MAX_TASK_ROWS = 500_000
# A row moves to ``child``, or to ``child + 1`` if its feature is above the threshold. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [("feature", "u1"), ("threshold", "<f4"), ("child", "<i4"), ("value", "<f8")]
)
# Differences below this fraction of the largest target are treated as rounding error.
_EPSILON = 1e-9
# Above this ratio of bins to rows, a sparse histogram is faster than a dense one.
_SPARSE_BINS = 2
# Rows per prediction chunk, sized to fit in the CPU cache.
_CHUNK_ROWS = 8192


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each split considers ``n_tried`` randomly sampled features."""

    max_depth: int
    min_leaf_rows: int
    max_bins: int
    n_tried: int


class Binned(NamedTuple):
    """Binned training data for a batch of fits. Their trees share one node array, with one root per fit."""

    # ``bins`` is indexed by (feature, row) and ``edges`` by (feature, fit, bin).
    bins: np.ndarray
    edges: np.ndarray
    y: np.ndarray
    sizes: np.ndarray

    def of_features(self, features: Sequence[int]) -> "Binned":
        return self._replace(bins=self.bins[features], edges=self.edges[features])


class TrainingStep(NamedTuple):
    """One tree per fit, the fit index of each node and, for boosting, the update to each row's prediction."""

    tree: np.ndarray
    fits: np.ndarray
    added: np.ndarray | None

    def by_fit(self) -> list[np.ndarray]:
        """Split the shared node array into one tree per fit."""
        order = self.fits.argsort(kind="stable")
        sizes = np.bincount(self.fits)
        ends = sizes.cumsum()
        local_indices = np.empty_like(order)
        nodes = self.tree.take(order)
        local_indices[order] = np.arange(len(order)) - (ends - sizes).repeat(sizes)
        nodes["child"] = local_indices[nodes["child"]]
        return [nodes[start:end] for start, end in pairwise([0, *ends.tolist()])]


def binned(fits: Sequence[tuple[np.ndarray, np.ndarray]], max_bins: int) -> Binned:
    """Bin the features of each ``(x, y)`` fit by quantile, returning bin indices and upper bin edges."""
    sizes = np.array([len(y) for _, y in fits])
    n_features = fits[0][0].shape[1]
    bins = np.empty((n_features, sizes.sum()), np.min_scalar_type(max_bins - 1))
    edges = np.full((n_features, len(fits), max_bins), np.inf, np.float32)
    for fit_idx, ((x, y), end) in enumerate(zip(fits, sizes.cumsum())):
        if not (np.isfinite(x).all() and np.isfinite(y).all()):
            raise ValueError("features and prices must be finite")
        quantiles = np.arange(1, max_bins) * len(x) / max_bins
        for feature, column in enumerate(x.T):
            values, counts = np.unique(column, return_counts=True)
            bin_ends = np.arange(len(values) - 1)
            if len(values) > max_bins:
                bin_ends = np.flatnonzero(
                    np.bincount(np.searchsorted(counts.cumsum(), quantiles))[
                        : len(bin_ends)
                    ]
                )
            edges[feature, fit_idx, : len(bin_ends)] = (
                values[bin_ends] / 2 + values[bin_ends + 1] / 2
            )
            bins[feature, end - len(y) : end] = np.searchsorted(
                edges[feature, fit_idx], column
            )
    return Binned(bins, edges, np.concatenate([y for _, y in fits], dtype=float), sizes)


def forest(
    data: Binned, params: TreeParams, size: int, bootstrap: bool, seed: int
) -> Iterator[TrainingStep]:
    """Yield the trees of a random forest one at a time."""
    rngs = [np.random.default_rng(seed) for _ in data.sizes]
    row_indices = np.arange(len(data.y))
    fit_offsets = (data.sizes.cumsum() - data.sizes).repeat(data.sizes)
    for _ in range(size):
        if bootstrap:
            row_indices = fit_offsets + np.concatenate(
                [rng.integers(n, size=n) for rng, n in zip(rngs, data.sizes)]
            )
        nodes = _grow(data, row_indices, data.sizes, params, rngs)
        yield TrainingStep(
            _to_tree_array(nodes._replace(values=nodes.values / size), data.edges),
            nodes.fits,
            None,
        )


def grow_boosted_trees(
    data: Binned, params: TreeParams, learning_rate: float, subsample: float, seed: int
) -> Iterator[TrainingStep]:
    """Yield trees indefinitely, each fitted to the residuals of a row subsample. The first has no shrinkage."""
    rngs = [np.random.default_rng(seed) for _ in data.sizes]
    shrinkage = 1.0
    fit_bounds = np.append(0, data.sizes.cumsum())
    while True:
        sample_masks = (rng.random(n) < subsample for rng, n in zip(rngs, data.sizes))
        is_sampled = np.concatenate(
            [mask if mask.any() else ~mask for mask in sample_masks]
        )
        in_bag = is_sampled.nonzero()[0]
        out_of_bag = (~is_sampled).nonzero()[0]
        updates = np.empty(len(is_sampled))
        sample_sizes = np.diff(in_bag.searchsorted(fit_bounds))
        nodes = _grow(data, in_bag, sample_sizes, params, rngs, updates)
        tree = _to_tree_array(
            nodes._replace(values=nodes.values * shrinkage), data.edges
        )
        roots = np.arange(len(sample_sizes)).repeat(data.sizes - sample_sizes)
        updates[out_of_bag] = _at(
            nodes.values,
            _find_leaves(nodes, tree["child"], data.bins, out_of_bag, roots, params),
        )
        updates *= shrinkage
        data, shrinkage = data._replace(y=data.y - updates), learning_rate
        yield TrainingStep(tree, nodes.fits, updates)


def predict(
    tree: np.ndarray, x: np.ndarray, roots: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf value for each row of ``x``, starting from its entry in ``roots`` or, by default, node 0."""
    feature = tree["feature"].astype(np.intp)
    child = tree["child"].astype(np.intp)
    threshold = tree["threshold"].copy()
    value = tree["value"].copy()
    # Nodes are in breadth-first order, so each level ends with the last child of the previous level.
    max_child = np.maximum.accumulate(child + (child > np.arange(len(tree))))
    level_end = 0 if roots is None else roots.max(initial=0)
    depth = 0
    while max_child[level_end] > level_end:
        level_end, depth = max_child[level_end], depth + 1
    predictions = np.empty(len(x))
    for chunk in _iter_chunks(len(x)):
        values = x[chunk].ravel()
        row_offsets = np.arange(0, len(values), x.shape[1])
        node = (
            child[0] + (x[chunk, feature[0]] > threshold[0])
            if roots is None
            else roots[chunk]
        )
        for _ in range(depth - (roots is None)):
            indices = _at(feature, node)
            indices += row_offsets
            is_above = _at(values, indices) > _at(threshold, node)
            node = _at(child, node)
            node += is_above
        predictions[chunk] = _at(value, node)
    return predictions


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up ``values`` by flat index, about twice as fast as regular indexing. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


def _iter_chunks(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    )


class _Nodes(NamedTuple):
    """Nodes in breadth-first order. A split node sends its feature's bins up to and including ``last_left`` left."""

    fits: np.ndarray
    values: np.ndarray
    features: np.ndarray
    last_left: np.ndarray
    is_cut: np.ndarray


class _Level(NamedTuple):
    """Indices and targets of the rows at one tree level, stored contiguously for each of its ``nodes``.

    Repeating a node's value over its rows costs a third as much as a per-row lookup.
    """

    numbers: np.ndarray
    y: np.ndarray
    nodes: np.ndarray
    lengths: np.ndarray

    def by_row(self, node_values: np.ndarray) -> np.ndarray:
        return _at(node_values, self.nodes).repeat(self.lengths)

    def own_bins(self, bins: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each row's bin for its node's entry in ``features``."""
        if (features == features[0]).all():
            return _at(bins[features[0]], self.numbers)
        indices = self.by_row(features * bins.shape[1])
        indices += self.numbers
        return _at(bins, indices)

    def divided(
        self, bins: np.ndarray, nodes: _Nodes, child_sizes: np.ndarray
    ) -> "_Level":
        """Partition the rows into the next level. All left children come first, and row order is preserved."""
        is_above = self.own_bins(bins, nodes.features) > self.by_row(
            nodes.last_left.astype(bins.dtype)
        )
        in_split_node = self.by_row(nodes.is_cut)
        order = np.concatenate(
            [in_split_node & ~is_above, in_split_node & is_above]
        ).nonzero()[0]
        left_children = (2 * nodes.is_cut.cumsum() - 2)[
            self.nodes[nodes.is_cut[self.nodes]]
        ]
        children = np.concatenate([left_children, left_children + 1])
        return _Level(
            self.numbers.take(order, mode="wrap"),
            self.y.take(order, mode="wrap"),
            children,
            child_sizes[children],
        )


class _Histogram(NamedTuple):
    """Non-empty histogram cells, indexed by node, candidate feature and bin, with the sum and count of each.

    ``firsts`` holds the start offset of each (node, candidate feature) pair, followed by the final end offset.
    """

    numbers: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray


def _grow(
    data: Binned,
    numbers: np.ndarray,
    sizes: np.ndarray,
    params: TreeParams,
    rngs: Sequence[np.random.Generator],
    leaf_values: np.ndarray | None = None,
) -> _Nodes:
    """Grow one least-squares tree per fit, splitting all nodes of a level at once.

    ``numbers`` holds ``sizes[i]`` row indices for fit ``i``. ``leaf_values``, if given, receives each row's leaf value.
    """
    fits = np.arange(len(rngs))
    stats_buffer = np.full(len(numbers), 1j)
    levels = []
    level = _Level(numbers, _at(data.y, numbers), fits, sizes)
    min_gains = (
        _EPSILON * np.maximum.reduceat(np.abs(level.y), sizes.cumsum() - sizes)
    ) ** 2
    while True:
        means = np.bincount(level.nodes.repeat(level.lengths), level.y) / sizes
        if len(levels) < params.max_depth:
            candidate_features = _sample_features(
                fits, len(data.bins), params.n_tried, rngs
            )
            residuals = stats_buffer[: len(level.y)]
            np.subtract(level.y, level.by_row(means), out=residuals.real)
            build_histogram = (
                _build_sparse_histogram
                if len(fits) * params.max_bins > _SPARSE_BINS * len(residuals)
                else _summed_in_table
            )
            histogram = build_histogram(
                data.bins, level, residuals, candidate_features, params.max_bins
            )
            features, split_bins, n_left, gains = _find_best_splits(
                histogram, candidate_features, fits, sizes, params
            )
            nodes = _Nodes(fits, means, features, split_bins, gains > min_gains[fits])
            sizes = np.column_stack([n_left, sizes - n_left])[nodes.is_cut].ravel()
        else:
            nodes = _Nodes(
                fits,
                means,
                np.zeros_like(fits),
                np.zeros_like(fits),
                np.zeros(len(fits), bool),
            )
        levels.append(nodes)
        if leaf_values is not None and not nodes.is_cut.all():
            leaf_values[level.numbers] = level.by_row(means)
        if not nodes.is_cut.any():
            return _Nodes(*map(np.concatenate, zip(*levels)))
        fits = fits[nodes.is_cut].repeat(2)
        level = level.divided(data.bins, nodes, sizes)


def _to_tree_array(nodes: _Nodes, edges: np.ndarray) -> np.ndarray:
    tree = np.empty(len(nodes.fits), NODE_DTYPE)
    is_split = nodes.is_cut
    tree["feature"], tree["value"] = nodes.features * is_split, nodes.values
    tree["threshold"] = np.where(
        is_split, edges[nodes.features, nodes.fits, nodes.last_left], np.inf
    )
    tree["child"] = np.where(
        is_split, edges.shape[1] + 2 * is_split.cumsum() - 2, np.arange(len(tree))
    )
    return tree


def _find_leaves(
    nodes: _Nodes,
    child: np.ndarray,
    bins: np.ndarray,
    numbers: np.ndarray,
    node: np.ndarray,
    params: TreeParams,
) -> np.ndarray:
    """Return the leaf reached by each row index in ``numbers``, starting from its ``node``."""
    feature_offsets = nodes.features * bins.shape[1]
    child = child.astype(np.intp)
    split_bins = np.where(nodes.is_cut, nodes.last_left, params.max_bins - 1).astype(
        bins.dtype
    )
    for _ in range(params.max_depth):
        node = _at(child, node) + (
            _at(bins, _at(feature_offsets, node) + numbers) > _at(split_bins, node)
        )
    return node


def _sample_features(
    fits: np.ndarray,
    n_features: int,
    n_candidates: int,
    rngs: Sequence[np.random.Generator],
) -> np.ndarray:
    """Sample sorted candidate features for each node. A fit's sample is independent of the rest of its batch."""
    if n_candidates >= n_features:
        return np.arange(n_features)[None].repeat(len(fits), axis=0)
    sort_keys = [
        rng.random((n_nodes, n_features))
        for rng, n_nodes in zip(rngs, np.bincount(fits).tolist())
    ]
    return np.sort(np.concatenate(sort_keys).argsort()[:, :n_candidates])


def _iter_cell_indices(
    bins: np.ndarray, level: _Level, tried: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """For each candidate feature, yield each row's bin plus its node's offset in the histogram."""
    node_offsets = (level.nodes * (tried.shape[1] * width)).repeat(level.lengths)
    return (level.own_bins(bins, features) + node_offsets for features in tried.T)


def _summed_in_table(
    bins: np.ndarray, level: _Level, masses: np.ndarray, tried: np.ndarray, width: int
) -> _Histogram:
    dense_sums = np.zeros(tried.size * width, complex)
    for slot, cell_indices in enumerate(_iter_cell_indices(bins, level, tried, width)):
        np.add.at(dense_sums[slot * width :], cell_indices, masses)
    cells = (dense_sums.imag > 0).nonzero()[0]
    return _Histogram(
        cells,
        cells.searchsorted(np.arange(tried.size + 1) * width),
        _at(dense_sums, cells),
    )


def _build_sparse_histogram(
    bins: np.ndarray, level: _Level, masses: np.ndarray, tried: np.ndarray, width: int
) -> _Histogram:
    """Like ``_summed_in_table``, but allocate sums only for non-empty cells. Suited to few rows in many cells."""
    indices_by_slot = list(_iter_cell_indices(bins, level, tried, width))
    is_occupied = np.zeros(tried.size * width, bool)
    for slot, cell_indices in enumerate(indices_by_slot):
        is_occupied[slot * width :][cell_indices] = True
    cells = is_occupied.nonzero()[0]
    offsets = cells.searchsorted(np.arange(tried.size + 1) * width)
    sums = np.zeros(len(cells), complex)
    # Cell indices relative to their (node, feature) offset are small enough for the bin dtype.
    local_indices = np.empty(len(is_occupied), bins.dtype)
    local_indices[cells] = (
        np.arange(len(cells)) - offsets[:-1].repeat(np.diff(offsets))
    ).astype(bins.dtype)
    for slot, cell_indices in enumerate(indices_by_slot):
        sparse_indices = level.by_row(offsets[slot : -1 : len(indices_by_slot)])
        sparse_indices += _at(local_indices[slot * width :], cell_indices)
        np.add.at(sums, sparse_indices, masses)
    return _Histogram(cells, offsets, sums)


def _find_best_splits(
    histogram: _Histogram,
    tried: np.ndarray,
    fits: np.ndarray,
    sizes: np.ndarray,
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, bin, left row count and gain of each node's best least-squares split (the first on ties)."""
    cumulative = np.empty_like(histogram.sums)
    last_cells = histogram.firsts[1:] - 1
    node_bounds = histogram.firsts[:: tried.shape[1]]
    # Each feature's bins cover all rows of their node, whose residuals sum to 0, so cumulative sums need no reset.
    # They are still reset per fit, so that its rounding error is independent of the other fits.
    for start, end in pairwise([0, *node_bounds[np.bincount(fits).cumsum()].tolist()]):
        np.add.accumulate(histogram.sums[start:end], out=cumulative[start:end])
    node_starts = node_bounds[:-1]
    n_cells = node_bounds[1:] - node_bounds[:-1]
    n_rows = sizes.astype(float).repeat(n_cells)
    n_right = cumulative.imag[last_cells].repeat(last_cells + 1 - histogram.firsts[:-1])
    n_right -= cumulative.imag
    gains = np.square(cumulative.real)
    gains *= n_rows
    n_left = np.subtract(n_rows, n_right, out=n_rows)
    is_valid_split = (n_left >= params.min_leaf_rows) & (
        n_right >= params.min_leaf_rows
    )
    n_right[last_cells] = np.inf
    gains /= np.multiply(n_left, n_right, out=n_right)
    # Round to float32 so that equal gains tie exactly, regardless of summation order. The int32 view preserves ordering.
    gain_bits = gains.astype(np.float32).view(np.int32)
    gain_bits *= is_valid_split
    max_gain_bits = np.maximum.reduceat(gain_bits, node_starts)
    best_cells = (gain_bits == max_gain_bits.repeat(n_cells)).nonzero()[0]
    best_cells = best_cells[best_cells.searchsorted(node_starts)]
    slots, split_bins = np.divmod(histogram.numbers[best_cells], params.max_bins)
    return (
        _at(tried, slots),
        split_bins,
        n_left[best_cells].astype(np.intp),
        max_gain_bits.view(np.float32),
    )
