"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Most scored rows are not in the training sample. A row outside a node's value range would have widened the
split range and been isolated at that node, with a probability that increases with its distance. Path lengths
are weighted by that probability, so outliers are detected even in features that were constant in the sample.
"""

from dataclasses import dataclass

import numpy as np

NODE_DTYPE = [
    ("feature", np.int8),
    ("low", float),
    ("high", float),
    ("split", float),
    ("path_length", float),
]


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, stored one per array row in binary heap layout.

    Node ``n`` routes values above its split threshold to ``2n + 1`` and all others to ``2n``.
    Node ranges are widened by ``tolerance``, the feature difference considered insignificant.
    """

    trees: np.ndarray
    depth: int
    usual_length: float
    tolerance: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        n_trees: int,
        rows_per_tree: int,
        tolerance: float,
        seed: int,
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        depth = max(rows_per_tree - 1, 0).bit_length()
        forest = np.full(
            (n_trees, 2 << depth), np.array((0, -np.inf, np.inf, np.inf, 0), NODE_DTYPE)
        )

        def split_node(
            tree: np.ndarray, node: int, rows: np.ndarray, level: int
        ) -> None:
            if level == depth or len(rows) < 2:
                tree["path_length"][node << (depth - level)] = (
                    level + _average_path_length(len(rows))
                )
                return
            feature = rng.integers(rows.shape[1])
            values = rows[:, feature]
            low, high = values.min(), values.max()
            tree[node] = (feature, low, high, threshold := rng.uniform(low, high), 0)
            split_node(tree, 2 * node, rows[values <= threshold], level + 1)
            split_node(tree, 2 * node + 1, rows[values > threshold], level + 1)

        for tree in forest:
            split_node(tree, 1, rng.choice(sample, rows_per_tree, replace=False), 0)
        forest["split"][forest["low"] == forest["high"]] = np.inf
        return cls(
            forest, depth, max(_average_path_length(rows_per_tree), 1.0), tolerance
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: 0.5 for an average path length, and higher for shorter paths."""
        row_indices = np.arange(len(rows))
        total_length = np.zeros(len(rows))
        for tree in self.trees:
            node = np.ones(len(rows), np.int64)
            survival_prob = np.ones(len(rows))
            for level in range(1, self.depth + 1):
                value = rows[row_indices, tree["feature"][node]]
                low = tree["low"][node]
                high = tree["high"][node]
                distance = np.abs(value - np.clip(value, low, high))
                isolation_prob = (
                    survival_prob * distance / (distance + high - low + self.tolerance)
                )
                total_length += isolation_prob * level
                survival_prob -= isolation_prob
                node = 2 * node + (value > tree["split"][node])
            total_length += survival_prob * tree["path_length"][node]
        return 2 ** (-total_length / len(self.trees) / self.usual_length)


def _average_path_length(n_rows: int) -> float:
    """Return the expected depth at which a random tree isolates one of ``n_rows`` rows."""
    return (
        2 * (np.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
        if n_rows > 2
        else float(n_rows == 2)
    )
