"""Gradient-boosted decision trees, fitted on a small sample and evaluated in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from monthwise.llm.logistic import sigmoid

# L2 regularization on leaf values, and the minimum gain required to split a node.
L2_PENALTY = 1.0
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows with ``feature`` <= ``threshold`` to ``low``. Leaves are floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.3,
) -> tuple[Tree, ...]:
    """Fit trees that sum to the log-odds of label 1, each a Newton step on the logistic loss."""
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
    margins, trees = np.zeros(len(labels)), []

    def build_tree(
        rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, remaining_depth: int
    ) -> Tree:
        total_grad = grad[rows].sum()
        total_hess = hess[rows].sum()
        best_gain = total_grad**2 / (total_hess + L2_PENALTY) + MIN_GAIN
        best_split = None
        for feature, (values, bin_ids) in enumerate(
            feature_bins if remaining_depth else []
        ):
            low_grad, low_hess = (
                np.cumsum(np.bincount(bin_ids[rows], derivative[rows], len(values)))[
                    :-1
                ]
                for derivative in (grad, hess)
            )
            gains = low_grad**2 / (low_hess + L2_PENALTY)
            gains += (total_grad - low_grad) ** 2 / (total_hess - low_hess + L2_PENALTY)
            if gains.max(initial=0) > best_gain:
                best_bin = gains.argmax()
                best_gain = gains[best_bin]
                best_split = (feature, float(values[best_bin : best_bin + 2].mean()))
        if best_split is None:
            return float(-learning_rate * total_grad / (total_hess + L2_PENALTY))
        is_low = features[rows, best_split[0]] <= best_split[1]
        children = (
            build_tree(rows[mask], grad, hess, remaining_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(*best_split, *children)

    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            build_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), max_depth
            )
        )
        margins += predict(trees[-1:], features)
    return tuple(trees)


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of tree outputs) for each row."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.threshold,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build a SQL expression equivalent to ``predict`` over the array ``features_expr``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{features_expr}[{tree.feature}] <= {tree.threshold!r}D"
        return f"IF({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"
