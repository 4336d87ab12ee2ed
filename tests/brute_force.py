"""Naive single-machine reference models that use different algorithms from the library's."""

import math
from fractions import Fraction

import numpy as np

from tiltwise.models.forest import RandomForest
from tiltwise.models.knn import NearestNeighbours
from tiltwise.models.margin import Adaline, Svm


def standardize(
    x_train: np.ndarray, x_test: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scale = np.where(np.ptp(x_train, axis=0) == 0, 1.0, x_train.std(axis=0))
    return (x_train - x_train.mean(axis=0)) / scale, (
        x_test - x_train.mean(axis=0)
    ) / scale


def with_ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def f2(labels: np.ndarray, predictions: np.ndarray) -> float:
    tp = np.sum((labels == 1) & (predictions == 1))
    return 5 * tp / max(4 * np.sum(labels == 1) + np.sum(predictions == 1), 1)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[labels == 0]
    return ((pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores)).mean()


def principal_axes(x_scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(x_scaled, full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return singular_values**2 / (len(x_scaled) - 1), axes.T * signs


def project(x_train: np.ndarray, x_test: np.ndarray, n_components: int = 15):
    x_train, x_test = standardize(x_train, x_test)
    eigenvalues, axes = principal_axes(x_train)
    axes = (axes * (eigenvalues >= 1e-9))[:, :n_components]
    return x_train @ axes, x_test @ axes


def neighbours(examples: np.ndarray, queries: np.ndarray, k: int, p: int):
    """Return indices and distances of the k nearest neighbours, breaking ties by lowest index."""
    distances = (np.abs(queries[:, None] - examples) ** p).sum(axis=2) ** (1 / p)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def linear_objective(
    family: str, penalty: str, strength: float, x, labels, weights
) -> float:
    signed_margins = (with_ones(x) @ weights) * (2 * labels - 1)
    sample_weights = 1 + 9 * labels
    reg_term = (
        np.abs(weights[:-1]).sum()
        if penalty == "l1"
        else weights[:-1] @ weights[:-1] / 2
    )
    if family == "adaline":
        return (
            sample_weights @ (1 - signed_margins) ** 2 / (2 * len(x))
            + strength * reg_term
        )
    losses = (
        np.logaddexp(0, -signed_margins)
        if family == "logistic"
        else np.maximum(1 - signed_margins, 0)
    )
    return strength * sample_weights @ losses + reg_term


def fit_proximal_gradient(
    family: str, penalty: str, strength: float, x, labels, fall_weight: float = 10
):
    """Fit Adaline or logistic weights by accelerated proximal gradient descent with restarts."""
    design, targets = with_ones(x), 2.0 * labels - 1
    is_adaline = family == "adaline"
    sample_weights = np.where(labels, fall_weight, 1) * (
        1 / len(x) if is_adaline else strength
    )
    step_size = (1 if is_adaline else 4) / np.linalg.eigvalsh(
        (design.T * sample_weights) @ design
    )[-1]
    shrinkage = step_size * np.append(
        np.full(x.shape[1], strength if is_adaline else 1.0), 0
    )
    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(4000):
        margins = design @ lookahead
        loss_gradients = (
            margins - targets if is_adaline else (np.tanh(margins / 2) - targets) / 2
        )
        updated = lookahead - step_size * (sample_weights * loss_gradients) @ design
        updated = (
            updated / (1 + shrinkage)
            if penalty == "l2"
            else updated - np.clip(updated, -shrinkage, shrinkage)
        )
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    return weights


def ridge_margins(
    x, labels, x_test, alpha: float, fall_weight: float = 10
) -> np.ndarray:
    """Return the margins of an L2-regularised Adaline fitted by solving the normal equations."""
    if labels.min() == labels.max():
        return np.full(len(x_test), 2.0 * labels[0] - 1)
    design, x_test = map(with_ones, standardize(x, x_test))
    weighted = design.T * np.where(labels, fall_weight, 1) / len(x)
    penalty = np.diag([*[alpha] * x.shape[1], 0])
    return x_test @ np.linalg.solve(
        weighted @ design + penalty, weighted @ (2 * labels - 1)
    )


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(
        -gamma * ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)
    )


def solve_svm_dual(
    kernel: np.ndarray, labels: np.ndarray, c: float, fall_weight: float = 10
):
    """Solve the SVM dual by sequential minimal optimisation (SMO).

    Return the signed dual coefficients, the intercept and the optimal objective value.
    """
    targets = 2.0 * labels - 1
    lower = np.where(labels == 1, 0, -c)
    upper = np.where(labels == 1, fall_weight * c, 0)
    duals = np.zeros(len(labels))
    residuals = targets.copy()
    while True:
        i = np.where(duals < upper - 1e-12, residuals, -np.inf).argmax()
        gaps = np.where(duals > lower + 1e-12, residuals[i] - residuals, -np.inf)
        if gaps.max() < 1e-4:
            return (
                duals,
                residuals[i] - gaps.max() / 2,
                duals @ (targets + residuals) / 2,
            )
        curvatures = np.maximum(kernel[i, i] + kernel.diagonal() - 2 * kernel[i], 1e-12)
        j = (np.maximum(gaps, 0) ** 2 / curvatures).argmax()
        step = min(gaps[j] / curvatures[j], upper[i] - duals[i], duals[j] - lower[j])
        duals[i], duals[j] = duals[i] + step, duals[j] - step
        residuals -= step * (kernel[i] - kernel[j])


def svm_margins(
    x_train,
    labels,
    x_test,
    c: float,
    gamma: float | None = None,
    fall_weight: float = 10,
) -> np.ndarray:
    x_train, x_test = standardize(x_train, x_test)
    kernels = [
        rbf_kernel(x, x_train, gamma) if gamma else x @ x_train.T
        for x in (x_train, x_test)
    ]
    duals, intercept, _ = solve_svm_dual(kernels[0], labels, c, fall_weight)
    return kernels[1] @ duals + intercept


def sigmoid_loss_and_gradient(labels, scores, slope: float, intercept: float):
    """Return mean cross-entropy on smoothed targets and its gradient for min-max scaled scores."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    n_fall, n_other = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_fall + 1) / (n_fall + 2), 1 / (n_other + 2))
    margins = slope * scores + intercept
    residuals = (1 + np.tanh(margins / 2)) / 2 - targets
    scaled_scores = (scores - scores.min()) / (np.ptp(scores) or 1)
    return (np.logaddexp(0, margins) - targets * margins).mean(), [
        residuals.mean(),
        (residuals * scaled_scores).mean(),
    ]


def pruned_leaves(
    nodes: dict, alpha: str, node_id: int = 1
) -> tuple[Fraction, list[int]]:
    """Return the cost and leaf ids of the optimally pruned subtree, using exact arithmetic."""
    node = nodes[node_id]
    n_root = nodes[1]["n_other"] + nodes[1]["n_fall"]
    n = node["n_other"] + node["n_fall"]
    leaf_cost = Fraction(2 * node["n_other"] * node["n_fall"], n * n_root) + Fraction(
        alpha
    )
    if node["feature"] is None:
        return leaf_cost, [node_id]
    (left_cost, left_leaves), (right_cost, right_leaves) = (
        pruned_leaves(nodes, alpha, 2 * node_id + i) for i in (0, 1)
    )
    return (
        (leaf_cost, [node_id])
        if leaf_cost <= left_cost + right_cost
        else (left_cost + right_cost, left_leaves + right_leaves)
    )


def leaf_fall_probability(nodes: dict, row) -> float:
    node_id = 1
    while nodes[node_id]["feature"] is not None:
        node_id = 2 * node_id + (
            row[nodes[node_id]["feature"]] > nodes[node_id]["threshold"]
        )
    return nodes[node_id]["n_fall"] / (
        nodes[node_id]["n_fall"] + nodes[node_id]["n_other"]
    )


def brute_force_forest_proba(
    x, labels, x_test, n_trees: int, max_depth: int, alpha=None, fall_weight: float = 1
) -> np.ndarray:
    """Predict fall probabilities for ``x_test`` with a random forest that tries every threshold.

    Applies cost-complexity pruning if ``alpha`` is nonzero.
    """
    rng = np.random.default_rng(0)
    leaf_penalty = (alpha or 0) * np.where(labels, fall_weight, 1).sum()

    def fit_predict_subtree(x, labels, x_test, depth):
        weights = np.where(labels, fall_weight, 1.0)
        n_total, n_falls = weights.sum(), weights @ labels
        fall_proba = n_falls / n_total
        leaf_result = (
            np.full(len(x_test), fall_proba),
            2 * n_falls * (1 - fall_proba) + leaf_penalty,
        )
        if depth == max_depth or labels.min() == labels.max():
            return leaf_result
        feature_subset = rng.choice(x.shape[1], math.isqrt(x.shape[1]), replace=False)
        order = x[:, feature_subset].argsort(axis=0)
        values = np.take_along_axis(x[:, feature_subset], order, 0)
        left_falls = labels[order].cumsum(axis=0)[:-1]
        left_falls = fall_weight * left_falls
        n_left = weights[order].cumsum(axis=0)[:-1]
        purity = left_falls**2 / n_left + (n_falls - left_falls) ** 2 / (
            n_total - n_left
        )
        purity[values[1:] == values[:-1]] = -1
        row, column = np.unravel_index(purity.argmax(), purity.shape)
        if purity[row, column] < 0:
            return leaf_result
        probas = np.empty(len(x_test))
        cost = 0
        threshold = values[row : row + 2, column].mean()
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature_subset[column]], values[row, column])
            test_mask = compare(x_test[:, feature_subset[column]], threshold)
            probas[test_mask], child_cost = fit_predict_subtree(
                x[train_mask], labels[train_mask], x_test[test_mask], depth + 1
            )
            cost += child_cost
        return leaf_result if alpha and leaf_result[1] <= cost else (probas, cost)

    bootstrap_samples = (rng.integers(len(x), size=len(x)) for _ in range(n_trees))
    return np.mean(
        [
            fit_predict_subtree(x[idx], labels[idx], x_test, 0)[0]
            for idx in bootstrap_samples
        ],
        axis=0,
    )


def reference_scores(detector, x, labels, x_test) -> np.ndarray:
    """Score ``x_test`` with the detector's reference model; a positive score predicts a fall."""
    if isinstance(detector, Svm):
        return svm_margins(
            x, labels, x_test, detector.c, detector.gamma, detector.fall_weight
        )
    if isinstance(detector, RandomForest):
        forest_params = (
            min(detector.n_trees, 50),
            detector.max_depth,
            detector.ccp_alpha,
        )
        return (
            brute_force_forest_proba(
                x, labels, x_test, *forest_params, detector.fall_weight
            )
            - 0.5
        )
    if isinstance(detector, NearestNeighbours):
        projections = project(x, x_test, detector.n_components)
        return (
            labels[neighbours(*projections, detector.k, detector.p)[0]].mean(axis=1)
            - 0.5
        )
    x, x_test = standardize(x, x_test)
    if isinstance(detector, Adaline):
        linear_params = ("adaline", detector.penalty, detector.alpha)
    else:
        linear_params = ("logistic", detector.penalty, detector.c)
    weights = fit_proximal_gradient(*linear_params, x, labels, detector.fall_weight)
    return with_ones(x_test) @ weights


def reference_fold_f2(detector, x, labels, folds) -> np.ndarray:
    """Return the training and validation F2 scores, one row per fold."""
    rows = []
    for fold in np.unique(folds):
        train_mask = folds != fold
        predictions = (
            reference_scores(detector, x[train_mask], labels[train_mask], x) > 0
        )
        rows.append(
            [f2(labels[mask], predictions[mask]) for mask in (train_mask, ~train_mask)]
        )
    return np.array(rows)
