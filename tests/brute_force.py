"""Brute-force, single-machine reference implementations for testing the distributed algorithms."""

import numpy as np


def neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int, decimals: int = 6
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array(
        [((candidates - query) ** 2).sum(1) for query in queries]
    ).round(decimals)
    indices = np.argsort(distances, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, 1)


def find_neighbours_excluding_self(points: np.ndarray, k: int) -> np.ndarray:
    indices, _ = neighbours(points, points, k + 1)
    return np.array([row[row != i][:k] for i, row in enumerate(indices)])


def is_tomek_link(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    nearest = find_neighbours_excluding_self(points, 1)[:, 0]
    return (nearest[nearest] == np.arange(len(points))) & (labels[nearest] != labels)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels):
        distances, cluster_size = (
            np.linalg.norm(points - point, axis=1),
            (labels == label).sum(),
        )
        a = distances[labels == label].sum() / max(cluster_size - 1, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if cluster_size > 1 else 0.0)
    return np.array(scores)


def predict_ridge(
    features: np.ndarray, target: np.ndarray, test_features: np.ndarray, alpha: float
) -> np.ndarray:
    means = features.mean(0)
    n_features = features.shape[1]
    augmented = np.vstack([features - means, np.sqrt(alpha) * np.eye(n_features)])
    weights = np.linalg.lstsq(
        augmented,
        np.append(target - target.mean(), np.zeros(n_features)),
        rcond=1e-9**0.5,
    )[0]
    return (test_features - means) @ weights + target.mean()


def logistic_log_odds(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray, c: float
) -> np.ndarray:
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = c * (
            design_matrix.T * probability * (1 - probability)
        ) @ design_matrix + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, c * (probability - labels) @ design_matrix + weights
        )
    return test_features @ weights[:-1] + weights[-1]


def naive_bayes_log_odds(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    def log_joint(rows: np.ndarray) -> np.ndarray:
        variance = rows.var(0) + 1e-9 * features.var(0).max()
        return (
            np.log(len(rows))
            - ((test_features - rows.mean(0)) ** 2 / variance + np.log(variance)).sum(1)
            / 2
        )

    return log_joint(features[labels == 1]) - log_joint(features[labels == 0])


def _candidate_split_masks(features: np.ndarray) -> list[np.ndarray]:
    return [
        values > threshold
        for values in features.T
        for threshold in np.unique(values)[:-1]
    ]


def tree_leaf_values(
    features,
    neg_grad,
    hess,
    depth: int,
    reg_lambda: float,
    min_child_weight: float,
    min_gain: float,
):
    """Return each row's leaf value in a greedily grown tree whose leaf values are Newton steps."""

    def node_score(mask: np.ndarray) -> float:
        return neg_grad[mask].sum() ** 2 / (hess[mask].sum() + reg_lambda)

    def grow(mask: np.ndarray, levels: int) -> np.ndarray:
        splits = (
            [
                (mask & ~split, mask & split)
                for split in _candidate_split_masks(features)
            ]
            if levels
            else []
        )
        splits = [
            children
            for children in splits
            if min(hess[child].sum() for child in children) >= min_child_weight
        ]
        best = max(
            splits, key=lambda children: sum(map(node_score, children)), default=None
        )
        if best is None or sum(map(node_score, best)) - node_score(mask) <= min_gain:
            return mask * neg_grad[mask].sum() / (hess[mask].sum() + reg_lambda)
        return sum(grow(child, levels - 1) for child in best)

    return grow(np.ones(len(features), bool), depth)


def adaboost_scores(
    features: np.ndarray, labels: np.ndarray, rounds: int, learning_rate: float
) -> np.ndarray:
    """Return each row's decision score from class-weighted Real AdaBoost."""
    priors = 1 / np.bincount(labels)[labels]
    scores = np.zeros(len(labels))
    splits = _candidate_split_masks(features)
    for _ in range(rounds):
        weights = priors * np.exp((1 - 2 * labels) * scores)
        histograms = [
            np.bincount(2 * split + labels, weights / weights.sum(), 4).reshape(2, 2)
            for split in splits
        ]
        best = np.argmin(
            [(histogram.prod(1) / histogram.sum(1)).sum() for histogram in histograms]
        )
        negative, positive = histograms[best].T + 0.5 / len(labels)
        scores += learning_rate * np.log(positive / negative)[splits[best] * 1] / 2
    return scores


def mixture_posteriors(points, weights, means, variances) -> np.ndarray:
    log_joint = (
        np.log(weights)
        - ((points[:, None] - means) ** 2 / variances + np.log(variances)).sum(2) / 2
    )
    return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))


def fit_gaussian_mixture(
    points: np.ndarray, responsibilities: np.ndarray, iterations: int
) -> tuple:
    for _ in range(iterations):
        soft_counts = responsibilities.sum(0)[:, None]
        means = responsibilities.T @ points / soft_counts
        params = (
            soft_counts[:, 0] / len(points),
            means,
            responsibilities.T @ points**2 / soft_counts - means**2,
        )
        responsibilities = mixture_posteriors(points, *params)
    return params
