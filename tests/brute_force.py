"""NumPy reference implementations of the models and statistics, written for clarity over speed."""

from statistics import NormalDist

import numpy as np


def assign_consecutive_folds(num_rows: int, num_folds: int) -> np.ndarray:
    """Split rows into contiguous folds and return each row's fold index."""
    splits = np.array_split(np.arange(num_rows), num_folds)
    return np.concatenate(
        [np.full(len(indices), fold) for fold, indices in enumerate(splits)]
    )


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def kolmogorov_smirnov(sample: np.ndarray) -> tuple[float, float]:
    """Return the KS statistic against N(0, 1) and its asymptotic p-value."""
    normal_cdf = np.array([NormalDist().cdf(value) for value in np.sort(sample)])
    ecdf = np.arange(len(sample) + 1) / len(sample)
    ks_stat = max((ecdf[1:] - normal_cdf).max(), (normal_cdf - ecdf[:-1]).max())
    k = np.arange(1, 1000)
    return ks_stat, 2 * np.sum(
        (-1.0) ** (k - 1) * np.exp(-2 * k**2 * ks_stat**2 * len(sample))
    )


def lengths(x: np.ndarray) -> np.ndarray:
    """Return each centred column's L2 norm, or infinity for a constant column so it scales to 0."""
    return np.where(
        np.ptp(x, axis=0) > 0, np.linalg.norm(x - x.mean(axis=0), axis=0), np.inf
    )


def ridge(x: np.ndarray, y: np.ndarray, alpha: float, normalize: bool = False):
    """Fit ridge regression by augmented least squares and return its prediction function."""
    scale = lengths(x) if normalize else np.ones(x.shape[1])
    design = np.vstack(
        [(x - x.mean(axis=0)) / scale, np.sqrt(alpha) * np.eye(x.shape[1])]
    )
    weights = (
        np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(x.shape[1])))[0]
        / scale
    )
    return lambda x_new: (x_new - x.mean(axis=0)) @ weights + y.mean()


def predict_out_of_fold(
    fit, x: np.ndarray, y: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row with a model that ``fit`` trains on the other folds."""
    predictions = np.empty(len(y))
    for fold in np.unique(folds):
        predictions[folds == fold] = fit(x[folds != fold], y[folds != fold])(
            x[folds == fold]
        )
    return predictions


def fold_mse(y: np.ndarray, predictions: np.ndarray, folds: np.ndarray) -> np.ndarray:
    return np.array(
        [np.mean((y - predictions)[folds == fold] ** 2) for fold in np.unique(folds)]
    )


def elastic_net(
    x, y, alpha: float, l1_ratio: float = 1.0, normalize: bool = False, steps=4_000
):
    """Fit an elastic net by accelerated proximal gradient and return its prediction function."""
    scale = lengths(x)
    x_scaled = (x - x.mean(axis=0)) / scale
    penalty_scale = 1.0 if normalize else 1 / scale
    l1 = len(y) * alpha * l1_ratio * penalty_scale
    l2 = len(y) * alpha * (1 - l1_ratio) * penalty_scale**2
    gram = x_scaled.T @ x_scaled
    xty = x_scaled.T @ (y - y.mean())
    lr = 1 / np.linalg.eigvalsh(gram)[-1]
    weights = lookahead = np.zeros(x.shape[1])
    for step in range(steps):
        updated = lookahead - lr * (gram @ lookahead - xty)
        prox = (
            np.sign(updated) * np.maximum(np.abs(updated) - lr * l1, 0) / (1 + lr * l2)
        )
        weights, lookahead = prox, prox + step / (step + 3) * (prox - weights)
    return lambda x_new: (x_new - x.mean(axis=0)) @ (weights / scale) + y.mean()


def l1_optimality_gap(gradient: np.ndarray, weights: np.ndarray, penalty) -> float:
    """Return the maximum KKT violation of L1-penalised ``weights``, given the loss gradient."""
    gap_at_zero = np.maximum(np.abs(gradient) - penalty, 0)
    return np.where(
        weights == 0, gap_at_zero, np.abs(gradient + penalty * np.sign(weights))
    ).max()


def partial_least_squares(x: np.ndarray, y: np.ndarray, components: int):
    """Fit PLS regression by NIPALS deflation and return its prediction function."""
    residual, fitted_components = (x - x.mean(axis=0)) / lengths(x), []
    for _ in range(components):
        weights = residual.T @ (y - y.mean())
        scores = residual @ weights
        loading = residual.T @ scores / (scores @ scores)
        fitted_components.append(
            (weights, loading, scores @ (y - y.mean()) / (scores @ scores))
        )
        residual = residual - np.outer(scores, loading)

    def predict(x_new: np.ndarray) -> np.ndarray:
        residual = (x_new - x.mean(axis=0)) / lengths(x)
        prediction = y.mean()
        for weights, loading, slope in fitted_components:
            scores = residual @ weights
            residual = residual - np.outer(scores, loading)
            prediction = prediction + slope * scores
        return prediction

    return predict
