"""Dense solvers for small Gram matrices of shape (num_features, num_features)."""

import numpy as np

# Both are relative to a unit diagonal: the zero-variance threshold, and a ridge penalty that leaves
# solutions unchanged to about ten digits but makes them unique when features are collinear.
_RANK_TOLERANCE = 1e-10
_TIE_BREAKING_RIDGE = 1e-11
_MAX_STEPS_PER_FEATURE = 50


def solve_min_norm(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the minimum-norm minimiser of ``w'Gw/2 - target'w``."""
    return np.linalg.pinv(gram, _RANK_TOLERANCE, hermitian=True) @ target


def ridge_path(gram: np.ndarray, target: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Minimise ``w'(G + alpha)w/2 - target'w`` per positive alpha, with one eigendecomposition."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (
        (target @ eigenvectors)
        / (eigenvalues.clip(min=0) + alphas[:, None])
        @ eigenvectors.T
    )


def solve_elastic_net(
    gram: np.ndarray,
    target: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise ``w'Gw/2 - target'w + sum(l1 |w|) + sum(l2 w^2)/2`` from ``initial_weights``.

    Uses the active-set method of Osborne, Presnell and Turlach (2000). With the signs of the
    coefficients fixed, the problem is a linear system. The method steps towards that system's
    solution, removing any coefficient that reaches 0 from the active set. At the solution, it adds
    those whose gradient exceeds their penalty. It terminates at the exact optimum, and needs only
    a few steps when warm-started from the solution for a nearby penalty.
    """
    if not l1.any() and not l2.any():
        return solve_min_norm(gram, target)
    if not l1.any():
        return np.linalg.solve(gram + np.diag(l2), target)
    hessian = gram + np.diag(np.maximum(l2, _TIE_BREAKING_RIDGE))
    tolerance = _RANK_TOLERANCE * np.abs(target).max(initial=0)
    weights = initial_weights.copy()
    signs = np.sign(initial_weights)
    for _ in range(_MAX_STEPS_PER_FEATURE * (len(target) + 1)):
        active = signs != 0
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            hessian[active][:, active], (target - l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if sign_flips.size:
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving = sign_flips[step_sizes == step_sizes.min()]
            weights[leaving] = signs[leaving] = 0
            continue
        weights = candidate
        neg_gradient = target - hessian @ weights
        entering = ~active & (np.abs(neg_gradient) > l1 + tolerance)
        if not entering.any():
            return weights
        signs[entering] = np.sign(neg_gradient[entering])
    raise ArithmeticError("The penalised least-squares solver did not converge.")


def partial_least_squares_path(
    gram: np.ndarray, target: np.ndarray, components: int
) -> np.ndarray:
    """Return PLS coefficients for 1 to ``components`` components (Dayal and MacGregor, 1997).

    Once no further component can be extracted, the last coefficients are repeated.
    """
    path = np.zeros((components, len(target)))
    rotations = np.zeros_like(path)
    loadings = np.zeros_like(path)
    residual = target.copy()
    for index in range(components):
        rotation = residual - (loadings @ residual) @ rotations
        variance = rotation @ gram @ rotation
        converged = np.linalg.norm(residual) <= _RANK_TOLERANCE * np.linalg.norm(target)
        if converged or variance <= _RANK_TOLERANCE * (rotation @ rotation):
            break
        rotation /= np.sqrt(variance)
        rotations[index], loadings[index] = rotation, gram @ rotation
        y_loading = rotation @ residual
        path[index:] += y_loading * rotation
        residual -= y_loading * loadings[index]
    return path
