"""BFGS minimisation of smooth loss functions with a few dozen parameters."""

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss: Loss, num_params: int, iterations: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise ``loss`` with BFGS, starting from the origin. ``loss`` returns (value, gradient).

    Stop early once a step reduces the loss by at most ``tolerance`` times its absolute value.
    """
    params = np.zeros(num_params)
    inv_hessian = np.eye(num_params)
    value, gradient = loss(params)
    for _ in range(iterations):
        step = -inv_hessian @ gradient
        while (trial := loss(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-9:
                return params
        improvement = value - trial[0]
        gradient_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * abs(value):
            break
        if (curvature := step @ gradient_delta) > 1e-18:
            projection = np.eye(num_params) - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
