"""Numerical solver that fits batches of series inside Spark tasks.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend with a
sparse Laplace prior on the slope changes (deltas) at candidate changepoints, plus yearly Fourier
terms with a normal prior. Time is scaled to [0, 1] and values by their maximum absolute value. The
fit is the posterior mode, equivalent to a lasso whose penalty scales with the residual variance.

Twelve observations a year identify only eleven Fourier terms, so those are used. Additional terms
would only fit noise through the irregular spacing caused by leap days.
"""

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 300
MIN_VARIANCE = 1e-8
JITTER = 1e-10

_ANGLES = np.outer(np.arange(12), np.arange(1, 7)) * np.pi / 6
YEARLY_TERMS = np.hstack([np.cos(_ANGLES), np.sin(_ANGLES[:, :5])])
N_BASE_TERMS = 2 + YEARLY_TERMS.shape[1]


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters. Larger prior scales allow a more flexible trend and stronger seasonality."""

    change_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    interval_width: float = 0.8


class _Series:
    """A series with its base trend and seasonality solved as a function of the slope changes."""

    def __init__(self, dates: np.ndarray, values: np.ndarray, settings: ModelSettings):
        self.settings = settings
        days = (dates - dates[0]).astype(float)
        self.span = days[-1]
        self.scale = np.abs(values).max() or 1.0
        t = days / self.span

        # Space candidate changepoints evenly over the early history. Pad unused slots with the
        # last date, where they have no effect.
        last_index = max(int(len(t) * settings.changepoint_range) - 1, 0)
        n_candidates = min(settings.n_changepoints, last_index)
        indices = np.full(max(settings.n_changepoints, 1), len(t) - 1)
        indices[:n_candidates] = np.linspace(0, last_index, n_candidates + 1).round()[
            1:
        ]
        self.candidates = dates[indices]

        months = dates.astype("datetime64[M]").astype(int) % 12
        design = np.column_stack([np.ones_like(t), t, YEARLY_TERMS[months]])
        targets = np.column_stack(
            [np.maximum(t[:, None] - t[indices], 0), values / self.scale]
        )
        initial_variance = max(np.var(np.diff(targets[:, -1])) / 2, MIN_VARIANCE)
        ridge = (
            initial_variance
            / settings.seasonality_prior_scale**2
            * (np.arange(N_BASE_TERMS) >= 2)
        )
        self.smooth_fit = np.linalg.solve(
            design.T @ design + np.diag(ridge), design.T @ targets
        )
        self.unexplained = targets - design @ self.smooth_fit
        self.moments = targets.T @ self.unexplained

    def model(self, deltas: np.ndarray) -> dict:
        """Return the fitted model in the series' original units, with slopes per day."""
        weights = np.append(-deltas, 1.0)
        intercept, slope, *seasonal_coefs = self.smooth_fit @ weights * self.scale
        abs_errors = np.sort(np.abs(self.unexplained @ weights)) * self.scale
        daily_deltas = deltas * self.scale / self.span
        active = np.flatnonzero(deltas)

        # If the trend keeps changing as it has, its expected error h days ahead is drift * h^1.5.
        n_candidates = len(set(self.candidates))
        drift = np.abs(daily_deltas).sum() * np.sqrt(2 / (3 * n_candidates * self.span))
        return {
            "intercept": intercept,
            "slope": slope / self.span,
            "changepoints": list(
                zip(self.candidates[active].tolist(), daily_deltas[active])
            ),
            "yearly": YEARLY_TERMS @ seasonal_coefs,
            "noise_band": abs_errors[
                round(self.settings.interval_width * (len(abs_errors) - 1))
            ],
            "drift": drift,
        }


def fit_batch(
    batch: list[tuple[np.ndarray, np.ndarray]], settings: ModelSettings
) -> list[dict]:
    """Fit an independent model to each `(dates, values)` series."""
    series = [_Series(dates, values, settings) for dates, values in batch]
    moments = np.stack([s.moments for s in series])
    lengths = np.array([len(values) for _, values in batch])
    deltas, unconverged = _solve_slope_changes(
        moments, lengths, settings.change_prior_scale
    )
    return [
        s.model(deltas[i]) | {"settled": i not in unconverged}
        for i, s in enumerate(series)
    ]


def _solve_slope_changes(
    moments: np.ndarray, lengths: np.ndarray, prior_scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of lasso problems with a vectorized active-set method.

    Returns the slope changes and the indices of the series that did not converge.

    Each series is initialized with its best single changepoint. Starting from none, a sharp slope
    change could be mistaken for noise, inflating the penalty until no changepoint is selected.
    """
    gram = moments[:, :-1, :-1]
    xty = moments[:, :-1, -1]
    univariate_coefs = xty / (np.diagonal(gram, axis1=1, axis2=2) + JITTER)
    deltas = np.where(_argmax_mask(univariate_coefs * xty), univariate_coefs, 0.0)

    unconverged = np.arange(len(moments))
    for _ in range(MAX_STEPS):
        previous = deltas[unconverged]
        updated = _active_set_step(
            moments[unconverged], lengths[unconverged], prior_scale, previous
        )
        deltas[unconverged] = updated
        changed = (np.abs(updated - previous) > 1e-7) | (
            np.sign(updated) != np.sign(previous)
        )
        unconverged = unconverged[changed.any(axis=1)]
        if not len(unconverged):
            break
    return deltas, unconverged


def _active_set_step(
    moments: np.ndarray, lengths: np.ndarray, prior_scale: float, deltas: np.ndarray
) -> np.ndarray:
    """Update the noise variance, activate the best candidate, and refit the active set."""
    gram = moments[:, :-1, :-1]
    xty = moments[:, :-1, -1]
    yty = moments[:, -1, -1]
    gradient = xty - (gram @ deltas[:, :, None])[:, :, 0]
    variance = (yty - ((xty + gradient) * deltas).sum(axis=1)) / lengths
    penalty = np.maximum(variance, MIN_VARIANCE)[:, None] / prior_scale

    # A candidate enters the active set only when the active coefficients are near their optimum.
    signs = np.sign(deltas)
    kkt_residual = (np.abs(gradient - penalty * signs) * (signs != 0)).max(
        axis=1, keepdims=True
    )
    gain = (np.abs(gradient) - penalty) * (signs == 0)
    entering = _argmax_mask(gain) & (gain > 100 * kkt_residual)
    signs = np.where(entering, np.sign(gradient), signs)

    active = signs != 0
    active_gram = gram * (active[:, :, None] & active[:, None, :]) + JITTER * np.eye(
        gram.shape[1]
    )
    solution = np.linalg.solve(
        active_gram, ((xty - penalty * signs) * active)[:, :, None]
    )[:, :, 0]

    # Step towards the solution until a coefficient crosses zero; drop it from the active set.
    crossing = solution * signs < 0
    step_limits = np.where(
        crossing, deltas / np.where(crossing, deltas - solution, 1.0), 1.0
    )
    step = step_limits.min(axis=1, keepdims=True)
    return np.where(
        crossing & (step_limits == step), 0.0, deltas + step * (solution - deltas)
    )


def _argmax_mask(scores: np.ndarray) -> np.ndarray:
    return np.arange(scores.shape[1]) == scores.argmax(axis=1, keepdims=True)
