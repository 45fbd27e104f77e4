"""Gaussian mixtures with diagonal covariances, fitted by expectation maximisation (EM).

Several initialisations are first run to convergence on a grid summary, which costs one aggregation. The best is
then refined on the full data, which takes only a few passes. Mixtures of different sizes are fitted concurrently.
"""

import logging
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import weighted_sum
from foldwise.learning.blocks import Blocks, Partition, solve_in_lockstep
from foldwise.learning.grid import cells_to_arrays, summarize_grid

log = logging.getLogger(__name__)

NUM_STARTS = 4
MIN_VARIANCE = 1e-6
MAX_CYCLES = 500
# A run has converged when a cycle improves the mean log likelihood by less than this.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class GaussianMixtureModel:
    """A fitted mixture, with components sorted by ascending mean of the first column in ``columns``."""

    columns: Sequence[str]
    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def _log_densities(self) -> list[Column]:
        log_densities = []
        for weight, means, variances in zip(self.weights, self.means, self.variances):
            diffs = [
                F.col(name) - float(mean) for name, mean in zip(self.columns, means)
            ]
            intercept = np.log(weight) - np.log(variances).sum() / 2
            log_densities.append(
                weighted_sum(
                    (diff * diff for diff in diffs), -0.5 / variances, intercept
                )
            )
        return log_densities

    def segment(self) -> Column:
        """Return each row's most probable component, breaking ties by lowest index."""
        log_densities = F.array(*self._log_densities())
        return (F.array_position(log_densities, F.array_max(log_densities)) - 1).cast(
            "int"
        )

    def probability(self) -> Column:
        """Return the posterior probability of the component chosen by :meth:`segment`."""
        log_densities = self._log_densities()
        max_log_density = F.array_max(F.array(*log_densities))
        return 1 / sum(
            F.exp(log_density - max_log_density) for log_density in log_densities
        )


def _sufficient_statistics(
    means: np.ndarray, variances: np.ndarray | float = 0.0
) -> np.ndarray:
    """Stack 1, x and x**2 as rows for points or cells. The log density is linear in these statistics."""
    return np.vstack([np.ones(len(means)), means.T, (means**2 + variances).T])


def _unpack_parameters(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert per-component rows of (log weight, means, log variances) to weights, means and variances."""
    means, log_variances = np.hsplit(parameters[:, 1:], 2)
    weights = np.exp(np.maximum(parameters[:, 0] - parameters[:, 0].max(), -600))
    return (
        weights / weights.sum(),
        means,
        np.exp(np.clip(log_variances, np.log(MIN_VARIANCE), 600)),
    )


def _e_step(
    parameters: np.ndarray, stats: np.ndarray, counts: np.ndarray | int
) -> tuple:
    """Return the total log likelihood and each component's responsibility-weighted sufficient statistics."""
    weights, means, variances = _unpack_parameters(parameters)
    intercepts = np.log(weights) - (np.log(variances) + means**2 / variances).sum(1) / 2
    log_densities = (
        np.column_stack([intercepts, means / variances, -0.5 / variances]) @ stats
    )
    max_log_density = log_densities.max(0)
    scaled_densities = np.exp(log_densities - max_log_density)
    total = scaled_densities.sum(0)
    return (counts * (max_log_density + np.log(total))).sum(), (
        scaled_densities * (counts / total)
    ) @ stats.T


def _e_step_batch(
    stats: np.ndarray, requests: dict[int, np.ndarray], counts: np.ndarray | int = 1
) -> list[tuple]:
    return [_e_step(parameters, stats, counts) for parameters in requests.values()]


def _em_step(parameters: np.ndarray) -> Generator:
    """Run one EM iteration. Return the mean log likelihood before the update, and the new parameters."""
    log_likelihood, sums = yield parameters
    soft_counts = np.maximum(sums[:, :1], 1e-300)
    means, second_moments = np.hsplit(sums[:, 1:] / soft_counts, 2)
    variances = np.maximum(second_moments - means**2, MIN_VARIANCE)
    return log_likelihood / soft_counts.sum(), np.hstack(
        [np.log(soft_counts / soft_counts.sum()), means, np.log(variances)]
    )


def _run_squarem(parameters: np.ndarray) -> Generator:
    """Run EM with SQUAREM acceleration (Varadhan and Roland 2008).

    Each cycle extrapolates from two EM steps and accepts the result unless the likelihood decreases.
    Returns the mean log likelihood, the parameters, and whether they have converged.
    """
    for _ in range(MAX_CYCLES):
        prev_log_likelihood, first_update = yield from _em_step(parameters)
        log_likelihood, second_update = yield from _em_step(first_update)
        delta = first_update - parameters
        curvature = second_update - 2 * first_update + parameters
        step_size = np.clip(
            np.linalg.norm(delta) / (np.linalg.norm(curvature) + 1e-300), 1, 1000
        )
        proposal = yield from _em_step(
            parameters + 2 * step_size * delta + step_size**2 * curvature
        )
        log_likelihood, parameters = (
            proposal
            if proposal[0] >= log_likelihood
            else (log_likelihood, second_update)
        )
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return log_likelihood, parameters, True
    return log_likelihood, parameters, False


def _initialize_from_grid(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray, size: int
) -> np.ndarray:
    stats = _sufficient_statistics(means, variances)
    weights = counts / counts.sum()
    initial_parameters = []
    log_variances = np.log(
        weights @ (variances + (means - weights @ means) ** 2) / size + MIN_VARIANCE
    )
    for restart in range(NUM_STARTS):
        rng = np.random.default_rng([size, restart])
        centres = []
        sampling_weights = weights
        for _ in range(size):
            centres.append(
                means[
                    rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
                ]
            )
            sampling_weights = weights * (
                ((means[:, None] - centres) ** 2).sum(2).min(1) + 1e-12
            )
        initial_parameters.append(
            np.column_stack(
                [np.zeros(size), centres, np.tile(log_variances, (size, 1))]
            )
        )
    results = solve_in_lockstep(
        list(map(_run_squarem, initial_parameters)),
        partial(_e_step_batch, stats, counts=counts),
    )
    return max(results, key=lambda result: result[0])[1]


def _fit(cells: tuple, blocks: Blocks | Partition, size: int) -> tuple:
    return solve_in_lockstep(
        [_run_squarem(_initialize_from_grid(*cells, size))],
        partial(blocks.total, _e_step_batch),
    )[0]


def fit_mixtures(
    points_df: DataFrame, columns: Sequence[str], sizes: Sequence[int]
) -> list[GaussianMixtureModel]:
    """Fit one mixture per component count in ``sizes``. Return an empty list if there are no points."""
    cells = summarize_grid(points_df, columns)
    if cells.empty:
        return []
    with Blocks(
        points_df.select(*columns),
        lambda batch: _sufficient_statistics(np.column_stack(batch.columns)),
    ) as blocks:
        results = blocks.solve_each(partial(_fit, cells_to_arrays(cells)), sizes)
    for size in (
        size for size, (*_, converged) in zip(sizes, results) if not converged
    ):
        log.warning(
            "the mixture of %d components has not converged in %d cycles",
            size,
            MAX_CYCLES,
        )
    return [
        GaussianMixtureModel(columns, *_unpack_parameters(best[np.argsort(best[:, 1])]))
        for _, best, _ in results
    ]
