"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

With ``c`` customers, discount ``d`` and new-table rate ``r``, the probability of ``t`` tables is
proportional to ``S(c, t) * (d * r) ** t``. The generalised Stirling number ``S`` marginalises over
all seating arrangements with ``t`` tables, so a single draw resamples all customers at once.

Based on Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006, and Buntine and Hutter,
"A Bayesian view of the Poisson-Dirichlet process", 2012.
"""

from __future__ import annotations

import numpy as np

MAX_EXACT_CUSTOMERS = 256


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample a table count per dish. Zero customers always give zero tables, and one gives one.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. Above that, the Stirling number lookup table
    would grow with the corpus, so an approximation with the saddle-point mean and variance is used.
    """
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    for indices, sampler in (
        (exact_idx, _sample_exact),
        (approx_idx, _sample_moment_matched),
    ):
        tables[indices] = sampler(
            customers[indices], rates[indices].clip(1e-30), discount, random
        )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a matrix with ``log S(c, t)`` at ``[c, t]``.

    Uses the recurrence in which each customer either starts a new table or joins an existing one.
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for n_seated in range(max_customers):
        log_s[n_seated + 1, 1:] = log_s[n_seated, :-1]
        table_counts = np.arange(1, n_seated + 1)
        join_term = log_s[n_seated, table_counts] + np.log(
            n_seated - discount * table_counts
        )
        log_s[n_seated + 1, table_counts] = np.logaddexp(
            log_s[n_seated + 1, table_counts], join_term
        )
    return log_s


def _sample_exact(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample with the Gumbel-max trick, scoring each table count for dishes with enough customers."""
    order = np.argsort(customers.astype(np.uint16), kind="stable")
    sorted_customers = customers[order]
    log_rates = np.log(discount * rates[order])
    log_s = log_stirling(sorted_customers.max(initial=0), discount).T.copy()
    best_scores = np.full(len(order), -np.inf)
    tables = np.ones_like(customers)
    for n_tables in range(1, len(log_s)):
        start = np.searchsorted(sorted_customers, n_tables)
        scores = (
            log_s[n_tables][sorted_customers[start:]] + n_tables * log_rates[start:]
        )
        scores -= np.log(random.standard_exponential(len(scores)))
        tables[order[start:][scores > best_scores[start:]]] = n_tables
        np.maximum(best_scores[start:], scores, out=best_scores[start:])
    return tables


def _sample_moment_matched(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample each table count as one plus a moment-matched beta-binomial draw.

    Table sizes have the generating function ``1 - (1 - z) ** d``. The saddle point is the ``z``
    at which a Poisson number of such tables has an expected total size of ``customers - 1``.
    """
    n_remaining = customers - 1.0
    log_target = np.log(n_remaining / (discount * rates))
    low = np.full(len(n_remaining), -700.0)
    high = np.zeros(len(n_remaining))
    for _ in range(50):
        log_one_minus_z = (low + high) / 2
        exceeds_target = (
            np.log(-np.expm1(log_one_minus_z)) + (discount - 1) * log_one_minus_z
            > log_target
        )
        low = np.where(exceeds_target, log_one_minus_z, low)
        high = np.where(exceeds_target, high, log_one_minus_z)
    one_minus_z = np.exp(low)
    mean = -rates * np.expm1(discount * low)
    variance_reduction = (
        n_remaining * one_minus_z / (1 - discount * (1 - one_minus_z))
    ).clip(1e-100)
    # Fewer trials lower the binomial variance; a beta-distributed success probability raises it.
    n_trials = np.ceil(np.minimum(mean**2 / variance_reduction, n_remaining))
    success_prob = (mean / n_trials).clip(1e-12, 1 - 1e-12)
    overdispersion = (
        (mean - variance_reduction) / (n_trials * success_prob * (1 - success_prob)) - 1
    ).clip(1e-6)
    concentration = ((n_trials - 1) / overdispersion - 1).clip(1)
    success_prob = random.beta(
        concentration * success_prob, concentration * (1 - success_prob)
    )
    return 1 + random.binomial(n_trials.astype(np.int64), success_prob)
