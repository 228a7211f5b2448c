"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables per dish.
Marginalizing over all arrangements of c customers at t tables gives

    P(t | c) proportional to S(c, t) * rate ** t,

where S are the generalised Stirling numbers for the discount (Teh, 2006). The rate is the product
of the discount, the dish's probability in the parent restaurant and a per-restaurant auxiliary
variable drawn from Gamma(strength / discount + total tables). Dishes are conditionally independent
given that variable, so they can be sampled in parallel regardless of partitioning.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The exact distribution is used up to this many customers, and a saddle-point approximation above.
MAX_TABULATED_CUSTOMERS = 256

_MAX_CELLS_PER_BATCH = 1 << 20
_BISECTION_STEPS = 48
_MIN_PROBABILITY = 1e-6


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables for each dish. Every dish must have at least one customer."""
    tables = np.ones(len(customers), np.int64)
    for max_count in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        bucket = np.flatnonzero((customers > max_count // 2) & (customers <= max_count))
        for indices in np.array_split(
            bucket, len(bucket) * max_count // _MAX_CELLS_PER_BATCH + 1
        ):
            log_weights = _log_stirling(discount)[customers[indices], 1 : max_count + 1]
            log_weights += np.outer(np.log(rates[indices]), np.arange(max_count))
            cum_weights = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[indices] += (
                cum_weights < rng.random((len(indices), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)
    is_large = customers > MAX_TABULATED_CUSTOMERS
    tables[is_large] += _sample_additional_tables(
        customers[is_large] - 1, rates[is_large], discount, rng
    )
    return tables


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t), the logarithms of the generalised Stirling numbers.

    In the recurrence, each customer opens a new table or joins one with weight size - discount.
    """
    log_s = np.full((MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0.0
    for n_customers in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, n_customers + 1)
        log_join_weights = log_s[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_s[n_customers + 1, tables] = np.logaddexp(
            log_join_weights, log_s[n_customers, tables - 1]
        )
        log_s[n_customers + 1, n_customers + 1] = 0.0
    return log_s


def _sample_additional_tables(
    other_customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first from a moment-matched binomial.

    Under exponential tilting by z per customer, the table counts for each size are independent
    Poisson variables. Bisection solves for the z at which the expected occupancy of all tables,
    excluding the first customer, equals ``other_customers``.
    """
    low = np.full(len(other_customers), -60.0)
    high = np.full(len(other_customers), 60.0)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        odds = np.exp(mid)
        first_mean = (1 - discount) * odds
        other_mean = rates * odds * (1 + odds) ** -discount
        below_target = first_mean + other_mean < other_customers
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)

    # Second and third cumulants of the customer counts at the first table and at the other tables.
    first_variance = first_mean * (1 + odds)
    other_variance = other_mean * (1 + first_mean)
    variance = first_variance + other_variance
    third_cumulant = first_variance * (1 + 2 * odds + other_mean) + other_variance * (
        1 + first_mean
    )
    unconditional_mean = -rates / discount * np.expm1(-discount * np.log1p(odds))
    mean = unconditional_mean + (
        other_mean * third_cumulant / variance - other_variance
    ) / (2 * variance)
    success_prob = 1 - (unconditional_mean - other_mean**2 / variance) / mean
    trials = np.maximum(np.round(mean / np.maximum(success_prob, _MIN_PROBABILITY)), 1)
    return np.minimum(
        rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1)),
        other_customers,
    )
