"""The arithmetic of a second-order factorization machine (Rendle 2010), for use inside tasks.

The parameters are a table with a row per term: its linear weight, then its factors. The weight of
a pair of terms is the inner product of their factors, which lets all pairs be summed in linear
time. The first cell of row ``BIAS_TERM``, which no text has, is the bias.
"""

import math
from collections.abc import Sequence

import numpy as np

BIAS_TERM = 0
_INIT_SCALE = 0.05
_MAX_STEP = 0.5


def init_parameters(n_terms: int, n_factors: int, seed: int) -> np.ndarray:
    """Zero weights, and small random factors, since factors that start at zero stay there."""
    table = np.random.default_rng(seed).standard_normal(
        (n_terms, 1 + n_factors), np.float32
    )
    table *= _INIT_SCALE
    table[:, 0] = 0
    return table


def _forward(
    bias: float, rows: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """The probability of label 1, and for each term the weighted factors of all the others."""
    factors = rows[:, 1:] * values[:, None]
    others = values @ rows[:, 1:] - factors
    margin = bias + values @ rows[:, 0] + np.vdot(factors, others) / 2
    return (1 + math.tanh(margin / 2)) / 2, others


def predict_probability(
    table: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> float:
    """The probability of label 1 for distinct ``terms`` with these feature values."""
    return _forward(table[BIAS_TERM, 0], table.take(terms, axis=0), values)[0]


def run_sgd(
    table: np.ndarray,
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    order: np.ndarray,
    rate: float,
    penalty: float,
) -> None:
    """Change ``table`` by one gradient step on the logistic loss per example in ``order``.

    An example is its terms, their values and its label. A term's L2 ``penalty`` grows with its
    value, and steps are clipped, so that a very long text cannot throw the factors off.
    """
    for index in order.tolist():
        terms, values, label = examples[index]
        rows = table.take(terms, axis=0)
        predicted, others = _forward(table[BIAS_TERM, 0], rows, values)
        error = predicted - label
        step = penalty * rows
        step[:, 0] += error
        step[:, 1:] += error * others
        step *= rate * values[:, None]
        table[terms] = rows - step / max(
            1.0, math.sqrt(np.vdot(step, step)) / _MAX_STEP
        )
        table[BIAS_TERM, 0] -= rate * error
