"""Spark aggregates for co-moments and helpers for the resulting scatter matrices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import expr

# After scaling to unit variance, eigenvalues below this are treated as floating-point error.
_SINGULARITY_TOLERANCE = 1e-10


def moment_names(columns: Sequence[str]) -> list[str]:
    """Return the output column names of :func:`co_moments`."""
    return [f"{a}_by_{b}" for a, b in combinations_with_replacement(columns, 2)]


def co_moments(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the sum of mean-centred cross-products of each pair of columns."""
    return [
        expr(f"covar_pop({a}, {b}) * count(*) AS {a}_by_{b}")
        for a, b in combinations_with_replacement(columns, 2)
    ]


def scatter_matrix(row: Row, columns: Sequence[str]) -> np.ndarray:
    """Build a symmetric matrix from a row's co-moments, replacing nulls with 0."""
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = [
        row[name] or 0.0 for name in moment_names(columns)
    ]
    return upper + np.triu(upper, 1).T


def null_space(scatter: np.ndarray) -> np.ndarray:
    """Return a null space basis as columns, normalising first so that units don't matter."""
    scale = np.sqrt(np.maximum(np.diag(scatter), 0))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scale, scale))
    return eigenvectors[:, eigenvalues < _SINGULARITY_TOLERANCE]


def is_singular(scatter: np.ndarray) -> bool:
    """Return whether any variable is constant or a linear combination of the others."""
    return null_space(scatter).size > 0
