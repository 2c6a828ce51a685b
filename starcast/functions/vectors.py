"""Arithmetic on fixed-length array columns.

Expressions are unrolled per element because Spark can apply code generation to them, whereas ``zip_with`` and
``aggregate`` are interpreted.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two array columns in double precision, or null if either is null."""
    return expr(
        _balanced_sum_sql([f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)])
    )


def vector_mean(vector: str, dim: int, weight: str = "1") -> Column:
    """Aggregate function: return the element-wise weighted mean of an array column."""
    return expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}]) / sum({weight})' for i in range(dim))})"
    )


def seeded_uniform_vector(key: str, dim: int, bound: float) -> Column:
    """Return ``dim`` pseudo-random numbers between ``-bound`` and ``bound``, seeded only by the ``key`` column."""
    scale = bound / 2**63
    return expr(
        f"array({', '.join(f'xxhash64({key}, {i}) * {scale:.17e}' for i in range(dim))})"
    )


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced binary tree, which keeps the expression shallow for long vectors."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])}) + ({_balanced_sum_sql(terms[middle:])})"
    )
