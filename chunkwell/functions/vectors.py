"""Column expressions for vectors. Vectors are stored as floats; arithmetic uses double precision."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkwell.functions.matrices import TICKS_PER_UNIT
from chunkwell.settings import EMBEDDING_DIM


def is_valid_vector(vector: Column | str, dimension: int = EMBEDDING_DIM) -> Column:
    """Check that a vector has exactly ``dimension`` elements, all finite. Never returns null."""
    infinity = F.lit(float("inf")).cast("float")
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    is_finite = (F.array_max(vector) < infinity) & ~F.array_contains(vector, -infinity)
    return F.coalesce((F.size(vector) == dimension) & is_finite, F.lit(False))


def is_zero(vector: Column | str) -> Column:
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def zero_vector(dimension: int = EMBEDDING_DIM) -> Column:
    return F.array_repeat(F.lit(0).cast("float"), dimension)


def norm(vector: Column | str) -> Column:
    """Return the L2 norm of a vector of any size, or null if it is null or has a null or non-finite element."""
    return _apply_to_norm(vector, lambda l2_norm: l2_norm)


def l2_normalize(vector: Column | str) -> Column:
    """Return a struct of the ``norm`` and the ``unit`` vector, or null if the norm is null. Zero vectors stay zero."""

    def scale_to_unit(l2_norm: Column) -> Column:
        divisors = F.array_repeat(
            F.when(l2_norm > 0, l2_norm).otherwise(1.0), F.size(vector)
        )
        unit = F.zip_with(
            vector, divisors, lambda element, divisor: (element / divisor).cast("float")
        )
        return F.struct(l2_norm.alias("norm"), unit.alias("unit"))

    return _apply_to_norm(vector, scale_to_unit)


def cosine_distance(
    left: Column | str, right: Column | str, dimension: int = EMBEDDING_DIM
) -> Column:
    """Return the cosine distance rounded to 6 decimals: 1 if either vector is zero, null if either is invalid.

    One input usually comes directly from an encoder, so a UDF here would need a second Python worker per task.
    """
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    similarity = F.coalesce(
        F.try_divide(dot, F.sqrt(_sum_of_squares(left) * _sum_of_squares(right))),
        F.lit(0.0),
    )
    ticks = F.floor(TICKS_PER_UNIT + 0.5 - similarity * TICKS_PER_UNIT)
    return F.when(
        is_valid_vector(left, dimension) & is_valid_vector(right, dimension),
        ticks / TICKS_PER_UNIT,
    )


def _sum_of_squares(
    vector: Column | str, finish: Callable[[Column], Column] | None = None
) -> Column:
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x, finish
    )


def _apply_to_norm(vector: Column | str, func: Callable[[Column], Column]) -> Column:
    """Compute the L2 norm once and apply ``func`` to it. Returns null if the norm is not finite."""
    return _sum_of_squares(
        vector, lambda total: F.when(total < float("inf"), func(F.sqrt(total)))
    )
