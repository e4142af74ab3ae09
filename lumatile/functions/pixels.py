"""Predicates and helpers for pixel values and mask flags.

Spark orders NaN above every number, so NaN passes a plain greater-than filter. The predicates
here reject NaN and never return null.
"""

from math import inf, nan

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    when,
)

from lumatile.functions import ColumnLike, column
from lumatile.model import NOT_CLEAN_MASK, NOT_GOOD_MASK


def is_finite(value: ColumnLike) -> Column:
    value = column(value)
    return value.isNotNull() & (value > -inf) & (value < inf)


def is_positive(value: ColumnLike) -> Column:
    """Check whether the value is finite and greater than zero."""
    value = column(value)
    return value.isNotNull() & (value > 0.0) & (value < inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    value = column(value)
    return when(F.abs(value) < inf, value.cast("double"))


def all_finite(values: ColumnLike) -> Column:
    """Check whether an array is non-empty and contains no null, NaN or infinity."""
    values = column(values)
    no_nan_or_null = array_contains(values, lit(nan).cast("float")).eqNullSafe(False)
    return coalesce(
        no_nan_or_null & (array_min(values) > -inf) & (array_max(values) < inf),
        lit(False),
    )


def has_flag(mask: ColumnLike, flags: int) -> Column:
    """Check whether any of the given bits are set in the mask; false for a null mask."""
    mask = column(mask)
    return mask.isNotNull() & (mask.bitwiseAND(flags) != 0)


def set_flag(mask: ColumnLike, flags: int, condition: Column) -> Column:
    """Set the given bits in the mask where the condition is true."""
    return column(mask).bitwiseOR(when(condition, flags).otherwise(0))


def is_good(
    v: ColumnLike = "v", variance: ColumnLike = "variance", mask: ColumnLike = "mask"
):
    """Check whether a pixel is finite, has positive variance and is not flagged BAD or NO_DATA."""
    return _is_usable(v, variance, column(mask), NOT_GOOD_MASK)


def is_clean(
    v: ColumnLike = "v", variance: ColumnLike = "variance", mask: ColumnLike = "mask"
):
    """Check whether a pixel passes `is_good` and is not saturated."""
    return _is_usable(v, variance, column(mask), NOT_CLEAN_MASK)


def _is_usable(
    v: ColumnLike, variance: ColumnLike, mask: Column, rejected_flags: int
) -> Column:
    unflagged = mask.isNotNull() & (mask.bitwiseAND(rejected_flags) == 0)
    return is_finite(v) & is_positive(variance) & unflagged
