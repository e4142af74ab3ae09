"""Scalar measures of a diffusion tensor, computed from its three eigenvalues."""

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, sqrt, when

from lumatile.functions import ColumnLike, column
from lumatile.functions.pixels import is_finite


def fractional_anisotropy(
    l1: ColumnLike = "l1", l2: ColumnLike = "l2", l3: ColumnLike = "l3"
):
    """Compute fractional anisotropy, from 0 (isotropic or no diffusion) to 1 (linear)."""
    l1, l2, l3 = column(l1), column(l2), column(l3)
    sq_diffs = (l1 - l2) ** 2 + (l2 - l3) ** 2 + (l3 - l1) ** 2
    sq_norm = l1**2 + l2**2 + l3**2
    return when(sq_norm == 0, 0.0).when(
        sq_norm > 0, least(sqrt(sq_diffs / sq_norm / 2), lit(1.0))
    )


def mean_diffusivity(
    l1: ColumnLike = "l1", l2: ColumnLike = "l2", l3: ColumnLike = "l3"
):
    return (column(l1) + column(l2) + column(l3)) / 3


def is_white_matter(fa: ColumnLike = "fa", threshold: float = 0.2) -> Column:
    """Check whether the anisotropy exceeds the threshold; false for null and NaN."""
    return is_finite(fa) & (column(fa) > threshold)


def has_principal_direction(l1: ColumnLike = "l1", l2: ColumnLike = "l2") -> Column:
    """Check whether `l1` exceeds `l2` by enough for its eigenvector to be well defined."""
    return column(l1) - column(l2) > 1e-3 * column(l1)
