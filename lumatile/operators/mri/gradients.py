"""Gradient tables: the b-value and gradient direction of each acquired volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from lumatile.functions.text import parse_number_list
from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS
from lumatile.operators.image_set import ImageSet

# Volumes up to this b-value, in s/mm^2, count as unweighted (b0).
B0_THRESHOLD = 10.0

# The regressors of the tensor model ln S = ln S0 - b g'Dg (Basser et al. 1994).
DESIGN_MATRIX_TERMS = {
    "bxx": "-bval * gx * gx",
    "bxy": "-2 * bval * gx * gy",
    "byy": "-bval * gy * gy",
    "bxz": "-2 * bval * gx * gz",
    "byz": "-2 * bval * gy * gz",
    "bzz": "-bval * gz * gz",
    "intercept": "-1D",
}


def parse_gradient_files(files: DataFrame) -> DataFrame:
    """Parse `bvals` and `bvecs` into one row per subject, with a `reason` if they are invalid."""
    contents = files.groupBy(*SUBJECT_KEYS).agg(
        *(
            expr(f"max(if(file_name = '{name}', body, NULL)) AS {name}")
            for name in ("bvals", "bvecs")
        )
    )
    parsed = contents.withColumns(
        {name: parse_number_list(name) for name in ("bvals", "bvecs")}
    )
    reason_expr = """CASE WHEN bvals IS NULL THEN 'no_bvals'
                     WHEN bvecs IS NULL THEN 'no_bvecs'
                     WHEN exists(concat(bvals, bvecs), v -> v IS NULL) THEN 'gradient_not_a_number'
                     WHEN size(bvals) = 0 THEN 'empty_bvals'
                     WHEN size(bvecs) != 3L * size(bvals) THEN 'gradient_counts_disagree' END"""
    return parsed.selectExpr("*", f"{reason_expr} AS reason")


def explode_gradients(
    parsed: DataFrame, b0_threshold: float = B0_THRESHOLD
) -> DataFrame:
    """Return one row per valid subject and volume. `bvecs` holds all x, then all y, then all z."""
    exploded = parsed.selectExpr(
        *SUBJECT_KEYS,
        "bvecs",
        "size(bvals) AS n",
        "posexplode(if(reason IS NULL, bvals, NULL)) AS (vol, bval)",
    )
    direction_exprs = [
        f"bvecs[{i} * n + vol] AS g{axis}" for i, axis in enumerate("xyz")
    ]
    return exploded.selectExpr(
        *VOLUME_KEYS, "bval", *direction_exprs, f"bval <= {b0_threshold}D AS is_b0"
    )


def build_gradient_table(
    files: DataFrame, b0_threshold: float = B0_THRESHOLD
) -> DataFrame:
    """Build the gradient table for subjects with valid `bvals` and `bvecs` files."""
    return explode_gradients(parse_gradient_files(files), b0_threshold)


def build_design_matrix(gradients: DataFrame, *extra_columns: str) -> DataFrame:
    term_exprs = [f"{term} AS {name}" for name, term in DESIGN_MATRIX_TERMS.items()]
    return gradients.selectExpr(*VOLUME_KEYS, *extra_columns, *term_exprs)


def b0_volumes(volumes: ImageSet, gradients: DataFrame) -> ImageSet:
    """Filter to the volumes flagged as unweighted (b0) in their subject's gradient table."""
    return volumes.restrict(gradients.where("is_b0"), VOLUME_KEYS)


def renumber_volumes(volumes: ImageSet, output_column: str) -> ImageSet:
    """Number each subject's volumes consecutively from 0.

    Use only for volumes listed in a single gradient file or scan, which bounds the size of the
    window partition. `cells.number_rows` has no such limit.
    """
    volume_index = (
        row_number().over(Window.partitionBy(*SUBJECT_KEYS).orderBy("vol")) - 1
    )
    return volumes.label(**{output_column: volume_index})
