"""Validate subjects before processing and record rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumatile.model import SUBJECT_KEYS
from lumatile.operators.image_set import ImageSet
from lumatile.operators.mri.tensors import find_full_rank_subjects
from lumatile.operators.staging import checkpoint
from lumatile.sources.store import save


def screen_subjects(
    subjects: DataFrame,
    parsed_gradients: DataFrame,
    scans: ImageSet,
    output: str,
    for_fitting: bool = True,
) -> ImageSet:
    """Write subjects that fail `validate_subjects` to `rejected_subjects` and return the remaining scans."""
    validated_subjects = checkpoint(
        validate_subjects(subjects, parsed_gradients, scans, for_fitting)
    )
    save(validated_subjects.where("reason IS NOT NULL"), f"{output}/rejected_subjects")
    return scans.restrict(
        validated_subjects.where("reason IS NULL"), SUBJECT_KEYS
    ).staged()


def validate_subjects(
    subjects: DataFrame,
    parsed_gradients: DataFrame,
    scans: ImageSet,
    for_fitting: bool = True,
) -> DataFrame:
    """Return each subject with its first rejection `reason`, or null if it is valid.

    `subjects` may have multiple rows per candidate and may include an upstream `reason` column.
    `parsed_gradients` comes from `parse_gradient_files`, and `scans` from `attach_design_rows`.
    Masking only requires a b0 volume; with `for_fitting`, the design matrix must also have full rank.
    """
    upstream_reason_expr = "reason" if "reason" in subjects.columns else "string(NULL)"
    check_dfs = [
        parsed_gradients.selectExpr(
            *SUBJECT_KEYS, "true AS has_files", "reason AS gradient_reason"
        ),
        scans.catalog.select(*SUBJECT_KEYS, "is_b0"),
    ]
    reason_exprs = [
        "max(own_reason)",
        "if(count(has_files) = 0, 'no_gradient_files', max(gradient_reason))",
        "if(count(is_b0) = 0, 'no_usable_volume', NULL)",
        "if(count_if(is_b0) = 0, 'no_b0_volume', NULL)",
    ]
    if for_fitting:
        check_dfs.append(
            find_full_rank_subjects(scans.catalog).selectExpr("*", "true AS has_rank")
        )
        reason_exprs.append("if(count(has_rank) = 0, 'design_lacks_rank', NULL)")

    combined_df = subjects.selectExpr(
        *SUBJECT_KEYS, f"{upstream_reason_expr} AS own_reason"
    )
    for check_df in check_dfs:
        combined_df = combined_df.unionByName(check_df, allowMissingColumns=True)
    first_reason = expr(f"coalesce({', '.join(reason_exprs)}) AS reason")
    return combined_df.groupBy(*SUBJECT_KEYS).agg(first_reason)
