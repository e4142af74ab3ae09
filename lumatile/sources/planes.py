"""Decode headerless dumps of single image planes: little-endian floats, or one value per line."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    least,
    length,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from lumatile.functions.indexing import matches_shape
from lumatile.functions.text import parse_number
from lumatile.model import EXPOSURE
from lumatile.operators.arrow import GEOMETRY_COLUMNS, from_arrays, map_groups, map_rows
from lumatile.operators.image_set import build_image_set
from lumatile.operators.sky.exposures import PLANE_COLUMNS, SIZE_COLUMNS
from lumatile.operators.tiles import BOX_SCHEMA, SQUARE_SIDE


def decode_planes(dumps: DataFrame) -> DataFrame:
    """Decode the latest dump of each plane into `data`, or set the `reason` it was rejected."""
    latest_ids = dumps.groupBy(*EXPOSURE, "plane").agg(
        F.max("dump_id").alias("dump_id")
    )
    latest_dumps = build_image_set(
        latest_ids.select("dump_id"), dumps, ["dump_id"]
    ).load()

    is_text = col("codec") == "text"
    is_binary = col("codec") == "f32le"
    text = regexp_replace(make_valid_utf8(col("payload").cast("string")), r"\n\z", "")
    with_lines = latest_dumps.withColumn("lines", when(is_text, split(text, "\n")))
    value_count = when(is_text, size("lines")).otherwise(length("payload") / 4)
    reason = (
        when(~(is_text | is_binary).eqNullSafe(True), "unknown_codec")
        .when(col("payload").isNull(), "no_payload")
        .when(least("width", "height") < 1, "bad_size")
        .when(~matches_shape(value_count, ["width", "height"]), "wrong_value_count")
    )
    floats = arrow_udf(_unpack_floats, "array<double>")(when(is_binary, col("payload")))
    values = when(is_text, transform("lines", parse_number)).otherwise(floats)
    validated = with_lines.withColumn("reason", reason)
    data = when(col("reason").isNull(), values).alias("data")
    return validated.select(
        "dump_id", *EXPOSURE, "plane", "width", "height", "reason", data
    )


def _unpack_floats(payloads: pa.Array) -> pa.Array:
    raw_arrays = [
        np.frombuffer(p, "<f4", len(p) // 4)
        for p in payloads.fill_null(b"").to_pylist()
    ]
    cleaned_arrays = [
        np.where(np.isfinite(values), values, np.nan) for values in raw_arrays
    ]
    return from_arrays(cleaned_arrays, pa.list_(pa.float64()))


def assemble_exposure_tiles(
    planes: DataFrame, strip_pixels: int | None = SQUARE_SIDE**2
) -> DataFrame:
    """Merge decoded planes into tiles. An invalid exposure produces one row with a `reason`.

    Planes are split into strips of whole rows, about `strip_pixels` each, and the matching strips
    of the three planes are grouped together. With None, each exposure is a single tile. Mask
    values that are not unsigned 16-bit integers become null.
    """

    def split_into_strips(dump):
        if dump.data is None:
            yield 0, None
            return
        strip_height = (
            max(strip_pixels // dump.width, 1) if strip_pixels else dump.height
        )
        for top in range(0, dump.height, strip_height):
            yield top, dump.data[top * dump.width : (top + strip_height) * dump.width]

    def merge_strips(group):
        strips = {strip.plane: strip for strip in group}
        missing = [
            name
            for name in PLANE_COLUMNS
            if name not in strips or strips[name].data is None
        ]
        sizes = {(strip.width, strip.height) for strip in strips.values()}
        (width, height), top = max(sizes), next(iter(strips.values())).top
        if not missing and len(sizes) == 1:
            box = (height, width), (top, 0), (strips["image"].data.size // width, width)
            yield width, height, None, *box, *(
                strips[name].data for name in PLANE_COLUMNS
            )
        elif top == 0:
            reason = f"no_{missing[0]}_plane" if missing else "sizes_differ"
            yield width, height, reason, *[None] * 6

    passthrough_cols = [*EXPOSURE, "plane", *SIZE_COLUMNS]
    known_planes = planes.where(col("plane").isin(PLANE_COLUMNS)).select(
        *passthrough_cols, "data"
    )
    strips = map_rows(
        known_planes, split_into_strips, "top int, data array<double>", passthrough_cols
    )
    output_schema = f"""width int, height int, reason string, extent array<int>, {BOX_SCHEMA},
                  {", ".join(f"{name} array<double>" for name in PLANE_COLUMNS)}"""
    return map_groups(
        strips, [*EXPOSURE, "top"], merge_strips, output_schema
    ).selectExpr(
        *EXPOSURE,
        *SIZE_COLUMNS,
        *GEOMETRY_COLUMNS,
        "image",
        "variance",
        "transform(mask, m -> if(m BETWEEN 0 AND 65535 AND m = rint(m), int(m), NULL)) AS mask",
        "reason",
    )
