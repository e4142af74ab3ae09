"""Read and write headerless CSV pixel dumps: long (one line per pixel) and wide (one line per voxel).

Parsers take a DataFrame of lines and return every line, with a `reason` set on rejected ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from lumatile.functions.indexing import div
from lumatile.functions.text import (
    is_missing_value_marker,
    parse_index,
    parse_measurement,
    parse_number,
    split_fields,
)
from lumatile.model import SUBJECT_KEYS
from lumatile.operators.arrow import map_groups, map_rows
from lumatile.operators.image_set import latest
from lumatile.operators.staging import stage
from lumatile.operators.tiles import SQUARE_SIDE, as_tiles, cube_grid, cut_tiles, pieces
from lumatile.sources.files import claim_output_folder

# The camera's sensor count and sensor size, and the number of volumes in a full diffusion scan.
SENSORS = 60
SENSOR_WIDTH = 2046
SENSOR_HEIGHT = 4094
SCAN_LENGTH = 288

VALUES_PER_PART = 2 << 20

FILE_NUMBER_PATTERN = r"([0-9]{1,18})[^0-9/]*\z"
# Matches either a folder `subject_id=<subject>` or a file `<subject>.<extension>`.
SUBJECT_ID_PATTERN = r"/(?:subject_id=|(?=[0-9]+\.[^/]*\z))(-?[0-9]{1,18})"


@dataclass(frozen=True)
class ParsedLines:
    """Checkpointed lines identified by `key` and line_no, with a range bounding each of the two."""

    table: DataFrame
    key: str
    keys: range
    line_numbers: range

    def latest(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Deduplicate `rows`, a subset of these lines, keeping the last line's values per group.

        Avoids a sort when the key and line number can be packed into one long, as they nearly always can.
        """
        order_cols = [self.key, "line_no"]
        lines_per_key = self.line_numbers.stop - self.line_numbers.start
        if (self.keys.stop - self.keys.start) * lines_per_key >= 1 << 63:
            return latest(rows, by, order_cols).drop(*order_cols)
        position = (col(self.key) - self.keys.start) * lines_per_key
        position += col("line_no") - self.line_numbers.start
        value_cols = [name for name in rows.columns if name not in (*by, *order_cols)]
        return rows.groupBy(*by).agg(
            *(max_by(name, position).alias(name) for name in value_cols)
        )


def read_lines(
    spark: SparkSession,
    source: str | DataFrame,
    key: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    key_pattern: str = FILE_NUMBER_PATTERN,
) -> ParsedLines:
    """Parse and checkpoint a DataFrame of `key`, line_no and line, or a folder of text files.

    The key is the number that `key_pattern` extracts from a file's path, or 0. Files that share a
    key form one dump, in path order. Large files stay split across tasks: line numbers come from a
    cumulative sum over only the per-split line counts.
    """

    def bounds_expr(name: str) -> Column:
        return expr(f"concat(coalesce(min({name}), 0), ' ', coalesce(max({name}), 0))")

    def to_range(bounds: str) -> range:
        low, high = map(int, bounds.split())
        return range(low, high + 1)

    if isinstance(source, DataFrame):
        lines = stage(
            parse(source), keys=bounds_expr(key), line_numbers=bounds_expr("line_no")
        )
        return ParsedLines(
            lines.table, key, **{k: to_range(v) for k, v in lines.metrics.items()}
        )
    text_df = spark.read.text(
        str(source), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    lines = stage(parse(text_df))
    splits = lines.table.groupBy("split", "path", "offset").agg(
        count("*").alias("length"), F.min("place").alias("first_place")
    )
    path_key = regexp_extract("path", key_pattern, 1).try_cast("long")
    cumulative_lines = F.sum("length").over(
        Window.partitionBy(key).orderBy("path", "offset")
    )
    line_offsets = splits.withColumn(key, coalesce(path_key, lit(0))).select(
        "split",
        key,
        (cumulative_lines - col("length") - col("first_place")).alias("shift"),
    )
    line_offsets = stage(line_offsets, keys=bounds_expr(key))
    parsed_cols = [
        name for name in lines.table.columns if name not in text_df.columns[1:]
    ]
    numbered = lines.table.join(line_offsets.side(), "split")
    numbered = numbered.selectExpr(key, "place + shift AS line_no", *parsed_cols)
    return ParsedLines(
        numbered, key, to_range(line_offsets.metrics["keys"]), range(lines.rows)
    )


def parse_stack_lines(lines: DataFrame) -> DataFrame:
    """Parse 1-based `x,y,t,v` lines. v is null for a missing-value marker and 0 if unparseable."""
    in_range = expr("least(x, y, t) >= 1")
    parsed = _parse_long_lines(lines, ["x", "y", "t"], in_range)
    return parsed.withColumn("v", parse_measurement("text", 0.0)).drop("text")


def parse_ccd_lines(lines: DataFrame) -> DataFrame:
    """Parse `visit,ccd,x,y,flux` lines. An unparseable flux becomes 0 and is flagged `defaulted`."""
    in_range = expr(
        f"ccd BETWEEN 1 AND {SENSORS} AND x < {SENSOR_WIDTH} AND y < {SENSOR_HEIGHT}"
    )
    parsed = _parse_long_lines(lines, ["visit", "ccd", "x", "y"], in_range)
    parsed = parsed.withColumn("flux", parse_number("text"))
    parsed = parsed.withColumn(
        "defaulted", col("flux").isNull() & ~is_missing_value_marker("text")
    )
    int_casts = {name: col(name).try_cast("int") for name in ("ccd", "x", "y")}
    return parsed.withColumns(
        int_casts | {"flux": expr("if(defaulted, 0D, flux)")}
    ).drop("text")


def _parse_long_lines(
    lines: DataFrame, index_cols: list[str], in_range: Column
) -> DataFrame:
    n_fields = len(index_cols) + 1
    fields_df = _with_fields(lines, n_fields)
    index_exprs = {
        name: parse_index(get("fields", i)) for i, name in enumerate(index_cols)
    }
    reason = (
        _field_count_reason(n_fields)
        .when(expr(" OR ".join(f"{name} IS NULL" for name in index_cols)), "bad_index")
        .when(~in_range, "out_of_range")
    )
    parsed = fields_df.withColumns(index_exprs | {"text": get("fields", n_fields - 1)})
    return parsed.withColumn("reason", reason).drop("fields")


def parse_series_lines(lines: DataFrame, length: int = SCAN_LENGTH) -> DataFrame:
    """Parse lines of one value per volume into a `series` array, with null for non-numeric fields."""
    fields_df = _with_fields(lines, length).withColumn(
        "reason", _field_count_reason(length)
    )
    series = when(col("reason").isNull(), transform("fields", parse_number))
    return fields_df.withColumn("series", series).drop("fields")


def _with_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    return lines.withColumn("fields", split_fields("line", n_fields))


def _field_count_reason(n_fields: int) -> Column:
    null_line_reason = when(col("line").isNull(), "null_line")
    return null_line_reason.when(size("fields") != n_fields, "wrong_field_count")


def write_ccd_lines(images: DataFrame, folder: str) -> DataFrame:
    """Write whole-image tiles as `visit,ccd,x,y,flux` lines, partitioned by visit.

    Returns the written lines. Values are formatted in Python, here and in `write_series_lines`,
    because the JVM rounds half up from the shortest decimal representation, whereas bulk loaders
    expect C's rounding of the exact value.
    """

    def format_lines(image):
        for tile in pieces(image, cube_grid(SQUARE_SIDE)):
            top, left = tile.origin
            columns = range(left, left + tile.shape[1])
            template = "\n".join(
                f"{image.visit},{image.ccd},{x},y,%.3f" for x in columns
            )
            rows = enumerate(_normalize_floats(tile.data).tolist(), top)
            yield (
                "\n".join(
                    template.replace("y", str(y)) % tuple(row) for y, row in rows
                ),
            )

    _write_text(map_rows(images, format_lines, "lines string", ["visit"]), folder)
    return images.sparkSession.read.text(folder, recursiveFileLookup=True).toDF("line")


def write_series_lines(volumes: DataFrame, folder: str) -> DataFrame:
    """Write each subject's volumes as one line per voxel. Requires a `depth` column.

    Output is split into partitions of bounded size, `subject_id=<id>/first_voxel=<number>/`,
    to spread each subject across tasks. Reading them in path order gives the lines in voxel order.
    Returns the written lines with subject_id and voxel.
    """

    def format_lines(group):
        chunks = list(group)
        template = ",".join(["%.4e"] * len(chunks))
        matrix = _normalize_floats(np.stack([chunk.data for chunk in chunks], axis=1))
        lines = (template % tuple(series.tolist()) for series in matrix)
        yield f"{chunks[0].origin[0]:010d}", "\n".join(lines)

    run_length = greatest(div(VALUES_PER_PART, "depth"), lit(1))
    flat_tiles = as_tiles(volumes, [size("data")]).withColumn("run_length", run_length)
    chunks = cut_tiles(flat_tiles, cube_grid("run_length"))
    output_schema = "first_voxel string, lines string"
    parts = map_groups(
        chunks, [*SUBJECT_KEYS, "origin"], format_lines, output_schema, ["vol"]
    )
    _write_text(parts.drop("origin"), folder)

    written = volumes.sparkSession.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    partition_pattern = ".*/subject_id=(-?[0-9]+)/first_voxel=([0-9]+)/"
    lines = written.selectExpr(
        f"bigint(regexp_extract(_metadata.file_path, '{partition_pattern}', 1)) AS subject_id",
        f"bigint(regexp_extract(_metadata.file_path, '{partition_pattern}', 2)) AS first_voxel",
        "value",
    ).select("*", posexplode(split("value", "\n")).alias("place", "line"))
    return lines.where("line != ''").selectExpr(
        *SUBJECT_KEYS, "first_voxel + place AS voxel", "line"
    )


def _normalize_floats(values: np.ndarray) -> np.ndarray:
    """Replace non-finite values with NaN, and -0.0 with 0.0 so that it does not print as negative."""
    return np.where(np.isfinite(values), values + 0.0, np.nan)


def _write_text(parts: DataFrame, folder: str) -> None:
    """Overwrite `folder` with the last column as text, partitioned by the other columns."""
    writer = parts.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*parts.columns[:-1]).text(
        claim_output_folder(parts.sparkSession, folder), lineSep="\n"
    )
