"""The `fits` data source, which reads a folder of FITS exposures in place as a table of tiles.

Filters are pushed down at three levels. Filters on `visit`, `ccd` and `file_path` prune files.
Filters on header columns, such as `band` or `seeing`, skip a file's pixel data. Filters on tile
bounds skip pixel rows. See `sources.archives` for the supported filters.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.functions.paths import EXPOSURE_FILE_PATTERN
from lumatile.operators.sky.exposures import PLANE_SCHEMA
from lumatile.operators.tiles import BOX_SCHEMA, SQUARE_SIDE
from lumatile.sources.archives import ArchiveReader, FileSplit, open_source
from lumatile.sources.files import BYTES_PER_TASK
from lumatile.sources.fits import METADATA_TYPES, decode_strips

HEADER_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in METADATA_TYPES.items()
    if name != "keywords"
)
SCHEMA = f"""file_path string, visit bigint, ccd int, {HEADER_SCHEMA}, x0 int, x1 int, y0 int, y1 int,
             extent array<int>, {BOX_SCHEMA}, {PLANE_SCHEMA}"""
EXPOSURE_PATH_PATTERN = re.compile(EXPOSURE_FILE_PATTERN.replace(r"\z", r"\Z"))


def open_exposures(
    spark: SparkSession,
    folder: str,
    side: int = SQUARE_SIDE,
    split_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Load the readable exposures under `<folder>/sky` as tiles with their header metadata.

    A tile covers columns x0 to x1 and rows y0 to y1, inclusive. Files that are corrupt, retired
    or not at a valid exposure path produce no rows.
    """
    return open_source(
        spark,
        FitsArchiveDataSource,
        folder,
        "y0 >= 0",
        side=side,
        split_bytes=split_bytes,
    )


class FitsArchiveDataSource(source.DataSource):
    """FITS data source. Use `open_exposures`, which returns a DataFrame that is safe to reuse."""

    @classmethod
    def name(cls) -> str:
        return "fits"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "FitsReader":
        return FitsReader(self.options, to_arrow_schema(schema))


class FitsReader(ArchiveReader):
    KEY, FOLDER = "visit", "sky/{:07d}"

    def __init__(self, options: dict, schema: pa.Schema):
        super().__init__(options, schema)
        self._side = int(options.get("side", SQUARE_SIDE))

    def keys_of(self, path: str) -> dict | None:
        match = EXPOSURE_PATH_PATTERN.match(path)
        return match and {
            "file_path": path,
            "visit": int(match[1]),
            "ccd": int(match[2]),
        }

    def decode(self, split: FileSplit, file_keys: dict) -> Iterator[dict]:
        def build_strip_metadata(metadata: dict, rows: range) -> dict:
            return file_keys | metadata | {"y0": rows[0], "y1": rows[-1]}

        def should_read(metadata: dict, rows: range) -> bool:
            # A strip spans three extensions, so assign it an offset proportional to its first row.
            offset = split.n_bytes * rows[0] // metadata["height"]
            return offset in split.starts and self.may_match(
                build_strip_metadata(metadata, rows)
            )

        for metadata, rows, strip in decode_strips(split, self._side, should_read):
            extent = metadata["height"], metadata["width"]
            for left in range(0, metadata["width"], self._side):
                planes = strip.box((0, left), (len(rows), self._side))
                shape = planes.image.shape
                tile = build_strip_metadata(metadata, rows) | {
                    "x0": left,
                    "x1": left + shape[1] - 1,
                }
                if self.may_match(tile):
                    box = {"extent": extent, "origin": (rows[0], left), "shape": shape}
                    yield tile | box | planes._asdict()
