"""The `nifti` data source, which reads a folder of NIfTI files in place as a table of volumes.

Filters on `subject_id` and `file_path` prune files, and filters on `vol` limit which volumes are
decoded. See `sources.archives` for the supported filters and how files are split.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.functions.paths import SUBJECT_FILE_PATTERN
from lumatile.operators.tiles import BOX_SCHEMA
from lumatile.sources.archives import ArchiveReader, FileSplit, open_source
from lumatile.sources.files import BYTES_PER_TASK
from lumatile.sources.nifti import decode_volumes

SCHEMA = f"""file_path string, subject_id bigint, vol int, n_vols int, affine array<double>,
             extent array<int>, {BOX_SCHEMA}, data array<double>"""
SUBJECT_FILE_REGEX = re.compile(SUBJECT_FILE_PATTERN.replace(r"\z", r"\Z"))


def open_archive(
    spark: SparkSession, folder: str, split_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Load a folder's readable `.nii` and `.nii.gz` files as whole-volume tiles.

    `subject_id` is null for a file that is not directly in a subject's folder. Retired files
    produce no rows, and neither do corrupt files, even if some of their volumes are intact.
    """
    return open_source(
        spark, NiftiArchiveDataSource, folder, "vol >= 0", split_bytes=split_bytes
    )


class NiftiArchiveDataSource(source.DataSource):
    """NIfTI data source. Use `open_archive`, which returns a DataFrame that is safe to reuse."""

    @classmethod
    def name(cls) -> str:
        return "nifti"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "NiftiReader":
        return NiftiReader(self.options, to_arrow_schema(schema))


class NiftiReader(ArchiveReader):
    KEY, FOLDER = "subject_id", "dmri/{}"

    def keys_of(self, path: str) -> dict | None:
        if not path.endswith((".nii", ".nii.gz")):
            return None
        match = SUBJECT_FILE_REGEX.match(path)
        return {"file_path": path, "subject_id": int(match[1]) if match else None}

    def decode(self, split: FileSplit, file_keys: dict) -> Iterator[dict]:
        def should_read(vol: int, offset: int) -> bool:
            return offset in split.starts and self.may_match(file_keys | {"vol": vol})

        return (volume._asdict() for volume in decode_volumes(split, should_read))
