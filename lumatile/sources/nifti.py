"""Read and write scans as single-file NIfTI-1 images, plain or gzipped (Cox et al. 2004).

A real scan can be several gigabytes, so it is never fully loaded into memory: it is decoded one
volume at a time, and written from volumes that are compressed in parallel across tasks.
"""

import gzip
import zlib
from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from math import isfinite, prod
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_groups, map_rows
from lumatile.operators.tiles import BOX_SCHEMA, get_plane_array
from lumatile.sources.files import (
    UnreadableFileError,
    create_file,
    open_file,
    write_files,
)

HEADER_SIZE, DATA_START = 348, 352
# The header fields in use, with their types and byte offsets.
HEADER_FIELDS = {
    "sizeof_hdr": ("<i4", 0),
    "dim": ("<8i2", 40),
    "datatype": ("<i2", 70),
    "bitpix": ("<i2", 72),
    "pixdim": ("<8f4", 76),
    "vox_offset": ("<f4", 108),
    "scl_slope": ("<f4", 112),
    "scl_inter": ("<f4", 116),
    "descrip": ("S80", 148),
    "sform_code": ("<i2", 254),
    "srow": ("<12f4", 280),
    "magic": ("S4", 344),
}
HEADER_DTYPE = np.dtype(HEADER_FIELDS)
# The supported datatype codes.
DATATYPES = {2: "uint8", 4: "int16", 16: "float32", 64: "float64"}
MAX_AXIS_SIZE = 32767
CHUNK_BYTES = 1 << 20

# An affine is a 3x4 voxel-to-world matrix, flattened in row-major order.
IDENTITY_AFFINE = [1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0]

Volume = namedtuple("Volume", "vol n_vols rank affine note extent origin shape data")


def filter_nifti_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_path").rlike(r"\.nii(\.gz)?\z"))


def read_nifti_headers(files: DataFrame) -> DataFrame:
    """Return the shape, datatype, affine and world geometry of each file with a valid header."""

    def read_metadata(file):
        try:
            with _open_image(file) as stream:
                header = _read_header(stream)
        except UnreadableFileError:
            return
        yield *_get_dimensions(header), int(header["datatype"]), _get_byte_order(
            header
        ) == ">", _get_affine(header)

    dims_schema = "nx int, ny int, nz int, n_vols int"
    output_schema = (
        f"{dims_schema}, datatype int, big_endian boolean, affine array<double>"
    )
    headers = map_rows(files, read_metadata, output_schema, ["file_path"])

    a = [[f"affine[{4 * row + col}]" for col in range(4)] for row in range(3)]
    determinant = " + ".join(
        f"{a[0][i]} * ({a[1][j]} * {a[2][k]} - {a[1][k]} * {a[2][j]})"
        for i, j, k in ((0, 1, 2), (1, 2, 0), (2, 0, 1))
    )
    geometry = {"voxel_mm3": f"abs({determinant})"} | {
        f"world_{axis}": f"({x} * (nx - 1) + {y} * (ny - 1) + {z} * (nz - 1)) / 2 + {translation}"
        for axis, (x, y, z, translation) in zip("xyz", a, strict=True)
    }
    has_full_affine = "size(array_compact(affine)) = 12"
    return headers.selectExpr(
        "*", *(f"if({has_full_affine}, {e}, NULL) AS {n}" for n, e in geometry.items())
    )


def read_nifti(files: DataFrame, keys: Sequence[str] = ("file_path",)) -> DataFrame:
    """Read each volume as a single tile. An unreadable file produces one row with a `reason`.

    Each file is fully validated before decoding, so a truncated file produces no volumes.
    """

    def decode_file(file):
        try:
            yield from ((None, *volume) for volume in decode_volumes(file))
        except UnreadableFileError as error:
            yield str(error), *[None] * len(Volume._fields)

    metadata_schema = "vol int, n_vols int, rank int, affine array<double>, note string"
    output_schema = f"reason string, {metadata_schema}, extent array<int>, {BOX_SCHEMA}, data array<double>"
    return map_rows(files, decode_file, output_schema, keys)


def decode_volumes(
    file: tuple, predicate: Callable[[int, int], bool] = lambda vol, offset: True
) -> Iterator[Volume]:
    """Yield a file's volumes, optionally filtered by index and byte offset. Runs in a kernel.

    A corrupt or truncated file raises UnreadableFileError before any volume is yielded.
    """
    header, dtype, data_offset = _validate_file(file)
    *extent, n_vols = _get_dimensions(header)
    slope = float(header["scl_slope"])
    intercept = float(header["scl_inter"])
    metadata = (
        n_vols,
        int(header["dim"][0]),
        _get_affine(header),
        header["descrip"].decode("latin-1"),
    )
    volume_bytes = prod(extent) * dtype.itemsize
    with _open_image(file) as stream:
        for vol in (
            vol
            for vol in range(n_vols)
            if predicate(vol, data_offset + vol * volume_bytes)
        ):
            stream.seek(data_offset + vol * volume_bytes)
            raw = np.frombuffer(stream.read(volume_bytes), dtype)
            with np.errstate(all="ignore"):
                values = raw.reshape(extent, order="F").astype(float, order="C")
                if isfinite(slope) and slope != 0:
                    values = values * slope + intercept
            values[np.isinf(values)] = np.nan
            yield Volume(vol, *metadata, extent, (0, 0, 0), extent, values)


def write_nifti(
    volumes: DataFrame,
    folder: str,
    keys: Sequence[str],
    file_path: Column,
    affine: Column,
    datatype: str = "float32",
    order: str | None = None,
    adding: bool = False,
) -> DataFrame:
    """Write one gzipped file per key from whole-volume tiles, and return the files.

    If `order` is set, the files are 4-D and every row must have `depth`, the number of volumes in
    its file. Each volume is compressed before the shuffle as a separate gzip member, so the task
    that writes a file only streams those members out in order. An optional `note` column, of at
    most 79 ASCII characters, is stored in the header. No dimension may exceed MAX_AXIS_SIZE; see
    `exceeds_size_limit`.

    Unless `adding` is True, the output replaces existing files in the folder; see
    `files.write_files`.
    """
    dtype = np.dtype(datatype).newbyteorder("<")

    def compress(volume):
        yield (
            gzip.compress(
                get_plane_array(volume).astype(dtype).tobytes("F"), 1, mtime=0
            ),
        )

    def write_image(root, members):
        first = next(members)
        dims = [*first.extent, first.depth] if order else first.extent
        header = _encode_header(
            dims, datatype, first.affine, getattr(first, "note", "")
        )
        with create_file(root, first.file_path) as stream:
            stream.write(gzip.compress(header, mtime=0))
            for volume in chain([first], members):
                stream.write(volume.member)
            size = stream.tell()
        yield (size,)

    sequence_cols = [order, "depth"] if order else []
    note_cols = [name for name in volumes.columns if name == "note"]
    passthrough_cols = [*keys, "file_path", "affine", *sequence_cols, *note_cols]
    with_metadata = volumes.withColumns({"file_path": file_path, "affine": affine})
    with_metadata = with_metadata.select(*passthrough_cols, *GEOMETRY_COLUMNS, "data")
    members = map_rows(
        with_metadata, compress, "member binary", [*passthrough_cols, "extent"]
    )

    def write_all(root: str) -> DataFrame:
        file_keys = [*keys, "file_path"]
        return map_groups(
            members,
            file_keys,
            partial(write_image, root),
            "n_bytes bigint",
            sequence_cols[:1],
        )

    return write_files(volumes.sparkSession, folder, write_all, adding)


def exceeds_size_limit(*dims: Column | str) -> Column:
    """Return whether any dimension exceeds the NIfTI-1 axis size limit."""
    return greatest(*dims) > MAX_AXIS_SIZE


@contextmanager
def _open_image(file: tuple) -> Iterator[BinaryIO]:
    try:
        with open_file(file) as stream:
            is_gzipped = file.file_path.endswith(".gz")
            yield gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise UnreadableFileError(f"the gzip stream is broken: {error}") from error


def _read_header(stream: BinaryIO) -> np.void:
    """Read only the header, so that corruption later in the file does not raise an error."""
    raw = b""
    while len(raw) < HEADER_SIZE:
        if not (chunk := stream.read1(HEADER_SIZE - len(raw))):
            raise UnreadableFileError("the header is cut short")
        raw += chunk
    for byte_order in "<>":
        header = np.frombuffer(raw, HEADER_DTYPE.newbyteorder(byte_order))[0]
        if header["sizeof_hdr"] == HEADER_SIZE and header["magic"] == b"n+1":
            if header["dim"][0] not in (3, 4) or min(_get_dimensions(header)) < 1:
                raise UnreadableFileError("the image is neither 3-D nor 4-D")
            return header
    raise UnreadableFileError("not a single-file NIfTI-1 image")


def _validate_file(file: tuple) -> tuple[np.void, np.dtype, int]:
    """Check that a file is complete and supported, and return its header, dtype and data offset."""
    with _open_image(file) as stream:
        header, size = _read_header(stream), file.n_bytes
        if isinstance(stream, gzip.GzipFile):
            size = HEADER_SIZE + sum(
                map(len, iter(lambda: stream.read(CHUNK_BYTES), b""))
            )
    if header["datatype"] not in DATATYPES:
        raise UnreadableFileError(f"datatype {header['datatype']} is not supported")
    dtype = np.dtype(DATATYPES[header["datatype"]]).newbyteorder(
        _get_byte_order(header)
    )
    data_offset = max(float(header["vox_offset"]), DATA_START)
    if not data_offset + prod(_get_dimensions(header)) * dtype.itemsize <= size:
        raise UnreadableFileError("the data is cut short")
    return header, dtype, int(data_offset)


def _get_dimensions(header: np.void) -> list[int]:
    rank, nx, ny, nz, n_vols = header["dim"][:5].tolist()
    return [nx, ny, nz, n_vols if rank == 4 else 1]


def _get_byte_order(header: np.void) -> str:
    return header.dtype["sizeof_hdr"].str[0]


def _get_affine(header: np.void) -> np.ndarray | None:
    rows = header["srow"].astype(float)
    return np.where(np.isfinite(rows), rows, np.nan) if header["sform_code"] else None


def _encode_header(
    dims: Sequence[int], datatype: str, affine: np.ndarray | None, note: str
) -> bytes:
    if max(dims) > MAX_AXIS_SIZE:
        raise ValueError(f"NIfTI-1 cannot hold an image of sizes {dims}")
    raw = bytearray(DATA_START)
    header = np.frombuffer(raw, HEADER_DTYPE, 1)[0]
    header["sizeof_hdr"], header["vox_offset"], header["magic"] = (
        HEADER_SIZE,
        DATA_START,
        b"n+1",
    )
    header["dim"] = [len(dims), *dims, *[1] * (7 - len(dims))]
    header["datatype"] = next(
        code for code, name in DATATYPES.items() if name == datatype
    )
    header["bitpix"] = 8 * np.dtype(datatype).itemsize
    header["pixdim"], header["descrip"] = 1, note.encode("ascii")
    if affine is not None:
        header["sform_code"], header["srow"] = 1, affine
        header["pixdim"][1:4] = np.linalg.norm(affine.reshape(3, 4)[:, :3], axis=0)
    return bytes(raw)
