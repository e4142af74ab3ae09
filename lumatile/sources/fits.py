"""Read and write exposures as FITS with IMAGE, MASK and VARIANCE extensions (Pence et al. 2010).

Files are decoded and written on the executors, one at a time. A corrupt file produces a row with
a `reason` instead of failing the job.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from math import isfinite, prod
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, translate

from lumatile.functions.paths import extract_ccd, exposure_path, extract_visit
from lumatile.model import EXPOSURE, WCS_FIELDS
from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_groups, map_rows
from lumatile.operators.sky.exposures import (
    PLANE_SCHEMA,
    PixelSource,
    Planes,
    exposures_to_tiles,
)
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    SQUARE_SIDE,
    iter_tile_boxes,
    merge_tile_rows,
)
from lumatile.sources.files import (
    UnreadableFileError,
    create_file,
    open_file,
    write_files,
)
from lumatile.sources.tables import WCS_TYPE

BLOCK, CARD = 2880, 80
# The BITPIX of each plane's extension, and the corresponding NumPy dtypes.
PLANE_BITPIX = {"IMAGE": -32, "MASK": 16, "VARIANCE": -32}
BITPIX_DTYPES = {-32: ">f4", 16: ">i2"}
# FITS has no unsigned integers, so masks are stored offset by this BZERO.
MASK_BZERO = 32768

# Maximum length of a string value in one header card, in printable ASCII characters.
MAX_CARD_STRING_LENGTH = 68
# These keywords mark a header whose strings are percent-encoded and may span CONTINUE cards.
LONG_STRING_KEYWORDS = {"LONGSTRN": "OGIP 1.0", "STRCODEC": "percent"}

STRING_PATTERN = re.compile(r" *'((?:[^']|'')*+)'")
INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
REAL_PATTERN = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:E[+-]?[0-9]+)?")

METADATA_TYPES = {
    "pointing": "string",
    "band": "string",
    "flux_mag0": "double",
    "seeing": "double",
    "width": "int",
    "height": "int",
    "wcs": WCS_TYPE,
    "keywords": "map<string, string>",
}


def filter_exposure_files(files: DataFrame) -> DataFrame:
    """Keep the files with a valid exposure path, adding `visit` and `ccd` columns."""
    with_keys = files.withColumns(
        {"visit": extract_visit("file_path"), "ccd": extract_ccd("file_path")}
    )
    return with_keys.where("visit IS NOT NULL")


def read_fits_headers(files: DataFrame) -> DataFrame:
    """Add each file's metadata, or the `reason` it is unreadable, without reading pixel data.

    `keywords` holds every header keyword; extension keywords are prefixed, as in `IMAGE.CTYPE1`.
    The readable rows can be used as exposures with FITS_PIXELS as their pixel source.
    """

    def read_metadata(file):
        try:
            with open_file(file) as stream:
                yield None, *_metadata(*_find_planes(stream, file.n_bytes))
        except UnreadableFileError as error:
            yield str(error), *[None] * len(METADATA_TYPES)

    metadata_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in METADATA_TYPES.items()
    )
    return map_rows(
        files, read_metadata, f"reason string, {metadata_schema}", files.columns
    )


def _read_planes(file: tuple) -> Planes:
    with open_file(file) as stream:
        _, extensions = _find_planes(stream, file.n_bytes)
        return Planes(
            *(_read_plane(stream, *extensions[name.upper()]) for name in Planes._fields)
        )


FITS_PIXELS = PixelSource(("file_path", "n_bytes", "file_bytes", "root"), _read_planes)


def decode_strips(
    file: tuple, n_rows: int, predicate: Callable[[dict, range], bool]
) -> Iterator[tuple[dict, range, Planes]]:
    """Yield (metadata, rows, planes) for each row strip matching `predicate`. Runs in a kernel."""
    with open_file(file) as stream:
        primary, extensions = _find_planes(stream, file.n_bytes)
        metadata = dict(
            zip(METADATA_TYPES, _metadata(primary, extensions), strict=True)
        )
        all_rows = range(metadata["height"])
        for rows in (all_rows[top : top + n_rows] for top in all_rows[::n_rows]):
            if predicate(metadata, rows):
                planes = (
                    _read_plane(stream, *extensions[n.upper()], rows)
                    for n in Planes._fields
                )
                yield metadata, rows, Planes(*planes)


def read_fits(files: DataFrame, side: int = SQUARE_SIDE) -> DataFrame:
    """Read files as tiles with metadata. An unreadable file produces one row with a `reason`."""

    def decode_tiles(file):
        if file.reason is not None:
            yield [None] * 6
            return
        planes = _read_planes(file)
        for box in iter_tile_boxes(planes.image.shape, side):
            yield planes.image.shape, *box, *planes.box(*box)

    headers = read_fits_headers(files).drop("keywords")
    passthrough_cols = [
        name
        for name in headers.columns
        if name not in ("n_bytes", "file_bytes", "root")
    ]
    return map_rows(
        headers,
        decode_tiles,
        f"extent array<int>, {BOX_SCHEMA}, {PLANE_SCHEMA}",
        passthrough_cols,
    )


def write_fits(
    images: DataFrame,
    folder: str,
    keys: Sequence[str],
    file_path: Column,
    keywords: Mapping[str, Column],
    projection: str = "TAN",
) -> DataFrame:
    """Write one file per key from whole exposures or tiles with a wcs, and return the files.

    `keywords` populate the primary header. Missing values are written as NaN, missing variances as
    infinity and missing masks as NO_DATA. The output replaces existing files in the folder; see
    `files.write_files`.
    """
    axis_types = {"CTYPE1": f"RA---{projection}", "CTYPE2": f"DEC--{projection}"}

    def write_image(root, row):
        wcs = axis_types | {name.upper(): value for name, value in row.wcs.items()}
        planes = {
            "IMAGE": (np.where(np.isfinite(row.image), row.image, np.nan), wcs),
            "MASK": (
                (row.mask & 0xFFFF) - MASK_BZERO,
                {"BSCALE": 1, "BZERO": MASK_BZERO},
            ),
            "VARIANCE": (np.where(np.isfinite(row.variance), row.variance, np.inf), {}),
        }
        height, width = row.extent
        layout = {
            "NAXIS": 2,
            "NAXIS1": width,
            "NAXIS2": height,
            "PCOUNT": 0,
            "GCOUNT": 1,
        }
        with create_file(root, row.file_path) as stream:
            base_header = {"SIMPLE": True, "BITPIX": 8, "NAXIS": 0, "EXTEND": True}
            stream.write(_format_header(base_header | row.keywords))
            for name, (values, extra) in planes.items():
                base_header = {"XTENSION": "IMAGE", "BITPIX": PLANE_BITPIX[name]}
                stream.write(
                    _format_header(base_header | layout | {"EXTNAME": name} | extra)
                )
                stream.write(values.astype(BITPIX_DTYPES[PLANE_BITPIX[name]]).tobytes())
                stream.write(bytes(-stream.tell() % BLOCK))
            size = stream.tell()
        yield (size,)

    file_keys = [*keys, "file_path"]
    tiles_df = exposures_to_tiles(images).select(
        *keys,
        file_path.alias("file_path"),
        struct(*(value.alias(name) for name, value in keywords.items())).alias(
            "keywords"
        ),
        "wcs",
        *GEOMETRY_COLUMNS,
        *Planes._fields,
    )

    def write_all(root: str) -> DataFrame:
        def write_tiles(tiles):
            return write_image(root, merge_tile_rows(tiles, Planes._fields))

        if "origin" in images.columns:
            return map_groups(tiles_df, file_keys, write_tiles, "n_bytes bigint")
        return map_rows(
            tiles_df, lambda row: write_image(root, row), "n_bytes bigint", file_keys
        )

    return write_files(images.sparkSession, folder, write_all)


def write_exposures(
    exposures: DataFrame, folder: str, **extra_keywords: Column
) -> DataFrame:
    """Write exposures to their archive paths and return the files."""
    keywords = {
        "OBJECT": col("pointing"),
        "FILTER": col("band"),
        "DATE-OBS": translate(col("observed_at").cast("string"), " ", "T"),
        "FLUXMAG0": col("flux_mag0"),
        "SEEING": col("seeing"),
    }
    path = exposure_path("visit", "ccd")
    return write_fits(exposures, folder, EXPOSURE, path, keywords | extra_keywords)


def _find_planes(stream: BinaryIO, file_size: int) -> tuple[dict, dict]:
    """Return the primary header, and the header and data offset of each plane."""
    if stream.read(10) != b"SIMPLE  = ":
        raise UnreadableFileError("not a FITS file")
    stream.seek(0)
    primary = header = _read_header(stream)
    if primary["SIMPLE"] is not True:
        raise UnreadableFileError("not a standard FITS file")
    planes = {}
    while True:
        start, size = stream.tell(), _data_size(header)
        if start + size > file_size:
            raise UnreadableFileError("the data is cut short")
        if header.get("XTENSION") == "IMAGE" and header.get("EXTNAME") in PLANE_BITPIX:
            planes.setdefault(header["EXTNAME"], (header, start))
        if len(planes) == len(PLANE_BITPIX):
            break
        next_offset = start + size + -size % BLOCK
        if next_offset >= file_size:
            raise UnreadableFileError(
                f"no {' or '.join(sorted(PLANE_BITPIX.keys() - planes))} extension"
            )
        stream.seek(next_offset)
        header = _read_header(stream)

    for name, (header, _) in planes.items():
        if (
            header["NAXIS"] != 2
            or header["BITPIX"] != PLANE_BITPIX[name]
            or 0 in _get_axis_lengths(header)
        ):
            raise UnreadableFileError(
                f"{name} is not a 2-D image with BITPIX {PLANE_BITPIX[name]}"
            )
    if len({_get_axis_lengths(header) for header, _ in planes.values()}) > 1:
        raise UnreadableFileError("the planes differ in size")
    return primary, planes


def _get_axis_lengths(header: dict) -> tuple:
    return tuple(header.get(f"NAXIS{axis + 1}") for axis in range(header["NAXIS"]))


def _data_size(header: dict) -> int:
    rank = header.get("NAXIS")
    bitpix = header.get("BITPIX")
    if type(rank) is not int or type(bitpix) is not int or not 0 <= rank <= 999:
        raise UnreadableFileError("a header lacks BITPIX or NAXIS")
    n_groups = header.get("GCOUNT", 1)
    heap_size = header.get("PCOUNT", 0)
    axes = _get_axis_lengths(header)
    if any(
        type(count) is not int or count < 0 for count in (n_groups, heap_size, *axes)
    ):
        raise UnreadableFileError("a header does not state the size of its data")
    return abs(bitpix) // 8 * max(n_groups, 1) * (heap_size + prod(axes)) if rank else 0


def _read_header(stream: BinaryIO) -> dict:
    """Parse keywords up to END, keeping the first of any duplicates and joining commentary."""
    header, commentary, last_keyword = {}, {}, None
    while len(block := stream.read(BLOCK).decode("latin-1")) == BLOCK:
        for offset in range(0, BLOCK, CARD):
            keyword = block[offset : offset + 8].rstrip(" ")
            rest = block[offset + 8 : offset + CARD]
            is_encoded = header.get("STRCODEC") == LONG_STRING_KEYWORDS["STRCODEC"]
            if keyword == "END":
                header |= {
                    k: unquote(v)
                    for k, v in header.items()
                    if is_encoded and type(v) is str
                }
                return header | {
                    name: "\n".join(lines) for name, lines in commentary.items()
                }
            if keyword in ("HISTORY", "COMMENT"):
                commentary.setdefault(keyword, []).append(rest.strip())
            elif rest.startswith("= ") and keyword not in header:
                header[last_keyword := keyword] = _parse_value(rest[2:])
            elif (
                keyword == "CONTINUE"
                and is_encoded
                and _get_string(header, last_keyword)
            ):
                header[last_keyword] = header[last_keyword].removesuffix("&") + str(
                    _parse_value(rest)
                )
    raise UnreadableFileError("a header is cut short")


def _parse_value(text: str) -> str | bool | int | float | None:
    if quoted := STRING_PATTERN.match(text):
        return quoted[1].replace("''", "'").rstrip(" ")
    token = text.partition("/")[0].strip(" ")
    if INTEGER_PATTERN.fullmatch(token):
        return int(token)
    float_token = token.upper().replace("D", "E")
    if REAL_PATTERN.fullmatch(float_token) and isfinite(float(float_token)):
        return float(float_token)
    return {"T": True, "F": False}.get(token)


def _get_number(
    header: dict, keyword: str, default: float | None = None
) -> float | None:
    return (
        float(header[keyword]) if type(header.get(keyword)) in (int, float) else default
    )


def _get_string(header: dict, keyword: str) -> str | None:
    return header[keyword] if type(header.get(keyword)) is str else None


def _metadata(primary: dict, planes: dict) -> tuple:
    image_header = planes["IMAGE"][0]
    headers = {"": primary} | {
        f"{name}.": header for name, (header, _) in planes.items()
    }
    keywords = {
        prefix + keyword: None if value is None else str(value)
        for prefix, header in headers.items()
        for keyword, value in header.items()
    }
    return (
        _get_string(primary, "OBJECT"),
        _get_string(primary, "FILTER"),
        _get_number(primary, "FLUXMAG0"),
        _get_number(primary, "SEEING"),
        *_get_axis_lengths(image_header),
        {name: _get_number(image_header, name.upper()) for name in WCS_FIELDS},
        keywords,
    )


def _read_plane(
    stream: BinaryIO, header: dict, start: int, rows: range | None = None
) -> np.ndarray:
    dtype, (width, height) = np.dtype(
        BITPIX_DTYPES[header["BITPIX"]]
    ), _get_axis_lengths(header)
    rows = rows or range(height)
    row_bytes = width * dtype.itemsize
    stream.seek(start + rows.start * row_bytes)
    raw = np.frombuffer(stream.read(len(rows) * row_bytes), dtype).reshape(
        len(rows), width
    )
    with np.errstate(all="ignore"):
        values = raw.astype(float) * _get_number(header, "BSCALE", 1) + _get_number(
            header, "BZERO", 0
        )
        if dtype.kind == "i":
            return values.astype(np.int32)
    values[np.isinf(values)] = np.nan
    return values


def _format_header(keywords: dict) -> bytes:
    """Serialize a header, percent-encoding all strings if any cannot fit in a card unchanged."""
    strings = [
        value.replace("'", "''")
        for value in keywords.values()
        if isinstance(value, str)
    ]
    all_fit = all(
        re.fullmatch(rf"[ -~]{{0,{MAX_CARD_STRING_LENGTH}}}(?<! )", text)
        for text in strings
    )
    cards, encoded_cards = [], []
    for keyword, value in (
        keywords if all_fit else keywords | LONG_STRING_KEYWORDS
    ).items():
        if not all_fit and keyword in keywords and isinstance(value, str):
            *parts, last = re.findall(
                f".{{1,{MAX_CARD_STRING_LENGTH - 1}}}", quote(value, ":")
            ) or [""]
            prefixes = [f"{keyword:8}= ", *["CONTINUE  "] * len(parts)]
            encoded_cards += map(
                "{}'{}'".format, prefixes, [*(f"{part}&" for part in parts), last]
            )
        elif value is not None and (isinstance(value, str) or isfinite(value)):
            cards.append(f"{keyword:8}= {_format_value(value)}")
    text = "".join(card.ljust(CARD) for card in [*cards, *encoded_cards, "END"])
    return (text + " " * (-len(text) % BLOCK)).encode("ascii")


def _format_value(value: str | bool | int | float) -> str:
    if isinstance(value, str):
        return "'{:8}'".format(value.replace("'", "''"))
    return ("FT"[value] if isinstance(value, bool) else repr(value).upper()).rjust(20)
