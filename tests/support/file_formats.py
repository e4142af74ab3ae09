"""Reference FITS and NIfTI encoders and decoders, written directly from the specifications.

These are independent of lumatile, so they catch bugs that would cancel out in a round trip.
"""

import gzip
import re
import struct
import zlib
from math import isfinite, prod
from pathlib import Path

import numpy as np

FITS_TYPES = {-32: ">f4", 16: ">i2"}
NIFTI_TYPES = {2: "u1", 4: "i2", 8: "i4", 16: "f4", 64: "f8"}
AFFINE = [-1.25, 0.0, 0.5, 90.0, 0.0, 1.25, 0.0, -126.0, 0.25, 0.0, 2.0, -72.0]


def format_fits_card(keyword: str, value) -> str:
    return f"{keyword:8}= {value:>20}"


def encode_fits_hdu(cards: list[str], data: bytes = b"") -> bytes:
    header = "".join(card.ljust(80) for card in [*cards, "END"]).encode()
    return header + b" " * (-len(header) % 2880) + data + bytes(-len(data) % 2880)


def encode_fits_primary(*cards: str) -> bytes:
    return encode_fits_hdu(
        [
            format_fits_card("SIMPLE", "T"),
            format_fits_card("BITPIX", 8),
            format_fits_card("NAXIS", 0),
            *cards,
        ]
    )


def encode_fits_image(
    name: str, values: np.ndarray, *cards: str, bitpix: int = -32
) -> bytes:
    axis_cards = [
        format_fits_card(f"NAXIS{i + 1}", n)
        for i, n in enumerate(reversed(values.shape))
    ]
    leading_cards = [
        "XTENSION= 'IMAGE   '",
        format_fits_card("BITPIX", bitpix),
        format_fits_card("NAXIS", values.ndim),
        *axis_cards,
    ]
    trailing_cards = [
        format_fits_card("PCOUNT", 0),
        format_fits_card("GCOUNT", 1),
        f"EXTNAME = '{name:8}'",
        *cards,
    ]
    return encode_fits_hdu(
        leading_cards + trailing_cards, values.astype(FITS_TYPES[bitpix]).tobytes()
    )


def encode_fits_planes(exposure: dict) -> list[bytes]:
    """Encode an exposure's IMAGE, MASK and VARIANCE extensions."""
    image, mask, variance = (
        np.array(exposure[name], float).reshape(exposure["height"], exposure["width"])
        for name in ("image", "mask", "variance")
    )
    wcs_cards = [
        format_fits_card(k.upper(), f"{v:.13E}".replace("E", "D"))
        for k, v in exposure["wcs"].items()
    ]
    return [
        encode_fits_image("IMAGE", image, *wcs_cards),
        encode_fits_image(
            "MASK",
            np.nan_to_num(mask, nan=16) - 32768,
            format_fits_card("BZERO", 32768),
            bitpix=16,
        ),
        encode_fits_image("VARIANCE", variance),
    ]


def decode_fits(content: bytes | None) -> tuple[dict, dict] | None:
    """Return the primary header and each plane's (header, values), or None if unreadable."""
    hdus, offset = [], 0
    while content and content.startswith(b"SIMPLE") and offset < len(content):
        cards = [
            content[i : i + 80].decode("latin-1")
            for i in range(offset, len(content), 80)
        ]
        end = next((i for i, card in enumerate(cards) if card.rstrip() == "END"), None)
        if end is None:
            break
        header = {
            card[:8].strip(): _parse_card_value(card) for card in reversed(cards[:end])
        }
        shape = [header[f"NAXIS{i}"] for i in range(header["NAXIS"], 0, -1)]
        size = (
            abs(header["BITPIX"]) // 8 * (prod(shape) + header.get("PCOUNT", 0))
            if shape
            else 0
        )
        offset += -(-(end + 1) // 36) * 2880
        if offset + size <= len(content):
            hdus.append((header, shape, content[offset : offset + size]))
        offset += -(-size // 2880) * 2880

    planes = {}
    for name, bitpix in {"IMAGE": -32, "MASK": 16, "VARIANCE": -32}.items():
        matches = [
            hdu
            for hdu in hdus
            if (hdu[0].get("XTENSION"), hdu[0].get("EXTNAME")) == ("IMAGE", name)
        ]
        if (
            not matches
            or matches[0][0]["BITPIX"] != bitpix
            or len(matches[0][1]) != 2
            or not matches[0][2]
        ):
            return None
        header, shape, data = matches[0]
        raw_values = (
            np.frombuffer(data, FITS_TYPES[bitpix]).reshape(shape).astype(float)
        )
        planes[name] = header, raw_values * header.get("BSCALE", 1) + header.get(
            "BZERO", 0
        )
    return (
        (hdus[0][0], planes)
        if len({v.shape for _, v in planes.values()}) == 1
        else None
    )


def _parse_card_value(text: str):
    if quoted := re.match(r"\s*'(.*?)'(?!')", text[10:].replace("''", "\0")):
        return quoted[1].replace("\0", "'").rstrip()
    for numeric_type in (int, float):
        try:
            return numeric_type(text[10:].split("/")[0].replace("D", "E"))
        except ValueError:
            pass
    return None


def encode_nifti(
    values, datatype=16, byte_order="<", scaling=(0, 0), offset=352, affine=AFFINE
) -> bytes:
    header = bytearray(offset)
    struct.pack_into(byte_order + "i", header, 0, 348)
    struct.pack_into(
        byte_order + "8h",
        header,
        40,
        values.ndim,
        *values.shape,
        *[1] * (7 - values.ndim),
    )
    struct.pack_into(
        byte_order + "2h", header, 70, datatype, 8 * int(NIFTI_TYPES[datatype][1])
    )
    struct.pack_into(byte_order + "3f", header, 108, offset, *scaling)
    if affine is not None:
        struct.pack_into(byte_order + "h", header, 254, 1)
        struct.pack_into(byte_order + "12f", header, 280, *affine)
    header[344:348] = b"n+1\0"
    return bytes(header) + values.T.astype(byte_order + NIFTI_TYPES[datatype]).tobytes()


def decode_nifti(
    path: str, content: bytes | None
) -> tuple[dict | None, np.ndarray | None]:
    """Return the header and the values indexed by (x, y, z, vol); each is None if unreadable."""
    if content is None or not path.endswith((".nii", ".nii.gz")):
        return None, None
    is_intact = True
    if path.endswith(".gz"):
        try:
            content = gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            is_gzip, is_intact = content.startswith(b"\x1f\x8b\x08"), False
            content = (
                zlib.decompressobj(31).decompress(content, 348) if is_gzip else b""
            )
    byte_order = {struct.pack(o + "i", 348): o for o in "<>"}.get(content[:4])
    if byte_order is None or content[344:348] != b"n+1\0":
        return None, None
    rank, *sizes = struct.unpack_from(byte_order + "8h", content, 40)
    if rank not in (3, 4) or min(sizes[:rank]) < 1:
        return None, None

    shape = [*sizes[:rank], 1][:4]
    (datatype,), (sform,) = (
        struct.unpack_from(byte_order + "h", content, pos) for pos in (70, 254)
    )
    offset, slope, intercept = struct.unpack_from(byte_order + "3f", content, 108)
    affine = (
        list(struct.unpack_from(byte_order + "12f", content, 280)) if sform else None
    )
    header = {
        "rank": rank,
        "shape": shape,
        "datatype": datatype,
        "order": byte_order,
        "affine": affine,
    }
    if not is_intact or datatype not in (2, 4, 16, 64):
        return header, None
    dtype = np.dtype(byte_order + NIFTI_TYPES[datatype])
    if len(content) < offset + prod(shape) * dtype.itemsize:
        return header, None
    values = (
        np.frombuffer(content, dtype, prod(shape), int(offset)).reshape(shape[::-1]).T
    )
    values = values.astype(float)
    return header, values * slope + intercept if isfinite(slope) and slope else values


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def exposure_file(upload: dict) -> dict[str, bytes]:
    """Encode an uploaded exposure as a FITS file, keyed by its archive path."""
    primary = encode_fits_primary(
        format_fits_card("FLUXMAG0", upload["flux_mag0"]),
        format_fits_card("SEEING", upload["seeing"]),
    )
    path = (
        f"sky/{upload['visit']:07d}/instcal{upload['visit']:07d}.{upload['ccd']}.fits"
    )
    return {path: primary + b"".join(encode_fits_planes(upload))}
