"""Small versions of all raw tables, covering the edge cases their schemas allow.

All data is synthetic, including the deliberately corrupted text and files.
"""

import gzip
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from lumatile.sources.tables import table_path
from tests.support.file_formats import (
    AFFINE,
    format_fits_card,
    encode_fits_image,
    encode_fits_planes,
    encode_fits_primary,
    encode_fits_hdu,
    encode_nifti,
)
from tests.support.phantoms import (
    BVALS,
    BVECS,
    START_TIME,
    make_exposure_upload,
    make_raw_df,
    gradient_files,
    format_gradient_files,
    make_head_scan,
    make_star_field,
    make_volume_upload,
    make_warp_header,
    make_warp_rows,
    make_wcs,
)

HEAD_SHAPE = (14, 12, 10)
MAX_INT = 2**31 - 1
EDGE_CASE_FIELDS = [
    *["1", "-2.", "+.5e-3", " 7.25\t", "1E2\r", "-0", "1e-400", "007"],
    *["nan", "-NaN", "+inf", " INF "],
    *[
        "",
        " ",
        "word",
        "1e999",
        "Infinity",
        "0x1p3",
        "1f",
        "1d",
        "−1",
        "1 2",
        ".",
        "1e",
        "٣",
    ],
    *["1\n", "\f1", "1_0", "ınf"],
]


def write_edge_case_tables(spark: SparkSession, data_dir: Path) -> str:
    tables = {
        "dwi_volumes": _make_volumes(),
        "gradient_files": _make_gradients(),
        "tissue_labels": _make_labels(),
        "scan_files": _to_file_rows(_make_scan_files()),
        "series_lines": _make_series_lines(),
        "ccd_exposures": _make_exposures(),
        "rich_exposures": _make_banded_exposures(),
        "fits_files": _to_file_rows(_make_fits_files()),
        "warp_pixels": _make_warp_pixels(),
        "warp_headers": _make_warp_headers(),
        "stack_lines": _make_stack_lines(),
        "ccd_lines": _make_ccd_lines(),
        "plane_dumps": _make_plane_dumps(),
    }
    for name, rows in tables.items():
        np.random.default_rng(0).shuffle(rows)
        table = make_raw_df(spark, name, rows).toArrow()
        pq.write_table(
            table, table_path(data_dir, name), row_group_size=len(rows) // 3 + 1
        )
    return str(data_dir)


def _make_volumes() -> list[dict]:
    scans = {
        1: make_head_scan(HEAD_SHAPE),
        2: make_head_scan((51, 3, 2), noise=40),
        3: np.full((3, 4, 2, 9), 7.1),
        4: make_head_scan((9, 3, 3)),
        5: -np.arange(8.0).reshape(2, 2, 2, 1) / 16,
        -6: make_head_scan((4, 4, 4)),
        7: make_head_scan((11, 10, 2), seed=7),
    }
    scans[7][..., 3] = 0
    rows = [
        make_volume_upload(100 * abs(subject) + 10 + vol, subject, vol, scan[..., vol])
        for subject, scan in scans.items()
        for vol in range(scan.shape[-1])
    ]
    head, small = scans[1][..., 0], np.ones((2, 2, 2))
    return rows + [
        *rows[:2] * 3,
        make_volume_upload(101, 1, 0, head * 3),
        make_volume_upload(120, 1, 20, head / 3),
        make_volume_upload(121, 1, 21, small),
        make_volume_upload(122, 1, -1, small),
        make_volume_upload(123, 1, 22, head, voxels=None),
        make_volume_upload(124, 1, 23, head, voxels=[]),
        make_volume_upload(125, 1, 24, small, nx=MAX_INT, ny=MAX_INT, nz=MAX_INT),
        make_volume_upload(126, 1, 25, small, nx=-2, ny=-2),
        make_volume_upload(127, 1, 26, np.ones((1, 4, 4))),
        make_volume_upload(128, 1, MAX_INT, head * 1e30),
        make_volume_upload(230, 2, 0, small, voxels=[1.0] * 7 + [None]),
        make_volume_upload(801, 8, 0, small, voxels=[1.0] * 7 + [nan]),
        make_volume_upload(802, 8, 1, small, voxels=[-inf] + [1.0] * 7),
        make_volume_upload(803, 8, 2, small, voxels=[inf] + [1.0] * 7),
    ]


def _make_gradients() -> list[dict]:
    default_files = format_gradient_files()
    files_by_subject = {
        **dict.fromkeys([1, 2, 3, 7, 8], default_files),
        4: format_gradient_files(bvecs=BVECS * [1, 1, 0]),
        -6: format_gradient_files(bvals=np.maximum(BVALS, 11)),
        10: {"bvals": default_files["bvals"], "BVECS": default_files["bvecs"]},
        11: default_files | {"bvals": None},
        12: {"bvals": " \n", "bvecs": ""},
        13: default_files | {"bvals": "0 1000"},
        14: {"bvals": "nan", "bvecs": "1 0 0"},
        15: {"bvals": "\v-3.\f", "bvecs": "+.5e1\n\n0 1E-2"},
        16: {"bvals": "1\xa02", "bvecs": "1 0 0 1 0 0"},
        17: {"bvals": "1", "bvecs": "1 1e999 0"},
    }
    rows = [
        row
        for subject, files in files_by_subject.items()
        for row in gradient_files(subject, files)
    ]
    return rows + rows[:3]


def _make_labels() -> list[dict]:
    def make_label(x, y, z, tissue):
        return {
            "subject_id": 1,
            "x": x,
            "y": y,
            "z": z,
            "rater": "made-up",
            "tissue": tissue,
        }

    core_voxels = np.argwhere(
        make_head_scan(HEAD_SHAPE, noise=0)[..., 0] > 550
    ).tolist()
    rows = [
        make_label(x, y, z, " White" if x < HEAD_SHAPE[0] / 2 else "GRAY ")
        for x, y, z in core_voxels
    ]
    conflicting_rows = [
        make_label(*core_voxels[0], "csf"),
        make_label(*core_voxels[1], None),
        make_label(*core_voxels[2], "unsure"),
    ]
    return (
        rows
        + rows[:5]
        + conflicting_rows
        + [make_label(0, 0, 1, "csf"), make_label(MAX_INT, MAX_INT, 0, "gray")]
    )


def _to_file_rows(files: dict) -> list[dict]:
    return [
        {"file_path": p, "file_bytes": data, "modified_at": START_TIME}
        for p, data in files.items()
    ]


def _make_scan_files() -> dict:
    scan = make_head_scan((12, 11, 3))
    non_finite_scan = make_head_scan((50, 2, 3))
    small = make_head_scan((3, 2, 2))
    non_finite_scan[1, 1, 1, 0], non_finite_scan[0, 0, 0, 0] = nan, inf
    compressed = gzip.compress(encode_nifti(scan))
    scans = {
        0: gzip.compress(
            encode_nifti(np.round(scan * 4), 4, ">", (0.25, 3), offset=1024)
        ),
        1: gzip.compress(
            encode_nifti(non_finite_scan, 64, scaling=(nan, 5), affine=None)
        ),
        2: compressed[: len(compressed) // 2],
        3: compressed[:-8] + bytes(8),
        4: None,
        5: b"",
        6: encode_nifti(small),
        7: gzip.compress(encode_nifti(small[..., 0])),
        8: gzip.compress(encode_nifti(small[:1])),
        9: gzip.compress(encode_nifti(small[..., :8])),
        10: gzip.compress(encode_nifti(small)[:-1]),
        11: gzip.compress(encode_nifti(np.where(BVALS <= 10, nan, small))),
        12: gzip.compress(encode_nifti(np.where(BVALS == 1000, nan, small))),
    }
    files = {
        f"dmri/{subject}/data.nii.gz": content for subject, content in scans.items()
    }
    for subject in [*scans, 13, "014"]:
        for name, text in format_gradient_files().items():
            files[f"dmri/{subject}/{name}"] = text.encode()
    return files | {
        "dmri/014/data.nii.gz": gzip.compress(encode_nifti(small)),
        "dmri/15/data.nii.gz": gzip.compress(encode_nifti(small)),
        "dmri/15/bvals": b"\xff\xfe",
        "dmri/15/bvecs": None,
        "dmri/0/localizer.nii": encode_nifti(
            small[..., 0] % 256, 2, affine=[nan, *AFFINE[1:]]
        ),
        "dmri/0/old/data.nii.gz": gzip.compress(encode_nifti(small, 8)),
        "dmri/0/flat.nii": encode_nifti(small[..., 0, 0]),
        "dmri/0/header.nii": encode_nifti(small)[:348],
        "dmri/0/stub.nii": encode_nifti(small)[:347],
        "dmri/0/UPPER.NII": encode_nifti(small),
        "dmri/0/notes 1.txt": b"made up",
    }


def _make_series_lines() -> list[dict]:
    full_line = ",".join((EDGE_CASE_FIELDS * 288)[:288])
    lines = [
        full_line,
        None,
        "",
        full_line + ",",
        full_line[2:],
        "," * 287,
        ",".join(["1.5000e+02"] * 288),
    ]
    rows = [
        {"subject_id": s, "line_no": i, "line": t}
        for s in (1, 2)
        for i, t in enumerate(lines)
    ]
    return rows + rows[:2]


def _make_exposures() -> list[dict]:
    star_params = [(8.2, 9.1, 900), (19.6, 19.5, 1500), (23.1, 21.7, 600)]
    stars = make_star_field((37, 33), star_params)
    wide_stars = make_star_field((37, 33), star_params, sigma=1.5)
    size, tiny = stars.size, np.zeros((3, 4))
    mask_bits = [0, 1, 2, 4, 8, 16, 1 << 20]
    flags = np.random.default_rng(1).choice(mask_bits, size, p=[0.94] + [0.01] * 6)
    masked_bin = np.pad(np.ones((16, 16), int), [(0, 21), (0, 17)]).ravel()
    centre_wcs = make_wcs(49000.3, 49000.6)
    edge_case_pixels = [
        0.0625,
        -0.1875,
        -0.0001,
        3.4e38,
        1e-30,
        -1.5e20,
        nan,
        inf,
        -inf,
        None,
        2.5,
        -0.0,
    ]
    variants = [
        (1, 1, stars, {}),
        (1, 1, stars, {"mask": [None, *flags[1:].tolist()]}),
        (
            1,
            2,
            wide_stars,
            {"wcs": make_wcs(49027.4, 49002.2), "flux_mag0": 3e10, "seeing": 1.5},
        ),
        (
            2,
            1,
            stars,
            {"wcs": make_wcs(49001.7, 48998.1, 4), "mask": masked_bin.tolist()},
        ),
        (
            2,
            7,
            stars,
            {"wcs": make_wcs(49140.2, 49131.9, 31), "band": " G ", "seeing": -1.0},
        ),
        (
            3,
            61,
            wide_stars,
            {"wcs": make_wcs(49030.5, 49001.2, mirrored=True), "seeing": 1.4999},
        ),
        (4, 1, stars, {"wcs": make_wcs(-7.3, -6.4), "pointing": None, "seeing": None}),
        (
            5,
            1,
            stars,
            {"wcs": make_wcs(97979.2, 97980.3), "pointing": "Deep", "band": None},
        ),
        (
            6,
            1,
            tiny,
            {
                "wcs": centre_wcs | {"crval1": 0.0001},
                "image": edge_case_pixels,
                "mask": [-1] * 12,
            },
        ),
        (
            7,
            1,
            tiny,
            {"wcs": centre_wcs | {"crval2": 89.0}, "observed_at": None, "seeing": nan},
        ),
        (8, 1, tiny[:1, :1], {"pointing": "it's " * 20 + "é"}),
        (-9, 0, tiny, {"variance": [0.0, -1.0, nan, inf, None] + [1.0] * 7}),
        (123456789, 1, tiny, {"image": [5.0] * 12}),
        (10, 1, tiny, {"image": [nan] * 12}),
        (11, 1, tiny, {}),
        (11, 1, tiny, {"image": None}),
        (11, 2, tiny, {"mask": [0] * 11}),
        (11, 3, tiny, {"width": -4, "height": -3}),
        (11, 4, tiny, {"width": MAX_INT, "height": MAX_INT}),
        (11, 5, tiny, {"width": 0, "image": [], "variance": [], "mask": []}),
        (12, 1, tiny, {"wcs": None}),
        (12, 2, tiny, {"wcs": centre_wcs | {"crpix1": None}}),
        (12, 3, tiny, {"wcs": centre_wcs | {"crval2": inf}}),
        (12, 4, tiny, {"wcs": centre_wcs | {"cd1_1": 0.0}}),
        *[
            (13, i, tiny, {"flux_mag0": zero_point})
            for i, zero_point in enumerate([None, 0.0, nan, inf, -1.0])
        ],
        *[(visit, 1, tiny, {}) for visit in (14, 15, 16)],
    ]
    rows = [
        make_exposure_upload(i, *args, **overrides)
        for i, (*args, overrides) in enumerate(variants)
    ]
    return rows + rows[:3] * 2


def _make_banded_exposures() -> list[dict]:
    bands = ["r", "g", " G", "g ", "../É" * 40, "r", "  ", "\tg", None]
    return [
        row | {"band": bands[row["upload_id"] % len(bands)]}
        for row in _make_exposures()
    ] + [make_exposure_upload(99, 1, 5, np.zeros((9, 9)), band="R")]


def _make_fits_files() -> dict:
    uploads = _make_exposures()
    history = [f"HISTORY made-up step {i}" for i in range(80)]
    primary = encode_fits_primary(
        "OBJECT  = 'it''s a/b  ' / the field",
        *history,
        "FILTER  = ' g'",
        format_fits_card("FLUXMAG0", "5.5D10 / counts"),
        format_fits_card("FLUXMAG0", 1),
        format_fits_card("SEEING", 1.2),
    )
    image, mask, variance = encode_fits_planes(uploads[8])
    valid_file = primary + image + mask + variance
    ones = np.ones((3, 4))
    size_cards = [
        format_fits_card("BITPIX", 8),
        format_fits_card("NAXIS", 2),
        format_fits_card("NAXIS1", 9),
        format_fits_card("NAXIS2", 300),
    ]
    table_cards = [
        "XTENSION= 'BINTABLE'",
        *size_cards,
        format_fits_card("PCOUNT", 500),
        "EXTNAME = 'IMAGE'",
    ]
    contents = [
        *(
            primary + b"".join(encode_fits_planes(upload)[::-1])
            for upload in uploads[1:8]
        ),
        valid_file,
        valid_file[: -2880 + 48],
        valid_file[: -2880 + 47],
        valid_file + encode_fits_image("IMAGE", ones)[:100],
        primary
        + encode_fits_image(
            "IMAGE", ones, format_fits_card("BSCALE", 0.1), format_fits_card("BZERO", 2)
        )
        + valid_file[8640:],
        primary + encode_fits_hdu(table_cards, bytes(3200)) + image + mask + variance,
        encode_fits_primary(format_fits_card("OBJECT", 7), "FLUXMAG0= '6e10'")
        + b"".join(encode_fits_planes(uploads[0])),
        primary + image + mask,
        primary + image + mask + encode_fits_image("VARIANCE", ones.T),
        primary + image + encode_fits_image("MASK", ones) + variance,
        primary + encode_fits_image("IMAGE", ones[None]) + mask + variance,
        *[primary[:3000], b"made-up junk" * 500, b"", None],
    ]
    path_template = "sky/{0:07d}/instcal{0:07d}.{1}.fits"
    paths = [path_template.format(1 + i // 3, 1 + i) for i in range(len(contents))]
    edge_case_paths = [
        "sky/12345678/instcal12345678.60.fits",
        "sky/012345678/instcal012345678.1.fits",
        "sky/0000001/instcal0000002.1.fits",
        "sky/0000001/instcal0000001.01.fits",
        "sky/0000001/instcal0000001.61.fits",
        "sky/0000001/instcal0000001.9.fits.tmp",
        "sky/0000001/instcal0000001.9.fits\n",
        "sky/1/instcal1.1.fits",
    ]
    return dict(zip(paths, contents, strict=True)) | dict.fromkeys(
        edge_case_paths, valid_file
    )


def _make_warp_pixels() -> list[dict]:
    rng, rows = np.random.default_rng(2), []
    deep_stack = rng.normal(0, 1, (60, 3, 4))
    deep_stack[:4, 1, 1] = [1e7, 1e5, 1e3, 30]
    deep_stack[:2, 1, 2] = [-1e4, 1e4]
    deep_stack[:, 2, 1], deep_stack[:, 2, 2] = 0.1, [50] + [0.3] * 59
    for visit, values in enumerate(deep_stack):
        flags = rng.choice(
            [0, 1, 2, 4, 18], values.shape, p=[0.8, 0.04, 0.08, 0.04, 0.04]
        )
        rows += make_warp_rows(
            visit, 5, 5, values, rng.uniform(1, 2, values.shape), flags
        )

    # Blended sources spanning four patches, and a ring spanning four detection tiles.
    y, x = np.indices((42, 42))
    ring = 40 * np.exp(-((np.hypot(x - 15, y - 15) - 13) ** 2))
    sky = ring + make_star_field(
        (42, 42), [(20.4, 20.7, 200), (15.5, 16.5, 150), (37, 36, 90)]
    )
    for visit, (i, j) in (
        (visit, patch) for visit in (1, 40) for patch in np.ndindex(2, 2)
    ):
        values = sky[20 * j : 20 * j + 22, 20 * i : 20 * i + 22] + rng.normal(
            0, 1, (22, 22)
        )
        bad_pixel_mask = rng.random((22, 22)) < 0.1
        rows += make_warp_rows(
            visit, 12 + i, 12 + j, values, 1 + np.abs(values) / 20, bad_pixel_mask
        )

    flat = np.full((7, 8), 30.0)
    for visit, px, py in [
        (2, 0, 0),
        (50, 4899, 4899),
        (2, -1, 3),
        (2, 4900, 3),
        (2, MAX_INT, 0),
    ]:
        rows += make_warp_rows(visit, px, py, flat + rng.normal(0, 1, flat.shape), 0.1)
    for visit in range(3, 9):
        rows += make_warp_rows(
            visit, 30, visit // 2, flat[:2, :2] + visit, mask=16 * (visit == 8)
        )
    edge_cases = [{"v": v} for v in (None, nan, inf, -inf)] + [
        {"mask": None},
        {"y": -3},
        {"y": MAX_INT},
    ]
    edge_cases += [{"variance": variance} for variance in (None, nan, inf, 0.0, -1.0)]
    base_rows = make_warp_rows(70, 5, 5, np.ones((2, len(edge_cases))))[
        len(edge_cases) :
    ]
    no_data_rows = make_warp_rows(-1, 40, 40, np.full((1, 1), nan))
    return (
        rows
        + no_data_rows
        + [
            row | overrides
            for row, overrides in zip(base_rows, edge_cases, strict=True)
        ]
    )


def _make_warp_headers() -> list[dict]:
    overrides_by_visit = {
        4: {"flux_mag0": None},
        5: {"flux_mag0": 0.0},
        6: {"flux_mag0": nan},
        7: {"seeing": -1.0, "observed_at": None},
        9: {"seeing": None},
        40: {"flux_mag0": 4.5e10},
    }
    warp_keys = sorted(
        {(row["visit"], row["px"], row["py"]) for row in _make_warp_pixels()}
        | {(1, 77, 77)}
    )
    rows = [
        make_warp_header(*key, **overrides_by_visit.get(key[0], {}))
        for key in warp_keys
        if key[0] != 3
    ]
    return rows + rows[:9]


def _make_dump_lines(files: list[list]) -> list[dict]:
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, 9)
        for line_no, line in enumerate(lines)
    ]
    return rows + rows[:4]


def _make_stack_lines() -> list[dict]:
    series = {
        1: [1e6, 1e3, 50, *np.random.default_rng(3).normal(0, 1, 37).tolist()],
        2: [0.1] * 40,
        3: [4.0],
        4: [1e3] + [0.7] * 25,
        5: [1e3] + [0.7] * 26,
        6: EDGE_CASE_FIELDS,
        999999999999999999: [1, 2],
    }
    initial_lines = [
        f"{x},1,{t},{v}"
        for x, values in series.items()
        for t, v in enumerate(values, 1)
    ]
    invalid_lines = [
        None,
        "",
        "x,y,t,v",
        "1,1,1",
        "1,1,1,1,",
        "0,1,1,5",
        "1,-1,1,5",
        "1.0,1,1,5",
        "9",
    ]
    corrections = [
        "1,1,9,nan",
        " 01 ,1,\t10,2.5\r",
        "1,1,10,3.5",
        "9" * 19 + ",1,1,1",
        "+1,1,1,1",
    ]
    return _make_dump_lines([initial_lines + invalid_lines, corrections])


def _make_ccd_lines() -> list[dict]:
    initial_lines = [
        f"0000007,60,{x},4093,{text}" for x, text in enumerate(EDGE_CASE_FIELDS)
    ]
    invalid_lines = [
        None,
        "",
        "7,61,0,0,1",
        "7,0,0,0,1",
        "7,1,2046,0,1",
        "7,1,0,4094,1",
        "7,1,0,0",
    ]
    return _make_dump_lines(
        [
            initial_lines + invalid_lines,
            ["7,60,0,4093,9", "0,1,2045,0,1", f"7,{'9' * 18},0,0,1"],
        ]
    )


def _make_plane_dumps() -> list[dict]:
    floats = np.array([1.5, nan, inf, -2, 0, 3], "<f4").tobytes()
    flags = b"0\r\n4\n2.5\n-1\n65536\n 65518 \n"
    text = b"1\n2\n\n\xe2\x82\n1e-3\n.1"
    dumps = [
        (1, "image", 3, 2, "f32le", floats[::-1]),
        (1, "image", 3, 2, "f32le", floats),
        (1, "variance", 3, 2, "text", text),
        (1, "mask", 3, 2, "text", flags),
        (1, "Mask", 2, 3, "f32le", floats),
        (2, "image", 3, 2, "f32le", floats),
        (2, "variance", 2, 3, "f32le", floats),
        (2, "mask", 3, 2, "f32le", floats),
        (3, "image", 3, 2, "f32le", floats),
        (3, "image", 3, 2, "f32le", floats + b"\0"),
        (3, "variance", 3, 2, "text", text + b"\n\n"),
        (3, "mask", 7, 1, "text", text + b"\n\n"),
        (4, "image", 1, 1, "text", b""),
        (4, "variance", 1, 1, "text", b"\n"),
        (4, "mask", 1, 1, "f32le", bytes(4)),
        (5, "image", 3, 2, None, floats),
        (5, "variance", 3, 2, "F32LE", floats),
        (5, "mask", 3, 2, "text", None),
        (6, "image", -3, -2, "f32le", floats),
        (6, "variance", 0, 0, "f32le", b""),
        (6, "mask", MAX_INT, MAX_INT, "text", text),
    ]
    columns = [
        "dump_id",
        "visit",
        "ccd",
        "plane",
        "width",
        "height",
        "codec",
        "payload",
    ]
    return [
        dict(zip(columns, (i, 1, *dump), strict=True)) for i, dump in enumerate(dumps)
    ]
