"""Stamps buffered for an output batch do not keep their source exposures in memory."""

import tracemalloc
from types import SimpleNamespace

import numpy as np

from lumatile.operators.sky import empirical_psf
from tests.support.phantoms import make_raw_df


def test_sparse_field_stamps_have_bounded_memory_usage(spark, monkeypatch):
    row_funcs = []
    monkeypatch.setattr(
        empirical_psf, "map_rows", lambda df, func, *_: row_funcs.append(func) or df
    )
    empirical_psf.extract_source_stamps(make_raw_df(spark, "rich_exposures", []))
    y, x = np.indices((256, 256)) - 100
    star = 100 + 50 * np.exp(-(x**2 + y**2) / 4)
    exposure = SimpleNamespace(
        width=256, height=256, image=star, variance=star / 100, mask=0 * x
    )
    assert [row[0] for row in row_funcs[0](exposure)] == [None]

    tracemalloc.start()
    buffered_rows = [row for _ in range(50) for row in row_funcs[0](exposure)]
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(buffered_rows) == 50 and retained_bytes < 1 << 20
