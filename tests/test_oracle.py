"""Each job with a reference statement agrees with DuckDB over the sample tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck_rows
from touchline.plans import jobs, oracle

NAMES = sorted(oracle.statements())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, scale, name):
    src = f"{data_dir}/{scale}"
    if not os.path.isdir(src):
        pytest.skip(f"{src} not present")
    _, want = duck_rows(src, oracle.statements()[name])
    got = getattr(jobs, name)(spark, src).collect()
    d = diff(got, want)
    assert d is None, d
