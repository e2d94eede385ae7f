"""Each analysis with a DuckDB reference query must return the same rows.

Run on the sf0.01 tables and on the small copy with NULLs, repeated rows and
repeated keys, comparing multisets of rows (order is unspecified).
"""

from __future__ import annotations

import importlib
import os

import pytest

from rows import assert_same_rows, duck

PLAN_MODULES = [
    "clickpath.plans.traffic",
    "clickpath.plans.landing_test",
    "clickpath.plans.funnels",
    "clickpath.plans.billing_test",
    "clickpath.plans.paths",
    "clickpath.plans.quality",
    "clickpath.plans.visitors",
    "clickpath.plans.products",
    "clickpath.plans.items",
    "clickpath.plans.acquisition",
    "clickpath.plans.last_views",
    "clickpath.plans.pages",
    "clickpath.plans.page_index",
    "clickpath.plans.loads",
    "clickpath.plans.report",
]


def _pairs():
    out = []
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def mid_con(sf_mid):
    return duck(sf_mid)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd copy of the tables beside the scale folders")
    return duck(odd_dir)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sf0_01(spark, sf_mid, mid_con, fn, sql):
    assert_same_rows(fn(spark, sf_mid), mid_con, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_on_odd_rows(spark, odd_dir, odd_con, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_con, sql)
