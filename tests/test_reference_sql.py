"""Every job with reference SQL gives the same rows as that SQL (run by
DuckDB over the same files), on the smallest scale and on the copy with
nulls, repeated rows and repeated keys, the latter also with ordered scans
cut into tiny ranges."""

import os

import pytest

from compare import diff, duckdb_rows
from conftest import data_dir
from kestrel.plans import JOBS
from kestrel.plans.sql import load_all

SQL = load_all()
NAMES = sorted(n for n in SQL if n in JOBS)


def _check(spark, base, name):
    df = JOBS[name](spark, base)
    got = df.collect()
    cols, ref = duckdb_rows(base, SQL[name])
    assert df.columns == cols
    d = diff(got, ref)
    assert not d, d


@pytest.mark.parametrize("name", NAMES)
def test_smallest_scale(spark, name):
    _check(spark, os.path.join(data_dir(), "sf0.001"), name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_small_ranges(spark, small_buckets, name):
    _check(spark, os.path.join(data_dir(), "odd"), name)
