"""Every report that has reference SQL must return the same rows as that SQL, on the
regular tables and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators.reference import reference_sql
from reference_compare import compare

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_sf001(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-rows copy of the tables")
    compare(spark, odd_dir, name)
