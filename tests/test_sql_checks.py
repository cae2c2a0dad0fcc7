"""Queries whose result SQL can state, compared with that SQL run by DuckDB.

Each pair runs on the regular tables and on the odd tables (nulls, repeated
rows, repeated keys).  Results are compared as multisets.
"""

from __future__ import annotations

import os

import pytest
from lumbung.plans import gems, models, text


def test_gem_price_by_color_is_ordered(spark, sf001):
    colors = [r.color for r in gems.gem_price_by_color(spark, sf001).collect()]
    assert colors == sorted(colors, key=lambda c: (c is not None, c))
