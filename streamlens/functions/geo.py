"""Planar geometry on the city plane (kilometres) as Column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_cell(x: Column | str, y: Column | str, size: float = 0.5) -> tuple[Column, Column]:
    """Axial ``(q, r)`` of the pointy-top hexagon of ``size`` (centre to
    corner) whose centre is nearest to ``(x, y)``.

    Fractional axial coordinates are rounded in cube space: each of q, r and
    s = -q-r is rounded to the nearest integer, and the one that moved most is
    recomputed from the other two so that q + r + s stays 0.
    """
    xc, yc = _col(x), _col(y)
    qf = (F.lit(math.sqrt(3) / 3) * xc - yc / F.lit(3.0)) / F.lit(size)
    rf = (F.lit(2.0 / 3.0) * yc) / F.lit(size)
    sf = -qf - rf
    q, r, s = F.rint(qf), F.rint(rf), F.rint(sf)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q_fixed = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r_fixed = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s).otherwise(r)
    return q_fixed.cast("bigint"), r_fixed.cast("bigint")


def distance(x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str) -> Column:
    """Euclidean distance between two points."""
    return F.sqrt(F.pow(_col(x1) - _col(x2), 2) + F.pow(_col(y1) - _col(y2), 2))


def grid_cell(v: Column | str, width: float) -> Column:
    """Index of the square grid cell of ``width`` along one axis."""
    return F.floor(_col(v) / F.lit(width)).cast("bigint")
