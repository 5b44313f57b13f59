"""Planar polygon measures as higher-order column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def close_ring(ring: Column) -> Column:
    """The ring with its first vertex repeated at the end, unless it is already closed."""
    return F.when(F.element_at(ring, 1) == F.element_at(ring, -1), ring).otherwise(
        F.concat(ring, F.array(F.element_at(ring, 1))))


def ring_centroid(ring: Column) -> tuple[Column, Column]:
    """Area-weighted centroid (shoelace formulas) of a planar ring; zero area gives NULLs."""
    r = close_ring(ring)
    edges = F.transform(
        F.sequence(F.lit(1), F.size(r) - 1),
        lambda i: F.struct(
            (F.element_at(r, i)[0] * F.element_at(r, i + 1)[1]
             - F.element_at(r, i + 1)[0] * F.element_at(r, i)[1]).alias("c"),
            (F.element_at(r, i)[0] + F.element_at(r, i + 1)[0]).alias("sx"),
            (F.element_at(r, i)[1] + F.element_at(r, i + 1)[1]).alias("sy"),
        ),
    )
    zero = F.lit(0.0)
    area2 = F.aggregate(edges, zero, lambda acc, e: acc + e["c"])
    mx = F.aggregate(edges, zero, lambda acc, e: acc + e["sx"] * e["c"])
    my = F.aggregate(edges, zero, lambda acc, e: acc + e["sy"] * e["c"])
    ok = (F.size(ring) >= 3) & (area2 != 0)
    return F.when(ok, mx / (area2 * 3)), F.when(ok, my / (area2 * 3))
