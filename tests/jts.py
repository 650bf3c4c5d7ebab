"""Independent union area and centroid through JTS, which ships with Spark.

Used only to check the DataFrame geometry: each parcel's polygons are
parsed from WKT and unioned in the JVM, one parcel at a time.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession


def _ring_wkt(ring) -> str:
    return "(" + ", ".join(f"{v['x']!r} {v['y']!r}" for v in ring) + ")"


def covers(spark: SparkSession, geom, x: float, y: float, tol: float = 1e-9) -> bool:
    """Whether the point lies inside or within ``tol`` of ``geom``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.locationtech.jts.geom.GeometryFactory().createPoint(jvm.org.locationtech.jts.geom.Coordinate(x, y))
    return geom.covers(p) or geom.distance(p) <= tol


def union_by_pin(spark: SparkSession, rows) -> dict:
    """pin -> (area, centroid x, centroid y, JTS union geometry) for usable rows (pin, rings)."""
    jvm = spark.sparkContext._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader()
    groups = defaultdict(list)
    for pin, rings in rows:
        groups[pin].append("POLYGON (" + ", ".join(_ring_wkt(r) for r in rings) + ")")
    out = {}
    for pin, polys in groups.items():
        geom = reader.read("GEOMETRYCOLLECTION (" + ", ".join(polys) + ")")
        u = jvm.org.locationtech.jts.operation.union.UnaryUnionOp.union(geom)
        c = u.getCentroid()
        out[pin] = (u.getArea(), c.getX() if not c.isEmpty() else None, c.getY() if not c.isEmpty() else None, u)
    return out
