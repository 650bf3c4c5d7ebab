"""Incremental geocoding of building permits on Spark.

Selects open permits that were never geocoded or whose address or parcel
changed, matches them to their newest address point by a composite key,
falls back to the centroid of the union of the parcel's polygons, and
writes the coordinates back with logs of rejected rows and alerts.
"""

__version__ = "0.1.0"
