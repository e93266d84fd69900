"""venuegrid: batch geospatial analytics on city buildings and businesses, on Spark.

The package loads civic source tables (building footprints, landmarks, business
registers, map elements and a travel-time boundary), conforms the business
sources to one schema, clips them to the boundary, matches them to building
footprints with a distributed point-in-polygon join and builds one nested venue
document per qualifying building.

Layout:

* ``sources``   readers and writers (CSV, GeoJSON, map-element JSON, Parquet, JSON documents)
* ``functions`` column expressions (text cleaning, strict casts, WKT parsing, geometry)
* ``operators`` reusable DataFrame operators (spatial joins, rollups, venue choices, profiles)
* ``plans``     the table builds and reports, composed from the operators
* ``streaming`` incremental and streaming variants of the builds
"""

__version__ = "0.1.0"
