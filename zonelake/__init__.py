"""Zoned data lake on Spark: landing, formatted, trusted and exploitation zones.

The package turns raw income, order-line and shop-location data into
analysis-ready tables keyed by ZIP code.  Everything is a plain function over
Spark DataFrames:

* ``functions``  - column expressions (ZIP keys, map projections, date parsing)
* ``sources``    - readers and writers (CSV, JSON, Parquet snapshots, JDBC)
* ``operators``  - reusable table operators (dedup, top-k, nearest join, profiles)
* ``plans``      - the zone jobs and reports built from those operators
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
