"""kerbside: street-level geospatial and traffic analytics on Apache Spark.

The package turns street centre lines, tax-lot parcels and automated
traffic counts into a per-street feature table, trains an MLlib model that
rates traffic as Low, Medium or High, and scores map requests in batch or
as a stream.  Every stage is a DataFrame -> DataFrame function built from
Spark SQL expressions, so Catalyst plans it and it scales with the cluster.

Layout:

* ``kerbside.schemas``     declared schemas of every input table
* ``kerbside.functions``   column expressions: geometry, projections, text parsing
* ``kerbside.operators``   DataFrame operators: streets, traffic, land use, spatial joins, model
* ``kerbside.sources``     readers and writers: tables, CSV lines, GeoJSON, JDBC
* ``kerbside.plans``       end-to-end jobs over a folder of input tables
* ``kerbside.streaming``   Structured Streaming jobs and incremental merges
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]
