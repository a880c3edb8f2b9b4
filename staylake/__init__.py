"""staylake: batch and streaming analytics for a home-rental marketplace on Apache Spark.

The library takes the four operational tables of a rental site (listings, listing
attributes, bookings and viewing events), lands them, builds raw, curated and
presentation layers, and computes business metrics, data-quality reports,
profiles and streaming views, all as Spark DataFrame plans.

Sub-packages:

* ``functions`` - column expressions (date parsing, flags, numeric casts).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, versions,
  ordered scans, stays, profiling, sketches, quality checks).
* ``sources`` - readers and writers (Parquet, CSV, JDBC, versioned tables).
* ``plans`` - the metrics and the layered batch jobs.
* ``streaming`` - Structured Streaming jobs over the viewing and booking feeds.
* ``jobs`` - one entry point per report, taking a SparkSession and the folder
  holding the source tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
