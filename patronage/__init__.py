"""Customer-lifecycle and sales analytics on Spark.

The package turns a pharmaceutical distributor's sale lines, product and
customer masters into lifecycle labels (new, retained, churned), spend
tiers, customer dimensions, conformed sale facts and star-schema cubes,
and keeps keyed tables current from change streams.

Layout:

* ``functions``  column expressions (tiers, dates, text, address parsing)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table readers and writers (Parquet, CSV, JDBC, cells)
* ``plans``      runnable jobs that read a table folder and compose operators
* ``streaming``  Structured Streaming jobs (CDC ingest, live spend)
"""

__version__ = "0.1.0"
