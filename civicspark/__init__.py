"""City open-data analytics on Apache Spark.

The package cleans raw city service requests, traffic counts and vehicle
collisions with declarative dataset specs, and builds borough rankings,
resolution times, trends, collision corridors, per-capita rates and
chart-ready tables as plain DataFrame transformations.

Layout:

* ``functions`` -- Column -> Column helpers (parsing, calendar, names, labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (conforming,
  filters, deduplication, ranked and top-k summaries).
* ``plans`` -- the cleaning jobs, reports, chart tables and the report job.
* ``sources`` -- the paged record API source, landing store, JSON scans,
  cached loading and table sinks.
* ``streaming`` -- continuous versions of cleaning, counting and landing.
"""

__version__ = "0.1.0"
