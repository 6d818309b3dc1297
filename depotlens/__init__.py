"""depotlens: rental, maintenance, billing and clinic analytics on Spark.

The package is organised by what the code is for:

* ``sources``   declared table schemas, readers and writers, regional fragments
  and loads between sites;
* ``functions`` Column-level helpers (text keys, inclusive dates, distances);
* ``operators`` reusable DataFrame operators: integrity rules, change-log
  application, the availability trigger, invoice totals, graph walks,
  spatial joins and skew-safe ordered scans;
* ``plans``     one function per report or job, taking ``(spark, root)``
  and returning a DataFrame;
* ``streaming`` Structured Streaming jobs that keep derived tables current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
