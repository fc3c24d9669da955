"""rollcall: cleaning and analysis of employee and layoff tables on Spark.

The package is organised by role:

* ``sources``   - declared schemas, table readers and snapshot writers.
* ``functions`` - column helpers for collation-aware text, exact decimals and dates.
* ``operators`` - reusable DataFrame-to-DataFrame steps (grouping, duplicates,
  mutations, constraints, generated keys, clustering, imputation).
* ``plans``     - the jobs and reports built from those steps.
* ``streaming`` - Structured Streaming forms of the insert, purge and cleaning jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
