"""patronage: batch and streaming customer analytics on Apache Spark.

The package cleans customer-profile exports, profiles them, and answers the
marketing team's standing questions (customers per education level, heavy wine
spenders, value segments) as plain DataFrame -> DataFrame functions. Every job
is expressed with built-in Spark SQL operators so that Catalyst can push
filters into the Parquet scan, prune columns and plan partial aggregation.

Sub-packages:

* ``functions`` - column expressions (ages, totals, cohort tokens, strict
  number parsing, code-line folding).
* ``sources`` - readers for the typed and raw export tables and writers for
  the delimited result files.
* ``operators`` - reusable distributed operators (exact quantiles, outlier
  fences, global means, distributed ranking, segments, profiling).
* ``plans`` - end-to-end jobs composed from the operators.
* ``streaming`` - Structured Streaming versions of the ingest and running
  aggregates, restartable from their checkpoints.
"""

__version__ = "0.1.0"
