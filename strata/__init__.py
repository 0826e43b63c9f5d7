"""strata: layered data-lake jobs on Spark.

Raw deliveries (CSV, JSON lines, multi-line JSON or Parquet) are loaded into
typed, partitioned Parquet in a processed layer, cleaned and keyed, and turned
into joined, aggregated and ranked presentation tables. Tables that change
keep a queryable version history in plain Parquet.

Sub-packages:

* ``sources``   - feed schemas, readers for every raw format, writers.
* ``functions`` - column expressions (text cleanup, keys, dates, predicates).
* ``operators`` - joins, aggregates, windows, row changes, versioned tables
  and catalog helpers.
* ``plans``     - the end-to-end jobs: racing ingestion and reporting,
  lending cleaning, analytics and data-quality reports.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
