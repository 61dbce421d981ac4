"""strata: CSV-to-warehouse data jobs on Spark.

The package turns raw CSV drops and raw Parquet extracts into typed, tested,
analysis-ready tables with the DataFrame API:

* ``strata.sources``   -- readers: CSV with declared / inferred / positional
  schemas, ragged staged files, raw trip files, the zone lookup, JDBC.
* ``strata.sinks``     -- writers: CSV with format options, save modes, typed
  table creation, clustered layouts, versioned table commits.
* ``strata.functions`` -- column expressions (timestamp parsing, day
  truncation, banding, trimming) and the declared schemas.
* ``strata.operators`` -- reusable relational building blocks: latest row per
  key, incremental append by high-water mark, upsert, type 2 history, data
  quality checks, per-file row numbering, size-checked broadcast joins.
* ``strata.plans``     -- the reports and the layered rental warehouse.
* ``strata.streaming`` -- Structured Streaming loads that resume from a
  checkpoint.

Every job takes a ``SparkSession`` and paths; nothing is collected to the
driver except bounded metadata (file lists, per-file counts).
"""

__version__ = "0.1.0"
