"""tablelearn: trip cleaning, feature derivation, linear and clustering models,
topic models and run history, expressed as Spark DataFrame jobs.

Subpackages:

* ``sources``    -- readers that turn delivered files and text lines into typed tables.
* ``functions``  -- Column expressions (date/clock parsing, key hashing, tokens, vectors).
* ``operators``  -- DataFrame -> DataFrame building blocks (dedup, quantiles, cleaning,
  profiling, fits, metrics, clustering, topics, partitioned-table merges).
* ``plans``      -- named jobs that read tables from a folder and compose operators.
* ``streaming``  -- Structured Streaming ingest of trip files.
"""

__version__ = "0.1.0"
