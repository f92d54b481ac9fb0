"""ratelens: review, rating and check-in analytics for local-business data on Spark.

The package is organised by layer:

* ``ratelens.sources``   -- typed table scans, raw JSON-lines ingestion and text layouts.
* ``ratelens.functions`` -- column expressions (hours, categories, sentiment, check-ins, rounding).
* ``ratelens.operators`` -- DataFrame-to-DataFrame analyses (markets, categories, hours, ...).
* ``ratelens.plans``     -- runnable jobs that take ``(spark, base_dir)`` and return a DataFrame.
* ``ratelens.streaming`` -- incremental versions of selected jobs on Structured Streaming.
"""

__version__ = "0.1.0"
