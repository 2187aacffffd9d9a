"""isobar: keyed time-series ingest, deduplication and curation on Apache Spark.

The library turns landed JSON API responses into typed raw rows, keeps the newest
version of every (series, hour) key, labels readings by band and rebuilds or upserts a
curated table, all as DataFrame jobs that Catalyst plans and Spark distributes.
Hourly weather readings are the worked example (see :mod:`isobar.weather`).

Layout:

* :mod:`isobar.functions` - column expressions (bands, time parsing, elapsed time, geo).
* :mod:`isobar.operators` - DataFrame -> DataFrame operators (dedup, upsert, islands,
  connected components, sketches, sampling, reshaping).
* :mod:`isobar.sources` - request planning, HTTP fetch, response classification.
* :mod:`isobar.sinks` - conforming, partitioned writes, staged replaces, snapshots.
* :mod:`isobar.plans` - the weather jobs, each a function of ``(spark, tables_root)``.
* :mod:`isobar.streaming` - Structured Streaming versions of ingest and curation.
"""

__version__ = "0.1.0"
