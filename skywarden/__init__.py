"""Spark jobs for weather-station ingest and insights.

The package loads landed station and observation responses into a star schema
(``dim_station`` with a per-station ingest cursor, ``fact_observation``) and
computes station insights over it, all as DataFrame jobs over many stations at
once.

Layout:

* ``functions`` - column expressions (rounding, time bounds, ISO text, JSON).
* ``sources``   - declared-schema readers for stored and landed tables, and the
  bulk HTTP fetch.
* ``operators`` - DataFrame -> DataFrame building blocks (extraction,
  validation, key checks, merges, time-series pairing).
* ``plans``     - the named jobs, each a function of ``(spark, root)`` where
  ``root`` is the folder holding the tables.
* ``streaming`` - Structured Streaming variants of the loads.
"""

__all__ = ["defaults"]
