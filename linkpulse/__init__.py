"""linkpulse: road-traffic telemetry on Spark.

A trajectory log (one row per vehicle per simulation sample) is replayed as JSON
position messages, the messages are ingested into a raw positions table and a
link statistics table keyed by ``(time, link)``, and period questions are
answered over the stored tables: which links had the fewest vehicles, which had
the highest single-instant mean speed, and which saw the widest spread of
observed positions.

Layout:

* ``functions``  column expressions: wire-time parsing and formatting, the JSON
  message codec, period bounds.
* ``sources``    reading and writing tables, CSV logs, topics and snapshots.
* ``operators``  ``DataFrame -> DataFrame`` building blocks (replay filter, link
  statistics, ties at an extreme, period and window questions, store repairs,
  topic audits).
* ``plans``      ready-made jobs that take ``(spark, data_dir)`` and return a
  DataFrame; each one reads the named tables and composes operators.
* ``streaming``  Structured Streaming jobs: ingest, live statistics, archive,
  tail and the paced replay publisher.
"""

__version__ = "0.1.0"
