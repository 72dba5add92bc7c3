"""Spark-native ingestion and analytics for bicycle retail sales.

The package publishes delimited product, shop and order exports as
topic-tagged messages, lands topics with checkpointed Structured Streaming,
parses payloads into typed tables and answers sales questions with
distributed DataFrame plans.

Sub-packages:

* ``functions`` -- column expressions (payload fields, numbers, dates,
  coordinates, payload formatting).
* ``sources`` -- typed tables, export files, message feeds, landing folders
  and the publishing sink.
* ``operators`` -- DataFrame-to-DataFrame building blocks (parsing,
  encoding, date ranges, aggregates, joins, ranking, paging, data quality,
  sketches, forecasting).
* ``plans`` -- the named report jobs, each a function of
  ``(spark, data_dir)``.
* ``streaming`` -- landing, restartable loading and stateful running totals.
"""

__version__ = "0.1.0"
