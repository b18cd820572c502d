"""citypulse: city telemetry on Spark.

Connected vehicles publish five feeds per reading ("tick"): vehicle, gps, traffic camera,
weather and incident records. This package lands those feeds from a message topic into
append-only raw tables and registered warehouse tables with Structured Streaming, and builds
the dashboard marts and audits on top of them with DataFrame operations.

Layout:
  feeds          the five feed specs (topic, table, schema)
  session        session defaults and the shared working folder for checkpoints
  functions/     column expressions (positions, zones, UTC buckets, text rules)
  sources/       topic and table readers, batch and streaming
  sinks/         streaming appends, partitioned writes, compaction, exports, catalog
  operators/     DataFrame -> DataFrame transformations, with `sequences` (ordered per-key work
                 split into time chunks) and `skew` (salted joins) for keys that hold many rows
  streaming/     the ingest hops and the stateful streaming jobs
  plans/         end-to-end jobs over a folder of tables, runnable as `python -m citypulse JOB DIR`
  reference_sql  shared fragments of the DuckDB statements that state each job's result
"""

__version__ = "0.1.0"
