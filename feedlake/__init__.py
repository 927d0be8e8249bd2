"""feedlake: turn streams and files of untidy JSON events into typed tables with Spark.

The library is a set of DataFrame transformations that behave the same on batch and
streaming input:

* ``feedlake.functions``  column functions: JSON documents, value casts, mixed-format times
* ``feedlake.operators``  decoding, document reshaping, schema conformance, error routing,
  archive records and windows, domain transforms for the transfer and sales feeds
* ``feedlake.sources``    message envelopes, Avro container files, target schemas
* ``feedlake.sinks``      idempotent table appends, error tables, archive writes
* ``feedlake.plans``      whole jobs (feeds, loads, reports) and their entry points
* ``feedlake.streaming``  stream runners with checkpoints and windowed monitors
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
