"""User-behaviour analytics on Spark.

Batch operators are plain ``DataFrame -> DataFrame`` functions built from
Spark SQL expressions; streaming jobs replay the same logic micro-batch by
micro-batch with checkpointed state.  Layout:

* ``clickstream.functions`` -- column expressions (field parsing, time
  arithmetic, the bitmap hash, report text).
* ``clickstream.sources``   -- raw inputs to typed rows plus rejects, the
  topic source, table readers and sinks.
* ``clickstream.operators`` -- windows, rankings, visitor counts, click cap,
  running totals, event-sequence patterns and lateness analysis.
* ``clickstream.plans``     -- end-to-end jobs over a folder of tables.
* ``clickstream.streaming`` -- the continuous forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
