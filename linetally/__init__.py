"""linetally: batch and streaming analytics over raw text lines on Spark.

The library turns landing tables of text lines (``file``, ``offset``, ``value``)
into counted, joined, ranked and indexed results with DataFrame operators.
Everything runs as Spark SQL expressions, joins, aggregates and windows, so the
same code scales from a laptop to a cluster.

Layout:

* ``functions`` - column expressions: tokens, Java-style field splitting,
  strict integer and decimal parsing, access-log patterns.
* ``sources``   - line readers, text and clustered sinks, quarantines and the
  snapshot store used by incremental jobs.
* ``operators`` - table-level operators (parse, route, aggregate, join, rank,
  index, graph closure, sketches, de-duplication).
* ``plans``     - end-to-end jobs that read the landing tables of a folder and
  return (and, where asked, write) their results.
* ``streaming`` - Structured Streaming versions of the jobs with checkpointed,
  restartable, idempotent sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
