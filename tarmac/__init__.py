"""tarmac: Spark DataFrame jobs over airline on-time records and plain-text corpora.

Subpackages:

* ``sources``   -- readers for the stored tables, the raw flight CSV lines and text lines, and the
                   sinks (text lines, per-bucket outputs, partitioned table replacement).
* ``functions`` -- column expressions shared by the jobs (tokenizing, flag tests, row keys, report lines).
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, latest-by-key, connection counting,
                   monthly pivots, graph traversals, sketches).
* ``plans``     -- the end-to-end jobs, one function ``(spark, data_dir) -> DataFrame`` per query.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
