"""tidewater: event-table and event-stream analytics on Spark.

Jobs are plain DataFrame-to-DataFrame functions. The same operator serves batch
and streaming input wherever Spark allows it, and the few stateful operators
that Spark lacks are written with ``applyInPandasWithState``.

Subpackages:

* ``sources``   -- typed readers for tables, text, CSV and message topics
* ``functions`` -- column expressions: tokenizers, JSON decoders, coercions
* ``operators`` -- relational, windowed, ranking, sequence and keyed-table operators
* ``streaming`` -- running streams to completion, draining open windows, state
* ``sinks``     -- files, JDBC, topics and idempotent per-batch writers
* ``plans``     -- the jobs themselves, one function of ``(spark, data_dir)`` each
"""

__version__ = "0.1.0"
