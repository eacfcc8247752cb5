"""keyline: change data capture and table replication on Spark.

The library turns a keyed source table into a change log, publishes the log as
keyed JSON messages, validates each change against ordered business rules,
routes rejects to a dead-letter output and merges the rest into a replica. The
same DataFrame operators serve batch jobs and Structured Streaming.

Layout:

* ``keyline.spec``       table layout, wire names and rule thresholds
* ``keyline.functions``  column expressions (rules, message decoding, coercion)
* ``keyline.operators``  DataFrame -> DataFrame operators
* ``keyline.sources``    readers and writers (tables, file topics, seed CSV)
* ``keyline.plans``      end-to-end jobs over a folder of tables
* ``keyline.streaming``  the streaming forms of publish, replicate and compact
"""

__version__ = "0.1.0"
