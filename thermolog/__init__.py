"""thermolog: IoT temperature telemetry on Spark.

Devices publish JSON envelopes to message topics; thermolog decodes, validates
and flattens them, keeps one reading per device and second in a keyed table
(last arrival wins) and answers per-device temperature questions through the
DataFrame API and Spark SQL, in batch and with Structured Streaming.

Layout:

* ``functions``  column expressions (time, envelopes, device ids)
* ``sources``    topic records, stored tables, consumer offsets
* ``operators``  DataFrame -> DataFrame transforms and aggregates
* ``sinks``      keyed-table writes, record publishing, previews
* ``streaming``  Structured Streaming ingest and stateful views
* ``plans``      complete jobs over a folder of tables, one per report
* ``cli``        ``python -m thermolog run <job> --tables <folder>``
"""

__version__ = "0.1.0"
