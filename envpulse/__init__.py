"""envpulse: Spark jobs for environmental sensor telemetry.

The package decodes JSON sensor readings from a message broker (or a
folder of broker records), stores them, computes per-sensor event-time
window statistics that tolerate late data, and answers the monitoring
questions of an operations dashboard over the stored tables.

Layout:

* ``functions``  - column expressions (JSON decoding, time parsing, text formatting)
* ``sources``    - table readers and writers (Parquet, JDBC, Kafka, text)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - the named batch jobs, each ``(spark, data_dir) -> DataFrame``
* ``streaming``  - the Structured Streaming jobs
"""

__version__ = "0.1.0"
