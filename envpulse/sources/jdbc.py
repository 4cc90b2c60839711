"""JDBC access to the reading and window tables in a relational database.

Connection settings (URL, user, password, driver) come from the caller or from
the session's ``spark.envpulse.jdbc.*`` settings; none are built in. Reads are
split over ``num_partitions`` range queries on a numeric or time column so that
executors fetch in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The database's names for the reading and window tables.
READING_TABLE, WINDOW_TABLE = "sensor_data", "sensor_data_agg"
#: Session settings with this prefix are passed on to the driver (``user``, ``password``, ``driver``, ``fetchsize``, ...).
SETTINGS = "spark.envpulse.jdbc."


def is_database(location: str) -> bool:
    """Whether a data location is a database URL rather than a folder."""
    return location.startswith("jdbc:")


def connection_settings(spark: SparkSession) -> dict[str, str]:
    """The driver options among the session's settings. Spark hides values whose name has "password" from its logs."""
    return {key[len(SETTINGS):]: value for key, value in spark.conf.getAll.items() if key.startswith(SETTINGS)}


def read_stored(spark: SparkSession, url: str, table: str, schema: T.StructType) -> DataFrame:
    """A stored table with the columns and types its Parquet form has.

    Filters and column selection reach the database. For a parallel read, set
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    among the ``spark.envpulse.jdbc.*`` settings.
    """
    stored = read_table(spark, url, table, connection_settings(spark))
    same = {name.lower(): kind for name, kind in stored.dtypes}
    return stored.select(*[
        F.col(f.name) if same[f.name] == f.dataType.simpleString() else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, url: str, table: str, connection: dict[str, str],
               partition_column: str | None = None, lower_bound: str | None = None,
               upper_bound: str | None = None, num_partitions: int = 1) -> DataFrame:
    """Read a table; with a partition column, as ``num_partitions`` parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**connection)
    if partition_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, connection: dict[str, str],
                 batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a table, one transaction per partition.

    The window counts are INT columns in the database; Spark's BIGINT counts
    are narrowed by the database on insert. Appends are at-least-once: a
    retried micro-batch writes its rows again (see ``dedupe`` operators).
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table).options(**connection)
     .option("batchsize", str(batch_size)).mode("append").save())


def batch_appender(url: str, table: str, connection: dict[str, str], batch_size: int = 10_000):
    """A ``foreachBatch`` function that appends each micro-batch to a table.

    The database numbers its rows itself, in a 32-bit column that record ids
    would not fit, so ``id`` is left out.

    At-least-once: a micro-batch retried after a failure is appended again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_table(batch.drop("id"), url, table, connection, batch_size)
    return write
