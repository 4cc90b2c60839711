"""Helpers shared by the corpus operators: written intermediate tables and Arrow batch handling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from envpulse.session import run_folder


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the session's shared folder and return a reader of it.

    Later steps then reread files instead of repeating the work, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``benchmark``, ``labels``, ``conversations``) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of at most ``rows`` rows, so that a task holds few texts as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()]


def schema_of(docs: DataFrame, ddl: str, **fields: str | None) -> T.StructType:
    """A result schema: fields that take over a column of ``docs`` (or, for None, its whole rows), then those in ``ddl``."""
    taken = [T.StructField(new, docs.schema[old].dataType if old else docs.schema) for new, old in fields.items()]
    return T.StructType([*taken, *T.StructType.fromDDL(ddl).fields])
