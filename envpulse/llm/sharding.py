"""A uniform shuffle of a corpus into equal shards, in two passes over the data.

Pass one scatters the records into buckets by a seeded hash of their position,
with as many buckets as it takes for each to fit in a task's memory. Pass two
loads one bucket at a time, orders it by a seeded Fisher-Yates shuffle and
writes it. Laid end to end, the buckets are a uniform permutation of the corpus,
which the shards cut into runs whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpulse.llm.common import write_table


def record_size(text: Column) -> Column:
    """Stored size of a record: the UTF-8 bytes of its text, none for null, and 16 for the rest."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def fisher_yates(count: int, seed: list[int]) -> np.ndarray:
    """A uniform permutation of ``count`` positions; numpy's generator swaps by Fisher and Yates."""
    return np.random.Generator(np.random.PCG64(seed)).permutation(count)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Shuffle whole records into shards: ``record`` (all input columns), ``shard``, ``slot``.

    Slots count up from 0 without gaps in each shard. Copies and rows with null
    or equal ids are scattered like any others, since only a row's position in
    the input decides; the same stored table and seed give the same shuffle. An
    empty table gives no rows.
    """
    total = docs.select(F.sum(record_size(F.col("text")))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    position = F.monotonically_increasing_id()
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), position), F.lit(buckets)).alias("bucket"), F.struct("*").alias("record")
    )

    def shuffle(table: pa.Table) -> pa.Table:
        order = fisher_yates(table.num_rows, [seed, table.column("bucket")[0].as_py()])
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    schema = T.StructType([*scattered.schema.fields, T.StructField("place", T.LongType())])
    # One task per bucket, so tasks grow in number with the corpus and not in size.
    dealt = scattered.repartition(int(buckets), "bucket")
    written = write_table(dealt.groupBy("bucket").applyInArrow(shuffle, schema), "shuffled")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written.groupBy("bucket").agg(F.count("*").alias("rows"))
    offsets = write_table(
        counts.select("bucket", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")), "bucket-offsets"
    )
    rows = offsets.select(F.sum("rows")).first()[0] or 0
    least, longer = divmod(rows, shards)  # the first ``longer`` shards take one row more
    at, edge = F.col("offset") + F.col("place"), longer * (least + 1)
    shard = F.when(at < edge, F.floor(at / (least + 1))).otherwise(longer + F.floor((at - edge) / max(least, 1)))
    start = F.col("shard") * least + F.least(F.col("shard"), F.lit(longer))
    return (
        written.join(offsets, "bucket")
        .select("record", at.alias("at"), shard.cast("int").alias("shard"))
        .select("record", "shard", (F.col("at") - start).alias("slot"))
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled records to one folder per shard, each file in slot order."""
    ordered = shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("record.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path)
