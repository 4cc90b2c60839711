"""Running maxima over a total order, computed without sending a whole order to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.session import checkpoint_root


def max_before(rows: DataFrame, value: str, levels: list[str], within: list[str], name: str = "before",
               materialize: bool = True, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly earlier in the order.

    With ``partition_by``, each partition (for example each sensor) has its
    own order and only earlier rows of the same partition count. ``value``
    may be a struct: the maximum of ``struct(time, id, status)`` over the
    earlier rows is the immediately preceding row.

    The order is lexicographic over ``levels`` (coarse to fine group keys, for
    example minute, millisecond, partition, offset block) and then ``within``
    (the order of rows inside the finest group). It is evaluated level by
    level, so no window holds more than one level's children of one parent:

    * per finest group, its maximum (a partial aggregate);
    * per level, a running maximum over the earlier sibling groups of the same
      parent, from that level's group maxima;
    * inside each finest group, a running maximum over earlier rows.

    The level results are combined on the table of finest groups, which then
    joins the rows once on the finest group key. The rows and the group table
    are each read by several branches of the plan; with ``materialize`` they
    are written once to the session's checkpoint folder (``checkpoint()``)
    instead of being recomputed by every branch.
    """
    if materialize:
        checkpoint_root(rows.sparkSession)
        rows = rows.checkpoint()
    outer = list(partition_by or [])
    keys = outer + levels
    groups = rows.groupBy(*keys).agg(F.max(value).alias("_gmax"))
    if materialize:
        groups = groups.checkpoint()
    combined = groups
    parts = []
    for i, key in enumerate(levels):
        prefix = outer + levels[: i + 1]
        level = groups.groupBy(*prefix).agg(F.max("_gmax").alias("_lmax")) if i < len(levels) - 1 else groups.select(
            *prefix, F.col("_gmax").alias("_lmax"))
        earlier = Window.partitionBy(*(outer + levels[:i])).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        part = f"_b{i}"
        combined = combined.join(level.select(*prefix, F.max("_lmax").over(earlier).alias(part)), prefix)
        parts.append(part)
    group_before = combined.select(*keys, F.greatest(*parts).alias("_group_before"))
    earlier_rows = Window.partitionBy(*keys).orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_within", F.max(value).over(earlier_rows)).join(group_before, keys)
    return seen.withColumn(name, F.greatest("_group_before", "_within")).drop("_group_before", "_within")
