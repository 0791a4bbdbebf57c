"""Dense, ordered surrogate ids without funnelling rows through one partition.

``row_number()`` over a global order moves every row into a single task. Here the
rows are range-partitioned by the order and checkpointed (so partition contents
are stable across the two passes); each partition's row count gives its offset,
and a row's id is start + offset of its partition + its position in the partition.
Only one row per partition travels to the offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import materialize


def assign_dense_ids(df: DataFrame, order: list[str | Column], id_col: str,
                     start: int | Column = 0) -> DataFrame:
    """Adds ``id_col`` = start + 1, start + 2, ... following ``order`` (which must be unique)."""
    ordered = (df.orderBy(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__pos", F.monotonically_increasing_id()))
    staged = materialize(ordered)
    # monotonically_increasing_id = partition index << 33 | position within the partition.
    local_pos = F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33)
    sizes = staged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: its size is bounded by the partition count, not the data.
    return (staged.join(F.broadcast(offsets), "__pid")
            .withColumn(id_col, (start_col + F.coalesce(F.col("__offset"), F.lit(0)) + local_pos + 1)
                        .cast("bigint"))
            .drop("__pid", "__pos", "__offset"))
