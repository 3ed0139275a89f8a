"""Places in an order over a whole table, without one task that holds all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`rows` with a column that counts them from 1 in the given order; equal rows follow one another in any order.

    Rows are dealt to tasks by ranges of the order.  Each task numbers its own range, and the sizes of the
    ranges before it are added.
    """
    ranged = rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("__range").count().select(
        "__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return ranged.join(before, "__range").withColumn(name, F.col("__before") + place).drop("__range", "__before")
