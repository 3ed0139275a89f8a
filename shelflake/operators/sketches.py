"""Stored daily sketches of the books on the list, for distinct counts over any range of days.

Distinct counts of single days cannot be added up, and counting a year anew reads all its cards.  So each
day keeps a HyperLogLog sketch of its books: a few kilobytes, however many cards the day has.  Sketches of
any days merge into the sketch of their union, and merging the same books twice changes nothing.  A run that
lands late or twice is therefore simply added as a further sketch of its day, and nothing is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

#: log2 of a sketch's registers: 2^14 keep the standard error of merged sketches below 1 percent.
REGISTERS_LOG2 = 14

DAILY_BOOKS = StructType([StructField("snapshot_date", DateType()), StructField("books", BinaryType())])


def add_daily_books(cards: DataFrame, root: str) -> None:
    """Append one sketch of the listed products for each day in ``cards`` to the store at ``root``."""
    (cards.where("snapshot_date is not null").groupBy("snapshot_date")
     .agg(F.hll_sketch_agg("product_id", REGISTERS_LOG2).alias("books"))
     .sortWithinPartitions("snapshot_date").write.mode("append").parquet(root))


def distinct_books(spark: SparkSession, root: str, periods: DataFrame) -> DataFrame:
    """``periods`` with ``listed_days`` and the estimated number of distinct ``books`` listed in each.

    ``periods`` has the dates ``first_day`` and ``last_day``, both included, and any columns that name the
    period; periods may overlap.  Those without any listing, or that end before they begin, have 0 books.
    Only sketches are read, one or few rows a day, and each is matched by its day.
    """
    names = periods.columns
    days = periods.where("first_day <= last_day").withColumn("snapshot_date", F.explode(F.sequence("first_day", "last_day")))
    stored = spark.read.schema(DAILY_BOOKS).parquet(root)
    merged = (days.join(stored, "snapshot_date").groupBy(*names)
              .agg(F.count_distinct("snapshot_date").alias("listed_days"),
                   F.hll_sketch_estimate(F.hll_union_agg("books")).alias("books")))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"m.{c}")) for c in names]
    return periods.distinct().alias("p").join(merged.alias("m"), same, "left").select(
        *[F.col(f"p.{c}") for c in names],
        *[F.coalesce(F.col(f"m.{c}"), F.lit(0)).cast("long").alias(c) for c in ("listed_days", "books")])


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every month, quarter and year that holds one of the ``snapshot_date`` values: unit, first and last day."""
    units = F.explode(F.array(*[F.struct(F.lit(unit).alias("unit"), F.trunc("snapshot_date", unit).alias("first_day"),
                                         F.lit(months).alias("months"))
                                for unit, months in (("month", 1), ("quarter", 3), ("year", 12))])).alias("u")
    return (days.where("snapshot_date is not null").select(units).distinct()
            .select("u.unit", "u.first_day", F.date_sub(F.add_months("u.first_day", F.col("u.months")), 1).alias("last_day")))
