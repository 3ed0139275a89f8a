"""Price and discount analytics over listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.text import name_key
from shelflake.operators.sequence import previous_row


def price_steps(lst: DataFrame) -> DataFrame:
    """Each listing with the run id and price of the product's previous listing (by run id)."""
    return previous_row(lst.select("run_id", "product_id", "price"), ["product_id"], "run_id", ["price"])


def price_changes(lst: DataFrame) -> DataFrame:
    """Every listing whose price differs from the product's previous listing."""
    steps = price_steps(lst).where(F.col("prev_run_id").isNotNull() & (F.col("price") != F.col("prev_price")))
    pct = F.when(F.col("prev_price") != 0,
                 F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price"))
    return steps.select("run_id", "product_id", "prev_run_id", "prev_price", "price", pct.cast("double").alias("pct_change"))


def price_history(lst: DataFrame) -> DataFrame:
    """Per product: min, max and latest price, listings, and the number of price changes."""
    changed = (F.col("prev_run_id").isNotNull() & (F.col("price") != F.col("prev_price"))).cast("long")
    return price_steps(lst).groupBy("product_id").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.max_by("price", "run_id").alias("last_price"), F.count(F.lit(1)).alias("listings"),
        F.sum(changed).alias("price_changes"))


def discount_summary(lst: DataFrame) -> DataFrame:
    """Per day: listings, discounted listings, mean and max discount, mean price."""
    disc = F.col("discount_pct") > 0
    return lst.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(disc.cast("long")).alias("discounted"),
        F.avg(F.when(disc, F.col("discount_pct"))).cast("double").alias("avg_discount"),
        F.max("discount_pct").alias("max_discount"),
        F.avg("price").cast("double").alias("avg_price"))


def discount_consistency(lst: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Listings whose stated discount is more than ``tolerance`` points off the implied one."""
    implied = F.lit(100.0) * (F.col("list_price") - F.col("price")) / F.col("list_price")
    return (lst.where((F.col("list_price") > 0) & (F.col("discount_pct") > 0))
            .withColumn("implied_pct", implied.cast("double"))
            .where(F.abs(F.col("implied_pct") - F.col("discount_pct")) > tolerance)
            .select("run_id", "product_id", "price", "list_price", "discount_pct", "implied_pct"))


def cards_rollup(lst: DataFrame) -> DataFrame:
    """Listings and distinct books by month, binding and condition, with subtotals and total."""
    month = F.date_format("snapshot_date", "yyyy-MM").alias("month")
    agg = (lst.select(month, "binding", "item_condition", "product_id")
           .rollup("month", "binding", "item_condition")
           .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("product_id").alias("books"),
                F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "month", "binding", "item_condition", "listings", "books")


def pub_year_profile(lst: DataFrame) -> DataFrame:
    """Listings, books and mean age per publication year (0 = unknown, age NULL)."""
    age = F.when(F.col("pub_year") != 0, F.year("snapshot_date") - F.col("pub_year"))
    return lst.groupBy("pub_year").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("product_id").alias("books"),
        F.avg(age).cast("double").alias("avg_age"))


def price_quantiles(lst: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly approximate median and 90th percentile price; rank error at most n/accuracy."""
    month = F.date_format("snapshot_date", "yyyy-MM")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (lst.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select("month", "listings", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def discount_stretches(lst: DataFrame, *first: str) -> DataFrame:
    """Each discount of a book: a stretch of listings with a discount, in run order.

    Days off the list do not end it.  Returns ``product_id, first_run, last_run, first_day, last_day`` and
    the ``first`` columns as its first listing has them.  Listings of one discount share the number of
    undiscounted listings before them.  That number is summed up by day first, so no task orders more than
    a book's days, or its runs of one day.
    """
    plain = F.coalesce((F.col("discount_pct") <= 0).cast("long"), F.lit(0))
    rows = lst.withColumn("run_day", F.substring("run_id", 1, 8))
    earlier_days = Window.partitionBy("product_id").orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("product_id", "run_day").agg(F.sum(plain).alias("n"))
               .select("product_id", "run_day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("earlier")))
    same_day = Window.partitionBy("product_id", "run_day").orderBy("run_id")
    return (rows.withColumn("same_day", F.sum(plain).over(same_day)).where("discount_pct > 0")
            .join(earlier, ["product_id", "run_day"])
            .groupBy("product_id", (F.col("earlier") + F.col("same_day")).alias("before"))
            .agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
                 F.min_by("snapshot_date", "run_id").alias("first_day"), F.max_by("snapshot_date", "run_id").alias("last_day"),
                 *(F.min_by(c, "run_id").alias(c) for c in first))
            .drop("before"))


def discount_savings(lst: DataFrame, days: int = 30) -> DataFrame:
    """Each discount of a book against the book's lowest price in the ``days`` days before it began."""
    day = F.datediff("first_day", F.lit("1970-01-01").cast("date"))
    lately = Window.partitionBy("product_id").orderBy(day).rangeBetween(-days, -1)
    lows = (lst.groupBy("product_id", F.col("snapshot_date").alias("first_day")).agg(F.min("price").alias("day_low"))
            .select("product_id", "first_day", F.min("day_low").over(lately).alias("low_30d")))
    saving = F.when(F.col("low_30d") != 0, F.lit(100.0) * (F.col("low_30d") - F.col("price")) / F.col("low_30d"))
    return discount_stretches(lst, "price").join(lows, ["product_id", "first_day"], "left").select(
        "product_id", "first_run", "last_run", "price", "low_30d", saving.alias("saving_pct"))


def discount_overlaps(lst: DataFrame) -> DataFrame:
    """Each discount with the number of the publisher's other discounts that run at the same time.

    Many at once mean a sale of the publisher rather than an offer on one book.  Discounts overlap if they
    share a day between their first and last listing.  They are counted, not paired: those begun by this one's
    last day, less those over before its first, less itself.  So a publisher with very many discounts costs
    one row for each day.  Publishers are compared by name key; discounts without one have NULL.
    """
    found = discount_stretches(lst, "publisher").withColumn("publisher_key", F.nullif(name_key("publisher"), F.lit("")))
    events = F.inline(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("over")),
                              F.struct(F.col("last_day").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("over"))))
    daily = (found.where("publisher_key is not null").select("publisher_key", events)
             .groupBy("publisher_key", "day").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over")))
    until = Window.partitionBy("publisher_key").orderBy("day")
    sums = daily.select("publisher_key", "day", F.sum("begun").over(until).alias("begun"),
                        (F.sum("over").over(until) - F.col("over")).alias("over"))
    begun = sums.select("publisher_key", F.col("day").alias("last_day"), "begun")
    over = sums.select("publisher_key", F.col("day").alias("first_day"), "over")
    return (found.join(begun, ["publisher_key", "last_day"], "left").join(over, ["publisher_key", "first_day"], "left")
            .select("product_id", "first_run", "last_run", "publisher_key",
                    (F.col("begun") - F.col("over") - 1).alias("overlapping")))


def price_levels(lst: DataFrame, reach: int = 2) -> DataFrame:
    """The lasting prices of each book: price levels, without the spikes and short offers between them.

    A day's price is that of its last listing.  Its level is the middle price of the days around it, up to
    ``reach`` listed days on each side (the lower middle of an even number), so a price held for no more than
    ``reach`` days between two days of another one leaves no mark.  One row for each stretch of days on one level.
    """
    around = Window.partitionBy("product_id").orderBy("snapshot_date").rowsBetween(-reach, reach)
    in_order = Window.partitionBy("product_id").orderBy("snapshot_date")
    daily = lst.groupBy("product_id", "snapshot_date").agg(F.max_by("price", "run_id").alias("price"))
    near = F.sort_array(F.collect_list("price").over(around))
    levels = daily.select("product_id", "snapshot_date", near.alias("near")).select(
        "product_id", "snapshot_date", F.get("near", F.floor((F.size("near") - 1) / 2).cast("int")).alias("price"))
    changed = (~F.col("price").eqNullSafe(F.lag("price").over(in_order))).cast("int")
    return (levels.withColumn("changed", changed).withColumn("level", F.sum("changed").over(in_order))
            .groupBy("product_id", "level")
            .agg(F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
                 F.count(F.lit(1)).alias("listed_days"), F.first("price").alias("price"))
            .select("product_id", "first_day", "last_day", "listed_days", "price"))
