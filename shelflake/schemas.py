"""Declared schemas of every stored table; readers never infer types."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed page fetches: one row per landing of a listing page.
LISTING_PAGES = _struct(
    ("run_id", StringType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("html", StringType()),
    ("fetched_at", TimestampType()),
)

# Other web pages keyed by an integer id.
WEB_PAGES = _struct(("page_id", LongType()), ("url", StringType()), ("html", StringType()))

# Bronze: raw card text, one row per card of an accepted run.
BRONZE = _struct(
    ("run_id", StringType()),
    ("rank", LongType()),
    ("product_id", StringType()),
    ("title", StringType()),
    ("author", StringType()),
    ("metadata", StringType()),
    ("discount_pct", StringType()),
    ("price", StringType()),
    ("list_price", StringType()),
    ("snapshot_date", StringType()),
)

# Silver: typed and cleaned cards.
SILVER = _struct(
    ("run_id", StringType()),
    ("rank", LongType()),
    ("product_id", StringType()),
    ("title", StringType()),
    ("author", StringType()),
    ("publisher", StringType()),
    ("pub_year", IntegerType()),
    ("edition", StringType()),
    ("item_condition", StringType()),
    ("binding", StringType()),
    ("price", IntegerType()),
    ("discount_pct", IntegerType()),
    ("list_price", IntegerType()),
    ("snapshot_date", DateType()),
)

DIM_PUBLISHER = _struct(("run_id", StringType()), ("publisher_id", LongType()), ("publisher_name", StringType()))
DIM_AUTHOR = _struct(("run_id", StringType()), ("author_id", LongType()), ("author_name", StringType()))
DIM_BOOK = _struct(
    ("run_id", StringType()),
    ("book_id", StringType()),
    ("book_title", StringType()),
    ("author_id", LongType()),
    ("publisher_id", LongType()),
)
FACT_RANKING = _struct(("run_id", StringType()), ("book_id", StringType()), ("rank", LongType()),
                       ("rank_date", DateType()))

GOLD = {
    "dim_publisher": DIM_PUBLISHER,
    "dim_author": DIM_AUTHOR,
    "dim_book": DIM_BOOK,
    "fact_ranking": FACT_RANKING,
}

# Date partition columns of every lake table; month and day are zero-padded text.
PARTITIONS = ("year", "month", "day", "run_id")
PARTITION_FIELDS = [StructField(name, StringType(), True) for name in PARTITIONS[:3]]

# One violation of a run-level check.
VIOLATIONS = _struct(("run_id", StringType()), ("reason", StringType()), ("cards", LongType()))

__all__ = [
    "LISTING_PAGES",
    "WEB_PAGES",
    "BRONZE",
    "SILVER",
    "GOLD",
    "PARTITIONS",
    "VIOLATIONS",
]


def with_partitions(schema: StructType) -> StructType:
    """``schema`` plus text year, month and day partition columns, as read back from the lake."""
    return StructType(list(schema.fields) + PARTITION_FIELDS)
