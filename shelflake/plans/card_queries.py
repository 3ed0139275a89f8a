"""Queries over raw and typed card tables: cleaning rules, Silver rejects and the Gold model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions import clean
from shelflake.operators import checks, model, silver
from shelflake.plans import sql_text
from shelflake.sources import tables


def _distinct_cards(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """One row per ``(run_id, rank)`` of the raw cards (repeats are identical copies)."""
    return tables.scraped_cards(spark, folder).select("run_id", "rank", *cols).dropDuplicates(["run_id", "rank"])


def clean_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Text before the first comma, stripped; NULL for '' or a leading comma."""
    return _distinct_cards(spark, folder, "metadata").withColumn("publisher", clean.publisher("metadata"))


def clean_year(spark: SparkSession, folder: str) -> DataFrame:
    """First standalone four-digit number anywhere in the text; 0 when none."""
    return _distinct_cards(spark, folder, "metadata").withColumn("pub_year", clean.pub_year("metadata"))


def clean_edition(spark: SparkSession, folder: str) -> DataFrame:
    """First segment naming an edition, stripped; 'n/a' when none."""
    return _distinct_cards(spark, folder, "metadata").withColumn("edition", clean.edition("metadata"))


def clean_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Leftmost condition keyword; NULL when none."""
    return _distinct_cards(spark, folder, "metadata").withColumn("item_condition", clean.item_condition("metadata"))


def clean_binding(spark: SparkSession, folder: str) -> DataFrame:
    """Leftmost binding keyword; 'n/a' when none."""
    return _distinct_cards(spark, folder, "metadata").withColumn("binding", clean.binding("metadata"))


def clean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw final price typed as a whole number, with ``ok`` false where it cannot be typed."""
    value = clean.price_value("price")
    return _distinct_cards(spark, folder, "price").select(
        "run_id", "rank", "price", value.alias("price_value"), value.isNotNull().alias("ok"))


def clean_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Leading digits of a discount badge as an int; 0 when absent, unsigned-less or too large."""
    return _distinct_cards(spark, folder, "discount_pct").withColumn(
        "discount_value", clean.discount_value("discount_pct"))


def clean_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Digits of a crossed-out price as an int; 0 when unusable."""
    return _distinct_cards(spark, folder, "list_price").withColumn(
        "list_price_value", clean.list_price_value("list_price"))


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose final price cannot be typed; their runs are kept out of Silver."""
    return checks.price_rejects(tables.scraped_cards(spark, folder)).dropDuplicates(["run_id", "rank"])


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.typed_cards(spark, folder)


def dim_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and case-insensitive publisher name; all NULL publishers are one row."""
    return model.dim_publisher(_typed(spark, folder))


def dim_author(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and case-insensitive author text (never split; padding kept)."""
    return model.dim_author(_typed(spark, folder))


def dim_book(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and product: stripped title and author/publisher keys."""
    return model.dim_book(_typed(spark, folder))


def fact_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, each product's lowest rank and date; ranks keep the gaps left by repeats."""
    return model.fact_ranking(_typed(spark, folder))


def book_key_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose author or publisher lookup missed although a name was present."""
    return model.book_key_misses(_typed(spark, folder))


def current_books(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known title and keys of every product: its row in the greatest run id."""
    return model.current_books(_typed(spark, folder))


def top_publishers_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` publishers holding the most fact rows with rank <= ``places`` over all runs."""
    return model.top_publishers_top3(_typed(spark, folder))


def metadata_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata wordings that no cleaning rule recognises, so that the rules can be extended."""
    return silver.metadata_leftovers(_distinct_cards(spark, folder, "product_id", "metadata", "snapshot_date"))


# Plain-SQL statements of what the queries above return, over the same tables as views.
# Word boundaries: the engine's regex has no look-arounds, so a match is anchored by a
# non-word character or the text edge on each side and the middle group is taken.


def _bounded(core: str, edge: str = r"[^\pL\pN_]") -> str:
    return f"(?:^|{edge})({core})(?:{edge}|$)"


_DISTINCT_CARDS = "(SELECT DISTINCT ON (run_id, rank) * FROM scraped_cards)"

CLEAN_PUBLISHER_SQL = f"""
SELECT run_id, rank, metadata,
       CASE WHEN regexp_matches(metadata, '^[^,]+') THEN {sql_text.strip("regexp_extract(metadata, '^[^,]+')")} END AS publisher
FROM {_DISTINCT_CARDS}"""

CLEAN_YEAR_SQL = f"""
SELECT run_id, rank, metadata,
       coalesce(TRY_CAST(nullif(regexp_extract(metadata, '{_bounded("[0-9]{4}")}', 1), '') AS INT), 0) AS pub_year
FROM {_DISTINCT_CARDS}"""

CLEAN_EDITION_SQL = f"""
SELECT run_id, rank, metadata,
       coalesce(list_filter(list_transform(string_split(metadata, ','), lambda s: {sql_text.strip("s")}),
                            lambda s: regexp_matches(s, '{_bounded("edici[óo]n", r"[^\pL\pN]")}'))[1], 'n/a') AS edition
FROM {_DISTINCT_CARDS}"""

CLEAN_CONDITION_SQL = f"""
SELECT run_id, rank, metadata,
       nullif(regexp_extract(metadata, '{_bounded("Nuevo|Usado|Como nuevo")}', 1), '') AS item_condition
FROM {_DISTINCT_CARDS}"""

CLEAN_BINDING_SQL = f"""
SELECT run_id, rank, metadata,
       coalesce(nullif(regexp_extract(metadata, '{_bounded("Tapa Blanda|Tapa Dura|Rústica con Solapas|Rústica")}', 1), ''),
                'n/a') AS binding
FROM {_DISTINCT_CARDS}"""

CLEAN_PRICE_SQL = f"""
SELECT run_id, rank, price, TRY_CAST(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INT) AS price_value,
       TRY_CAST(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INT) IS NOT NULL AS ok
FROM {_DISTINCT_CARDS}"""

CLEAN_DISCOUNT_SQL = f"""
SELECT run_id, rank, discount_pct,
       coalesce(TRY_CAST(nullif(regexp_extract(discount_pct, '^[0-9]+'), '') AS INT), 0) AS discount_value
FROM {_DISTINCT_CARDS}"""

CLEAN_LIST_PRICE_SQL = f"""
SELECT run_id, rank, list_price,
       coalesce(TRY_CAST(nullif(regexp_replace(list_price, '[^0-9]', '', 'g'), '') AS INT), 0) AS list_price_value
FROM {_DISTINCT_CARDS}"""

SILVER_REJECTS_SQL = f"""
SELECT run_id, rank, price,
       CASE WHEN regexp_replace(price, '[^0-9]', '', 'g') = '' THEN 'no_digits' ELSE 'overflow' END AS reason
FROM {_DISTINCT_CARDS}
WHERE TRY_CAST(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INT) IS NULL AND price IS NOT NULL"""

DIM_PUBLISHER_SQL = f"""
SELECT run_id, coalesce({sql_text.hash_key("lower(publisher)")}, -1) AS publisher_id,
       arg_min_null(publisher, rank) AS publisher_name
FROM typed_cards GROUP BY run_id, lower(publisher)"""

DIM_AUTHOR_SQL = f"""
SELECT run_id, {sql_text.hash_key("lower(author)")} AS author_id, arg_min_null(author, rank) AS author_name
FROM typed_cards GROUP BY run_id, lower(author)"""

_BOOK_ROWS = f"""book_rows AS (
  SELECT b.*, {sql_text.strip("b.title")} AS book_title,
         CASE WHEN EXISTS (SELECT 1 FROM typed_cards t WHERE t.run_id = b.run_id
                           AND lower(t.author) = lower({sql_text.strip("b.author")}))
              THEN {sql_text.hash_key(f"lower({sql_text.strip('b.author')})")} END AS author_id,
         CASE WHEN EXISTS (SELECT 1 FROM typed_cards t WHERE t.run_id = b.run_id
                           AND lower(t.publisher) = lower({sql_text.strip("b.publisher")}))
              THEN {sql_text.hash_key(f"lower({sql_text.strip('b.publisher')})")} END AS publisher_id
  FROM (SELECT run_id, product_id, min(rank) AS rank, arg_min_null(title, rank) AS title,
               arg_min_null(author, rank) AS author, arg_min_null(publisher, rank) AS publisher
        FROM typed_cards GROUP BY run_id, product_id) b)"""

DIM_BOOK_SQL = f"""
WITH {_BOOK_ROWS}
SELECT run_id, product_id AS book_id, book_title, author_id, publisher_id FROM book_rows"""

FACT_RANKING_SQL = """
SELECT run_id, product_id AS book_id, min(rank) AS rank, snapshot_date AS rank_date
FROM typed_cards GROUP BY run_id, product_id, snapshot_date"""

BOOK_KEY_MISSES_SQL = f"""
WITH {_BOOK_ROWS}
SELECT run_id, product_id AS book_id, 'author' AS side, author AS raw_name FROM book_rows WHERE author_id IS NULL
UNION ALL
SELECT run_id, product_id, 'publisher', publisher FROM book_rows WHERE publisher_id IS NULL AND publisher IS NOT NULL"""

CURRENT_BOOKS_SQL = f"""
WITH {_BOOK_ROWS}
SELECT product_id, arg_max_null(book_title, run_id) AS book_title, arg_max_null(author_id, run_id) AS author_id,
       arg_max_null(publisher_id, run_id) AS publisher_id, max(run_id) AS last_run, arg_max_null(rank, run_id) AS last_rank
FROM book_rows GROUP BY product_id"""

TOP_PUBLISHERS_TOP3_SQL = f"""
WITH {_BOOK_ROWS},
fact AS (SELECT run_id, product_id, min(rank) AS rank FROM typed_cards GROUP BY run_id, product_id, snapshot_date),
dim_publisher AS (SELECT DISTINCT run_id, coalesce({sql_text.hash_key("lower(publisher)")}, -1) AS publisher_id FROM typed_cards),
counts AS (
  SELECT b.publisher_id, count(*) AS places
  FROM fact f JOIN book_rows b USING (run_id, product_id)
  JOIN dim_publisher d ON d.run_id = b.run_id AND d.publisher_id = b.publisher_id
  WHERE f.rank <= 3 GROUP BY b.publisher_id)
SELECT (row_number() OVER (ORDER BY places DESC, publisher_id))::INT AS position, publisher_id, places
FROM counts ORDER BY places DESC, publisher_id LIMIT 10"""

METADATA_LEFTOVERS_SQL = f"""
WITH parts AS (SELECT DISTINCT run_id, rank, product_id, snapshot_date,
                      {sql_text.strip("unnest(string_split(metadata, ',')[2:])")} AS part FROM scraped_cards)
SELECT part, count(*) AS cards, count(DISTINCT product_id) AS books, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date
FROM parts
WHERE part <> '' AND coalesce(TRY_CAST(nullif(regexp_extract(part, '{_bounded("[0-9]{4}")}', 1), '') AS INT), 0) = 0
  AND NOT regexp_matches(part, '{_bounded("edici[óo]n", r"[^\pL\pN]")}')
  AND NOT regexp_matches(part, '{_bounded("Nuevo|Usado|Como nuevo|Tapa Blanda|Tapa Dura|Rústica")}')
GROUP BY part"""
