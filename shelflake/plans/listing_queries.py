"""Queries over typed cards (Silver rows) built on listings: rankings, prices, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import consensus, names, prices, rankings, spelling
from shelflake.plans import sql_text
from shelflake.operators.listings import listings
from shelflake.session import checkpoint_root
from shelflake.sources import tables


def _listings(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return listings(tables.typed_cards(spark, folder), *cols)


def book_daily_best_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day: best rank, runs listing it and mean rank."""
    return rankings.book_daily_best_rank(_listings(spark, folder, "snapshot_date"))


def days_on_list(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime per product: first/last day, distinct days and runs, best rank, top-ten runs."""
    return rankings.days_on_list(_listings(spark, folder, "snapshot_date"))


def new_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, products not listed in the run just before it (the first run gives none)."""
    return rankings.new_entries(_listings(spark, folder))


def dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, products of the run just before it that are gone, with their previous rank."""
    return rankings.dropouts(_listings(spark, folder))


def rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Rank change of products listed in a run and in the run before it (positive = climbed)."""
    return rankings.rank_moves(_listings(spark, folder))


def biggest_climbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ``top`` largest climbs (ties by run id, then product id)."""
    return rankings.biggest_climbers(_listings(spark, folder, "snapshot_date"))


def longest_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Longest stretch of consecutive calendar days each product was listed."""
    return rankings.longest_streak(tables.typed_cards(spark, folder))


def weekly_top_books(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week (Monday), the ``top`` products with the most runs ranked <= ``cutoff``."""
    return rankings.weekly_top_books(_listings(spark, folder, "snapshot_date"))


def consensus_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of every book by all bestseller lists together; sort by it to rank books that never met."""
    return consensus.consensus_strengths(_listings(spark, folder))


def list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of the top ``cutoff`` sets of each run and the run before it."""
    return rankings.list_overlap(_listings(spark, folder))


def rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation between each run and the run before it, over products in both."""
    return rankings.rank_correlation(_listings(spark, folder))


def rank_gaps_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs where one product occupies several places: ranks, products, repeated products, max rank."""
    return rankings.rank_gaps_audit(tables.scraped_cards(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: min, max and latest price, listings, and the number of price changes."""
    return prices.price_history(_listings(spark, folder, "price"))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing whose price differs from the product's previous listing."""
    return prices.price_changes(_listings(spark, folder, "price"))


def discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: listings, discounted listings, mean and max discount, mean price."""
    return prices.discount_summary(_listings(spark, folder, "snapshot_date", "price", "discount_pct"))


def discount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose stated discount is more than ``tolerance`` points off the implied one."""
    return prices.discount_consistency(_listings(spark, folder, "price", "list_price", "discount_pct"))


def discount_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Each discount against the book's lowest price in the 30 days before it, to expose those that save nothing."""
    return prices.discount_savings(listings(tables.daily_cards(spark, folder), "snapshot_date", "price", "discount_pct"))


def discount_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each discount with the number of its publisher's other discounts at the same time, to tell sales from single offers."""
    return prices.discount_overlaps(listings(tables.daily_cards(spark, folder), "snapshot_date", "discount_pct", "publisher"))


def price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting prices of each book, without spikes and short offers."""
    return prices.price_levels(listings(tables.daily_cards(spark, folder), "snapshot_date", "price"))


def cards_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and distinct books by month, binding and condition, with subtotals and total."""
    return prices.cards_rollup(_listings(spark, folder, "snapshot_date", "binding", "item_condition"))


def pub_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, books and mean age per publication year (0 = unknown, age NULL)."""
    return prices.pub_year_profile(_listings(spark, folder, "snapshot_date", "pub_year"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly approximate median and 90th-percentile listing price (rank error <= 0.01%)."""
    return prices.price_quantiles(_listings(spark, folder, "snapshot_date", "price"))


def author_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of listings per author key (case, padding and normal form merged)."""
    return names.author_share_monthly(_listings(spark, folder, "snapshot_date", "author"))


def publisher_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: listings with a publisher, distinct publishers, HHI and the top-``top`` share."""
    return names.publisher_concentration(_listings(spark, folder, "snapshot_date", "publisher"))


def author_top10_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per author key: days and books with a top-``cutoff`` listing, and the first such day."""
    return names.author_top10_days(_listings(spark, folder, "snapshot_date", "author"))


def author_publisher_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each author key appears with each publisher key: listings and books."""
    return names.author_publisher_pairs(_listings(spark, folder, "author", "publisher"))


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products shown under more than one (edge-stripped) title, with the sorted titles."""
    return names.title_variants(tables.scraped_cards(spark, folder))


def product_author_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products credited to several author keys across all raw cards."""
    return names.product_author_conflicts(tables.scraped_cards(spark, folder))


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Author keys written with several raw spellings, with the spellings and card count."""
    return names.author_name_variants(tables.scraped_cards(spark, folder))


def author_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Author names one typing slip away from a more frequent name, with the books that both share."""
    checkpoint_root(spark)
    return spelling.author_misspellings(tables.scraped_cards(spark, folder))


def rank_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """How much each book's rank moves within a week: spread and standard deviation per ISO week."""
    return rankings.rank_volatility(_listings(spark, folder, "snapshot_date"))


def publisher_debuts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How many books each publisher brings onto the list for the first time, per month."""
    return names.publisher_debuts_monthly(_listings(spark, folder, "snapshot_date", "publisher"))


# Plain-SQL statements of what the queries above return, over the same tables as views.

BOOK_DAILY_BEST_RANK_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date")}
SELECT product_id, snapshot_date, min(rank) AS best_rank, count(DISTINCT run_id) AS runs_listed,
       avg(rank)::DOUBLE AS mean_rank
FROM listings GROUP BY product_id, snapshot_date"""

DAYS_ON_LIST_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date")}
SELECT product_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS days_listed, count(DISTINCT run_id) AS runs_listed,
       min(rank) AS best_rank, count(*) FILTER (WHERE rank <= 10) AS top10_runs
FROM listings GROUP BY product_id"""

NEW_ENTRIES_SQL = f"""
WITH {sql_text.listings_cte()}, {sql_text.RUN_PAIRS_CTE}
SELECT l.run_id, l.product_id, l.rank FROM listings l JOIN run_pairs p USING (run_id)
WHERE NOT EXISTS (SELECT 1 FROM listings q WHERE q.run_id = p.prev_run_id AND q.product_id = l.product_id)"""

DROPOUTS_SQL = f"""
WITH {sql_text.listings_cte()}, {sql_text.RUN_PAIRS_CTE}
SELECT p.run_id, q.product_id, q.rank AS prev_rank FROM run_pairs p JOIN listings q ON q.run_id = p.prev_run_id
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.run_id = p.run_id AND l.product_id = q.product_id)"""

RANK_MOVES_SQL = f"""
WITH {sql_text.listings_cte()}, {sql_text.RUN_PAIRS_CTE}
SELECT l.run_id, l.product_id, q.rank AS prev_rank, l.rank, q.rank - l.rank AS change
FROM listings l JOIN run_pairs p USING (run_id) JOIN listings q ON q.run_id = p.prev_run_id AND q.product_id = l.product_id"""

BIGGEST_CLIMBERS_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date")}, {sql_text.RUN_PAIRS_CTE},
moves AS (
  SELECT l.snapshot_date, l.run_id, l.product_id, q.rank - l.rank AS change
  FROM listings l JOIN run_pairs p USING (run_id) JOIN listings q ON q.run_id = p.prev_run_id AND q.product_id = l.product_id
  WHERE q.rank - l.rank > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY change DESC, run_id, product_id)::INT AS position
  FROM moves)
SELECT snapshot_date, position, run_id, product_id, change FROM ranked WHERE position <= 5"""

LONGEST_STREAK_SQL = """
WITH days AS (SELECT DISTINCT product_id, snapshot_date FROM typed_cards),
islands AS (
  SELECT product_id, snapshot_date,
         snapshot_date - (row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date))::INT AS g
  FROM days),
streaks AS (SELECT product_id, g, count(*)::INT AS len, min(snapshot_date) AS start FROM islands GROUP BY ALL)
SELECT product_id, max(len) AS streak_days, arg_max_null(start, (len, -epoch(start))) AS streak_start,
       count(*)::INT AS streaks
FROM streaks GROUP BY product_id"""

WEEKLY_TOP_BOOKS_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date")},
counts AS (
  SELECT date_trunc('week', snapshot_date)::DATE AS week, product_id, count(*) AS top10_runs,
         min(rank) AS best_rank
  FROM listings WHERE rank <= 10 GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY top10_runs DESC, best_rank, product_id)::INT AS position
  FROM counts)
SELECT week, position, product_id, top10_runs, best_rank FROM ranked WHERE position <= 10"""

LIST_OVERLAP_SQL = f"""
WITH {sql_text.listings_cte()}, {sql_text.RUN_PAIRS_CTE},
top AS (SELECT run_id, product_id FROM listings WHERE rank <= 20),
sizes AS (SELECT run_id, count(*) AS n FROM top GROUP BY run_id),
common AS (
  SELECT p.run_id, count(*) AS common FROM run_pairs p
  JOIN top a ON a.run_id = p.run_id JOIN top b ON b.run_id = p.prev_run_id AND b.product_id = a.product_id
  GROUP BY p.run_id)
SELECT p.run_id, p.prev_run_id, coalesce(c.common, 0) AS common,
       CASE WHEN coalesce(s.n, 0) + coalesce(t.n, 0) - coalesce(c.common, 0) > 0
            THEN coalesce(c.common, 0) / (coalesce(s.n, 0) + coalesce(t.n, 0) - coalesce(c.common, 0)) END AS jaccard
FROM run_pairs p LEFT JOIN sizes s ON s.run_id = p.run_id LEFT JOIN sizes t ON t.run_id = p.prev_run_id
LEFT JOIN common c ON c.run_id = p.run_id"""

RANK_CORRELATION_SQL = f"""
WITH {sql_text.listings_cte()}, {sql_text.RUN_PAIRS_CTE},
both_runs AS (
  SELECT p.run_id, l.rank, q.rank AS prev_rank
  FROM listings l JOIN run_pairs p USING (run_id) JOIN listings q ON q.run_id = p.prev_run_id AND q.product_id = l.product_id),
pos AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank) AS p1,
         row_number() OVER (PARTITION BY run_id ORDER BY prev_rank) AS p2 FROM both_runs),
agg AS (SELECT run_id, count(*) AS m, sum((p1 - p2) * (p1 - p2)) AS d2 FROM pos GROUP BY run_id)
SELECT p.run_id, p.prev_run_id, coalesce(a.m, 0) AS common,
       CASE WHEN a.m >= 2 THEN 1 - 6 * a.d2 / (a.m * (a.m * a.m - 1)) END::DOUBLE AS spearman
FROM run_pairs p LEFT JOIN agg a USING (run_id)"""

RANK_GAPS_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT run_id, rank, product_id FROM scraped_cards),
per AS (SELECT run_id, product_id, count(*) AS n, max(rank) AS mr FROM d GROUP BY ALL)
SELECT run_id, sum(n)::BIGINT AS cards, count(*) AS books, count(*) FILTER (WHERE n > 1) AS repeated, max(mr) AS max_rank
FROM per GROUP BY run_id HAVING count(*) FILTER (WHERE n > 1) > 0"""

PRICE_HISTORY_SQL = f"""
WITH {sql_text.listings_cte("price")},
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY run_id) AS prev_price,
                    lag(run_id) OVER (PARTITION BY product_id ORDER BY run_id) AS prev_run_id FROM listings)
SELECT product_id, min(price) AS min_price, max(price) AS max_price, arg_max_null(price, run_id) AS last_price,
       count(*) AS listings, count(*) FILTER (WHERE prev_run_id IS NOT NULL AND price <> prev_price) AS price_changes
FROM steps GROUP BY product_id"""

PRICE_CHANGES_SQL = f"""
WITH {sql_text.listings_cte("price")},
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY run_id) AS prev_price,
                    lag(run_id) OVER (PARTITION BY product_id ORDER BY run_id) AS prev_run_id FROM listings)
SELECT run_id, product_id, prev_run_id, prev_price, price,
       CASE WHEN prev_price <> 0 THEN 100.0 * (price - prev_price) / prev_price END::DOUBLE AS pct_change
FROM steps WHERE prev_run_id IS NOT NULL AND price <> prev_price"""

DISCOUNT_SUMMARY_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "price", "discount_pct")}
SELECT snapshot_date, count(*) AS listings, count(*) FILTER (WHERE discount_pct > 0) AS discounted,
       avg(discount_pct) FILTER (WHERE discount_pct > 0)::DOUBLE AS avg_discount, max(discount_pct) AS max_discount,
       avg(price)::DOUBLE AS avg_price
FROM listings GROUP BY snapshot_date"""

DISCOUNT_CONSISTENCY_SQL = f"""
WITH {sql_text.listings_cte("price", "list_price", "discount_pct")},
c AS (SELECT *, 100.0 * (list_price - price) / list_price AS implied_pct FROM listings
      WHERE list_price > 0 AND discount_pct > 0)
SELECT run_id, product_id, price, list_price, discount_pct, implied_pct::DOUBLE AS implied_pct
FROM c WHERE abs(implied_pct - discount_pct) > 1"""

CARDS_ROLLUP_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "binding", "item_condition")}
SELECT CASE grouping(month, binding, item_condition) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END::INT AS level,
       month, binding, item_condition, count(*) AS listings, count(DISTINCT product_id) AS books
FROM (SELECT strftime(snapshot_date, '%Y-%m') AS month, * FROM listings)
GROUP BY ROLLUP (month, binding, item_condition)"""

PUB_YEAR_PROFILE_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "pub_year")}
SELECT pub_year, count(*) AS listings, count(DISTINCT product_id) AS books,
       avg(CASE WHEN pub_year <> 0 THEN year(snapshot_date) - pub_year END)::DOUBLE AS avg_age
FROM listings GROUP BY pub_year"""

AUTHOR_SHARE_MONTHLY_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "author")},
k AS (SELECT strftime(snapshot_date, '%Y-%m') AS month, {sql_text.name_key("author")} AS author_key FROM listings),
per AS (SELECT month, author_key, count(*) AS listings FROM k GROUP BY ALL)
SELECT month, author_key, listings, (listings / sum(listings) OVER (PARTITION BY month))::DOUBLE AS share FROM per"""

PUBLISHER_CONCENTRATION_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "publisher")},
k AS (SELECT snapshot_date, {sql_text.name_key("publisher")} AS pk FROM listings),
per AS (SELECT snapshot_date, pk, count(*) AS n FROM k WHERE pk IS NOT NULL AND pk <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY n DESC, pk) AS rn FROM per)
SELECT snapshot_date, sum(n)::BIGINT AS listings, count(*) AS publishers,
       (sum(n * n) / (sum(n) * sum(n)))::DOUBLE AS hhi,
       (sum(n) FILTER (WHERE rn <= 5) / sum(n))::DOUBLE AS top5_share
FROM r GROUP BY snapshot_date"""

AUTHOR_TOP10_DAYS_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "author")}
SELECT {sql_text.name_key("author")} AS author_key, count(DISTINCT snapshot_date) AS top10_days,
       count(DISTINCT product_id) AS top10_books, min(snapshot_date) AS first_day
FROM listings WHERE rank <= 10 GROUP BY 1"""

AUTHOR_PUBLISHER_PAIRS_SQL = f"""
WITH {sql_text.listings_cte("author", "publisher")}
SELECT {sql_text.name_key("author")} AS author_key, {sql_text.name_key("publisher")} AS publisher_key,
       count(*) AS listings, count(DISTINCT product_id) AS books
FROM listings GROUP BY 1, 2"""

TITLE_VARIANTS_SQL = f"""
WITH t AS (SELECT DISTINCT product_id, {sql_text.strip("title")} AS t FROM scraped_cards)
SELECT product_id, count(*) AS variants, list_sort(list(t)) AS titles FROM t GROUP BY product_id HAVING count(*) >= 2"""

PRODUCT_AUTHOR_CONFLICTS_SQL = f"""
WITH k AS (SELECT product_id, {sql_text.name_key("author")} AS author_key FROM scraped_cards)
SELECT product_id, list_sort(list(DISTINCT author_key)) AS authors, count(*) AS cards
FROM k GROUP BY product_id HAVING count(DISTINCT author_key) >= 2"""

AUTHOR_NAME_VARIANTS_SQL = f"""
WITH k AS (SELECT author, {sql_text.name_key("author")} AS author_key FROM scraped_cards)
SELECT author_key, list_sort(list(DISTINCT author)) AS spellings, count(*) AS cards
FROM k WHERE author_key <> '' GROUP BY author_key HAVING count(DISTINCT author) >= 2"""

RANK_VOLATILITY_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date")}
SELECT date_trunc('week', snapshot_date)::DATE AS week, product_id, count(*) AS runs, min(rank) AS best_rank,
       max(rank) AS worst_rank, max(rank) - min(rank) AS rank_spread, stddev_samp(rank)::DOUBLE AS rank_stddev
FROM listings GROUP BY 1, 2"""

PUBLISHER_DEBUTS_MONTHLY_SQL = f"""
WITH {sql_text.listings_cte("snapshot_date", "publisher")},
first AS (SELECT product_id, arg_min_null(snapshot_date, (run_id, rank)) AS d, arg_min_null(publisher, (run_id, rank)) AS p
          FROM listings GROUP BY product_id)
SELECT strftime(d, '%Y-%m') AS month, {sql_text.name_key("p")} AS publisher_key, count(*) AS debuts
FROM first GROUP BY 1, 2"""

DISCOUNT_SAVINGS_SQL = """
WITH l AS (SELECT run_id, product_id, arg_min_null(snapshot_date, rank) AS d, arg_min_null(price, rank) AS price,
                  arg_min_null(discount_pct, rank) AS discount FROM daily_cards GROUP BY run_id, product_id),
s AS (SELECT *, count(*) FILTER (WHERE discount <= 0) OVER (PARTITION BY product_id ORDER BY run_id) AS before FROM l),
t AS (SELECT product_id, min(run_id) AS first_run, max(run_id) AS last_run, arg_min(price, run_id) AS price,
             arg_min(d, run_id) AS d FROM s WHERE discount > 0 GROUP BY product_id, before),
w AS (SELECT t.product_id, first_run, last_run, any_value(t.price) AS price, min(l.price) AS low_30d
      FROM t LEFT JOIN l ON l.product_id = t.product_id AND l.d BETWEEN t.d - 30 AND t.d - 1
      GROUP BY t.product_id, first_run, last_run)
SELECT *, (100.0 * (low_30d - price) / nullif(low_30d, 0))::DOUBLE AS saving_pct FROM w"""

DISCOUNT_OVERLAPS_SQL = f"""
WITH l AS (SELECT run_id, product_id, arg_min_null(snapshot_date, rank) AS d, arg_min_null(discount_pct, rank) AS discount,
                  arg_min_null(publisher, rank) AS publisher FROM daily_cards GROUP BY run_id, product_id),
s AS (SELECT *, count(*) FILTER (WHERE discount <= 0) OVER (PARTITION BY product_id ORDER BY run_id) AS before FROM l),
t AS (SELECT product_id, min(run_id) AS first_run, max(run_id) AS last_run, arg_min(d, run_id) AS d1, arg_max(d, run_id) AS d2,
             nullif({sql_text.name_key("arg_min_null(publisher, run_id)")}, '') AS publisher_key
      FROM s WHERE discount > 0 GROUP BY product_id, before)
SELECT product_id, first_run, last_run, publisher_key,
       CASE WHEN publisher_key IS NOT NULL THEN
         (SELECT count(*) - 1 FROM t o WHERE o.publisher_key = t.publisher_key AND o.d1 <= t.d2 AND o.d2 >= t.d1) END AS overlapping
FROM t"""

PRICE_LEVELS_SQL = """
WITH l AS (SELECT run_id, product_id, arg_min_null(snapshot_date, rank) AS d, arg_min_null(price, rank) AS price
           FROM daily_cards GROUP BY run_id, product_id),
days AS (SELECT product_id, d, arg_max(price, run_id) AS price FROM l GROUP BY product_id, d),
levels AS (SELECT product_id, d, quantile_disc(price, 0.5) OVER (PARTITION BY product_id ORDER BY d
             ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS price FROM days),
marked AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY d) IS DISTINCT FROM price AS changed FROM levels),
numbered AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY product_id ORDER BY d) AS level FROM marked)
SELECT product_id, min(d) AS first_day, max(d) AS last_day, count(*) AS listed_days, any_value(price) AS price
FROM numbered GROUP BY product_id, level"""
