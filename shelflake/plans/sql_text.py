"""Shared fragments of the plain-SQL statements that state what the queries return.

The statements are written for an embedded SQL engine over the same tables registered as views
(``listing_pages``, ``scraped_cards``, ``typed_cards``, ``daily_cards``, ``pages``); tests run them and compare.
"""

# Unicode White_Space as an RE2 character class (RE2's own \s is ASCII-only).
WS = r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(expr: str) -> str:
    """SQL that strips Unicode whitespace at both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def name_key(expr: str) -> str:
    """SQL of the name key: NFC, stripped, inner whitespace runs made one space, lower-cased."""
    return f"lower(regexp_replace({strip(f'nfc_normalize({expr})')}, '{WS}+', ' ', 'g'))"


def hash_key(expr: str) -> str:
    """SQL of the 60-bit MD5 key of a text."""
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def listings_cte(*cols: str) -> str:
    """``listings`` CTE: one row per run and product from its lowest-rank typed card."""
    extra = "".join(f", arg_min_null({c}, rank) AS {c}" for c in cols)
    return f"listings AS (SELECT run_id, product_id, min(rank) AS rank{extra} FROM typed_cards GROUP BY ALL)"


RUN_PAIRS_CTE = """run_pairs AS (
  SELECT run_id, prev_run_id FROM (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
    FROM (SELECT DISTINCT run_id FROM typed_cards)) WHERE prev_run_id IS NOT NULL)"""
