"""Cleaning rules that turn raw card text into typed Silver columns.

Each rule is a pure column expression, so a Silver projection stays one whole-stage-codegen
span with no Python.  Word boundaries are written as explicit look-arounds over Unicode
letters, digits and underscore, and digits are ASCII ``0-9``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.text import strip

# Not a letter, digit or underscore (Unicode-aware), before and after a match.
_WORD = r"[\p{L}\p{Nd}_]"
_BEFORE = rf"(?<!{_WORD})"
_AFTER = rf"(?!{_WORD})"
# The edition word only needs no letter or digit beside it.
_ALNUM = r"[\p{L}\p{Nd}]"

# Text before the first comma.
PUBLISHER = r"^[^,]+"
# A standalone run of exactly four digits.
YEAR = rf"{_BEFORE}[0-9]{{4}}{_AFTER}"
# The first comma-separated segment holding the lower-case word edición or edicion.  Matches can only start where a
# segment does; else a segment without the word is searched again from each of its characters.
EDITION = rf"(?<![^,])[^,]*(?<!{_ALNUM})edici[óo]n(?!{_ALNUM})[^,]*"
# Item condition keywords.
CONDITIONS = ["Nuevo", "Usado", "Como nuevo"]
# Binding keywords; the longer Rústica form is tried first at the same position.
BINDINGS = ["Tapa Blanda", "Tapa Dura", "Rústica con Solapas", "Rústica"]
# Digits at the very start.
LEADING_DIGITS = r"^[0-9]+"
NON_DIGIT = r"[^0-9]"

NOT_AVAILABLE = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(c: Column | str, pattern: str) -> Column:
    """The first match of ``pattern``; NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def publisher(metadata: Column | str) -> Column:
    """Text before the first comma, stripped; NULL for '' or a leading comma."""
    return strip(first_match(metadata, PUBLISHER))


def pub_year(metadata: Column | str) -> Column:
    """First standalone four-digit number anywhere in the text; 0 when none."""
    return F.coalesce(first_match(metadata, YEAR).try_cast("int"), F.lit(0))


def keyword(metadata: Column | str, words: list[str], any_case: bool = False) -> Column:
    """The leftmost of some keywords in their own spelling, the first listed at one place; NULL when none.

    With ``any_case`` the lower-cased text is searched for the lower-cased keywords.
    """
    searched = [w.lower() for w in words] if any_case else words
    found = first_match(F.lower(_col(metadata)) if any_case else metadata, rf"{_BEFORE}(?:{'|'.join(searched)}){_AFTER}")
    return F.coalesce(*[F.when(found == w.lower(), F.lit(w)) for w in words]) if any_case else found


def edition(metadata: Column | str, any_case: bool = False) -> Column:
    """First segment naming an edition, stripped; 'n/a' when none."""
    if any_case:
        named = F.filter(F.split(_col(metadata), ","), lambda part: F.lower(part).rlike(EDITION))
        return F.coalesce(strip(F.get(named, 0)), F.lit(NOT_AVAILABLE))
    return F.coalesce(strip(first_match(metadata, EDITION)), F.lit(NOT_AVAILABLE))


def item_condition(metadata: Column | str, any_case: bool = False) -> Column:
    """Leftmost condition keyword; NULL when none."""
    return keyword(metadata, CONDITIONS, any_case)


def binding(metadata: Column | str, any_case: bool = False) -> Column:
    """Leftmost binding keyword; 'n/a' when none."""
    return F.coalesce(keyword(metadata, BINDINGS, any_case), F.lit(NOT_AVAILABLE))


def digits_only(c: Column | str) -> Column:
    """Delete every character that is not 0-9; signs and separators are not interpreted."""
    return F.regexp_replace(_col(c), NON_DIGIT, "")


def price_value(price: Column | str) -> Column:
    """The digits of a price as an int; NULL when no digit is left or it overflows 32 bits."""
    digits = digits_only(price)
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def price_problem(price: Column | str) -> Column:
    """Why a final price cannot be typed: 'no_digits', 'overflow', or NULL when it can."""
    digits = digits_only(price)
    return (F.when(_col(price).isNull(), F.lit(None).cast("string"))
            .when(F.length(digits) == 0, F.lit("no_digits"))
            .when(digits.try_cast("int").isNull(), F.lit("overflow")))


def discount_value(discount: Column | str) -> Column:
    """Leading digits of a discount badge as an int; 0 when absent, unsigned-less or too large."""
    return F.coalesce(first_match(discount, LEADING_DIGITS).try_cast("int"), F.lit(0))


def list_price_value(list_price: Column | str) -> Column:
    """Digits of a crossed-out price as an int; 0 when unusable."""
    return F.coalesce(price_value(list_price), F.lit(0))


def snapshot_date(text: Column | str) -> Column:
    """The ``yyyy-MM-dd`` snapshot date as a date."""
    return F.to_date(_col(text), "yyyy-MM-dd")
