"""Cleaning rules on hand-written metadata and price texts, including odd ones."""

from __future__ import annotations

import time

import pytest

from shelflake.functions import clean, runid
from shelflake.functions.text import strip

METADATA_CASES = [
    # metadata, publisher, pub_year, edition, item_condition, binding
    ("Nuevo Siglo 2000, 2018, Rústica, Usado", "Nuevo Siglo 2000", 2000, "n/a", "Nuevo", "Rústica"),
    ("Sur, 12345, 3 edicion, tapa dura, Como Nuevo", "Sur", 0, "3 edicion", "Nuevo", "n/a"),
    ("ediciones b, 1999, reedición", "ediciones b", 1999, "n/a", None, "n/a"),
    ("2020, Tapa Blanda", "2020", 2020, "n/a", None, "Tapa Blanda"),
    ("Añ2019, Nuevos", "Añ2019", 0, "n/a", None, "n/a"),
    ("", None, 0, "n/a", None, "n/a"),
    (", 2020, Nuevo", None, 2020, "n/a", "Nuevo", "n/a"),
    ("Planeta, 2021, 1ra edición, Tapa Blanda, Nuevo", "Planeta", 2021, "1ra edición", "Nuevo", "Tapa Blanda"),
    ("Alba , 2019, 2 Edición, Rústica con Solapas, Como nuevo", "Alba", 2019, "n/a", "Como nuevo",
     "Rústica con Solapas"),
    ("\tEditorial Tinta , 1999_2000, edición de bolsillo ,Tapa Dura", "Editorial Tinta", 0,
     "edición de bolsillo", None, "Tapa Dura"),
    ("Lumen, 2010, 2da_edición_x, Usado_", "Lumen", 2010, "2da_edición_x", None, "n/a"),
    (None, None, 0, "n/a", None, "n/a"),
]


def test_metadata_rules(spark):
    df = spark.createDataFrame([(m,) for m, *_ in METADATA_CASES], "metadata string")
    out = df.select("metadata", clean.publisher("metadata").alias("p"), clean.pub_year("metadata").alias("y"),
                    clean.edition("metadata").alias("e"), clean.item_condition("metadata").alias("c"),
                    clean.binding("metadata").alias("b")).collect()
    got = {r["metadata"]: (r["p"], r["y"], r["e"], r["c"], r["b"]) for r in out}
    for m, *expected in METADATA_CASES:
        assert got[m] == tuple(expected), m


def test_edition_search_is_linear_in_the_text(spark):
    df = spark.createDataFrame([("Alba" * 100_000 + ", 2da edición, x",)], "metadata string")
    start = time.monotonic()
    assert df.select(clean.edition("metadata"), clean.edition("metadata", any_case=True)).first() == ("2da edición", "2da edición")
    assert time.monotonic() - start < 20


PRICE_CASES = [
    # input, price value, discount value, list price value
    ("$ 12.990", 12990, 0, 12990),
    ("12990.50", 1299050, 12990, 1299050),
    ("-30%", 30, 0, 30),
    ("100%", 100, 100, 100),
    ("7,5%", 75, 7, 75),
    ("agotado", None, 0, 0),
    ("", None, 0, 0),
    ("2147483648", None, 0, 0),
    ("$ 13.990", 13990, 0, 13990),
    (" 30%", 30, 0, 30),
    (None, None, 0, 0),
]


def test_price_rules(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PRICE_CASES], "v string")
    out = df.select("v", clean.price_value("v").alias("p"), clean.discount_value("v").alias("d"),
                    clean.list_price_value("v").alias("l"), clean.price_problem("v").alias("why")).collect()
    got = {r["v"]: (r["p"], r["d"], r["l"]) for r in out}
    for v, *expected in PRICE_CASES:
        assert got[v] == tuple(expected), v
    why = {r["v"]: r["why"] for r in out}
    assert why["agotado"] == "no_digits" and why[""] == "no_digits" and why["2147483648"] == "overflow"
    assert why[None] is None and why["$ 12.990"] is None


def test_strict_price_cast_fails_on_bad_input(spark):
    df = spark.createDataFrame([("agotado",)], "price string")
    with pytest.raises(Exception):
        df.select(clean.digits_only("price").cast("int")).collect()


def test_strip_unicode_whitespace(spark):
    df = spark.createDataFrame([(" \t\nAna 　",), ("a  b",), (None,)], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == ["Ana", "a  b", None]


@pytest.mark.parametrize("run_id,valid,date", [
    ("20260719_191544", True, "2026-07-19"),
    ("2026-07-19", False, None),
    ("20260230_000000", False, None),
    ("20261301_000000", False, None),
    ("20260719_246000", False, None),
    ("20260719_1915440", False, None),
    (" 20260719_191544", False, None),
])
def test_run_ids(spark, run_id, valid, date):
    row = spark.createDataFrame([(run_id,)], "run_id string").select(
        runid.is_valid("run_id").alias("v"), runid.date_text("run_id").alias("d")).first()
    assert (row["v"], row["d"]) == (valid, date)


def test_snapshot_date_parse(spark):
    row = spark.createDataFrame([("2026-07-19",)], "s string").select(clean.snapshot_date("s")).first()
    assert str(row[0]) == "2026-07-19"
