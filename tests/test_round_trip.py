"""Exact round trips and rank-error bounds for queries with no SQL statement."""

from __future__ import annotations

import datetime as dt
import html
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.operators import checks, landings
from shelflake.plans import listing_queries
from tests.compare import duckdb_rows

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def _card(row) -> str:
    """One card in the listing layout; NULL optional fields leave their element out."""
    def e(s: str) -> str:
        return html.escape(s, quote=True)

    parts = [f'<div class="item box-producto" data-id_producto="{e(row["product_id"])}" data-precio="{e(row["price"])}">',
             f'<a href="/x"><img src="x.jpg"><h3 class="nombre"> {e(row["title"])} </h3></a>',
             f'<div class="autor">{e(row["author"])}</div>', f'<div class="metas">{e(row["metadata"])}</div>']
    if row["discount_pct"] is not None:
        parts.append(f'<div class="descuento-v2">{e(row["discount_pct"])}</div>')
    if row["list_price"] is not None:
        parts.append(f"<del>{e(row['list_price'])}</del>")
    return "\n".join(parts) + "<p>Agregar</div>"


def test_price_quantiles_rank_error(spark, sf001):
    got = {r["month"]: r for r in listing_queries.approx_price_quantiles(spark, sf001).collect()}
    rows, _ = duckdb_rows(sf001, """
        SELECT strftime(arg_min_null(snapshot_date, rank), '%Y-%m') AS month, arg_min_null(price, rank) AS price
        FROM typed_cards GROUP BY run_id, product_id""")
    prices = defaultdict(list)
    for month, price in rows:
        prices[month].append(price)
    assert set(got) == set(prices)
    for month, values in prices.items():
        values.sort()
        n = len(values)
        assert got[month]["listings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[month][col]]
            assert any(abs(p - target) <= slack for p in positions), (month, col)


def test_empty_pages_are_listed(spark):
    decoys = "<div class='box-producto-banner'>x</div><div class='box-productos'></div>"
    pages = spark.createDataFrame([
        # Made-up pages for the test: a decoy-only page and a page whose only card is nested in a decoy.
        ("20260101_000001", "u", 200, decoys, dt.datetime(2026, 1, 1)),
        ("20260101_000002", "u", 200, "<div class='box-productos'><div class='box-producto' data-id_producto='1'></div></div>",
         dt.datetime(2026, 1, 1)),
        ("20260101_000003", "u", 500, None, dt.datetime(2026, 1, 1)),
    ], schemas.LISTING_PAGES)
    out = checks.empty_pages(landings.latest_pages(pages)).collect()
    assert [(r["run_id"], r["html_bytes"]) for r in out] == [("20260101_000001", len(decoys.encode("utf-8")))]
