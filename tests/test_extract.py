"""HTML card extraction: the golden page, lenient-markup edge cases, and foreign markup."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.operators import checks, extract, landings
from shelflake.operators.extract import LIST_ITEM_SPEC, LISTING_SPEC, CardParser, CardSpec, Field, Selector
from tests import golden



def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def _landing(run_id, html, status=200, minute=0):
    return (run_id, "https://shop.example/list", status, html, dt.datetime(2026, 7, 19, 20, minute))


def test_parser_lenient_markup():
    spec = CardSpec(Selector("div", "card"), (Field("id", attribute="data-id", required=True),
                                               Field("name", selector=Selector("p", "n")),
                                               Field("link", selector=Selector("a"))))
    # Made-up markup for the test: broken nesting, decoys and raw-text elements on purpose.
    html = """<script>var s = "<div class='card' data-id='no'></div></p>";</script>
    <div class="x card y" data-id="1"><p class="n">One<p>unclosed</p></p><a>first &amp; only</a><a>second</a></div>
    <div class="card" data-id><p class="n"></p></div>
    <div class="cards" data-id="decoy"></div>
    <div class="card"><div class="card" data-id="inner"><a>in<br>ner</a></div><a>outer</a></div>
    </span></div><div class="CARD" data-id="case"></div>
    <div class="card" data-id="5"><p class="n">x<style>p{}</style><!-- c -->y &lt;z&gt;</p>"""
    cards = CardParser(spec).parse(html)
    assert cards == [
        ["1", "Oneunclosed", "first & only"],
        ["", "", None],
        [None, None, "inner"],
        ["inner", None, "inner"],
        ["5", "xy <z>", None],
    ]


def test_checks_and_reasons(spark):
    # Made-up pages for the test: one without cards, one missing an author, one with a bad price.
    no_cards = "<html><div class='box-productos'>nothing</div></html>"
    missing = golden.PAGE.replace('<div class="autor">Luis Soto</div><div class="autor">Otra Persona</div>', "")
    bad_price = golden.PAGE.replace('data-precio="5000"', 'data-precio="agotado"')
    pages = _pages(spark, [
        _landing("20260719_000001", golden.PAGE),
        _landing("20260719_000002", no_cards),
        _landing("20260719_000003", missing),
        _landing("20260719_000004", bad_price),
        _landing("20260719_000005", None, status=500),
        _landing("2026-07-19", golden.PAGE),
        _landing("20260719_000006", golden.PAGE, status=301),
        _landing("20260719_000007", golden.PAGE, status=503, minute=1),
        _landing("20260719_000007", no_cards, status=200, minute=0),
    ])
    checked = checks.with_page_checks(landings.latest_pages(pages))
    got = {(r["run_id"], r["reason"], r["cards"]) for r in checks.page_violations(checked).collect()}
    assert got == {
        ("20260719_000002", "no_cards", 0),
        ("20260719_000003", "missing_field", 4),
        ("20260719_000004", "bad_price", 4),
        ("20260719_000005", "bad_status", 0),
        ("2026-07-19", "bad_run_id", 0),
        ("20260719_000006", "bad_status", 0),
        ("20260719_000007", "bad_status", 0),
    }
    latest = landings.latest_pages(pages)
    assert {(r["run_id"], r["rank"], r["field"]) for r in checks.required_field_check(
        latest.where(F.col("status").between(200, 299))).collect()} == {("20260719_000003", 4, "author")}


def test_foreign_markup_cards(spark, sf001):
    from shelflake.plans import page_queries

    df = page_queries.foreign_markup_extract(spark, sf001)
    assert df.columns == ["page_id", "rank", "text"]
    assert df.count() == 1413
    assert LIST_ITEM_SPEC.card.tag == "li"


def test_page_profile_and_custom_spec(spark):
    from shelflake.operators.extract import explode_cards, parse_pages

    pages = _pages(spark, [_landing(golden.RUN_ID, golden.PAGE), _landing(golden.RUN_ID, golden.PAGE),
                           _landing("20260719_000009", None, status=404)])
    prof = {r["run_id"]: r for r in landings.page_profile(pages).collect()}
    assert len(prof) == 2
    ok = prof[golden.RUN_ID]
    assert (ok["cards"], ok["discounted"], ok["distinct_products"]) == (4, 3, 3)
    assert ok["html_bytes"] == len(golden.PAGE.encode("utf-8"))
    missing = prof["20260719_000009"]
    assert (missing["cards"], missing["html_bytes"]) == (0, None)
    # Another layout over the same page: every h3 inside a card is read as a record of its own.
    spec = CardSpec(Selector("h3", "nombre"), (Field("link_text", selector=Selector("b")),))
    rows = explode_cards(parse_pages(pages.where(F.col("status") == 200).limit(1).select("run_id", "html"), spec),
                         spec, ["run_id"]).orderBy("rank").collect()
    assert [(r["rank"], r["link_text"]) for r in rows] == [(1, None), (2, "Viento"), (3, None), (4, None)]


def test_blank_text_between_tags_shrinks_in_listings_only():
    """Made-up markup: runs of white space alone, with text beside them, and in elements that keep them."""
    def title(inner):
        return CardParser(LISTING_SPEC).parse(f'<div class="box-producto"><h3 class="nombre">{inner}</h3></div>')[0][1]

    assert title("<b>A</b>   <i>B</i>") == "A B"
    assert title("<b>A</b> \t\n  <i>B</i>") == "A\nB"
    assert title("<b>A</b>  <!-- x -->  <i>B</i>") == "A  B"
    assert title("<b>A</b>  </u>  <i>B</i>") == "A  B"
    assert title("<b>A</b> &#32; <i>B</i>") == "A B"
    assert title("<b>A  </b>and   more<i>B</i>") == "A  and   moreB"
    assert title("<b>A</b>\u00a0 \u00a0<i>B</i>") == "A\u00a0 \u00a0B"
    assert title("<pre><b>A</b>   <i>B</i></pre>") == "A   B"
    assert CardParser(LIST_ITEM_SPEC).parse("<li><a><b>A</b>   <i>B</i></a>") == [["A   B"]]


def test_few_pages_are_held_at_a_time():
    """However many pages come in one batch."""
    schema = pa.schema({"id": pa.int64(), "cards": pa.list_(pa.struct({"rank": pa.int64(), "text": pa.string()}))})
    parse = extract._parse_batches(extract.LIST_ITEM_SPEC, 1, None, [0], schema)
    pages = pa.record_batch({"id": range(100), "html": [f"<li><a>{k}</a>" for k in range(100)]})
    found = list(parse(iter([pages])))
    assert max(map(len, found)) <= extract.PAGES_AT_ONCE < 100
    assert [(r["id"], r["cards"][0]["text"]) for b in found for r in b.to_pylist()] == [(k, str(k)) for k in range(100)]
