"""Pages with new class names give the cards that they would give with the old ones."""

from __future__ import annotations

import re

from shelflake.operators import markup
from shelflake.operators.extract import LISTING_SPEC, explode_cards, parse_pages


def _page(books, run):
    """A made-up listing page; its first card has no id, and a banner and an empty element are in the way."""
    cards = "".join(
        f'<div class="{"destacado " if i % 3 else ""}box-producto"{"" if not i else f""" data-id_producto="{b}" """} data-precio="{b * 10 + run}">'
        f'<div class="sello"></div><h3 class="nombre"> Book <b>{b}</b></h3><div class="autor">{"" if i == 2 else f"Author {b % 4}"}</div>'
        f'<div class="metas">Alba, {1990 + b}</div><div class="precios"><p>Alba</div></div>' for i, b in enumerate(books))
    return f'<div class="box-producto-banner" data-id_producto="1">x</div><div class="box-productos">{cards}</div>'


def _renamed(html, prefix):
    return re.sub('class="([^"]*)"', lambda m: 'class="' + " ".join(prefix + w[::-1] for w in m[1].split()) + '"', html)


def test_cards_are_recovered_under_new_class_names(spark):
    plain = {f"run{i}": _page(range(i, i + 14), i) for i in range(6)}
    known = explode_cards(parse_pages(spark.createDataFrame([(r, h) for r, h in plain.items() if r < "run3"], "run_id string, html string")), LISTING_SPEC, ["run_id"])
    due = explode_cards(parse_pages(spark.createDataFrame([(r, h) for r, h in plain.items() if r >= "run3"], "run_id string, html string")), LISTING_SPEC, ["run_id"])
    changed = [(r, _renamed(h, r[-1])) for r, h in plain.items() if r >= "run3"] + [("other", "<div data-id_producto='5'>Book 5</div>"), ("none", None)]
    pages = spark.createDataFrame(changed, "run_id string, html string")
    names = markup.new_class_names(markup.outlines(pages), known).checkpoint()
    columns = ["run_id", "rank", "product_id", "title", "author", "metadata", "price"]
    found = markup.recover_cards(pages, names).select(*columns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, due.select(*columns).collect()), key=str)
    assert {(r.part, r.tag, r.css_class) for r in names.where("run_id = 'run4'").collect()} == {
        ("card", "div", "4otcudorp-xob"), ("title", "h3", "4erbmon"), ("author", "div", "4rotua"), ("metadata", "div", "4satem")}
