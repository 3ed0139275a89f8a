"""Find the cards of pages whose class names have changed, by means of the books known from other pages.

Tags, attributes and order are expected to be as a card spec says; only class names are new, and may differ
from page to page.  On each changed page the elements with a known book's id show the class of a card, and
among their descendants those with the book's known title, author or other text show the class of that
field.  The page is then extracted with the spec under its new class names.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import replace
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.operators.extract import LISTING_SPEC, CardParser, CardSpec, Field, Selector

OUTLINE = ("run_id string, card int, product_id string, classes array<string>, "
           "texts array<struct<tag: string, css_class: string, text: string>>")


class _Classes(HTMLParser):
    """The class names of a page, by tag."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.found: dict[tuple[str, str], None] = {}
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for name in (dict(attrs).get("class") or "").split():
            self.found[tag, name] = None


def text_fields(spec: CardSpec) -> list[Field]:
    """The required fields that a class name selects."""
    return [f for f in spec.fields if f.required and f.selector is not None and f.selector.css_class]


def outlines(pages: DataFrame, spec: CardSpec = LISTING_SPEC, id_field: str = "product_id") -> DataFrame:
    """For each possible card of `pages` (`run_id, html`): its id, its class names and all texts it could have.

    A possible card is any element of the card's tag that has the id attribute.
    """
    attribute = next(f.attribute for f in spec.fields if f.name == id_field)
    tags = {f.selector.tag for f in text_fields(spec)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run_id, html in zip(batch["run_id"].to_pylist(), batch["html"].to_pylist(), strict=True):
                names = [key for key in _Classes(html).found if key[0] in tags]
                fields = [Field("id", attribute=attribute), Field("class", attribute="class")]
                fields += [Field(str(i), selector=Selector(*key)) for i, key in enumerate(names)]
                cards = CardParser(CardSpec(Selector(spec.card.tag), tuple(fields), spec.shrink_blanks)).parse(html)
                for card, (product, classes, *texts) in enumerate(cards):
                    if product is not None:
                        found = [{"tag": t, "css_class": c, "text": text} for (t, c), text in zip(names, texts, strict=True) if text]
                        rows.append({"run_id": run_id, "card": card, "product_id": product, "classes": (classes or "").split(), "texts": found})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(OUTLINE))
    return pages.select("run_id", "html").where("html is not null").mapInArrow(run, OUTLINE)


def new_class_names(cards: DataFrame, known: DataFrame, spec: CardSpec = LISTING_SPEC, least: int = 5) -> DataFrame:
    """Per changed page and part of a card: `run_id, part, tag, css_class, known_cards`.

    `cards` are outlines, `known` has `product_id` and the text fields of books from other pages; a book may
    have several spellings.  `part` is ``card`` or a field's name, and `known_cards` counts the cards that show
    the name to be right.  Pages on which less than `least` cards do are left out.
    """
    fields = text_fields(spec)
    wanted = known.join(cards.select("product_id").distinct(), "product_id", "left_semi")
    books = wanted.groupBy("product_id").agg(*[F.collect_set(f.name).alias(f.name) for f in fields])
    found = cards.join(books.withColumnRenamed("product_id", "book"), F.col("product_id") == F.col("book"), "left").checkpoint()
    is_known = F.col("book").isNotNull().cast("int")
    parts = [found.select("run_id", "card", F.lit("card").alias("part"), F.lit(spec.card.tag).alias("tag"),
                          F.posexplode("classes").alias("place", "css_class"), is_known.alias("hit"))]
    texts = found.select("run_id", "card", *[f.name for f in fields], F.posexplode("texts").alias("place", "t"))
    for field in fields:
        each = texts.where(F.col("t.tag") == field.selector.tag)
        parts.append(each.select("run_id", "card", F.lit(field.name).alias("part"), "t.tag", "place", "t.css_class",
                                 F.coalesce(F.array_contains(field.name, F.col("t.text")), F.lit(False)).cast("int").alias("hit")))
    votes = parts[0]
    for part in parts[1:]:
        votes = votes.unionByName(part)
    counted = votes.groupBy("run_id", "part", "tag", "css_class").agg(
        F.sum("hit").alias("known_cards"), F.count(F.lit(1)).alias("cards"), F.min("place").alias("place"))
    # of names that fit as many known cards, the one on most cards, and then the one written first
    order = Window.partitionBy("run_id", "part").orderBy(F.desc("known_cards"), F.desc("cards"), "place", "css_class")
    best = counted.withColumn("n", F.row_number().over(order)).where(F.col("n") == 1)
    page = Window.partitionBy("run_id")
    sure = best.withColumns({"least": F.min("known_cards").over(page), "parts": F.count(F.lit(1)).over(page)})
    return sure.where((F.col("least") >= least) & (F.col("parts") == len(fields) + 1)).select("run_id", "part", "tag", "css_class", "known_cards")


def recover_cards(pages: DataFrame, names: DataFrame, spec: CardSpec = LISTING_SPEC) -> DataFrame:
    """The required fields of all cards of `pages` (`run_id, html`) under the class names found for each page."""
    kept = spec.required
    renamed = names.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("part", "css_class"))).alias("names"))

    def parser(new: dict[str, str]) -> CardParser:
        fields = [replace(f, selector=Selector(f.selector.tag, new[f.name])) if f.name in new else f for f in spec.fields if f.name in kept]
        return CardParser(replace(spec, card=Selector(spec.card.tag, new["card"]), fields=tuple(fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(len(kept) + 2)]
            for run_id, html, found in zip(*(batch[c].to_pylist() for c in ("run_id", "html", "names")), strict=True):
                for rank, values in enumerate(parser(dict(found)).parse(html), start=1):
                    for column, value in zip(columns, (run_id, rank, *values), strict=True):
                        column.append(value)
            kinds = [pa.string(), pa.int64(), *[pa.string()] * len(kept)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["run_id", "rank", *kept])

    schema = ", ".join(["run_id string", "rank long", *[f"{name} string" for name in kept]])
    return pages.join(renamed, "run_id").select("run_id", "html", "names").mapInArrow(run, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
