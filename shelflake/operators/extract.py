"""Record extraction from HTML pages, driven by a declarative card spec.

A spec names the card element (tag and optional class token) and, for each output field,
either an attribute of the card or the text of the card's first descendant matching a tag and
class.  Extraction is one shuffle-free ``mapInArrow`` pass: each page row becomes the same row
with an ``array<struct>`` of its cards in document order, so page-level checks stay one row per
page and ``inline`` turns the array into card rows on the JVM side.

Parsing follows lenient HTML rules (Python's ``html.parser`` tokenizer): an element stays open
until an end tag of the same name closes it, closing everything opened inside it; stray end tags
are ignored; void elements never open; script and style content is raw text that is never part
of a field's text; comments are skipped and entities decoded.  A class selector matches one
whitespace-separated, case-sensitive token, at any depth, and nested cards each count in
start-tag order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr", "image",
    "img", "input", "isindex", "keygen", "link", "menuitem", "meta", "nextid", "param", "source",
    "spacer", "track", "wbr",
})
# Elements whose content is raw text, never part of an extracted text value.
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})
# Elements that keep white space as written, even where a spec shrinks blank text.
VERBATIM_ELEMENTS = frozenset({"pre", "textarea"})
ASCII_BLANKS = " \t\n\f\r"
#: So many pages are held as Python text, with their cards, at a time.
PAGES_AT_ONCE = 32


@dataclass(frozen=True)
class Selector:
    """An element by tag name and, optionally, one class token."""

    tag: str
    css_class: str | None = None

    def matches(self, tag: str, classes: list[str] | None) -> bool:
        if tag != self.tag:
            return False
        return self.css_class is None or (classes is not None and self.css_class in classes)


@dataclass(frozen=True)
class Field:
    """One output field: an attribute of the card, or the text of a descendant element."""

    name: str
    selector: Selector | None = None
    attribute: str | None = None
    required: bool = False

    def __post_init__(self) -> None:
        if (self.selector is None) == (self.attribute is None):
            raise ValueError(f"field {self.name!r} needs exactly one of selector or attribute")


@dataclass(frozen=True)
class CardSpec:
    """Where the cards of a page are and what to read from each.

    With ``shrink_blanks``, text of only ASCII white space between two tags counts as one newline if it has
    any, else as one space.
    """

    card: Selector
    fields: tuple[Field, ...]
    shrink_blanks: bool = False

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    def card_type(self) -> StructType:
        return StructType([StructField("rank", LongType(), True)]
                          + [StructField(f.name, StringType(), True) for f in self.fields])


# The bestseller listing layout: div.box-producto cards with two data attributes and five texts.
LISTING_SPEC = CardSpec(
    card=Selector("div", "box-producto"),
    fields=(
        Field("product_id", attribute="data-id_producto", required=True),
        Field("title", selector=Selector("h3", "nombre"), required=True),
        Field("author", selector=Selector("div", "autor"), required=True),
        Field("metadata", selector=Selector("div", "metas"), required=True),
        Field("discount_pct", selector=Selector("div", "descuento-v2")),
        Field("price", attribute="data-precio", required=True),
        Field("list_price", selector=Selector("del")),
    ),
    shrink_blanks=True,
)

# Generic web pages: every list item with the text of its first link.
LIST_ITEM_SPEC = CardSpec(card=Selector("li"), fields=(Field("text", selector=Selector("a")),))


class _Element:
    __slots__ = ("tag", "buffer", "card")

    def __init__(self, tag: str) -> None:
        self.tag = tag
        self.buffer: list[str] | None = None
        self.card: list | None = None


class CardParser(HTMLParser):
    """Event-driven extractor: tracks open elements and captures field text as it streams by."""

    def __init__(self, spec: CardSpec) -> None:
        super().__init__(convert_charrefs=True)
        self.spec = spec
        self._text_fields = [(i, f.selector) for i, f in enumerate(spec.fields) if f.selector is not None]
        self._attr_fields = [(i, f.attribute) for i, f in enumerate(spec.fields) if f.attribute is not None]

    def parse(self, html: str) -> list[list]:
        """All cards of one page, in start-tag order, as lists of field values."""
        self.reset()
        self._stack: list[_Element] = []
        self._open_cards: list[list] = []
        self._active: list[list[str]] = []
        self._raw_depth = self._verbatim_depth = 0
        self._text: list[str] = []
        self._cards: list[list] = []
        self.feed(html)
        self.close()
        self._end_text()
        out = []
        for values in self._cards:
            out.append([("".join(v).strip() if isinstance(v, list) else v) for v in values])
        return out

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        element = self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close(element)
        else:
            self._stack.append(element)
            self._raw_depth += tag in RAW_TEXT_ELEMENTS
            self._verbatim_depth += tag in VERBATIM_ELEMENTS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        stack = self._stack
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag == tag:
                while len(stack) > i:
                    popped = stack.pop()
                    self._raw_depth -= popped.tag in RAW_TEXT_ELEMENTS
                    self._verbatim_depth -= popped.tag in VERBATIM_ELEMENTS
                    self._close(popped)
                return

    def handle_data(self, data: str) -> None:
        if self._active and self._raw_depth == 0:
            self._text.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def _end_text(self) -> None:
        """Give the text since the last tag or comment to the fields that are open."""
        if not self._text:
            return
        text = "".join(self._text)
        self._text.clear()
        if self.spec.shrink_blanks and not self._verbatim_depth and not text.strip(ASCII_BLANKS):
            text = "\n" if "\n" in text else " "
        for buffer in self._active:
            buffer.append(text)

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Element:
        element = _Element(tag)
        attr_map = None
        classes = None
        if self._open_cards or self.spec.card.tag == tag:
            attr_map = {name: ("" if value is None else value) for name, value in attrs}
            cls = attr_map.get("class")
            classes = cls.split() if cls is not None else None
        if self._open_cards:
            for i, selector in self._text_fields:
                if not selector.matches(tag, classes):
                    continue
                for card in self._open_cards:
                    if card[i] is None:
                        if element.buffer is None:
                            element.buffer = []
                            self._active.append(element.buffer)
                        card[i] = element.buffer
        if self.spec.card.matches(tag, classes):
            values: list = [None] * len(self.spec.fields)
            for i, name in self._attr_fields:
                values[i] = attr_map.get(name)
            self._cards.append(values)
            self._open_cards.append(values)
            element.card = values
        return element

    def _close(self, element: _Element) -> None:
        if element.buffer is not None:
            _remove_identical(self._active, element.buffer)
        if element.card is not None:
            _remove_identical(self._open_cards, element.card)


def _remove_identical(items: list, item: object) -> None:
    for i in range(len(items) - 1, -1, -1):
        if items[i] is item:
            del items[i]
            return


def _parse_batches(spec: CardSpec, html_index: int, flag_index: int | None, keep: list[int],
                   out_schema: pa.Schema):
    card_type = out_schema.field(out_schema.get_field_index("cards")).type
    names = spec.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CardParser(spec)
        for batch in (b.slice(k, PAGES_AT_ONCE) for b in batches for k in range(0, len(b), PAGES_AT_ONCE)):
            htmls = batch.column(html_index).to_pylist()
            flags = batch.column(flag_index).to_pylist() if flag_index is not None else None
            cards = []
            for row, html in enumerate(htmls):
                if html is None or (flags is not None and not flags[row]):
                    cards.append(None)
                    continue
                parsed = parser.parse(html)
                cards.append([dict(zip(names, values), rank=rank)
                              for rank, values in enumerate(parsed, start=1)])
            arrays = [batch.column(i) for i in keep] + [pa.array(cards, type=card_type)]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    return run


def parse_pages(pages: DataFrame, spec: CardSpec = LISTING_SPEC, html_col: str = "html",
                parse_when: Column | None = None) -> DataFrame:
    """Replace the HTML column of ``pages`` by ``html_bytes`` and a ``cards`` array.

    ``cards`` holds one struct per card (``rank`` plus the spec's fields) in document order; it is
    NULL for rows whose HTML is NULL or where ``parse_when`` is false, which are not parsed.
    Pages are parsed where they are read, so their bodies are never shuffled.
    Select only the columns you need before calling: everything else passes through.
    """
    cols = [c for c in pages.columns if c != html_col]
    prepared = pages.select(*cols, F.octet_length(html_col).cast("long").alias("html_bytes"),
                              F.col(html_col).alias("__html"),
                            *([parse_when.alias("__parse")] if parse_when is not None else []))
    card_type = spec.card_type()
    out_struct = StructType(
        [prepared.schema[c] for c in cols + ["html_bytes"]]
        + [StructField("cards", ArrayType(card_type, True), True)])
    from pyspark.sql.pandas.types import to_arrow_schema

    out_arrow = to_arrow_schema(out_struct)
    names = prepared.columns
    keep = [names.index(c) for c in cols + ["html_bytes"]]
    fn = _parse_batches(spec, names.index("__html"), names.index("__parse") if parse_when is not None else None,
                        keep, out_arrow)
    return prepared.mapInArrow(fn, out_struct)


def explode_cards(parsed: DataFrame, spec: CardSpec = LISTING_SPEC, keys: list[str] | None = None) -> DataFrame:
    """One row per card of parsed pages: the key columns, ``rank`` and the spec's fields."""
    keys = keys if keys is not None else [c for c in parsed.columns if c not in ("cards",)]
    return parsed.select(*keys, F.inline("cards")).select(*keys, "rank", *spec.names)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
