"""Byte-level BPE: encode whole texts with a segment tree over pair ranks, and decode them again.

A text is cut into pre-tokens.  Each pre-token starts as single bytes; the ranks of its adjacent pairs
are the leaves of a segment tree whose root is the lowest rank, leftmost first.  A merge changes
three leaves and their ancestors, and merging stops when no pair has a rank.  Trees of equal size
are worked on together, one merge of each at a time, so numpy does the work for thousands of
pre-tokens per step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelflake.llm.common import CACHE_ENTRIES, Cache, read, tokenizer_folder
from shelflake.llm.words import slices

#: How byte-level vocabularies cut text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts that are all ASCII, where it needs no Unicode properties.
ASCII_PRE_TOKEN = r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
NO_PAIR = np.int64(2**62)
#: Tree leaves worked on at once.
LEAVES = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, all other bytes for characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class MergeTable:
    """The merges of a vocabulary file: rank and result of a pair of ids, looked up in bulk."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        of_byte = byte_characters()
        to_byte = {c: b for b, c in enumerate(of_byte)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.single = np.array([vocabulary[c] for c in of_byte], np.int64)
        self.bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; NO_PAIR where the vocabulary has no such merge or a side is missing."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)


def merge_all(words: list[bytes], table: MergeTable) -> list[list[int]]:
    """The token ids of every word, each merged on its own."""
    out: list[list[int]] = [[]] * len(words)
    sizes: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        sizes.setdefault(max(1, (len(w) - 1).bit_length()), []).append(i)
    for power, members in sizes.items():
        step = max(1, LEAVES >> power)
        for at in range(0, len(members), step):
            part = members[at:at + step]
            for i, ids in zip(part, merge_equal([words[i] for i in part], 1 << power, table), strict=True):
                out[i] = ids
    return out


def merge_equal(words: list[bytes], leaves: int, table: MergeTable) -> list[list[int]]:
    """Merge words of at most `leaves` bytes side by side.

    Row r of `tree` is the tree of word r: its root at 1, its leaves from `leaves` on.  A leaf holds
    rank * leaves + place, so that the least value is the leftmost of the lowest rank.
    """
    n = len(words)
    lengths = np.array([len(w) for w in words])
    raw = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(n, leaves)
    places = np.arange(leaves)
    symbols = np.full((n, leaves + 1), -1, np.int64)  # the last column stays empty: no neighbour
    symbols[:, :leaves] = np.where(places < lengths[:, None], table.single[raw], -1)
    after = np.tile(np.minimum(places + 1, leaves), (n, 1))
    before = np.tile(np.where(places > 0, places - 1, leaves), (n, 1))
    before = np.hstack([before, np.full((n, 1), leaves)])
    tree = np.full((n, 2 * leaves), NO_PAIR)
    rank = table.rank(symbols[:, :-1], symbols[:, 1:])
    tree[:, leaves:] = np.where(rank < NO_PAIR, rank * leaves + places, NO_PAIR)
    half = leaves
    while half > 1:
        tree[:, half // 2:half] = np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2])
        half //= 2

    def update(rows: np.ndarray, place: np.ndarray) -> None:
        """Set the leaf at each place anew and carry it up to the root."""
        real = place < leaves
        rows, place = rows[real], place[real]
        if not len(rows):
            return
        left = symbols[rows, place]
        right = symbols[rows, after[rows, place]]
        rank = table.rank(left, right)
        node = place + leaves
        tree[rows, node] = np.where(rank < NO_PAIR, rank * leaves + place, NO_PAIR)
        for _ in range(leaves.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.arange(n)
    while len(rows := rows[tree[rows, 1] < NO_PAIR]):
        best = tree[rows, 1]
        left = best % leaves
        right = after[rows, left]
        further = after[rows, right]
        symbols[rows, left] = table.merged[best // leaves]
        symbols[rows, right] = -1
        after[rows, left] = further
        before[rows, further] = np.where(further < leaves, left, leaves)
        update(rows, right)
        update(rows, left)
        update(rows, before[rows, left])
    kept = symbols[:, :leaves]
    present = kept >= 0
    ids = kept[present].tolist()
    ends = np.cumsum(present.sum(axis=1)).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class TextCodec:
    """Encodes texts to ids and decodes ids to bytes; distinct pre-tokens are merged once per worker."""

    def __init__(self, path: str):
        import regex

        self.table = MergeTable(path)
        self.any_tokens = regex.compile(PRE_TOKEN).findall
        self.ascii_tokens = re.compile(ASCII_PRE_TOKEN).findall
        special = "|".join(map(regex.escape, sorted(self.table.special, key=len, reverse=True)))
        self.specials = regex.compile(f"({special})").split if special else lambda text: [text]
        self.cache = Cache(self.encode_tokens, CACHE_ENTRIES // 2)
        self.marks = tuple(self.table.special)

    def encode_tokens(self, tokens: list[str]) -> Iterator[tuple[int, str, bytes]]:
        """Number of ids, ids as text, and the bytes that the ids stand for."""
        for ids in merge_all([t.encode() for t in tokens], self.table):
            yield len(ids), ",".join(map(str, ids)), b"".join(map(self.table.bytes.__getitem__, ids))

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of a text that are merged each on its own."""
        return self.ascii_tokens(text) if text.isascii() else self.any_tokens(text)

    def cut(self, text: str) -> list[str]:
        """Pre-tokens of a text; strings of special tokens stay whole."""
        if not any(m in text for m in self.marks):
            return self.pre_tokens(text)
        return [t for i, part in enumerate(self.specials(text)) for t in ([part] if i % 2 else self.pre_tokens(part))]

    def __call__(self, texts: list[str | None]) -> Iterator[list[tuple[int, str, bytes]]]:
        """For each text, what `encode_tokens` gives for its pre-tokens."""
        cut = [self.cut(t or "") for t in texts]
        self.cache.learn(set().union(*cut))
        for mark, i in self.table.special.items():
            self.cache[mark] = (1, str(i), self.table.bytes[i])
        for tokens in cut:
            yield list(map(self.cache.__getitem__, tokens))

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return [int(i) for _, ids, _ in next(iter(self([text]))) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; broken UTF-8 becomes replacement characters."""
        return b"".join(self.table.bytes[i] for i in ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def text_codec(path: str) -> TextCodec:
    """The codec of a vocabulary file, kept by the worker for all its tasks."""
    return TextCodec(path)


def encode_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode it again; one row per document with digests of both.

    `docs` needs `doc_id` and `text`; a null text counts as empty.  Returns `doc_id, n_tokens`,
    `ids_sha256` (decimal ids joined by commas) and `decoded_sha256` (UTF-8 bytes of the decoded text).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(tokenizer)
        for part in slices(batches):
            counts, ids, texts = [], [], []
            for tokens in codec(part["text"].to_pylist()):
                counts.append(sum(t[0] for t in tokens))
                ids.append(hashlib.sha256(",".join([t[1] for t in tokens]).encode()).hexdigest())
                back = b"".join([t[2] for t in tokens]).decode("utf-8", "replace")
                texts.append(hashlib.sha256(back.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder, encoded and decoded with the byte-level vocabulary."""
    return encode_round_trip(read(spark, folder, "documents"), os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
