"""Pack tokenised documents into full training windows of several lengths, without padding.

Each context length, a power of two, is a tier.  A document goes to the shortest tier that holds it; one
beyond the longest context is first cut into full windows, and its rest goes to a tier.  Then each tier,
longest first, opens windows for its own documents and fills their gaps from the shorter tiers, longest
fitting piece first.  The last piece is cut to fit, and its rest is sorted in anew.  So short documents that
no long window needs stay whole, among others of their length.  Only the last few windows of each buffer are
shorter than the shortest context; those are closed at powers of two.

Every task packs the documents it reads, so no token is shuffled.  Windows are emitted longest
first, which makes runs of equal length: a step group is `step_tokens` consecutive tokens of a task, so
all groups but a task's last carry the same load, give or take a window.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelflake.llm.bpe import byte_characters
from shelflake.llm.common import CACHE_ENTRIES, read, tokenizer_folder
from shelflake.llm.words import slices, split_words, text_bytes

#: Tokens a task holds back before it packs them, and tokens of a step group.
BUFFER_TOKENS = 1 << 20
STEP_TOKENS = 1 << 15
TASK_SHIFT = 33
#: Bytes of text encoded at once: the more, the fewer words are looked up twice.
SLICE = 1 << 21
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("window", T.IntegerType()),
    T.StructField("step_group", T.LongType())])


class WordEncoder:
    """Token ids of whole texts, for vocabularies that never join words and ignore their case.

    Texts are cut at ASCII white space, which such a tokenizer drops.  A worker encodes each distinct
    word once and keeps its ids under the word's fingerprint.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[int, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.letters = {b: ord(c) for b, c in enumerate(byte_characters())}

    def encode_token(self, token: str) -> bytes:
        """Ids of one run of letters or of punctuation, which the vocabulary merges as a whole."""
        shown = token if token.isascii() else token.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of one word.

        Latin letters, with or without punctuation after them, need none of the tokenizer's Unicode
        rules; everything else goes through all of them.
        """
        core = word.rstrip(PUNCTUATION)
        if core.isalpha() and (core.isascii() or max(core) < "\u0250" and "\u0130" not in core):
            mark = word[len(core):]
            if mark not in self.marks:
                self.marks[mark] = self.encode_token(mark) if mark else b""
            return self.encode_token(core.lower()) + self.marks[mark]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as 32-bit numbers; null and empty texts have none."""
        fold = b"<|" not in text_bytes(texts)[0].tobytes()  # special tokens are told apart by case
        table = split_words(texts, lower=fold)
        hashes, first, word = np.unique(table.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.cache) + len(keys) > CACHE_ENTRIES:
            self.cache.clear()
        if len(self.marks) > CACHE_ENTRIES // 10:
            self.marks.clear()
        data = table.data.tobytes()
        ids = list(map(self.cache.get, keys))
        for at in [i for i, x in enumerate(ids) if x is None]:
            begin, end = table.begins[first[at]], table.ends[first[at]]
            ids[at] = self.cache[keys[at]] = self.encode_word(data[begin:end].decode())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        lengths = sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        tokens = flat[np.repeat(starts[word] - ends[:-1], lengths) + np.arange(ends[-1])].astype("<u4").tobytes()
        edges = (4 * ends[table.firsts]).tolist()
        return [tokens[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by the worker for all its tasks."""
    return WordEncoder(path)


def tier_of(tokens: int, longest: int) -> int:
    """The shortest window, a power of two, that holds so many tokens."""
    return min(longest, 1 << max(0, tokens - 1).bit_length())


def fill_windows(lengths: list[int], longest: int, shortest: int | None = None) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length) that hold every token of every document once.

    The context lengths are the powers of two from `shortest` to `longest`; without `shortest` there is only
    the longest.  All windows are full up to a power of two, longest first, and at most one of each length
    under `shortest` closes the rest.
    """
    shortest = shortest or longest
    tiers: dict[int, deque[tuple[int, int, int]]] = {1 << k: deque() for k in range(longest.bit_length())}
    sizes = sorted(tiers, reverse=True)
    windows: list[list[tuple[int, int, int]]] = []

    def route(doc: int, start: int, length: int) -> None:
        if length:
            tiers[tier_of(length, longest)].append((doc, start, length))

    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows.extend([(doc, at, longest)] for at in range(0, whole, longest))
        route(doc, whole, n - whole)
    left = sum(n % longest for n in lengths)
    for place, size in enumerate(sizes):
        # Above the shortest context, only documents that need so long a window open one.
        while left >= size and (size <= shortest or any(tiers[t] for t in sizes[:place + 1])):
            window, free = [], size
            for tier in sizes[place:]:
                while free and tiers[tier] and tiers[tier][0][2] <= free:
                    piece = tiers[tier].popleft()
                    window.append(piece)
                    free -= piece[2]
            if free:  # nothing fits whole: cut the shortest document that is longer than the gap
                tier = next(t for t in reversed(sizes) if tiers[t] and tiers[t][0][2] > free)
                doc, start, length = tiers[tier].popleft()
                window.append((doc, start, free))
                route(doc, start + free, length - free)
            windows.append(window)
            left -= size
    return windows


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1, shortest: int = 256) -> DataFrame:
    """One row per piece of a document in a training window.

    `docs` needs `doc_id` and `text`; other columns are ignored.  A document's tokens are the ids of
    its text under the tokenizer file, then `end_id`, so a null or empty text has one token.  Returns
    `doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset` and the length of the window
    and its step group.  Context lengths are the powers of two from `shortest` to `longest`, which must be
    powers of two themselves; a `shortest` above `longest` counts as `longest`.  Repeated rows are packed
    each for itself; a null id stays null.
    """
    if min(longest, shortest) < 1 or longest & (longest - 1) or shortest & (shortest - 1):
        raise ValueError("context lengths must be powers of two")
    shortest = min(shortest, longest)
    closing = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        task = TaskContext.get().partitionId() << TASK_SHIFT
        sequence = tokens = 0
        names: list[int | None] = []
        ids: list[bytes] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, tokens
            rows = []
            for window in fill_windows([len(x) // 4 for x in ids], longest, shortest):
                size, at = sum(p[2] for p in window), 0
                for doc, start, length in window:
                    crc = zlib.crc32(memoryview(ids[doc])[4 * start:4 * (start + length)])
                    rows.append((names[doc], start, length, crc, len(ids[doc]) // 4, task + sequence, at, size,
                                 task + tokens // STEP_TOKENS))
                    at += length
                sequence, tokens = sequence + 1, tokens + size
            names.clear()
            ids.clear()
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if f.name == "window" else pa.int64())
                     for c, f in zip(zip(*rows, strict=True), PIECES, strict=True)], PIECES.names)

        held = 0
        for part in slices(batches, size=SLICE):
            new = [x + closing for x in encode(part["text"])]
            names.extend(part["doc_id"].to_pylist())
            ids.extend(new)
            held += sum(map(len, new)) // 4
            if held >= BUFFER_TOKENS:
                yield from flush()
                held = 0
        yield from flush()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder, packed into windows of 256 to 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), os.path.join(tokenizer_folder(), "word_bpe_49k.json"))
