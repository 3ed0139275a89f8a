"""Count the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton reports every vocabulary piece that ends at each character; dynamic
programming keeps, per character, the best total score of a segmentation up to there and how many
pieces it has.  Ties go to the longer last piece, as in the tokenizer library.  A character without a
piece of its own costs ten less than the worst score and counts as its UTF-8 bytes.

No piece has a space mark after another character, so texts are cut before each run of spaces, and
each distinct part is counted once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelflake.llm.common import Cache, read, tokenizer_folder
from shelflake.llm.words import slices

SPACE = "▁"
PARTS = re.compile(" *[^ ]+| +")


def load_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces of a sentence-piece model file with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ordinary}


class PieceCounter:
    """Counts the pieces of the best segmentation under a vocabulary of scored pieces."""

    def __init__(self, pieces: dict[str, float]):
        import ahocorasick

        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece has a space mark after another character, so texts cannot be cut at spaces")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.cache = Cache(lambda parts: map(self.count_part, parts))

    def count_part(self, part: str) -> int:
        """Pieces of one part, its spaces not yet replaced by marks."""
        text = part.replace(" ", SPACE)
        worst = float("-inf")
        scores, counts = [0.0] + [worst] * len(text), [0] * (len(text) + 1)
        done = 0  # characters whose best segmentation is final
        single = False

        def close(end: int, single: bool) -> None:
            if not single and scores[end - 1] + self.unknown > scores[end]:
                scores[end] = scores[end - 1] + self.unknown
                counts[end] = counts[end - 1] + len(text[end - 1].encode())

        for last, (length, score) in self.automaton.iter(text):
            while done < last:
                done += 1
                close(done, single)
                single = False
            end = last + 1
            single = single or length == 1
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
        while done < len(text):
            done += 1
            close(done, single)
            single = False
        return counts[-1]

    def __call__(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, which counts as if it began with a space; null and empty texts have none."""
        cut = [PARTS.findall(" " + t) if t else [] for t in texts]
        self.cache.learn({p for parts in cut for p in parts})
        get = self.cache.__getitem__
        return [sum(map(get, parts)) for parts in cut]


@lru_cache(maxsize=2)
def piece_counter(model: str) -> PieceCounter:
    """The counter of a model file, kept by the worker for all its tasks."""
    return PieceCounter(load_pieces(model))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """`doc_id, n_tokens` for every row of `docs`, under the pieces and scores of a model file.

    Null and empty texts have 0 tokens; repeated rows are counted each for itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counter(part["text"].to_pylist()), pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the folder under the 32,000-piece vocabulary."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
