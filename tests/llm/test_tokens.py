"""Token operators against the tokenizer library, and packing invariants."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm import bpe, packing, token_counts
from tests.llm.tables import documents, odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))


def texts():
    draw = random.Random(5)
    made = ["".join(draw.choice("ab éÉ日\n\t 1'!.sΣ ") for _ in range(50)) for _ in range(200)]
    return odd_texts() + made + ["it's <|endoftext|> and <|ENDOFTEXT|>", "İstanbul ŉ ǅ ½ é a,b ...!?", "  two  spaces  "]


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return {p: Tokenizer.from_file(p) for p in (BYTES, WORDS)}


def test_bpe_round_trip(spark, library):
    rows = {r.doc_id: r for r in bpe.encode_round_trip(documents(spark, texts()), BYTES).collect()}
    for i, text in enumerate(texts()):
        ids = library[BYTES].encode(text or "", add_special_tokens=False).ids
        back = library[BYTES].decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), back)]
        assert [rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256] == [len(ids), *digests]


def test_codec_decodes_what_it_encodes():
    codec = bpe.text_codec(BYTES)
    assert all(codec.decode(codec.encode(t)) == t for t in texts() if t)


def test_packing(spark, library):
    rows = packing.pack_documents(documents(spark, texts()), WORDS, longest=256).collect()
    of_document, of_sequence = {}, {}
    for r in rows:
        of_document.setdefault(r.doc_id, []).append(r)
        of_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts()):
        ids = np.array([*library[WORDS].encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(of_document[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in of_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack_documents(documents(spark, []), WORDS).count() == 0


def test_windows_are_full_but_for_the_last():
    windows = packing.fill_windows([random.Random(k).randrange(1, 5000) for k in range(300)], 2048)
    sizes = [sum(p[2] for p in w) for w in windows]
    assert sizes == sorted(sizes, reverse=True) and sum(s < 2048 for s in sizes) <= 11


def test_each_context_length_has_windows_of_its_own_documents():
    draw = random.Random(9)
    for lengths in ([draw.randrange(1, 2 ** draw.randrange(1, 13)) for _ in range(3000)], [40] * 500, [3000] * 50, [1025], [1], []):
        windows = packing.fill_windows(lengths, 2048, 256)
        sizes = [sum(p[2] for p in w) for w in windows]
        assert sizes == sorted(sizes, reverse=True) and all(s & (s - 1) == 0 for s in sizes)
        closing = [s for s in sizes if s < 256]
        assert len(closing) == len(set(closing)) and max(sizes, default=0) <= 2048
        pieces = sorted(p for w in windows for p in w)
        held = {}
        for doc, start, length in pieces:
            assert start == held.get(doc, 0) and length > 0
            held[doc] = start + length
        assert held == dict(enumerate(lengths))
        if len(lengths) == 3000:  # every length is in use, and most documents stay whole
            assert {256, 512, 1024, 2048} <= set(sizes)
            assert sum(length == lengths[doc] for doc, _, length in pieces) > 0.8 * sum(n <= 2048 for n in lengths)
        if lengths == [40] * 500:  # short documents open no long windows
            assert max(sizes) == 256


def test_token_counts_equal_the_library(spark):
    from tokenizers import models

    pieces = token_counts.load_pieces(PIECES)
    vocabulary = [("<unk>", 0.0), *pieces.items(), *((f"<0x{i:02X}>", -1e9) for i in range(256))]
    model = models.Unigram(vocabulary, 0, byte_fallback=True)
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts()), PIECES).collect()}
    assert rows == {i: len(model.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for i, t in enumerate(texts())}


def test_ties_go_to_the_longer_last_piece():
    counter = token_counts.PieceCounter({"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -1.0, "▁": -1.0})
    assert counter(["abc", None, "", "é"]) == [3, 0, 0, 3]


def test_encoder_of_plain_words(library):
    encode = packing.word_encoder(WORDS)
    for text, ids in zip(texts(), encode(pa.array(texts())), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library[WORDS].encode(text or "", add_special_tokens=False).ids
