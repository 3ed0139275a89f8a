"""Word tables of whole Arrow batches, built with numpy: no Python loop over words.

A word is a maximal run of bytes of one class.  `WORD` bytes are all but space and the ASCII
controls 0x09 to 0x0D, which in UTF-8 is the same as a run of such characters; `LETTERS` are ASCII
letters and every byte of a non-ASCII character.  Each word gets a 64-bit fingerprint, so sequences
of words can be compared as sequences of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.default_rng(20_250_101)
#: A random 64-bit value for every byte, and an odd multiplier with its inverse modulo 2**64.
BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(_SEED.integers(2**61, 2**62)) * 2 + 1
BASE_INVERSE = pow(BASE, -1, 2**64)
CHUNK = 1 << 14
SLICE_BYTES = 1 << 19

_CODES = np.arange(256)
WORD = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))
LETTERS = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) | (_CODES >= 128)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)


class Words(NamedTuple):
    """The words of some texts: fingerprints, byte ranges in `data`, and the first word of each text.

    `firsts` has one more entry than there are texts: text i has words firsts[i]:firsts[i + 1].
    """

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    data: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in pieces of about `size` bytes of text, so that work arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0)), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // size)) + 1
        for at, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(at, end - at)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 2**64))
        done += step
    return out[:n]


POWERS, INVERSES = powers(BASE, CHUNK), powers(BASE_INVERSE, CHUNK)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, kind: np.ndarray = WORD,
                fold: np.ndarray | None = None) -> Words:
    """Cut every text into words of one byte class; `lower` folds A-Z, `fold` maps bytes, first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    change = np.diff(inside)
    begins, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # a text that ends in a word and the next that begins with one touch: cut where a text starts
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        begins, ends = np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(fingerprints(data, begins, ends), begins, ends, np.searchsorted(begins, offsets), data)


def fingerprints(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of every byte range."""
    return next(range_hashes(data, begins, [ends]))


def range_hashes(data: np.ndarray, begins: np.ndarray, many_ends: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Hashes of the ranges from `begins` to each array of ends, from sums of value(byte) * BASE**place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    for at in range(0, len(data), CHUNK):
        part = BYTE_VALUES[data[at:at + CHUNK]]
        part *= POWERS[:len(part)]
        if at:
            part *= np.uint64(pow(BASE, at, 2**64))
        np.cumsum(part, out=sums[at + 1:at + 1 + len(part)])
        sums[at + 1:at + 1 + len(part)] += sums[at]
    back = INVERSES[begins % CHUNK]
    if len(begins) and begins[-1] >= CHUNK:
        back *= powers(pow(BASE_INVERSE, CHUNK, 2**64), int(begins[-1]) // CHUNK + 1)[begins // CHUNK]
    for ends in many_ends:
        yield mixed((sums[ends] - sums[begins]) * back)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of the `length` words from each position on, as far as they fit.

    Built by doubling: a run of 2n words combines two runs of n.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total, done, run, size = None, 0, hashes, 1
    while True:
        if length & size:
            if total is None:
                total = run
            else:
                total = total[:len(hashes) - done - size + 1] * np.uint64(pow(BASE, size, 2**64))
                total = total + run[done:done + len(total)]
            done += size
        if done == length:
            return mixed(total[:len(hashes) - length + 1])
        run = run[:len(run) - size] * np.uint64(pow(BASE, size, 2**64)) + run[size:]
        size *= 2


def whole(firsts: np.ndarray, length: int) -> np.ndarray:
    """For each position with `length` words after it in the batch: do they lie in one text?"""
    n = int(firsts[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(firsts[1:], np.diff(firsts))[:n]
    return np.arange(length, n + length) <= last


def members(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which fingerprints are among the few wanted ones."""
    low = np.zeros(1 << 16, bool)
    low[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
    found = low[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
    found[found] = np.isin(hashes[found], wanted)
    return found


def word_hashes(words: list[str]) -> np.ndarray:
    """Fingerprints of single words, to compare with those in texts."""
    return split_words(pa.array(words, pa.string())).hashes


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text, given the first position of each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[firsts[1:]] - total[firsts[:-1]]
