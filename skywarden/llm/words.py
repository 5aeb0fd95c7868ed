"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20  # bytes hashed at once

_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it can be inverted modulo 2**64
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of theirs."""
    values = np.asarray(values, np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CASED = mixed(np.arange(256, dtype=np.uint64) + np.uint64(1))
_CASED[_SPACES] = 0
_LETTERS = _CASED.copy()
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each text begins, with the end last. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hashed_words(texts: pa.Array, keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word, with the end last.

    Words are runs of anything but ASCII white space, with A-Z in lower case
    unless ``keep_case``.
    """
    letters = _CASED if keep_case else _LETTERS
    raw, bounds = text_bytes(texts)
    in_word = ~_SPACES[raw]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[first] = in_word[first]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(_STEP, -1, 1 << 64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE)))
        end = starts[to] if to < len(starts) else len(raw)
        here = starts[at:to] - starts[at]
        value = letters[raw[starts[at]:end]] * _powers_of(_STEP, end - starts[at])
        hashes[at:to] = np.add.reduceat(value, here) * _powers_of(inverse, end - starts[at])[here]
        at = to
    return mixed(hashes), np.searchsorted(starts, bounds)


def each_text(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The part of ``values`` that belongs to each text."""
    for begin, end in zip(bounds[:-1], bounds[1:]):
        yield values[begin:end]


def word_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; fewer words, but some, are one run."""
    length = min(length, len(words))
    if not length:
        return words
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_STEP) + words[i:i + len(runs)]
    return mixed(runs)
