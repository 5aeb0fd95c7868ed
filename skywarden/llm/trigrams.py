"""Counts of hashed byte trigrams, the text features of the fitted classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .words import SLICE, each_text, text_bytes

BITS = 12
BUCKETS = 1 << BITS

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def trigram_counts(texts: pa.Array, lower: bool = False) -> np.ndarray:
    """A row of ``BUCKETS`` counts for every text, over all of its UTF-8 bytes.

    A space is put before and after each text, so that every text with a byte
    has a trigram. NULL and empty texts have none.
    """
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, raw in zip(counts, each_text(*text_bytes(texts))):
        if not len(raw):
            continue
        raw = np.concatenate(([32], _LOWER[raw] if lower else raw, [32])).astype(np.uint32)
        for at in range(0, len(raw) - 2, SLICE):
            part = raw[at:at + SLICE + 2]
            value = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
            row += np.bincount(value * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return counts
