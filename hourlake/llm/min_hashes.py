"""MinHash values of texts, and how many must agree for a pair to stay likely."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

from hourlake.llm.line_tokens import hash_words

SHINGLE_WORDS = 5
VALUES = 128
BAND_VALUES = 8
#: How often the values are dealt into bands anew.
DEALS = 4
STEP = 32

_draw = np.random.default_rng(20)
_factors = _draw.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_bands = np.concatenate([_draw.permutation(VALUES).reshape(-1, BAND_VALUES) for _ in range(DEALS)])
_mixers = _draw.integers(1, 1 << 63, _bands.shape, np.uint64) * np.uint64(2) + np.uint64(1)
_prime = np.uint64(0x9E3779B97F4A7C15)


class Signature(NamedTuple):
    """digest: of the set of shingles. bands: keys under which similar sets
    meet. bits: one bit of each MinHash value, 64 to a number."""

    digest: bytes
    size: int
    bands: np.ndarray
    bits: np.ndarray


def shingles(text: str | None) -> np.ndarray:
    """Different hashes of all runs of five lower-cased words; of a shorter text, of all its words."""
    words = hash_words((text or "").lower().encode().split()).astype(np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    found = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        found = (found ^ words[k : len(found) + k]) * _prime
        found ^= found >> np.uint64(29)
    return np.unique(found)


def sign(text: str | None) -> Signature | None:
    """The signature of a text; None if it has no word."""
    found = shingles(text)
    if not len(found):
        return None
    lowest = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(found), 1024):
        np.minimum(lowest, (found[None, k : k + 1024] * _factors[:, None]).min(axis=1), out=lowest)
    mixed = lowest ^ (lowest >> np.uint64(31))
    keys = (mixed[_bands] * _mixers).sum(axis=1, dtype=np.uint64)
    bits = np.packbits(((mixed * _prime) >> np.uint64(63)).astype(np.uint8)).view(np.int64)
    return Signature(xxhash.xxh3_128_digest(found.tobytes()), len(found), keys.view(np.int64), bits)


@lru_cache(maxsize=8)
def most_differences(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After 32, 64, ... compared bits, the most differences with which the
    similarity still reaches the threshold with more than ``tolerance``
    posterior probability, every similarity being equally likely before.

    The bits of two values agree if the values do, else by chance in half of
    the cases, so a bit agrees with probability (1 + similarity) / 2.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    limits = []
    for n in range(STEP, VALUES + 1, STEP):
        for differences in range(n + 1):
            logs = (n - differences) * np.log((1 + grid) / 2) + differences * np.log((1 - grid) / 2)
            weight = np.exp(logs - logs.max())
            if weight[grid >= threshold].sum() <= tolerance * weight.sum():
                break
        limits.append(differences - 1)
    return tuple(limits)
