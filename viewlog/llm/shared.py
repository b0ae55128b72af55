"""Helpers that several corpus operations share: stored stages, words, shingles."""

from __future__ import annotations

import numpy as np

from viewlog.session import stored

__all__ = ["WORD_BYTES", "mixed", "shingle_hashes", "stored", "words_of"]

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into
#: a space; bytes of non-ASCII characters stay, so they are parts of words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0x100000001B3)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased, as UTF-8; a null text has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of shifts and multiplications)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``width`` words, and how many each text has.

    A text of fewer words, but not none, has one shingle of all its words.
    All texts are hashed together: a word's hash is a difference of running
    polynomial sums over the bytes, a shingle's a combination of word hashes.
    """
    encoded = [(t or "").encode() for t in texts]
    joined = b" ".join(encoded).translate(WORD_BYTES) + b" "
    sizes = np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded))
    data = np.frombuffer(joined, np.uint8)
    inside = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts
    word = np.zeros(len(starts), np.uint64)
    live = np.arange(len(starts))
    step = 0
    while len(live):
        word[live] = word[live] * _WORD_BASE + data[starts[live] + step]
        step += 1
        live = live[lengths[live] > step]
    word = mixed(word + lengths.astype(np.uint64) * _MULTIPLIER)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(shingles)))
    at = np.repeat(first[:-1] - offsets[:-1], shingles) + np.arange(offsets[-1])
    stop = np.repeat(first[1:], shingles)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate((word, np.zeros(width, np.uint64)))
    for k in range(width):
        total = total * _MULTIPLIER + np.where(at + k < stop, padded[at + k], np.uint64(1))
    return mixed(total), shingles
