"""Vectorised 64-bit hashing of the words and shingles of many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only the letters A-Z are lower-cased. A null
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK_BYTES = 1 << 18

#: Bytes that separate words, and those that separate runs of letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_CODES = np.random.default_rng(20250101).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _position_codes(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for n positions."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        up = np.full(n, _BASE, dtype=np.uint64)
        down = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as lower-cased UTF-8, in runs of about `limit` bytes, each with its first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
        if held and size + len(raw) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def word_hashes(raw: list[bytes], separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry than texts)."""
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    space = separators[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    up, down = _position_codes(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    bounds = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raw])))
    return hashes, np.searchsorted(starts, bounds)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` neighbouring words."""
    n = len(words) - length + 1
    out = np.zeros(max(0, n), dtype=np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]) if n > 0 else out
    return out


def shingle_sets(raw: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and their number per text.

    A text with fewer words than a shingle has one, its whole sequence; a text
    without words has none.
    """
    words, first = word_hashes(raw)
    windows = sequence_hashes(words, length)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= length:
            x = np.sort(windows[a : b - length + 1])
            sets.append(x[np.concatenate(([True], x[1:] != x[:-1]))])
        elif b > a:
            sets.append(sequence_hashes(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(words[:0])
    return np.concatenate(sets), np.array([len(x) for x in sets], dtype=np.int64)
