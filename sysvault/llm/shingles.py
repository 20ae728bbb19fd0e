"""Word shingles of whole texts as 64-bit hashes, computed for many documents at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
shingle is five consecutive words; a shorter text is one shingle as a whole, and
a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
_PIECE = 1 << 20  # bytes hashed in one go
_rng = np.random.default_rng(20240917)
_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODE = _CODE[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE[_SPACE] = 0
_MIX = _rng.integers(1, 2**63, WIDTH + 1, dtype=np.uint64) | np.uint64(1)
_R = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """r^i and r^-i modulo 2^64 for i below n at least."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, _PIECE + 1)
        for name, r in (("up", _R), ("down", pow(_R, -1, 2**64))):
            steps = np.full(size, r, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in data (bytes of documents laid end to end), and each document's first word.

    starts: where each document begins in data. A word never spans two documents.
    """
    begins = ~_SPACE[data]
    begins[1:] &= _SPACE[data[:-1]]
    inner = starts[starts < len(data)]
    begins[inner] = ~_SPACE[data[inner]]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    up, down = _power_table(len(data))
    # Each word's polynomial hash, freed of its position by the inverse power.
    hashes = np.add.reduceat(_CODE[data] * up[: len(data)], at) * down[at]
    return mix(hashes), np.searchsorted(at, starts)


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text in pieces that end at white space."""
    out, at = [], 0
    while at < len(data):
        end = at + _PIECE
        if end < len(data):
            gap = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gap) and end < len(data):  # a word longer than a piece stays whole
                gap = np.flatnonzero(_SPACE[data[end : end + _PIECE]]) + (end - at)
                end += _PIECE
            end = at + int(gap[-1 if end - at <= _PIECE else 0]) + 1 if len(gap) else len(data)
        out.append(word_hashes(data[at:end], np.zeros(1, np.int64))[0])
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _shingle_hashes(words: np.ndarray) -> np.ndarray:
    n = len(words)
    if n == 0:
        return words
    if n < WIDTH:
        total = (words * _MIX[:n]).sum(dtype=np.uint64) ^ _MIX[n]
        return mix(np.array([total], np.uint64))
    total = words[: n - WIDTH + 1] * _MIX[0]
    for k in range(1, WIDTH):
        total += words[k : n - WIDTH + 1 + k] * _MIX[k]
    return mix(total)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; null texts have none."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    if texts.null_count:
        lengths = np.where(np.asarray(texts.is_valid()), lengths, 0)
    i = 0
    while i < len(lengths):
        j = i + 1
        while j < len(lengths) and offsets[j + 1] - offsets[i] <= _PIECE:
            j += 1
        if j == i + 1 and lengths[i] > _PIECE:
            yield np.unique(_shingle_hashes(_long_text_words(data[offsets[i] : offsets[j]])))
        else:
            part = data[offsets[i] : offsets[j]]
            words, first = word_hashes(part, offsets[i:j] - offsets[i]) if len(part) else (np.zeros(0, np.uint64), np.zeros(j - i, np.int64))
            for k, (a, b) in enumerate(zip(first, [*first[1:], len(words)])):
                yield np.unique(_shingle_hashes(words[a:b])) if lengths[i + k] else words[:0]
        i = j
