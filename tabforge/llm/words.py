"""Words and word shingles of whole texts as 64-bit hashes, computed over UTF-8 bytes with NumPy.

Words are runs of non-separator bytes with A-Z lower-cased. Both separator sets are ASCII, so
working on bytes gives the same words as working on code points. Texts are hashed in blocks of
about BLOCK bytes cut at separators, so memory beyond the word hashes does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; another seed gives an independent-looking order of the same values."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x8CB92BA72F3D8DD7) % (1 << 64))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class WordHasher:
    """Hashes the words of texts given as UTF-8 bytes."""

    def __init__(self, separators: bytes):
        # A-Z count as letters even where the set lists them: they are lower-cased first.
        letters = set(range(256)) - set(separators) | set(range(0x41, 0x5B))
        values = mix(np.arange(256, dtype=np.uint64), 7)
        values[0x41:0x5B] = values[0x61:0x7B]
        self.is_word = np.array([b in letters for b in range(256)])
        self.values = np.where(self.is_word, values, np.uint64(0))

    def _block(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes and the byte each word starts at."""
        codes = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = self.is_word[codes]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * _power_table(_BASE, len(codes)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(codes) + 1)[starts]), starts

    def _pieces(self, text: bytes) -> Iterable[bytes]:
        """A long text in blocks that end before a separator."""
        at = 0
        while len(text) - at > BLOCK:
            cut = at + BLOCK
            while cut < len(text) and self.is_word[text[cut]]:
                cut += 1
            yield text[at:cut]
            at = cut
        yield text[at:]

    def words(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and bounds: text i has words bounds[i] to bounds[i + 1]."""
        hashes, counts = [], np.zeros(len(texts) + 1, np.int64)
        group: list[bytes] = []
        first, size = 0, 0

        def flush(upto: int) -> None:
            nonlocal group, first, size
            if group:
                found, starts = self._block(b"\n".join(group))
                lengths = np.array([len(t) + 1 for t in group], np.int64)
                counts[first + 1:upto + 1] = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
                hashes.append(found)
            group, first, size = [], upto, 0

        for i, text in enumerate(texts):
            text = text or b""
            if len(text) > BLOCK:
                flush(i)
                for piece in self._pieces(text):
                    found, _ = self._block(piece)
                    counts[i + 1] += len(found)
                    hashes.append(found)
                first = i + 1
                continue
            if size + len(text) > BLOCK:
                flush(i)
            group.append(text)
            size += len(text) + 1
        flush(len(texts))
        return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum(counts)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    count = len(words) - length + 1
    total = words[:count].copy()
    for j in range(1, length):
        total *= np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
        total += words[j:j + count]
    return mix(total, length)


def distinct(tokens: np.ndarray) -> np.ndarray:
    """Sorted tokens without repeats."""
    ordered = np.sort(tokens)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> Iterable[np.ndarray]:
    """The shingles of each text, repeats included; a text of fewer words is one shingle."""
    every = runs(words, length)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= length:
            yield every[start:end - length + 1]
        else:
            yield runs(words[start:end], end - start) if end > start else every[:0]
