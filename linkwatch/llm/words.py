"""Word splitting and hashing over whole blocks of texts with numpy.

Texts are handled as UTF-8 bytes: every separator below is an ASCII byte and
every byte of a non-ASCII letter is 0x80 or more, so a 256-entry byte table both
lower-cases A-Z and turns separators into spaces without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

UPPER = range(ord("A"), ord("Z") + 1)


def byte_table(separators: set[int]) -> bytes:
    """Translation table: separators become a space, A-Z become a-z, the rest stays."""
    return bytes(32 if b in separators else b + 32 if b in UPPER else b for b in range(256))


#: Words are runs of anything but a space, tab, newline, vertical tab, form feed or carriage return.
BY_SPACE = byte_table({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters, digits and non-ASCII characters.
BY_PUNCTUATION = byte_table({b for b in range(0x80) if not chr(b).isalnum()})

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
PIECE = 1 << 17
POWERS = np.cumprod(np.full(4 * PIECE, MULTIPLIER), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64); a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut at spaces into pieces of about PIECE bytes, so that long texts need no large arrays."""
    at = 0
    while at < len(data):
        to = data.find(b" ", at + PIECE)
        to = len(data) if to < 0 else to
        yield at, data[at:to]
        at = to


def word_hashes(texts: list[str | None], table: bytes, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and where each text's words begin.

    The second array has one entry more than ``texts``; a null text has no words.
    With ``prefix``, only that many bytes of each word count.
    """
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(encoded).translate(table)
    ends = np.cumsum([len(t) + 1 for t in encoded]) if encoded else np.zeros(0, np.int64)
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for offset, piece in _pieces(data):
        raw = np.frombuffer(piece, np.uint8)
        inside = raw != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        first = np.cumsum(lengths) - lengths
        place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        powers = POWERS if lengths.max() <= len(POWERS) else np.cumprod(np.full(lengths.max(), MULTIPLIER), dtype=np.uint64)
        weighted = BYTE_VALUES[raw[inside]] * powers[place]
        if prefix is not None:
            weighted[place >= prefix] = 0
        hashes.append(mix(np.add.reduceat(weighted, first)))
        begins.append(starts + offset)
    bounds = np.searchsorted(np.concatenate(begins), ends, side="left")
    return np.concatenate(hashes), np.concatenate([[0], bounds]).astype(np.int64)


def blocks(texts: list[str | None], size: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``size`` characters each, at least one text long."""
    at, total = 0, 0
    for i, t in enumerate(texts):
        total += len(t or "")
        if total >= size:
            yield slice(at, i + 1)
            at, total = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its n-word shingles.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * MULTIPLIER + words[k : k + len(rolled)]
    rolled = mix(rolled)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n or a == b:
            found.append(np.unique(rolled[a : max(a, b - n + 1)]))
        else:
            value = b - a
            for word in words[a:b].tolist():
                value = (value * int(MULTIPLIER) + word) % 2**64
            found.append(mix(np.array([value], np.uint64)))
    return found
