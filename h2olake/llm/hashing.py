"""Word shingles as 64-bit hashes, computed with numpy for whole texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PIECE_BYTES = 1 << 18

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = powers(BASE, PIECE_BYTES + 1), powers(BASE_INVERSE, PIECE_BYTES + 1)


def word_pieces(text: bytes) -> Iterator[bytes]:
    """Parts of a text of at most ``PIECE_BYTES``, cut at white space; only a longer word makes a longer part."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        window = np.flatnonzero(SPACES[np.frombuffer(text, np.uint8, PIECE_BYTES, start)])
        if window.size:
            end = start + int(window[-1]) + 1
        else:
            rest = np.flatnonzero(SPACES[np.frombuffer(text, np.uint8, offset=start)])
            end = start + int(rest[0]) + 1 if rest.size else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: bytes, first_bytes: int | None = None) -> np.ndarray:
    """One hash per word of a text, words being divided by ASCII white space; of its ``first_bytes`` only, if given."""
    out = []
    for piece in word_pieces(text):
        data = np.frombuffer(piece, np.uint8)
        if not data.size:
            continue
        enough = data.size <= PIECE_BYTES
        up = POWERS if enough else powers(BASE, data.size + 1)
        down = INVERSES if enough else powers(BASE_INVERSE, data.size + 1)
        edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        if first_bytes:
            ends = np.minimum(ends, starts + first_bytes)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[: data.size], dtype=np.uint64)))
        out.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words of a text, A-Z in lower case.

    A text with fewer words gives its whole sequence as one; a text without
    words gives none.
    """
    hashes = word_hashes((text or "").encode().lower())
    if not hashes.size:
        return hashes
    length = min(words, hashes.size)
    total = np.full(hashes.size - length + 1, length, np.uint64)
    for i in range(length):
        total = mix(total * np.uint64(BASE) + hashes[i : hashes.size - length + 1 + i])
    return np.unique(total)
