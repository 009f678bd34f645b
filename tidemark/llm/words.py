"""Word hashes of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Each word's 64-bit hash is a polynomial over its bytes, read off one running
sum over the whole buffer, so no Python code runs per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Bytes that are hashed in one piece; longer texts are cut at white space.
PIECE = 1 << 20

_WHITE = re.compile(rb"[\x20\t-\r]")
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, *range(9, 14)]] = False

_RANDOM = np.random.Generator(np.random.PCG64(20240401))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1, 2**62)) * 2 + 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls."""
    if len(_powers["up"]) < size:
        length = max(size, PIECE + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _groups(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about ``PIECE`` bytes, with their positions."""
    at: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > PIECE:
                found = _WHITE.search(text, start + PIECE)
                end = found.start() if found else end
            part = text[start:end]
            start = end
            at.append(i)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield at, parts
                at, parts, size = [], [], 0
    if parts:
        yield at, parts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the number of words of each text."""
    hashes, _, counts = words_and_endings(texts)
    return hashes, counts


def words_and_endings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with each word's last byte in between."""
    hashes: list[np.ndarray] = [np.zeros(0, np.uint64)]
    endings: list[np.ndarray] = [np.zeros(0, np.uint8)]
    counts = np.zeros(len(texts), np.int64)
    for at, parts in _groups(texts):
        data = np.frombuffer(b"\n".join(parts).lower() + b"\n", np.uint8)
        is_word = _IS_WORD[data]
        edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        if is_word[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[0::2], edges[1::2]
        if not len(starts):
            continue
        up, down = _powers_of(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up, out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        endings.append(data[ends - 1])
        offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
        in_part = np.diff(np.searchsorted(starts, offsets))
        np.add.at(counts, at, in_part)
    return np.concatenate(hashes), np.concatenate(endings), counts


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each text's words start, and the total at the end."""
    return np.concatenate(([0], np.cumsum(counts)))


_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values, by the run's first position."""
    size = len(hashes) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for j in range(length):
        total += hashes[j : j + size] * _STEPS[j]
    return mix(total + np.uint64(length))
