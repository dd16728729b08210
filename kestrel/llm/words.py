"""Words of many texts at once, as 64-bit hashes.

A word is a run of ASCII letters, digits and apostrophes and of all characters
beyond ASCII; A-Z count as a-z. The hashes come from array operations over the
texts' bytes, without a Python object for each word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from kestrel.llm.rows import mix, powers

_STEP = 1 << 16
_BASE = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, ...]:
    word = np.array([b >= 128 or chr(b).isalnum() or chr(b) == "'" for b in range(256)])
    lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
    codes = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)[lower]
    return word, codes, powers(_BASE, 2 * _STEP + 1), powers(pow(_BASE, -1, 2**64), 2 * _STEP + 1)


def _fold(codes: np.ndarray) -> int:
    """Hash of one long word."""
    total, factor = 0, 1
    up = _tables()[2]
    for k in range(0, len(codes), _STEP):
        part = codes[k:k + _STEP]
        total += factor * int(np.sum(part * up[:len(part)], dtype=np.uint64))
        factor = factor * pow(_BASE, _STEP, 2**64) % 2**64
    return total % 2**64


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """data: bytes of some texts; at: where each starts, then where the last ends.
    Returns each word's hash and its text's index, in order."""
    word, code, up, down = _tables()
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = word[data]
    head = np.zeros(len(data) + 1, bool)
    head[at] = True
    edge = inside[1:] != inside[:-1]
    first = np.flatnonzero(inside & (np.append(True, edge) | head[:-1]))
    after = np.flatnonzero(inside & (np.append(edge, True) | head[1:])) + 1
    out = np.zeros(len(first), np.uint64)
    i = 0
    while i < len(first):
        lo = first[i]
        j = int(np.searchsorted(after, lo + 2 * _STEP, side="right"))
        if j == i:
            out[i] = _fold(code[data[lo:after[i]]])
            i += 1
            continue
        sums = np.zeros(after[j - 1] - lo + 1, np.uint64)
        np.cumsum(code[data[lo:after[j - 1]]] * up[:len(sums) - 1], out=sums[1:])
        a = first[i:j] - lo
        out[i:j] = (sums[after[i:j] - lo] - sums[a]) * down[a]
        i = j
    return mix(out), np.searchsorted(at, first, side="right") - 1


def grams(words: np.ndarray, text: np.ndarray, n: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` words in a row (``skip`` words left out between neighbours)
    within one text, and the texts' indices."""
    span = (n - 1) * (skip + 1)
    size = max(len(words) - span, 0)
    out = np.full(size, n + 64 * skip, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k * (skip + 1):k * (skip + 1) + size]
    same = text[:size] == text[span:]
    return mix(out[same]), text[:size][same]
