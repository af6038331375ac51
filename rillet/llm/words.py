"""Word splitting and shingle hashing inside tasks.

Texts are handled as UTF-8 bytes: lower-casing then touches A-Z only, and splitting
needs no regular expression.
"""

from __future__ import annotations

import numpy as np
import xxhash

_LETTERS = bytes(range(0x61, 0x7B))
_KEPT = bytes(range(0x30, 0x3A)) + _LETTERS + bytes(range(0x80, 0x100))
#: Maps A-Z to a-z and every ASCII byte that is neither digit nor letter to a blank.
_ALNUM = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP, _S33 = np.uint64(0x9E3779B97F4A7C15), np.uint64(33)


def blank_words(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_ALNUM).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> _S33)) * _M1
    x = (x ^ (x >> _S33)) * _M2
    return x ^ (x >> _S33)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; order matters."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    acc = np.full(n, size, np.uint64)
    for i in range(size):
        acc = mix(acc * _STEP + hashes[i:i + n])
    return acc


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(size, len(words))))
