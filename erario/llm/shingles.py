"""Sets of word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from erario.llm.shared import mix64

# Lower-cases A-Z and maps ASCII white space to 0.
_FOLD = np.array([0 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the number of words before each text (and in all).

    Words are what stands between ASCII white space; A-Z count as lower case.
    """
    folded = _FOLD[data]
    inside = folded != 0
    inside_before = np.concatenate([[False], inside[:-1]])
    inside_before[offsets[(offsets > 0) & (offsets < len(data))]] = False  # words end where their text does
    first = np.flatnonzero(inside & ~inside_before)
    before = np.searchsorted(first, offsets)
    if not len(first):
        return np.zeros(0, np.uint64), before
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    powers = np.full(int(place.max()) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    part = np.where(inside[first[0] :], _VALUE[folded[first[0] :]] * powers[place], np.uint64(0))
    return mix64(np.add.reduceat(part, first - first[0])), before


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes, sorted in each text, and where each text's set begins.

    A shingle is ``words`` consecutive words, or all words of a shorter text.
    At most 65,536 texts at once.
    """
    hashes, before = word_hashes(data, offsets)
    count = np.diff(before)
    text = np.repeat(np.arange(len(count)), count)
    left = before[1:][text] - np.arange(len(hashes))  # words from here to the end of the text
    starts = (left >= words) | (left == count[text]) & (count[text] < words)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        at = np.minimum(np.arange(len(hashes)) + k, len(hashes) - 1)
        total = total * np.uint64(_BASE) + np.where(left > k, hashes[at] if len(hashes) else hashes, np.uint64(1))
    keys = (text[starts].astype(np.uint64) << np.uint64(48)) | (mix64(total[starts]) >> np.uint64(16))
    keys = np.unique(keys)
    begins = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(48)) if len(count) < 65536 else \
        np.append(np.searchsorted(keys, np.arange(len(count), dtype=np.uint64) << np.uint64(48)), len(keys))
    return keys & np.uint64((1 << 48) - 1), begins
