"""Sets of word shingles as 64-bit hashes, computed for whole Arrow columns at once.

Words are runs of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return, with A-Z in lower case.  A text's set holds each run of five words
once.  A shorter text has its whole word sequence as its only element, and a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are hashed in runs of about this many bytes; a longer text makes a run of its own.
RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20_240_501)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(data: np.ndarray, first_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the byte at which it starts; no word crosses ``first_bytes``."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = first_bytes[first_bytes < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    chars = data[inside]
    heads = np.flatnonzero(begins[inside])
    sizes = np.diff(np.append(heads, len(chars)))
    powers = np.cumprod(np.full(int(sizes.max()), _STEP))
    place = np.arange(len(chars)) - np.repeat(heads, sizes)
    return mixed(np.add.reduceat(_BYTE[chars] * powers[place], heads) + sizes.astype(np.uint64)), starts


def _run_sets(data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    words, starts = _word_hashes(data, edges[:-1])
    cuts = np.searchsorted(starts, edges)
    if len(words) >= WORDS:
        last = len(words) - WORDS + 1
        joined = sum(words[k:last + k] * _PLACE[k] for k in range(WORDS))
        joined = mixed(joined)
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= WORDS:
            out.append(np.unique(joined[a:b - WORDS + 1]))
        elif b > a:
            whole = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text; a null text has none."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + RUN_BYTES, "right")) - 1)
        j = min(j, len(texts))
        yield from _run_sets(data[edges[i]:edges[j]], edges[i:j + 1] - edges[i])
        i = j
