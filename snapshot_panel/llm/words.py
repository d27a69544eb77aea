"""Hashing the words of many texts at once with numpy.

Texts arrive as Arrow batches. Their bytes are mapped by a table of 256 entries
that lower-cases letters and turns separators into zero, and every run of
non-zero bytes is hashed to 64 bits in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_table(is_word: np.ndarray) -> np.ndarray:
    """Lower-casing table that maps the bytes outside ``is_word`` to zero."""
    return np.where(is_word, _LOWER, 0).astype(np.uint8)


_BYTES = np.arange(256)
# Words end only at ASCII white space. (A zero byte inside a word is rare and reads as 1.)
UNSPACED = byte_table(~np.isin(_BYTES, [32, *range(9, 14)]))
UNSPACED[0] = 1
# The same words with their case. A zero byte takes the place of the tab, so that no two words read alike.
CASED = np.where(np.isin(_BYTES, [32, *range(9, 14)]), 0, _BYTES).astype(np.uint8)
CASED[0] = 9
# Words are digits, letters and all non-ASCII characters.
LETTERS = byte_table(
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES > 127)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), 0x9E3779B97F4A7C15, dtype=np.uint64))


def chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, text offsets) of a binary array, some megabytes at a time; NULL counts as empty.

    A text longer than a chunk is its own chunk.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1, first + 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def text_parts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The chunk as it is, or a long text on its own in parts of a few megabytes, cut between words."""
    start = 0
    while len(offsets) == 2 and len(data) - start > 2 * CHUNK_BYTES:
        cut = start + CHUNK_BYTES
        while cut < len(data) and not (blanks := np.flatnonzero(table[data[cut : cut + CHUNK_BYTES]] == 0)).size:
            cut += CHUNK_BYTES
        if cut >= len(data):
            break
        cut += int(blanks[0])
        yield data[start:cut], np.array([0, cut - start])
        start = cut
    yield (data, offsets) if start == 0 else (data[start:], np.array([0, len(data) - start]))


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray, stem: int | None = None
) -> tuple[np.ndarray, ...]:
    """Word hashes of all texts in a chunk, and where each text's words begin.

    With ``stem`` there is a third array: hashes of each word's first bytes.
    """
    letters = table[data]
    inside = letters > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = inside[heads]
    begins = np.flatnonzero(starts)
    bounds = np.searchsorted(begins, offsets)
    if not len(begins):
        none = np.array([], np.uint64)
        return (none, bounds) if stem is None else (none, bounds, none)
    places = np.flatnonzero(inside)
    firsts = np.searchsorted(places, begins)
    depth = places - np.repeat(begins, np.diff(np.append(firsts, len(places))))
    terms = CODES[letters[places]] * _powers(int(depth.max()) + 1)[depth]
    words = mix(np.add.reduceat(terms, firsts))
    if stem is None:
        return words, bounds
    terms[depth >= stem] = 0
    return words, bounds, mix(np.add.reduceat(terms, firsts) + np.uint64(1))
