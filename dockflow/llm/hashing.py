"""Words and their hashes for many texts at once, on the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is one piece of its own.
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: A random-looking value for each byte.
BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
#: Odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of words that white space parts.
PLAIN = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])

#: Bytes with A-Z in lower case, and which of those are letters, digits or non-ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


class Words(NamedTuple):
    """Words of some texts: their bytes are ``data[start[i]:end[i]]``; those of text k are
    ``first[k]`` to ``first[k + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def pieces(batch: pa.RecordBatch, text: int, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, at least one row."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    at = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    k = 0
    while k < batch.num_rows:
        n = max(1, int(np.searchsorted(at, at[k] + size, "right")) - 1 - k)
        yield batch.slice(k, n)
        k += n


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each begins (and the last ends)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(data: np.ndarray, at: np.ndarray, in_word: np.ndarray = PLAIN) -> Words:
    """The words of each text; ``in_word`` says for each byte whether it is part of one."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, at))


@functools.lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, 2**bits of them."""
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
    return out


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values of each span, the same wherever the span stands."""
    bits = max(PIECE.bit_length(), len(values).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, bits)[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * powers(INVERSE, bits)[start])


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each word's bytes."""
    return span_hashes(BYTE_VALUES[words.data], words.start, words.end)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, whatever texts they belong to."""
    n = max(0, len(hashes) - size + 1)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(BASE)
        total += hashes[k : k + n]
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Words from which ``size`` consecutive words of one text start."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(len(ends)) + size <= ends)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[: len(values) - step], values[step:])
        reach += step
    return values
