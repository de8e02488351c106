"""Word and word-sequence hashes of UTF-8 texts, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These delimiters are single bytes in UTF-8, so bytes
give the same words as characters.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False

# Texts are hashed in slices of about this many bytes, which bounds the memory
# that a very long text takes.
SLICE_BYTES = 1 << 22

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[~_IS_WORD] = 0
_powers = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit integers over the whole result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([[np.uint64(1)], np.full(2 * n, _FACTOR)]).cumprod(dtype=np.uint64)
    return _powers


def _slices(data: bytes):
    """Cuts ``data`` before white space, so that no word is split."""
    begin = 0
    while len(data) - begin > SLICE_BYTES:
        end = begin + SLICE_BYTES
        while end < len(data) and data[end] not in WHITE_SPACE:
            end += 1
        yield data[begin:end]
        begin = end
    yield data[begin:] if begin else data


def word_hashes(data: bytes, letters: np.ndarray = _IS_WORD, beginning: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order.

    ``letters`` says which bytes make words; white space never does.  With
    ``beginning``, only so many of a word's first bytes count."""
    parts = [_hash_slice(np.frombuffer(x, dtype=np.uint8), letters, beginning) for x in _slices(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def word_starts(codes: np.ndarray, letters: np.ndarray = _IS_WORD) -> np.ndarray:
    """Byte offset of each word's first byte."""
    inside = letters[codes]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return np.flatnonzero(first)


def _hash_slice(codes: np.ndarray, letters: np.ndarray, beginning: int | None) -> np.ndarray:
    starts = word_starts(codes, letters)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    codes = codes[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    values = (_BYTE_CODES * letters)[codes] * _powers_up_to(int(lengths.max()))[place]
    if beginning is not None:
        values[place >= beginning] = 0
    return mix(np.add.reduceat(values, starts))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words (none if there are fewer).

    Runs of doubled length are hashed from their halves, and runs of the wanted
    length from the powers of two that make it up.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done, size, runs = None, 0, 1, words
    while True:
        if length & size:
            part = runs[done:done + count]
            out = part if out is None else mix(out * _FACTOR + part)
            done += size
        if done == length:
            return out
        runs = mix(runs[:-size] * np.uint64(0xD6E8FEB86659FD93) + runs[size:])
        size *= 2
