"""Fast whole-text encoding with a BPE tokenizer file of the ``tokenizers`` library.

Most words of a corpus recur.  Each is encoded once by the library and then
looked up, which gives the same ids as encoding the whole text, as long as the
tokenizer never merges across a space between two words.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

WORDS_KEPT = 200_000  # twice as many at most, of about 200 bytes each
PART_BYTES = 8 << 20  # of text whose words are looked up together
# A full stop or comma after a letter or digit and before a space is always a piece of its own.
_LAST_MARK = re.compile(r"[.,](?= |\Z)(?<=[^\W_].)")


def _byte_letters() -> str:
    """How byte-level BPE writes each byte: printable ones as themselves, the
    others, in order, as the characters from 256 on.  Byte 255, which no text has, ends a line."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(255)) + "\n"


_LETTERS = _byte_letters()
# One space at most, then Latin letters, digits or marks that begin no contraction.
_ONE_PIECE = r"^(?: ?(?:[A-Za-zªµºÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)|\n)\z"


def _letters(data: bytes) -> str:
    """``data`` as byte-level BPE writes it."""
    return codecs.charmap_decode(data, "strict", _LETTERS)[0]


CUT, CUT_BEFORE, WIDE_SPACE = 1, 2, 4


def _cut_table() -> np.ndarray:
    """Where byte-level BPE always begins a new piece, by two neighbouring bytes (the first, plus 256 times the second).

    ``CUT``: between the two.  ``CUT_BEFORE``: before the first, the last space of a
    run, which belongs to what follows.  ``WIDE_SPACE``: perhaps not after the second, as
    the two may end a space beyond ASCII.  There is no cut beside an apostrophe that
    may begin a contraction, nor beside control characters."""
    kind = np.array([
        "a" if c.isalpha() else "0" if c.isdigit() else c if c in " '" else "\n" if c in "\t\n\r" else "." if c.isprintable() else "?"
        for c in map(chr, range(128))
    ] + ["é"] * 128)
    plain, space = np.isin(kind, list("a0.'")), np.isin(kind, list(" \n"))
    first, second = np.ix_(kind, kind)[::-1]
    cut = (plain | (kind == "é")) & space[:, None]
    cut |= plain & plain[:, None] & (first != second) & (first != "'") & ~((first == ".") & (second == "'"))
    cut |= (first == "\n") & plain[:, None]
    table = (CUT * cut + CUT_BEFORE * (space & plain[:, None])).astype(np.uint8)
    for c in filter(str.isspace, map(chr, range(128, 1 << 16))):
        table[c.encode()[-1], c.encode()[-2]] |= WIDE_SPACE
    return table.ravel()


_CUTS = _cut_table()


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` (large strings) in a row, each with the
    space before it, and how many of them come before each text and in all."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    starts = bounds[bounds < len(data)]
    pairs = np.zeros(len(data), np.uint16)
    pairs[1:] = data[1:]
    pairs[1:] <<= 8
    pairs[1:] |= data[:-1]
    found = _CUTS[pairs]
    found[starts] = 0
    cut = (found & CUT).astype(bool)
    cut[1:] &= found[:-1] < WIDE_SPACE
    cut[:-1] |= (found[1:] & CUT_BEFORE).astype(bool)
    cut[starts] = True
    places = np.append(np.flatnonzero(cut), len(data))
    words = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return words, np.searchsorted(places, bounds)


class WordTokenizer(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; a dictionary of known words.

    ``path`` names a byte-level BPE tokenizer that either drops white space and
    letter case, or joins a space to the word after it.  Strings of special
    tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.drops_space = self._ids("a B") == self._ids("a") + self._ids("b")
        if not self.drops_space and self._ids("a b") != self._ids("a") + self._ids(" b"):
            raise ValueError(f"{path}: this tokenizer merges words across spaces")
        self.older: dict[str, bytes] = {}
        # The usual pieces of byte-level BPE can be told from the bytes around a place.
        pieces, known = self.tokenizer.pre_tokenizer, self.tokenizer.get_vocab(with_added_tokens=False)
        self.usual = (
            self.tokenizer.normalizer is None and isinstance(pieces, ByteLevel) and pieces.use_regex
            and not pieces.add_prefix_space and known.keys() >= set(_LETTERS[:255])
        )
        if self.usual:
            self.lines = Tokenizer(self.model)  # each line is a piece
            self.lines.pre_tokenizer = Split("\n", "removed")
            self.sizes = np.zeros(max(known.values()) + 1, np.int64)  # bytes of each token
            self.sizes[list(known.values())] = [len(token) for token in known]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = array("I", self._encode_word(word)).tobytes()
        self[word] = ids
        return ids

    def _encode_word(self, word: str) -> list[int]:
        """Latin letters are one piece for the model.  All else takes the library's whole way."""
        piece = word.lower()
        if piece.isalpha() and (piece.isascii() or max(piece) < "ɐ"):
            return [x.id for x in self.model.tokenize(_letters(piece.encode()))]
        return self._ids(word)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word; those that are one piece are encoded many at a time."""
        single = pc.match_substring_regex(words, _ONE_PIECE)
        pieces, ids = words.filter(single), [np.zeros(0, np.uint32)]
        for begin in range(0, len(pieces), 4096):
            lines = _letters(b"\xff".join(pieces[begin:begin + 4096].cast(pa.large_binary()).to_numpy(zero_copy_only=False)))
            ids.append(np.array(self.lines.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(ids)
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        bounds = np.append(0, np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * 4
        found = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        others = [array("I", self._ids(x)).tobytes() for x in words.filter(pc.invert(single)).to_pylist()]
        places = np.argsort(np.argsort(~single.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([found, pa.array(others, pa.large_binary())]).take(pa.array(places))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not text:
            return b""
        if self.drops_space:
            words = _LAST_MARK.sub(r" \g<0>", text.replace("\n", " ")).split(" ")
            return b"".join(map(self.__getitem__, words))
        return next(self.encode_all(pa.array([text]))) if self.usual else array("I", self._ids(text)).tobytes()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text; a null text is empty.

        Each different word of a part of the texts is encoded once."""
        if not self.usual:
            yield from (self.encode(x or "") for x in texts.to_pylist())
            return
        texts = texts.cast(pa.large_string()).fill_null("")
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts)]
        parts = np.flatnonzero(np.diff(starts // PART_BYTES, prepend=-1)).tolist()
        for begin, end in pairwise([*parts, len(texts)]):
            part = texts[begin:end]
            words, before = _cut(part)
            words = words.dictionary_encode()
            ids = self._encode_words(words.dictionary).take(words.indices)
            bounds = np.frombuffer(ids.buffers()[1], np.int64)[before]
            yield from pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds), ids.buffers()[2]]).to_pylist()


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> WordTokenizer:
    """The tokenizer of ``path``; a Python worker keeps it from task to task."""
    return WordTokenizer(path)
