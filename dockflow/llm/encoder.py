"""Byte-level BPE ids of whole texts, word by word with a memory of words seen."""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Id appended to every document.
END_ID = 0
#: Words remembered by one Python process; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000

#: White space at the edge of a word, or more than one character of it in a row.
_UNEVEN_SPACE = re.compile(r"\s\s|^\s|\s\Z|^\Z")
#: Marks that the splitter parts from a word before them; an apostrophe can belong to it.
_CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes take letters from U+0100 on."""
    spare = map(chr, range(256, 512))
    return "".join(chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(spare) for b in range(256))


BYTE_LETTERS = _byte_letters()


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a ``tokenizers`` file, read once where the job is planned.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(spec: str) -> int:
    return Tokenizer.from_str(spec).get_vocab_size(with_added_tokens=True)


def id_type(spec: str) -> str:
    """Smallest flat unsigned type that holds every id: ``<u2`` or ``<u4``."""
    return "<u2" if vocabulary_size(spec) <= 1 << 16 else "<u4"


class TextEncoder:
    """Ids of a text as packed little-endian integers of type ``dtype``.

    The byte-level splitter never joins a word to what stands before its space or line
    break, so a text whose white space is all single characters is the concatenation of
    its words' ids; any other text is encoded whole. A special token's string in a text
    gets that token's id, as the library does by itself."""

    def __init__(self, spec: str, dtype: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.dtype = np.dtype(dtype)
        self.after_space = _Remembered(self)

    def pack(self, text: str) -> bytes:
        """Ids of a piece of text, not remembered."""
        return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def pack_letters(self, text: str) -> bytes:
        """:meth:`pack` for letters with at most a space before them, which the splitter
        keeps whole."""
        letters = text.replace(" ", BYTE_LETTERS[32]) if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array(self.dtype.char, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self.after_space) > REMEMBERED_WORDS:
            self.after_space.clear()
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if not _UNEVEN_SPACE.search(first):
                return self.pack(first) + b"".join(map(self.after_space.__getitem__, rest))
        except _UnevenSpace:
            pass
        return self.pack(text)


class _UnevenSpace(Exception):
    """A word borders on more white space than one character."""


class _Remembered(dict):
    """Packed ids of a word after a space, or of a line break with the word after it."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder
        self.line_break = encoder.pack("\n")
        self.closing = functools.lru_cache(10_000)(encoder.pack)

    def __missing__(self, word: str) -> bytes:
        own = word.removeprefix("\n")
        letters = own.rstrip(_CLOSING)
        if letters.isalpha():
            if letters != own:
                ids = self[word[: len(word) - len(own) + len(letters)]] + self.closing(own[len(letters) :])
            else:
                ids = self.encoder.pack_letters(" " + own) if own == word else self.line_break + self.encoder.pack_letters(own)
        elif _UNEVEN_SPACE.search(own):
            raise _UnevenSpace
        else:
            ids = self.encoder.pack(word if own != word else " " + word)
        self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def text_encoder(spec: str, dtype: str) -> TextEncoder:
    """One encoder for each process, so that later tasks find the words remembered."""
    return TextEncoder(spec, dtype)
