"""Token ids of texts, by a public byte-level tokenizer's vocabulary file.

Such a tokenizer never joins a word with the space after it, so a text may be
cut before any space that a visible character follows and its parts encoded
alone. Words repeat, and each process keeps the ids of those it has seen.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_STARTS = re.compile(r" (?=\S)")
#: A word of letters with at most one mark after it.
PLAIN_WORD = re.compile(r"([^\W\d_]+)([.,]?)")
#: Words whose ids a process keeps at once, and the longest that it keeps.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 40

#: Byte-level vocabularies write printable bytes as themselves and all others as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: b for b in PRINTABLE} | {
    b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE = chr(BYTE_CHARACTERS[ord(" ")])


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's JSON; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as file:
        return file.read()


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class NoWordStart(Exception):
    """A text was cut at a space that no visible character follows."""


class Encoder(dict):
    """Maps a word to the ids, as bytes, that the word has after a space."""

    def __init__(self, vocabulary: str, plain: bool):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = plain
        self.marks = {mark: self.ids(mark) for mark in ("", ".", ",", "\n")}

    def ids(self, text: str) -> bytes:
        """The ids of any text, from the whole tokenizer."""
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def letters(self, word: str) -> bytes:
        """The ids of a run of letters; it needs no further splitting, only the vocabulary's merges."""
        if word.isascii():
            characters = word.replace(" ", SPACE)
        else:
            characters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return as_bytes([token.id for token in self.tokenizer.model.tokenize(characters)])

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.letters(" " + word)
        elif not word or word[0].isspace():
            raise NoWordStart
        else:
            lines = [PLAIN_WORD.fullmatch(line) for line in word.split("\n")]
            if all(line and line[1].isalpha() for line in lines):
                ids = self.marks["\n"].join([
                    self.letters(" " + line[1] if n == 0 else line[1]) + self.marks[line[2]] for n, line in enumerate(lines)])
            else:
                ids = self.ids(" " + word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers; none for a null text."""
        if not text:
            return b""
        try:
            first, *words = text.split(" ")  # much faster than the pattern, and right for most texts
            return self.ids(first) + b"".join(map(self.__getitem__, words))
        except NoWordStart:
            first, *words = WORD_STARTS.split(text)
            return self.ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(vocabulary: str, plain: bool = False) -> Encoder:
    """One encoder for each process and vocabulary; a plain one reads control tokens in texts as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary, plain)
