"""Encoding with a public tokenizer, each distinct word once in a process.

A tokenizer that drops white space encodes a text as the sequence of its
space-separated words, whatever their neighbours are. Texts repeat words so
often that looking words up is many times faster than encoding them again.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

KEPT_WORDS = 600_000
#: Byte-level vocabularies write bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of texts, equal to the tokenizers library's without added special tokens.

    ``by_word`` tells whether the tokenizer treats words separately; if not,
    whole texts go to the library and only ``encode`` may be used.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        probe = ["The", "cat's", "n0.7,", "Été", "<|x|>"]
        self.by_word = self._library_ids([" ".join(probe)]) == [sum(self._library_ids(probe), [])] and self._library_ids([" \n"]) == [[]]
        # Words of Latin letters only can skip the general normalising and splitting if the result is the same.
        self.plain = self.by_word and all(self._model_ids(w) == self._library_ids([w])[0] for w in ("the", "Word", "qzxv", "abcdefghij", "Été", "ñandú"))
        self.words: dict[str, bytes] = {"": b""}
        self.words |= {mark: self._bytes(self._library_ids([mark])[0]) for mark in (".", ",")}
        pieces = [self.library.decode([i], skip_special_tokens=False) for i in range(self.library.get_vocab_size())]
        self.pieces = [p.encode() for p in pieces]
        # The library puts a space between tokens if no decoder is set.
        self.spaced_pieces = self.library.decoder is None

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_ids(self, word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = "".join(map(BYTE_CHARACTERS.__getitem__, word.encode()))
        return [t.id for t in self.library.model.tokenize(word)]

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_word:
            return self._bytes(self._library_ids([text])[0])
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self._learn({w for w in words if w not in self.words})
            out = b"".join(map(self.words.__getitem__, words))
            if len(self.words) > KEPT_WORDS:
                self.words = {w: self.words[w] for w in ("", ".", ",")}
            return out

    def _learn(self, words: set[str]) -> None:
        rest = []
        for word in words:
            core, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if self.plain and core.isalpha() and (core.isascii() or max(core) < "\u0100") and len(core) < 100:
                self.words[word] = self._bytes(self._model_ids(core)) + self.words[mark]
            else:
                rest.append(word)
        for word, ids in zip(rest, self._library_ids(rest), strict=True):
            self.words[word] = self._bytes(ids)

    def decode(self, ids: bytes) -> bytes:
        """The text of some ids in UTF-8, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.spaced_pieces:
            return b" ".join(map(self.pieces.__getitem__, numbers))
        return self.library.decode(numbers, skip_special_tokens=False).encode()


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, one for each process."""
    return WordEncoder(path)
