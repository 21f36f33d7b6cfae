"""Token ids of whole texts by a word-wise tokenizer, with a cache of chunks.

For tokenizers that drop white space, a text's ids are those of its chunks
between white space in a row. Most chunks recur, so a tokenizer keeps their ids
and works out new chunks only. Special tokens written out in a text are ordinary
text.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Chunks that a tokenizer remembers before it starts anew, about 200 MB with their words,
#: and the bytes of the longest. Longer ones, such as whole texts in scripts that set no
#: spaces, hardly recur.
CACHED_CHUNKS = 600_000
LONGEST_CACHED = 64

#: Text that lower-cases and splits alike here and in the tokenizer.
_LATIN = regex.compile("[!-~\u00a1-\u00ac\u00ae-\u012f\u0132-\u024f]+")


class _Characters(dict):
    """How the tokenizer's vocabulary writes each character of a word."""

    def __missing__(self, code: int) -> str:
        (written, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = written
        return written


class WordTokenizer(dict):
    """Maps a chunk of UTF-8 text without white space to its ids, packed as
    little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        splits = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self._split = regex.compile(splits[0]["pattern"]["Regex"])
        self._characters = _Characters()
        self._words: dict[str, bytes] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if text.isascii() and text.isalpha():
            parts = [text.lower()]
        elif _LATIN.fullmatch(text):
            parts = self._split.findall(text.lower())
            if not text.isascii():
                parts = [part.translate(self._characters) for part in parts]
        else:
            plain = self._tokenizer.normalizer.normalize_str(text)
            parts = [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        ids = b"".join([self._words.get(part) or self._encode(part) for part in parts])
        self._remember(self, chunk, ids)
        return ids

    def _encode(self, word: str) -> bytes:
        ids = b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(word)])
        self._remember(self._words, word, ids)
        return ids

    @staticmethod
    def _remember(known: dict, chunk: str | bytes, ids: bytes) -> None:
        if len(chunk) <= LONGEST_CACHED:
            if len(known) >= CACHED_CHUNKS:
                known.clear()
            known[chunk] = ids

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a UTF-8 text."""
        return b"".join(map(self.__getitem__, text.split()))

    def sentence_ends(self) -> np.ndarray:
        """By id, whether a token ends a sentence."""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in tuple(".!?")]] = True
        return ends
