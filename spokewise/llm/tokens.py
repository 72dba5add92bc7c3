"""Token ids of whole texts with a word-level BPE vocabulary.

The vocabulary drops white space and ends tokens at word ends, so the ids of a
text are those of its space-separated chunks in order. Chunks repeat, so each
Python worker remembers their ids and only runs the BPE model on new ones.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Chunks and words a worker adds before it forgets those it did not use
#: meanwhile (about 80 MB for each such generation).
MOST_CHUNKS = 400_000

# Latin text needs no Unicode composition, so its chunks can go straight to the
# BPE model after the vocabulary's own split into words, digits and signs.
_LATIN = re.compile("[\x21-\x7eÀ-ÖØ-öø-įı-ƺ]+")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Letters(dict):
    """How the vocabulary writes the UTF-8 bytes of each character."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.write = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = out = "".join(text for text, _ in self.write(chr(code)))
        return out


class ChunkIds(dict):
    """Token ids of a chunk without white space, as little-endian 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _Letters(self.tokenizer)
        self.words: dict[str, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            found = self.tokenizer.model.tokenize(word.translate(self.letters))
            self.words[word] = ids = _packed([t.id for t in found])
        return ids

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.older.get(chunk)
        if ids is not None:
            self[chunk] = ids
            return ids
        text = chunk.decode()
        if _LATIN.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self._word, _WORDS.findall(text.lower())))
        else:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[chunk] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if len(self) + len(self.words) > MOST_CHUNKS:
            self.older = dict(self)
            self.clear()
            self.words.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """One per Python worker, kept for its later tasks."""
    return ChunkIds(path)
