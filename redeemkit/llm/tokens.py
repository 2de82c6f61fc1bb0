"""Token ids of texts, encoded once per distinct word.

Byte-pair vocabularies never merge across the border between a word and the
white space before it, so a text's ids are those of its words in a row.
Each distinct word is encoded once and remembered, by all tasks that a Python
worker runs, which makes long corpora several times cheaper than encoding
every text anew.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
JOINED_WORDS = 128
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """This process's encoder for ``definition``, with the words that earlier tasks met."""
    return Encoder(definition)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        # A token that takes no white space or neighbour with it can stand between words.
        self.border = next(((i, t.content) for i, t in added.items()
                            if not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; many words share a call, parted by a token that no word holds."""
        if self.border is None:
            return self._encode(words)
        border, mark = self.border
        ids = b"".join(self._encode([mark.join(words[i:i + JOINED_WORDS]) + mark for i in range(0, len(words), JOINED_WORDS)]))
        ends = (4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == border)).tolist()
        return [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        # A text that spells out a special token is cut at it, so it is encoded whole.
        whole = [bool(t) and any(s in t for s in self.special) for t in texts]
        words = [[] if w or not t else _WORD.findall(t) for t, w in zip(texts, whole)]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*words)
        new = list(new)
        self.known.update(zip(new, self._encode_words(new)))
        return [self._encode([t])[0] if w else b"".join(map(self.known.__getitem__, found))
                for t, w, found in zip(texts, whole, words)]
