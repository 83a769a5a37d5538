"""Token ids of texts, encoding each distinct word once per worker.

A vocabulary with word ends drops white space, so a text's ids are those of its words
in order.  Most words of a corpus repeat; their ids are remembered by the Python worker
across batches and tasks.  Vocabularies that keep white space encode whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Words in each of two generations, about 60 MB.  A full one becomes the older one, and the
# older one before it is forgotten but for the words that were used again since.
REMEMBERED = 300_000
# Marks after a word of ASCII letters are tokens of their own, and case makes no difference.
WORD_AND_MARKS = re.compile(rb"([A-Za-z\x80-\xff]*[A-Za-z])([.,;:!?|&*$%#]*)")
# Words of lower-case ASCII letters that the model alone encodes as the whole tokenizer does.
PLAIN_PROBES = ("a", "the", "tokenizers", "erstqzxjwv")
# Texts and parts with the same ids in every vocabulary that this holds for.
PROBES = {
    "one two": ("one", "two"),
    "ONE,  two\n\tthree's 45": ("one", ",", "two", "three's", "45"),
    "été!! \U0001f600 x": ("été", "!!", "\U0001f600", "x"),
}

_models: dict[int, Encoder] = {}


class _Words(dict[bytes, bytes]):
    """Ids of words, worked out when first asked for; two generations are remembered."""

    def __init__(self, model: Tokenizer) -> None:
        super().__init__()
        self._model = model
        self._older: dict[bytes, bytes] = {}
        self._plain = all(model.encode(probe, add_special_tokens=False).ids == self._plain_ids(probe) for probe in PLAIN_PROBES)

    def _plain_ids(self, word: str) -> list[int]:
        """Ids without normalising and splitting, which changes nothing about plain words."""
        return [token.id for token in self._model.model.tokenize(word)]

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            parts = WORD_AND_MARKS.fullmatch(word)
            if parts and parts[2]:
                ids = self[parts[1].lower()] + self[parts[2]]
            elif parts and not word.islower():
                ids = self[word.lower()]
            elif self._plain and word.isalpha() and word.islower():
                ids = array("I", self._plain_ids(word.decode())).tobytes()
            else:
                ids = array("I", self._model.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def make_room(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) > REMEMBERED:
            self._older = dict(self)
            self.clear()


class Encoder:
    """One vocabulary, given as a ``tokenizers`` JSON text, and the words seen so far."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(vocabulary)
        self._words = _Words(self._model)
        self._by_word = all(self._ids(probe).tolist() == [i for part in parts for i in self._ids(part)] for probe, parts in PROBES.items())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, without special tokens added."""
        for text in texts:
            if not self._by_word:
                yield self._ids(text)
                continue
            self._words.make_room()
            yield np.frombuffer(b"".join(map(self._words.__getitem__, text.encode().split())), np.uint32)


def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder for a vocabulary, made at first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    key = hash(vocabulary)
    if key not in _models:
        _models[key] = Encoder(vocabulary)
    return _models[key]
