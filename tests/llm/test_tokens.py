"""Token ids with and without remembered words."""

from __future__ import annotations

import os

import numpy as np

from panelkit.llm import packing, tokens
from tests.llm.test_llm import words


def test_words_forgotten_and_seen_again_keep_their_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as vocabulary:
        encoder = tokens.Encoder(vocabulary.read())
    rng = np.random.default_rng(41)
    texts = [f"The end, {words(rng, 8)}! Été {n}% it's the {words(rng, 2).upper()}..." for n in range(60)] * 2
    assert all(found.tolist() == encoder._ids(text).tolist() for found, text in zip(encoder.encode(texts), texts))
    assert len(encoder._words) + len(encoder._words._older) < 150
