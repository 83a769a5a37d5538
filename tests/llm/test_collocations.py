"""Collocations against brute force over all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import collocations

SCHEMA = "lang string, text string, phrase string, count int"  # two names that the operator uses inside


def frame(spark, rows):
    return spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], SCHEMA)


def brute_force(rows, min_count, top):
    counts = {}
    for lang, text in rows:
        by_length = counts.setdefault("und" if lang is None else lang, [Counter() for _ in range(6)])
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                by_length[n].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    expected = []
    for lang, by_length in counts.items():
        total = sum(by_length[1].values())
        frequent = {p: a for n in range(2, 6) for p, a in by_length[n].items() if a >= min_count}
        inner = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p, a in frequent.items():
            if (p, a) not in inner:
                cuts = [(by_length[k][p[:k]], by_length[len(p) - k][p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min((1000 * a * total // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(expected)


def corpus(rng):
    """Made-up texts of few words, so that many phrases repeat, and odd rows."""
    vocabulary = np.array(["the", "The", "of", "état", "ÉTAT", "new", "york", "city", "a-b", "x y", "\U0001f600", "."])
    chosen = rng.dirichlet(np.ones(len(vocabulary)), 3)
    rows = [("en" if i % 3 else None, " ".join(rng.choice(vocabulary, 40, p=chosen[i % 3]))) for i in range(150)]
    rows += [("en", "one word\nafter\tanother, and  another"), ("en", None), ("fr", ""), ("fr", " .\x0b;"), ("de", "ein Wort"), (None, "\x00 \x1c a")] * 12
    return [*rows, ("en", "far and away " * 30 + "far, and away!")]  # one row holds all of a phrase


@pytest.mark.parametrize("share", [0.2, 0.001])
def test_collocations_match_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(collocations, "AT_ONCE", 700)
    monkeypatch.setattr(collocations, "SLICE", 50)
    rows = corpus(np.random.default_rng(31))
    mined = collocations.frequent_phrases
    monkeypatch.setattr(collocations, "frequent_phrases", lambda docs, least, longest: mined(docs, least, longest, share))
    found = collocations.mine_collocations(frame(spark, rows), min_count=10, top=60)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10, 60)


def test_shared_bits_change_no_count(spark, monkeypatch):
    rows = corpus(np.random.default_rng(32))
    # Slots of 64 bits in all: almost every phrase looks known.
    slots = collocations._slots
    monkeypatch.setattr(collocations, "_slots", lambda keys: slots(keys) & 63)
    found = collocations.mine_collocations(frame(spark, rows), min_count=12, top=1000)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 12, 1000)


def test_no_texts(spark):
    assert collocations.mine_collocations(frame(spark, [("en", "a b")]).limit(0)).count() == 0
