"""Languages of held-out texts, and profiles against a trigram at a time."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm import languages
from tests.conftest import data_root


def test_bundle_is_the_sum_of_bound_letters():
    text = "Ab, b9É\n"

    def vector(letters):  # the last letter isn't shifted, the first by two places
        codes = [0 if letter == " " else ord(letter) for letter in letters]
        return np.prod([np.roll(languages._letter_vector(code), 2 - place) for place, code in enumerate(codes)], axis=0)

    expected = sum(vector(letters) for letters in (" ab", "ab ", " b ", " é "))
    found, empty, digits = languages.bundles([text, "", "12 %"])
    assert (found == expected).all() and not empty.any() and not digits.any()


def test_long_texts_are_read_whole(monkeypatch):
    text = "lorem ipsum dolor " * 50
    whole = next(languages.bundles([text]))
    monkeypatch.setattr(languages, "CHARS_AT_ONCE", 100)
    assert (list(languages.bundles(["a", text, "b"]))[1] == whole).all()


def test_held_out_texts_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    profiles = languages.learn_profiles(docs.filter("doc_id % 3 != 0"))
    found = languages.identify_languages(docs.filter("doc_id % 3 = 0"), profiles).filter("lang is not null and length(text) > 20")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_odd_rows(spark):
    rows = [("de", "das ist ein Wort"), ("en", "this is a word"), (None, "das"), ("en", None), ("en", ""), ("de", "12"), ("en", "this is a word")]
    docs = spark.createDataFrame([(*row, "old", "kept") for row in rows], "lang string, text string, score string, found string")
    profiles = languages.learn_profiles(docs)
    found = languages.identify_languages(docs, profiles).collect()
    assert [r["lang_pred"] for r in found] == ["de", "en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == (r["lang_pred"] != "und") and r["found"] == "kept" for r in found)
    assert languages.learn_profiles(docs.limit(0)) == {}
    assert {r["lang_pred"] for r in languages.identify_languages(docs, {}).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), profiles).count() == 0
