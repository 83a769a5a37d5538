"""Every operator on empty tables, on very long texts and beside columns with clashing names."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm import boilerplate, chat, duplicates, mixing, packing, pages, privacy, quality, toxicity, vectors
from tests.llm.test_llm import documents, words

LABELS = "doc_id long, toxic int, quality int"
OPERATORS = {
    "boilerplate": boilerplate.drop_boilerplate,
    "duplicates": duplicates.find_duplicates,
    "mixing": lambda docs: mixing.mix_sources(docs, mixing.tempered_weights(docs)),
    "packing": packing.pack_documents,
    "personal data": privacy.find_personal_data,
    "sanitise": privacy.sanitise,
    "quality": lambda docs: quality.judge_quality(docs, docs.sparkSession.createDataFrame([], LABELS)),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.sparkSession.createDataFrame([], LABELS)),
}
# Names that operators use, or have used, for columns of their own.
CLASHING = ["_boilerplate", "_site", "_start", "_order", "_source", "_chunk", "_slots", "_hash", "_id", "_at", "_text", "_found", "_row"]


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents(spark, name):
    assert OPERATORS[name](documents(spark, ["a"]).limit(0)).count() == 0


def test_no_other_rows(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert vectors.find_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("name", ["boilerplate", "mixing", "sanitise"])
def test_clashing_columns_come_back_unchanged(spark, name):
    rng = np.random.default_rng(51)
    # Made-up address, and a line that every document repeats.
    plain = documents(spark, [f"{words(rng, 5)} a{i}@x.example\nMenu" for i in range(6)] + [None, ""])
    clashing = plain.selectExpr("*", *[f"concat('{c}', doc_id) as {c}" for c in CLASHING])
    found = OPERATORS[name](clashing)
    assert found.columns[: len(clashing.columns)] == clashing.columns
    rows = found.orderBy("doc_id").collect()
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)
    assert [tuple(r) for r in found.drop(*CLASHING).orderBy("doc_id").collect()] == [tuple(r) for r in OPERATORS[name](plain).orderBy("doc_id").collect()]


def test_very_long_texts_are_used_whole(spark):
    rng = np.random.default_rng(52)
    text = words(rng, 200_000)  # over a million characters; made-up address at the end
    docs = documents(spark, [f"{text} end@x.example", f"{text} end@x.example last", "short"])
    spans = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in privacy.find_personal_data(docs).collect()}
    assert spans == {0: ["end@x.example"], 1: ["end@x.example"], 2: []}
    assert [r["component_id"] for r in duplicates.find_duplicates(docs).orderBy("doc_id").collect()] == [0, 0, 2]
    assert quality.text_statistics(docs).orderBy("doc_id").first()["n_words"] == 200_001
    packed = packing.pack_documents(docs).groupBy("doc_id").sum("length").orderBy("doc_id").collect()
    assert packed[0][1] > 200_000
