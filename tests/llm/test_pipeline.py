"""The stages of the corpus pipeline, on small rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from panelkit.llm.storage import written
from tests.llm.test_llm import documents, words


def test_near_copies_from_a_similarity_of_80_percent_are_removed(spark):
    rng = np.random.default_rng(11)
    text = words(rng, 55).split()
    # One changed word touches 5 of 51 shingles: 46 of 56 are shared, 0.82.
    texts = [" ".join(text), " ".join([*text[:27], "changed", *text[28:]]), words(rng, 55)]
    kept = corpus_pipeline.remove_duplicates(spark, written(documents(spark, texts), "test"), "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 2}


def test_sequences_follow_the_mix(spark):
    rng = np.random.default_rng(13)
    large = documents(spark, [words(rng, int(n)) for n in rng.integers(1, 60, 9000)], "large")
    small = documents(spark, [words(rng, int(n)) for n in rng.integers(1, 60, 1000)], "small")
    rows = large.union(small.selectExpr("doc_id + 9000", "text", "source", "node"))
    mixed = corpus_pipeline.mix(spark, rows, "")
    packed = corpus_pipeline.pack(spark, mixed, "").select("doc_id", "piece", "length", "sequence_id", "offset").toPandas()
    assert sorted(packed["doc_id"]) == list(range(10000))
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = (packed["offset"] + packed["length"]).groupby(packed["sequence_id"])
    assert (ends.shift(fill_value=0) == packed["offset"]).all() and ends.max().max() <= 2048
    assert packed["sequence_id"].nunique() <= 1.01 * packed["length"].sum() / 2048 + 2
    # Weights of 3 to 1: the small source runs out after 4000 documents.
    is_small = (packed["doc_id"] >= 9000).to_numpy()
    assert is_small[:5100].sum() == 1000 and 150 < is_small[:1000].sum() < 350


def test_rows_without_an_id_of_their_own_are_removed_too(spark, tmp_path):
    rng = np.random.default_rng(16)
    # Made-up texts; every fifth is toxic, and so is one without an id.
    texts = [words(rng, 60) + (" vile awful " + words(rng, 10) + " vile" if i % 5 == 0 else "") for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, texts[1]), (7, texts[7]), (None, None)]
    docs = written(spark.createDataFrame(rows, "doc_id long, text string"), "test")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    clean = written(corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)), "test")
    expected = [r for r in rows if r[1] is None or "vile" not in r[1]]
    assert sorted(map(str, clean.collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in expected)
    left = corpus_pipeline.remove_duplicates(spark, clean, "").collect()
    assert sorted(str(r["doc_id"]) for r in left) == sorted([*(str(i) for i in range(200) if i % 5), "None"])
